"""ludex: integrate a game catalogue, monthly streaming figures and critic reviews on Spark.

Reads messy staged text, types and cleans it, matches records across sources on
a normalised title, and builds a relational model, nested documents,
data-quality reports, source profiles and share-of-period analytics, all as
lazy DataFrame plans.
"""

__version__ = "0.1.0"
