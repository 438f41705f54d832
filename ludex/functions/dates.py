"""Date parsing over several accepted text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the catalogue's release dates, tried in this order by the hub:
# "Aug 1, 2023", "1 Aug, 2023", "August 1, 2023".
HUB_DATE_FORMATS = ("MMM d, yyyy", "d MMM, yyyy", "MMMM d, yyyy")
# The catalogue date formats plus ISO dates, as the CSV document builder accepts.
CATALOG_DATE_FORMATS = HUB_DATE_FORMATS + ("yyyy-MM-dd",)
# The critic list writes dates as "November 23, 1998".
REVIEW_DATE_FORMATS = ("MMMM d, yyyy",)


def parse_date(c: Column, formats=HUB_DATE_FORMATS) -> Column:
    """The first format that reads the whole text; impossible dates and other text give null."""
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])
