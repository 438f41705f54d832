"""Allow or block pages by their address.

Listed rules decide first. Addresses that no rule fits are judged by a
logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled addresses.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words that name sites a crawl for text can do without: gambling, pills, adult content, adverts, spam and piracy.
UNWANTED_WORDS = """
    casino roulette poker jackpot slots betting bookmaker gambling blackjack lottery bingo-bonus free-spins
    pills viagra steroids cheap-meds diet-pills weight-loss-offer porn xxx adult-video sex-cam escorts nudes hookup
    adserver ads-click ad-banner popup-ads clicktracker pixel-track affiliate-ads spam link-farm backlinks buy-followers
    replica-watches payday-loans quick-cash get-rich crack-download keygen warez serials torrent-movies
""".split()
# Words that name ordinary sites.
WANTED_WORDS = """
    library museum university school college kindergarten hospital clinic dentist parliament council ministry court police
    weather news gazette tribune chronicle radio television magazine journal encyclopedia dictionary archive gallery theatre
    opera cinema orchestra choir festival history physics chemistry biology astronomy geology mathematics medicine law
    economics philosophy language grammar poetry novels comics bookshop publisher printing recipes bakery kitchen restaurant
    cheese coffee brewery vineyard garden flowers forest farmers beekeeping fishing animals veterinary birds horses cycling
    running football tennis chess swimming climbing sailing hiking travel hotel hostel camping railway airport ferry harbour
    bridges traffic maps city village island mountain river valley beach castle church monastery charity volunteers
    engineering software developer manual forum wiki open-source database hardware electronics robotics photography painting
    pottery knitting woodwork furniture architecture construction plumber insurance bank accounting jobs careers family
    parenting fashion shoes toys tools bikes cars tractors energy solar recycling climate ocean green-north blue-stone
""".split()
# How addresses are built; both kinds use all of these, so that only the words tell them apart.
ADDRESSES = (
    "https://www.{}.example/en/12", "http://{}.example/", "https://blog.{}.example/2021/03/7.html", "http://m.{}.example/de/345",
    "https://my-{}.example/page/8", "http://www.{}-online.example/fr/61", "https://shop.example/{}/4", "http://{}24.example/es/a-9",
)


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with the rule's."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fitting(rules: list[Rule], pick) -> Column:
    """``pick`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        found = F.when(host & F.col("path").startswith(rule.path), pick(rule)).otherwise(found)
    return found


def _grams(length: int = 4) -> Column:
    """The character n-grams of host and path, each marked with the side it is from."""
    def of(name: str) -> Column:
        text = F.concat(F.lit("^"), F.lower(F.col(name)), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(text) - (length - 1)))
        return F.transform(starts, lambda i: F.concat(F.lit(name[0]), F.substring(text, i, F.lit(length))))
    return F.concat(of("host"), of("path"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled addresses: ``url, label``, where 1 means unwanted.

    Every word stands in two addresses. Most are ordinary, so an address that resembles none is allowed.
    """
    rows = [(ADDRESSES[(i + turn) % len(ADDRESSES)].format(word), label)
            for words, label in ((UNWANTED_WORDS, 1.0), (WANTED_WORDS, 0.0)) for i, word in enumerate(words) for turn in (0, 3)]
    return spark.createDataFrame(rows, "url string, label double")


def _with_parts(urls: DataFrame) -> DataFrame:
    return urls.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))


def train(labelled: DataFrame, n_features: int = 1 << 16, penalty: float = 0.02) -> PipelineModel:
    """Fit the regression to a small table ``url, label``; both labels must occur."""
    steps = [HashingTF(inputCol="grams", outputCol="counts", numFeatures=n_features, binary=True),
             LogisticRegression(featuresCol="counts", labelCol="label", regParam=penalty, maxIter=50)]
    return Pipeline(stages=steps).fit(_with_parts(labelled).select("label", _grams().alias("grams")).coalesce(1))


def judge_urls(pages: DataFrame, rules: list[Rule], model: PipelineModel) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, unwanted``.

    ``pages`` needs ``page_id`` and ``url``; other columns are neither read
    nor returned. The longest rule that fits decides, else the model:
    ``unwanted`` is its chance that the address is unwanted, and from one half
    the page is blocked. A null address, or one without ``://``, has an empty
    host and path, fits no rule and is judged like any other.
    """
    parts = _with_parts(pages.select("page_id", F.col("url").cast("string").alias("url")))
    judged = model.transform(parts.select("page_id", "host", "path", _grams().alias("grams")))
    unwanted = vector_to_array("probability")[1]
    return judged.select(
        "page_id", "host", "path", _fitting(rules, lambda rule: rule.host + rule.path).alias("rule"),
        F.coalesce(_fitting(rules, lambda rule: rule.verdict),
                   F.when(unwanted >= 0.5, "block").otherwise("allow")).alias("verdict"),
        unwanted.alias("unwanted"))
