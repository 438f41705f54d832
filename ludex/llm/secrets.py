"""Find credentials in texts, and tell live ones from widely copied examples.

Patterns find passwords and tokens that are assigned to a name, cloud access
keys, long hexadecimal numbers, and other long runs that look random. What a
pattern finds is only a candidate: manuals and templates repeat the same sample
key everywhere. The hash of every candidate is therefore counted over the whole
corpus, in how many repositories and with how many owners it occurs. One that
many owners have is a copied example; one that stays with few is likely live.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.scratch import write_and_reread

# Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}+")
# An assigned value of fewer characters is a placeholder or a word.
SHORTEST_VALUE = 6
# Bits per character from which a run of letters and digits looks random.
RANDOM_BITS = 4.0

# A value that so many owners have is an example, and so is one in so many repositories of at least two owners.
EXAMPLE_OWNERS = 5
EXAMPLE_REPOSITORIES = 100

FOUND = "array<struct<start:long,kind:int,end:long,value:binary>>"
SPANS = "array<struct<start:long,kind:string,end:long,repositories:long,owners:long,is_example:boolean>>"


def _looks_random(run: str) -> bool:
    """Capital and small letters mixed with digits, none of them much more frequent than the others."""
    if run.isalpha() or run.lower() == run or run.upper() == run or not re.search("[0-9]", run):
        return False
    return sum(-n / len(run) * math.log2(n / len(run)) for n in Counter(run).values()) >= RANDOM_BITS


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``start, kind, end, value`` of everything in ``text`` that may be a secret, in order; ``kind`` indexes KINDS.

    Spans count code points. Those of one kind never overlap, and a random run never overlaps any other span.
    """
    found = [(match.start(), 0, match.end(), match[1]) for match in ASSIGN.finditer(text)
             if len(match[1]) >= SHORTEST_VALUE]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(match.start(), kind, match.end(), match[0]) for match in pattern.finditer(text)]
    found.sort()
    runs = [(match.start(), 3, match.end(), match[0]) for match in RANDOM.finditer(text) if _looks_random(match[0])]
    if not runs:
        return found
    free, known, covered = [], iter(found), 0
    following = next(known, None)
    for run in runs:
        while following and following[0] < run[2]:
            covered = max(covered, following[2])
            following = next(known, None)
        if covered <= run[0]:
            free.append(run)
    return sorted(found + free)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())]))
    for batch in batches:
        found = [[{"start": start, "kind": kind, "end": end, "value": blake2b(value.encode(), digest_size=16).digest()}
                  for start, kind, end, value in candidates(text.as_py() or "")] for text in batch.column(3)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, kind)],
                                         names=["doc_id", "repository", "owner", "found"])


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """One row per document: ``doc_id, spans``, the spans in order of their start.

    Each span has its ``kind``, ``start`` and ``end`` in code points, in how many
    ``repositories`` and with how many ``owners`` its value occurs, and whether
    that makes it a copied example (``is_example``). Random-looking runs that are examples are left out.

    ``repository`` and ``owner`` name the columns that say where a document
    comes from; nulls count as one more repository or owner. Other columns are
    ignored. A null text counts as empty, and a text without candidates has no
    spans. Repeated rows give a row each.

    Texts are read once and never shuffled, only what was found in them.
    """
    def name(column: str, alias: str):
        return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(alias)

    found = write_and_reread(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), name(repository, "repository"), name(owner, "owner"),
                    F.col("text").cast("string").alias("text"))
        .mapInArrow(_scan, f"doc_id long, repository string, owner string, found {FOUND}")
        .withColumn("row_id", F.monotonically_increasing_id()))
    single = found.where(F.size("found") > 0).select("doc_id", "row_id", "repository", "owner", F.inline("found"))
    # Written first, so that the join can split the documents of a value that very many of them hold.
    spread = write_and_reread(single.groupBy(F.col("value").alias("known")).agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")))
    is_example = (F.col("owners") >= example_owners) | (
        (F.col("owners") > 1) & (F.col("repositories") >= example_repositories))
    judged = single.join(spread, F.col("value") == F.col("known")).withColumn("is_example", is_example)
    listed = F.array_sort(F.collect_list(F.when(
        (F.col("kind") < KINDS.index("random")) | ~F.col("is_example"),
        F.struct("start", "kind", "end", "repositories", "owners", "is_example"))))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    spans = F.transform(listed, lambda span: span.withField("kind", names[span["kind"]])).cast(SPANS)
    return (judged.groupBy("row_id", "doc_id").agg(spans.alias("spans")).select("doc_id", "spans")
            .union(found.where(F.size("found") == 0).select("doc_id", F.array().cast(SPANS))))
