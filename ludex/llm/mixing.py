"""Mix sources to target weights by repeating documents a random number of times.

Each source has a mean repetition rate: its target share of the mixture over
its share of the documents. A document's number of copies is drawn from the
Poisson distribution of that mean by inverting it at a number hashed from the
document's id, so every run and every retried task draws the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.common import unused_name
from ludex.sources.scratch import write_and_reread

# A larger mean is drawn as a sum of equal parts, each with a mean of at most this.
LARGEST_PART = 16.0
# Chances of more repeats than this are below 1e-28 at that mean.
MOST_IN_PART = 80


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to, not including, 1, hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def _cumulative(mean: Column) -> Column:
    """The chances of at most 0, 1, 2, ... repeats."""
    none = F.exp(-mean)
    start = F.struct(none.alias("chance"), F.array(none).alias("sums"))

    def one_more(state: Column, count: Column) -> Column:
        chance = state["chance"] * mean / count
        return F.struct(chance.alias("chance"),
                        F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + chance)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_IN_PART)), start, one_more, lambda state: state["sums"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, default_weight: float = 1.0,
                     total: float | None = None) -> DataFrame:
    """One row per source: ``source, n_docs, rate``, the mean number of copies of its documents.

    ``weights`` gives sources their relative shares and ``default_weight``
    those it leaves out, a null source included. ``total`` is the expected
    size of the mixture, by default the number of documents.
    """
    weight = F.lit(float(default_weight))
    for source, value in (weights or {}).items():
        weight = F.when(F.col("source") == source, float(value)).otherwise(weight)
    counts = docs.groupBy(F.col("source").cast("string").alias("source")).agg(F.count(F.lit(1)).alias("n_docs"))
    counts = write_and_reread(counts.withColumn("weight", weight))
    sums = counts.agg(F.sum("weight").alias("all_weight"), F.sum("n_docs").alias("all_docs")).first()
    size = float(total if total is not None else sums["all_docs"] or 0)
    share = F.col("weight") / F.lit(float(sums["all_weight"] or 1.0))
    return counts.select("source", "n_docs", (share * size / F.col("n_docs")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, default_weight: float = 1.0,
                total: float | None = None, seed: int = 0, number: str = "copy") -> DataFrame:
    """The documents repeated to their sources' weights and shuffled, with ``copy`` counting from 1.

    ``docs`` needs ``doc_id`` and ``source``; all its columns are returned,
    except that an own column named ``copy`` is replaced. ``number`` gives the
    counting column another name. Documents may be
    drawn no time, which is how a source shrinks. Rows that repeat a
    ``doc_id`` are drawn the same number of times each. An empty table gives
    an empty mixture.
    """
    rates = repetition_rates(docs, weights, default_weight, total)
    # The helper columns take names that the documents don't have.
    source, parts, chances, copies = (unused_name(docs, name) for name in ("_source", "_parts", "_chances", "_copies"))
    n_parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_PART).cast("int"))
    drawn = write_and_reread(rates.select(F.col("source").alias(source), n_parts.alias(parts),
                                          _cumulative(F.col("rate") / n_parts).alias(chances)))
    times = F.aggregate(
        F.sequence(F.lit(1), F.col(parts)), F.lit(0),
        lambda count, part: count + F.size(F.filter(
            chances, lambda chance: chance <= _uniform(F.col("doc_id"), F.lit(seed), part))))
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() != number.lower()]
    mixed = (docs.join(drawn, docs["source"].cast("string").eqNullSafe(drawn[source]))
             .withColumn(copies, times).where(F.col(copies) > 0)
             .select(*kept, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(number)))
    # Hashing copies to partitions and sorting each by another hash is a global shuffle in one exchange.
    return (mixed.repartition(F.xxhash64("doc_id", number, F.lit(seed)))
            .sortWithinPartitions(F.xxhash64(number, "doc_id", F.lit(seed + 1))))
