"""Find each query vector's nearest vectors by inner product.

Vectors are projected to a few dimensions with normally distributed weights,
under which squared distances follow a chi-square distribution. A kd-tree over
the projections splits them into cells. A query first searches the cell it
falls into, then every other cell that can hold a nearer vector. In a cell,
vectors are verified in the order of their projected distance until a
chi-square test says that a nearer one would have been seen by now.

Vectors are lengthened by one component that gives them all the same norm, so
that the largest inner product is the smallest distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.sources.scratch import write_and_reread

DIMENSIONS = 8
# The chance with which a vector as near as the farthest one found must have been seen before a search stops.
CERTAINTY = 0.95
CELL_ROWS = 8192
# Projections that the tree's splits are fitted to; every vector is indexed.
SAMPLE = 20_000
# Queries that meet a cell in one task.
QUERY_BLOCK = 50_000
STEP = 256


def chi_square_quantile(chance: float, dimensions: int) -> float:
    """The value below which a chi-square variable of an even number of dimensions stays with ``chance``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < chance else (low, middle)
    return high


@dataclass
class ProjectionTree:
    """Projection weights and the tree's splits: node ``i`` has the children ``2i+1`` and ``2i+2``."""

    weights: np.ndarray
    norm: float
    axes: np.ndarray
    values: np.ndarray
    # Equal random parts that each of the tree's leaves is dealt into; every part is a cell.
    parts: int = 1

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    def leaves(self, projected: np.ndarray) -> np.ndarray:
        node = np.zeros(len(projected), np.int64)
        while len(node) and node[0] < len(self.axes):
            node = 2 * node + 1 + (projected[np.arange(len(node)), self.axes[node]] >= self.values[node])
        return node - len(self.axes)

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """The lower and upper corner of each cell."""
        low = np.full((2 * len(self.axes) + 1, self.weights.shape[1]), -np.inf)
        high = -low
        for i, (axis, value) in enumerate(zip(self.axes, self.values)):
            for child in (2 * i + 1, 2 * i + 2):
                low[child], high[child] = low[i], high[i]
            high[2 * i + 1, axis] = low[2 * i + 2, axis] = value
        return tuple(np.repeat(corner[len(self.axes):], self.parts, axis=0) for corner in (low, high))


def _fit_tree(weights: np.ndarray, norm: float, sample: np.ndarray, n_points: int, cell_rows: int) -> ProjectionTree:
    tree = ProjectionTree(weights, norm, np.zeros(0, np.int64), np.zeros(0))
    projected = tree.lengthened(sample) @ weights
    depth = max(0, min(math.ceil(math.log2(max(n_points, 1) / cell_rows)), int(math.log2(max(len(sample), 16) / 16))))
    groups, axes, values = [projected], [], []
    for _ in range(depth):
        below = []
        for group in groups:
            axis = int(np.argmax(group.std(axis=0))) if len(group) else 0
            value = float(np.median(group[:, axis])) if len(group) else 0.0
            axes.append(axis)
            values.append(value)
            below += [group[group[:, axis] < value], group[group[:, axis] >= value]]
        groups = below
    # The sample bounds the number of leaves, so those of a very large table hold more than a cell may.
    parts = max(1, math.ceil(n_points / (cell_rows * len(groups))))
    return ProjectionTree(weights, norm, np.array(axes, np.int64), np.array(values), parts)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks]) if column.num_chunks else pa.array([])
    return np.asarray(flat, dtype=np.float64).reshape(len(column), -1)


def _search(tree: ProjectionTree, k: int, limit: float, first: bool):
    """The search of one cell, for queries that fall into it (``first``) or visit it with a bound to beat."""
    low, high = tree.bounds()
    fields = [("query", pa.int64()), ("vector", pa.list_(pa.float64())), ("bound", pa.float64()),
              ("found", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64())), ("visits", pa.list_(pa.int64()))]
    schema = pa.schema(fields)

    def search(queries: pa.Table, points: pa.Table) -> pa.Table:
        rows = []
        if queries.num_rows:
            asked = _matrix(queries["vector"])
            ids = points["place"].to_numpy()
            own = _matrix(points["placed"]) if len(ids) else np.zeros((0, asked.shape[1]))
            full = tree.lengthened(own)
            placed = full @ tree.weights
            bounds = queries["bound"].to_numpy()
            home = queries["cell"][0].as_py()
            for query, vector, bound in zip(queries["query"].to_pylist(), asked, bounds):
                at = np.append(vector, 0.0) @ tree.weights
                gaps = ((placed - at) ** 2).sum(axis=1)
                order = np.argsort(gaps, kind="stable")
                base = tree.norm ** 2 + vector @ vector
                scores = np.empty(0)
                for start in range(0, len(order), STEP):
                    if gaps[order[start]] > limit * bound:
                        break
                    scores = np.append(scores, own[order[start:start + STEP]] @ vector)
                    if len(scores) >= k:
                        bound = min(bound, max(base - 2 * np.partition(scores, len(scores) - k)[-k], 0.0))
                best = np.flatnonzero(base - 2 * scores <= bound * (1 + 1e-12) + 1e-12)
                visits = []
                if first:
                    apart = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=1)
                    visits = [int(cell) for cell in np.flatnonzero(apart <= limit * bound) if cell != home]
                rows.append((query, vector.tolist(), bound, ids[order[best]].tolist(), scores[best].tolist(), visits))
        return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)]
                                    if rows else [pa.array([], field.type) for field in schema], schema=schema)

    return search


FOUND = ("query long, vector array<double>, bound double, found array<long>, scores array<double>, "
         "visits array<long>")


def nearest_by_inner_product(vectors: DataFrame, is_query, k: int = 20, certainty: float = CERTAINTY,
                             dimensions: int = DIMENSIONS, cell_rows: int = CELL_ROWS, seed: int = 0) -> DataFrame:
    """Each query's ``k`` nearest other vectors: ``query_id, rank, vec_id, score``.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``; other columns are
    ignored. ``is_query`` is a condition on ``vec_id``. Vectors that are null,
    zero, of another length than most, or hold a null or non-finite component
    take no part. Ties go to the smaller ``vec_id``; with fewer than ``k``
    others all are returned. Equal vectors are searched once and stand for all
    their ids, so a vector that fills a third of the table costs one search.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.where(F.col("vector").isNotNull() & sound).where(norm > 0)
    shape = rows.agg(F.mode(F.size("vector")).alias("length")).first()["length"]
    rows = rows.where(F.size("vector") == F.lit(shape or 0))

    # A query's result holds at most k ids of one vector besides its own, so k + 1 of each are enough.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = write_and_reread(rows.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("vector")
                              .agg(F.min("vec_id").alias("point"), F.collect_list("vec_id").alias("ids")))
    asked = write_and_reread(rows.where(is_query).join(points.select("vector", "point"), "vector")
                             .select("vec_id", "point"))
    size = points.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max(norm)).alias("norm")).first()
    if not size["n"] or asked.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    sample = points.select("vector").orderBy(F.xxhash64("point")).limit(SAMPLE).toArrow()
    weights = np.random.default_rng(seed).standard_normal((shape + 1, dimensions))
    tree = _fit_tree(weights, size["norm"], _matrix(sample["vector"]), size["n"], cell_rows)

    def place(batches):
        for batch in batches:
            vectors_here = _matrix(pa.chunked_array([batch.column(1)]))
            leaves = tree.leaves(tree.lengthened(vectors_here) @ tree.weights)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=["point", "vector", "leaf"])

    part = F.pmod(F.xxhash64("point"), F.lit(tree.parts))
    placed = write_and_reread(points.select("point", "vector")
                              .mapInArrow(place, "point long, vector array<double>, leaf long")
                              .select("point", "vector", (F.col("leaf") * tree.parts + part).alias("cell")))
    queries = placed.join(asked.select("point").distinct(), "point").select(
        F.col("point").alias("query"), "vector", F.lit(float("inf")).alias("bound"), "cell")
    limit = chi_square_quantile(certainty, dimensions)

    def searched(visitors: DataFrame, first: bool) -> DataFrame:
        # A cell is copied only when more queries visit it than fit a block; cells that none visits are left out.
        visited = write_and_reread(visitors.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("blocks")))
        left = visitors.join(visited, "cell").withColumn("block", F.pmod(F.xxhash64("query"), F.col("blocks"))).drop("blocks")
        right = placed.join(visited, "cell").select(
            F.col("cell").alias("of_cell"), F.col("point").alias("place"), F.col("vector").alias("placed"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("of_block"))
        return write_and_reread(left.groupBy("cell", "block").cogroup(right.groupBy("of_cell", "of_block"))
                                .applyInArrow(_search(tree, k + 1, limit, first), FOUND))

    near = searched(queries, True)
    far = searched(near.select("query", "vector", "bound", F.explode("visits").alias("cell")), False)

    found = (near.unionByName(far).select("query", F.explode(F.arrays_zip("found", "scores")).alias("hit"))
             .select("query", F.col("hit.found").alias("point"), F.col("hit.scores").alias("score"))
             .join(points.select("point", "ids"), "point")
             .select("query", "score", F.explode("ids").alias("vec_id")))
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = write_and_reread(found.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("query")
                            .agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("best")))
    others = F.slice(F.filter("best", lambda hit: hit["vec_id"] != F.col("query_id")), 1, k)
    return (asked.withColumnRenamed("vec_id", "query_id").join(best, F.col("point") == F.col("query"))
            .select("query_id", F.posexplode(others).alias("position", "hit"))
            .select("query_id", (F.col("position") + 1).alias("rank"), "hit.vec_id", "hit.score"))
