import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import neighbours


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", "x")
                                  for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, score string, point string")


def brute_force(vectors, queries, k):
    sound = [i for i, v in enumerate(vectors)
             if v is not None and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    full = {i: np.array(vectors[i], np.float32).astype(float) for i in sound}
    return {q: sorted(((-round(float(full[q] @ full[i]), 9), i) for i in sound if i != q))[:k]
            for q in queries if q in full}


def found(df):
    out = {}
    for row in df.orderBy("query_id", "rank").collect():
        assert row["rank"] == len(out.setdefault(row["query_id"], [])) + 1
        out[row["query_id"]].append((-round(row["score"], 9), row["vec_id"]))
    return out


@pytest.mark.parametrize("sample", [20_000, 64])
def test_recall_over_several_cells(spark, monkeypatch, sample):
    monkeypatch.setattr(neighbours, "SAMPLE", sample)  # a small one gives fewer leaves than cells are needed
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 6))
    vectors = [(centres[i % 12] + 0.3 * rng.standard_normal(6)) * rng.uniform(0.5, 2) for i in range(900)]
    got = found(neighbours.nearest_by_inner_product(table(spark, vectors), F.col("vec_id") % 20 == 0, k=10,
                                                    cell_rows=100))
    want = brute_force(vectors, range(0, 900, 20), 10)
    assert got.keys() == want.keys()
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * sum(map(len, want.values()))


def test_odd_vectors_ties_and_copies(spark):
    inf, nan = float("inf"), float("nan")
    vectors = [[1, 0, 0, 0, 0, 0]] * 9 + [None, [0] * 6, [nan, 1, 0, 0, 0, 0], [inf, 1, 0, 0, 0, 0],
                                          [None, 1, 0, 0, 0, 0], [1, 2], [], [0, 1, 0, 0, 0, 0], [-1, 0, 0, 0, 0, 1]]
    docs = table(spark, vectors)
    got = found(neighbours.nearest_by_inner_product(docs, F.col("vec_id") % 2 == 0, k=5))
    assert got == brute_force(vectors, range(0, len(vectors), 2), 5)
    few = found(neighbours.nearest_by_inner_product(docs.where("vec_id > 7"), F.col("vec_id") == 8, k=5))
    assert [i for _, i in few[8]] == [16, 17]
    assert neighbours.nearest_by_inner_product(docs.limit(0), F.lit(True)).collect() == []


def test_chi_square_quantile():
    assert abs(neighbours.chi_square_quantile(0.95, 8) - 15.507) < 0.001
    assert abs(neighbours.chi_square_quantile(0.5, 2) - 1.386) < 0.001
