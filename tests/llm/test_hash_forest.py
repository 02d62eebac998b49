import numpy as np
import pytest
from pyspark.sql import functions as F

from pricepulse.llm import hash_forest

VECTORS = "vec_id long, embedding array<float>, score string"


def brute(ids, m, k):
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    near = {}
    for i, q in zip(ids, unit, strict=True):
        if i % 50 == 0:
            s = [(-round(float(x), 12), j) for x, j in zip(unit @ q, ids, strict=True) if j != i]
            near[i] = [j for _, j in sorted(s)[:k]]
    return near


@pytest.mark.parametrize(("shard", "block"), [(20_000, 2_000), (900, 20)])
def test_recall(spark, monkeypatch, shard, block):
    monkeypatch.setattr(hash_forest, "SHARD_ROWS", shard)
    monkeypatch.setattr(hash_forest, "BLOCK_ROWS", block)
    m = np.random.default_rng(4).standard_normal((3_000, 48)).astype("f4")
    m[100:140] = m[50]  # copies: ties go to the smaller id
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(m)], VECTORS).repartition(4)
    got = {}
    for r in hash_forest.nearest(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        a, b = m[r.query_id].astype(float), m[r.vec_id].astype(float)
        assert abs(r.score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12
    want = brute(range(3_000), m.astype(float), 5)
    assert got.keys() == want.keys() and got[50] == [100, 101, 102, 103, 104]
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], ""), (1, None, ""), (2, [0.0, 0.0], ""), (3, [1.0, None], ""), (4, [nan, 1.0], ""), (5, [inf, 1.0], ""), (6, [2.0, 0.0], ""),
            (7, [], ""), (8, [1.0, 1.0, 1.0], ""), (None, [1.0, 0.0], ""), (50, [3e38, 3e38], ""), (100, None, "")]
    frame = spark.createDataFrame(rows, VECTORS)
    found = [(r.query_id, r.rank, r.vec_id) for r in hash_forest.nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 6), (0, 2, 50), (50, 1, 0), (50, 2, 6)]
    assert hash_forest.nearest(frame.where("false"), F.col("vec_id") % 50 == 0).count() == 0
