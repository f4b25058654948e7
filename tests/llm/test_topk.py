"""Searches equal a brute-force ranking."""

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import topk


def brute_force(rows, k, every):
    scaled = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v in rows}
    want = set()
    for q in (i for i in scaled if i % every == 0):
        ranked = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked[:k])}
    return want


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 100)
    monkeypatch.setattr(topk, "QUERIES", 10)
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.3, (420, 8)).round(3)
    vectors[50:180] = vectors[50]
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in topk.top_k(df, F.col("vec_id") % 20 == 0).collect()}
    assert got == brute_force(rows, 5, 20)


def test_stops_early_and_stays_exact():
    draw = np.random.default_rng(1)
    x = np.rint(draw.normal(0, 5, (2000, 16))).astype(np.int64)
    x[:20] *= 40
    possible = topk.possible_members(x, x[:3], 5)
    assert possible.mean() <= topk.FEW
    for j in range(3):
        best = np.argsort(-(x @ x[j]), kind="stable")[:5]
        assert possible[best, j].all()


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [0.5, 0.0], "a"), (1, [0.5, 0.0], "a"), (2, None, "a"), (3, [None, 1.0], "a"),
            (4, [float("nan"), 1.0], "a"), (5, [float("inf"), 1.0], "a"), (None, [1.0, 1.0], "a"),
            (6, [1.0, 1.0, 1.0], "a"), (7, [], "a")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    assert [tuple(r) for r in topk.top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 128)]
    assert topk.top_k(df.where("false"), F.col("vec_id") == 0).count() == 0
