"""k-means fits, sweeps, refinement and keyed sampling: invariants and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import clustering


def _blobs(spark, n_per=40, seed=3):
    rnd = np.random.RandomState(seed)
    centres = np.array([[0.0, 0.0, 0.0], [100.0, 0.0, 0.0], [0.0, 100.0, 50.0]])
    rows = []
    for i, c in enumerate(centres):
        for _ in range(n_per):
            rows.append((f"g{i}", [float(x) for x in c + rnd.randn(3)]))
    return spark.createDataFrame(rows, "label string, features array<double>"), centres


def _brute_nearest(x, centers):
    d = [math.dist(x, c) for _, c in centers]
    j = min(range(len(d)), key=lambda i: (d[i], centers[i][0]))
    return centers[j][0], d[j]


def test_fit_recovers_separated_groups(spark):
    df, centres = _blobs(spark)
    fitted = clustering.fit_kmeans(df, 3, seed=1)
    assert len(fitted) == 3
    for c in centres:
        assert min(math.dist(c, f) for _, f in fitted) < 1.0
    counts = clustering.cluster_label_counts(clustering.assign(df, fitted)).collect()
    ent = clustering.cluster_entropy(clustering.cluster_label_counts(clustering.assign(df, fitted)))
    assert all(r["entropy"] == 0 for r in ent.collect())
    assert sum(r["count"] for r in counts) == 120


def test_assignment_matches_brute_force(spark):
    df, _ = _blobs(spark)
    rnd = np.random.RandomState(0)
    centers = [(i, [float(x) for x in rnd.rand(3) * 100]) for i in range(6)]
    centers.append((9, centers[2][1]))  # an equal centre with a higher id never wins
    got = clustering.assign(df, centers).collect()
    for r in got:
        cid, d = _brute_nearest(r["features"], centers)
        assert r["cluster"] == cid
        assert r["distance"] == pytest.approx(d, rel=1e-12)


def test_k_sweep_and_entropy_sweep_shapes(spark):
    df, _ = _blobs(spark)
    sweep = sorted(clustering.k_sweep(df, [2, 3, 4], seed=1, parallelism=2).collect())
    assert [r["k"] for r in sweep] == [2, 3, 4]
    assert all(r["score"] >= 0 and math.isfinite(r["score"]) for r in sweep)
    assert sweep[1]["score"] < sweep[0]["score"]
    ent = sorted(clustering.entropy_sweep(df, [2, 3], seed=1).collect())
    assert [r["k"] for r in ent] == [2, 3]
    assert ent[1]["score"] == pytest.approx(0.0, abs=1e-12)
    assert 0 <= ent[0]["score"] <= math.log(3)


def test_refine_matches_numpy_lloyd(spark):
    df, _ = _blobs(spark)
    start = [(0, [10.0, 10.0, 10.0]), (1, [90.0, 10.0, 0.0]), (2, [10.0, 90.0, 40.0]),
             (3, [10.0, 10.0, 10.0]), (4, [1e6, 1e6, 1e6])]
    got = dict(clustering.refine_centers(df, start))
    x = np.array([r["features"] for r in df.collect()])
    cur = {i: np.array(c) for i, c in start}
    for _ in range(20):
        ids = sorted(cur)
        d = np.array([[np.sum((p - cur[i]) ** 2) for i in ids] for p in x])
        a = np.array(ids)[np.argmin(d, axis=1)]
        new = {i: (x[a == i].mean(axis=0) if np.any(a == i) else cur[i]) for i in ids}
        shift = max(np.linalg.norm(new[i] - cur[i]) for i in ids)
        cur = new
        if shift <= 1e-4:
            break
    for i in cur:
        assert np.allclose(got[i], cur[i], rtol=1e-9, atol=1e-9)
    assert got[3] == [10.0, 10.0, 10.0] and got[4] == [1e6, 1e6, 1e6]


def test_keyed_sample_is_repeatable_and_near_fraction(spark):
    df = spark.range(20000).withColumn("value", F.lit("same line"))
    a = clustering.keyed_sample(df, 0.05, 42, ["id"])
    b = clustering.keyed_sample(df.repartition(7), 0.05, 42, ["id"])
    ids_a = sorted(r["id"] for r in a.collect())
    assert ids_a == sorted(r["id"] for r in b.collect())
    n = 20000
    assert abs(len(ids_a) - 0.05 * n) <= 5 * math.sqrt(0.0475 * n)
    other = sorted(r["id"] for r in clustering.keyed_sample(df, 0.05, 7, ["id"]).collect())
    assert other != ids_a


def test_collect_centers_checks_ids_and_widths(spark):
    bad = spark.createDataFrame([(1, [1.0]), (1, [2.0])], "center_id long, center array<double>")
    with pytest.raises(ValueError):
        clustering.collect_centers(bad)
    uneven = spark.createDataFrame([(1, [1.0]), (2, [2.0, 3.0])], "center_id long, center array<double>")
    with pytest.raises(ValueError):
        clustering.collect_centers(uneven)


def test_farthest_keeps_ties_at_the_bound_and_skips_nulls(spark):
    rows = [("a", 1.0), ("b", 5.0), ("c", 3.0), ("d", 5.0), ("e", None), ("f", 3.0),
            ("g", 3.0), ("h", 0.0)]
    df = spark.createDataFrame(rows, "name string, distance double")
    for n in range(1, 10):
        got = sorted(r["name"] for r in clustering.farthest(df, n).collect())
        ds = sorted((d for _, d in rows if d is not None), reverse=True)
        bound = ds[min(n, len(ds)) - 1]
        want = sorted(name for name, d in rows if d is not None and d >= bound)
        assert got == want, n
    empty = spark.createDataFrame([], "name string, distance double")
    assert clustering.farthest(empty, 3).count() == 0
    with pytest.raises(ValueError):
        clustering.farthest(df, 0)


def _direct_scan(x, ids, c):
    best = np.full(len(x), np.inf)
    arg = np.zeros(len(x), dtype=np.int64)
    for j in range(len(c)):
        d2 = ((x - c[j]) ** 2).sum(axis=1)
        arg[d2 < best] = j
        best = np.minimum(best, d2)
    return ids[arg]


def test_screened_kernel_picks_the_direct_nearest_centre():
    from quarry.functions.numeric import nearest_kernel
    nearest = nearest_kernel()
    rng = np.random.default_rng(7)
    for trial in range(120):
        n, d, k = rng.integers(0, 300), rng.integers(1, 40), rng.integers(1, 50)
        scale = 10.0 ** rng.integers(-3, 10)
        c = rng.random((k, d)) * scale
        if k > 2 and trial % 3 == 0:
            c[-1] = c[0]  # an equal centre with a higher id never wins
        near = c[rng.integers(0, k, n)] + rng.normal(0, 1e-6 * scale, (n, d)) * (trial % 2)
        x = np.vstack([near, rng.random((n, d)) * scale])
        if trial % 5 == 0:
            x[:, 0] = 1e9 + rng.integers(0, 3, len(x))  # large values where precision is lost
            c[:, 0] = 1e9
        ids = np.arange(k, dtype=np.int64) * 3 + 5
        got, d2 = nearest(x, ids, c)
        want = _direct_scan(x, ids, c)
        assert np.array_equal(got, want), trial
        pos = (got - 5) // 3
        assert np.allclose(d2, ((x - c[pos]) ** 2).sum(axis=1), rtol=1e-12, atol=0)


def test_center_sums_reject_missing_or_other_width_vectors(spark):
    centers = [(0, [0.0, 0.0]), (1, [5.0, 5.0])]
    ok = spark.createDataFrame([([1.0, 1.0],), ([4.0, 6.0],), ([0.0, 0.0],)],
                               "features array<double>")
    assert clustering.center_sums(ok, centers) == {0: (2, [1.0, 1.0]), 1: (1, [4.0, 6.0])}
    for bad in ([([1.0, 1.0],), ([1.0, 2.0, 3.0],)], [([1.0, 1.0],), (None,)],
                [([1.0, None],)]):
        df = spark.createDataFrame(bad, "features array<double>")
        with pytest.raises(Exception, match="centres' width"):
            clustering.center_sums(df, centers)


def test_assign_rejects_missing_or_other_width_vectors(spark):
    centers = [(0, [0.0, 0.0]), (1, [5.0, 5.0])]
    ok = spark.createDataFrame([([1.0, 1.0],), ([4.0, 6.0],)], "features array<double>")
    assert [r["cluster"] for r in clustering.assign(ok, centers).collect()] == [0, 1]
    for bad in ([([1.0, 1.0],), ([1.0, 2.0, 3.0],)], [([1.0, 1.0],), (None,)],
                [([1.0, None],)]):
        df = spark.createDataFrame(bad, "features array<double>")
        with pytest.raises(Exception, match="centres' width"):
            clustering.assign(df, centers).collect()


def test_kernel_gives_infinite_rows_the_first_centre_at_infinite_distance():
    from quarry.functions.numeric import nearest_kernel
    x = np.array([[np.inf, 1.0], [1.0, 1.0], [-np.inf, 0.0]])
    got, d2 = nearest_kernel()(x, np.array([4, 7]), np.array([[0.0, 0.0], [1.0, 1.0]]))
    assert got.tolist() == [4, 7, 4]
    assert d2.tolist() == [np.inf, 0.0, np.inf]


def test_fits_of_a_sweep_share_start_and_passes(spark, monkeypatch):
    df, _ = _blobs(spark)
    starts, passes = [], []
    fit, sums = clustering.fit_kmeans, clustering.center_sums_of_each
    monkeypatch.setattr(clustering, "fit_kmeans", lambda v, k, *a, **b: starts.append(k) or fit(v, k, *a, **b))
    monkeypatch.setattr(clustering, "center_sums_of_each",
                        lambda v, sets, *a: passes.append(len(sets)) or sums(v, sets, *a))
    assert {r["k"] for r in clustering.entropy_sweep(df, [2, 3, 4, 5]).collect()} == {2, 3, 4, 5}
    assert starts == [5]
    assert passes[:2] == [1, 4] and len(passes) <= 21


def test_sets_refined_together_equal_sets_refined_alone(spark):
    df, _ = _blobs(spark)
    sets = [[(0, [10.0, 10.0, 10.0]), (1, [90.0, 10.0, 0.0])],
            [(4, [0.0, 0.0, 1.0]), (2, [10.0, 90.0, 40.0]), (9, [1e6, 1e6, 1e6])]]
    for together, own in zip(clustering.refine_together(df, sets), sets, strict=True):
        for (i, a), (j, b) in zip(together, clustering.refine_centers(df, own), strict=True):
            assert i == j and np.allclose(a, b, rtol=1e-12)
