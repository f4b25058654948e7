"""Clustering of feature vectors: nearest-centre assignment, distance and entropy scores,
k-means fits and sweeps, refinement of supplied centres, and keyed sampling.

Centres are small (k rows of d doubles). They are collected only after a size check and
then shipped once per executor as a broadcast NumPy array, so assignment is a per-row
projection (an Arrow-batched kernel) with no join and no shuffle. Fits use MLlib's
distributed k-means; sweeps run over one persisted copy of the vectors, in passes that all k
share.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import numpy as np

from quarry.functions.numeric import (check_center_values, nearest_centers, nearest_kernel,
                                      vector_block)

Centers = list[tuple[int, list[float]]]


def collect_centers(centers: DataFrame, id_col: str = "center_id",
                    center_col: str = "center") -> Centers:
    """Collect a centre table as ``[(id, vector)]`` after checking that it is small.

    Ids must be distinct and widths equal; the table is counted first so an oversized
    table is rejected before anything is pulled to the driver.
    """
    stats = centers.agg(F.count(F.lit(1)).alias("k"),
                        F.countDistinct(id_col).alias("ids"),
                        F.max(F.size(center_col)).alias("d"),
                        F.min(F.size(center_col)).alias("d_min")).first()
    k, d = stats["k"], stats["d"] or 0
    if k == 0:
        raise ValueError("no centres")
    if stats["ids"] != k:
        raise ValueError("centre ids must be distinct")
    if stats["d_min"] != d:
        raise ValueError("centres must have equal widths")
    check_center_values(k, d)
    rows = centers.select(id_col, center_col).collect()
    return sorted(((int(r[0]), [float(x) for x in r[1]]) for r in rows), key=lambda t: t[0])


def assign(vectors: DataFrame, centers: Centers, features: str = "features",
           cluster: str = "cluster", once: bool = False) -> DataFrame:
    """Add ``cluster`` (nearest centre id, ties to the lowest) and ``distance`` (Euclidean).

    Every vector must have the centres' width. Pass ``once`` when the result will be
    filtered on ``cluster`` or ``distance`` (see ``nearest_centers``).
    """
    return (vectors.withColumn("_best", nearest_centers(F.col(features), [centers], once))
            .withColumn(cluster, F.col("_best.cluster_0"))
            .withColumn("distance", F.sqrt(F.col("_best.d2_0")))
            .drop("_best"))


def mean_distance(assigned: DataFrame, k: int) -> DataFrame:
    """One row ``(k, n, mean_distance)``; an empty input fails the job."""
    agg = assigned.agg(F.count(F.lit(1)).alias("n"), F.avg("distance").alias("mean_distance"))
    return agg.select(
        F.lit(k).cast("long").alias("k"),
        F.when(F.col("n") == 0, F.raise_error(F.lit("no vectors to score")))
        .otherwise(F.col("n")).cast("long").alias("n"),
        F.col("mean_distance"))


def cluster_label_counts(assigned: DataFrame, cluster: str = "cluster",
                         label: str = "label") -> DataFrame:
    """``(cluster, label, count)`` for each pair that occurs (partial then final aggregate)."""
    return assigned.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("count"))


def cluster_entropy(counts: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Per cluster: size and label entropy ``-sum p ln p`` in nats from pair counts.

    ``counts`` has one row per (cluster, label) pair, so its size is bounded by clusters x
    labels; the per-cluster window is over that small table only. A one-label cluster
    gives exactly 0.
    """
    w = Window.partitionBy(cluster)
    p = F.col("count") / F.sum("count").over(w)
    with_p = counts.withColumn("_size", F.sum("count").over(w)).withColumn("_p", p)
    return with_p.groupBy(cluster).agg(
        F.first("_size").cast("long").alias("size"),
        (-F.sum(F.col("_p") * F.log(F.col("_p")))).alias("entropy")
    ).select(cluster, "size", F.greatest(F.col("entropy"), F.lit(0.0)).alias("entropy"))


def entropy_score(entropies: DataFrame, k: int) -> DataFrame:
    """One row ``(k, n, score)``: size-weighted mean of cluster entropies."""
    return entropies.agg(
        F.lit(k).cast("long").alias("k"),
        F.sum("size").cast("long").alias("n"),
        (F.sum(F.col("size") * F.col("entropy")) / F.sum("size")).alias("score"))


def fit_kmeans(vectors: DataFrame, k: int, seed: int = 1, features: str = "features",
               max_iter: int = 20, tol: float = 1e-4) -> Centers:
    """Fit MLlib k-means on a double-array column and return its centres ``[(id, vector)]``.

    k-means|| initialization, ``max_iter`` rounds and ``tol`` follow MLlib's defaults; the
    seed makes a run repeatable on the same input layout. The fit may return fewer than k
    centres when the data has fewer distinct points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if k < 2:
        raise ValueError("k must be at least 2")
    dim_vectors = vectors.select(array_to_vector(F.col(features)).alias("_v"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_v",
                   predictionCol="_p").fit(dim_vectors)
    return [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]


def center_sizes(spark: SparkSession, vectors: DataFrame, centers: Centers,
                 features: str = "features", id_col: str = "cluster",
                 id_type: str = "int") -> DataFrame:
    """``(id, center, size)``: each centre with the number of vectors nearest to it.

    Sizes come from one counting pass that returns k x (d + 1) partial rows; centres that
    attract no vector get size 0.
    """
    sums = center_sums(vectors, centers, features)
    return spark.createDataFrame(
        [(i, c, sums.get(i, (0, None))[0]) for i, c in centers],
        f"{id_col} {id_type}, center array<double>, size long")


def _persisted(df: DataFrame) -> tuple[DataFrame, bool]:
    """``df`` persisted (memory, spilling to disk) and whether this call persisted it."""
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        return df, False
    return df.persist(StorageLevel.MEMORY_AND_DISK), True


def _by_gain(points: np.ndarray, weights: np.ndarray) -> list[int]:
    """``points`` in an order in which each next one lowers the weighted squared distances to
    the points before it most, so that the first k of them start a k-means fit well."""
    d2 = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    order = [int(np.argmin(d2 @ weights))]
    near = d2[order[0]]
    while len(order) < len(points):
        left = np.minimum(d2, near) @ weights
        left[order] = np.inf
        order.append(int(np.argmin(left)))
        near = np.minimum(near, d2[order[-1]])
    return order


def _fit_all(vectors: DataFrame, ks: Sequence[int], seed: int, features: str,
             parallelism: int | None) -> dict[int, Centers]:
    """k-means for every k, up to ``parallelism`` fits (default: all) sharing each pass.

    One k-means|| initialization for the largest k, weighted by the vectors near each of its
    centres, gives every fit its start. The fits then take their Lloyd rounds together over
    the one persisted copy of the vectors.
    """
    if not ks:
        return {}
    if min(ks) < 2:
        raise ValueError("k must be at least 2")
    first = fit_kmeans(vectors, max(ks), seed, features, max_iter=0)
    sums = center_sums(vectors, first, features)
    order = _by_gain(np.array([c for _, c in first]),
                     np.array([sums.get(i, (0, None))[0] for i, _ in first], dtype=np.float64))
    starts = [[(i, first[at][1]) for i, at in enumerate(order[:k])] for k in ks]
    each = parallelism or len(ks)
    fitted = [centers for lo in range(0, len(ks), each)
              for centers in refine_together(vectors, starts[lo:lo + each], features)]
    return dict(zip(ks, fitted))


def k_sweep(vectors: DataFrame, ks: Iterable[int], seed: int = 1, features: str = "features",
            parallelism: int | None = None) -> DataFrame:
    """Fit k-means for each k and score it by mean Euclidean distance to the nearest centre.

    All fits read one persisted copy of the vectors (the caller's, if it is persisted), and up
    to ``parallelism`` of them (default: all) share each pass over it. The scores of all k are
    then computed in a single pass. Returns ``(k int, score double)``.
    """
    ks = list(ks)
    spark = vectors.sparkSession
    cached, own = _persisted(vectors)
    try:
        fitted = _fit_all(cached, ks, seed, features, parallelism)
        best = nearest_centers(F.col(features), [fitted[k] for k in ks])
        scored = cached.select(best.alias("b"))
        row = scored.agg(*[F.avg(F.sqrt(F.col(f"b.d2_{i}"))).alias(f"s{k}")
                           for i, k in enumerate(ks)]).first()
    finally:
        if own:
            cached.unpersist()
    return spark.createDataFrame([(k, float(row[f"s{k}"])) for k in ks], "k int, score double")


def entropy_sweep(vectors: DataFrame, ks: Iterable[int], seed: int = 1,
                  features: str = "features", label: str = "label",
                  parallelism: int | None = None) -> DataFrame:
    """Fit k-means for each k and score each fit by size-weighted label entropy.

    Assignments for every k are computed in one pass and counted per (k, cluster, label),
    so the data is scanned once for all scores; entropies come from that count table.
    Returns ``(k int, score double)``, one row per k.
    """
    ks = list(ks)
    spark = vectors.sparkSession
    cached, own = _persisted(vectors)
    try:
        fitted = _fit_all(cached, ks, seed, features, parallelism)
        best = nearest_centers(F.col(features), [fitted[k] for k in ks])
        per_k = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"b.cluster_{i}").alias("cluster"))
                          for i, k in enumerate(ks)])
        pairs = (cached.select(best.alias("b"), label)
                 .select(F.explode(per_k).alias("a"), label)
                 .groupBy(F.col("a.k").alias("k"), F.col("a.cluster").alias("cluster"), label)
                 .agg(F.count(F.lit(1)).alias("count")))
        w = Window.partitionBy("k", "cluster")
        p = F.col("count") / F.sum("count").over(w)
        ent = (pairs.withColumn("_size", F.sum("count").over(w)).withColumn("_p", p)
               .groupBy("k", "cluster").agg(F.first("_size").alias("size"),
                                             (-F.sum(F.col("_p") * F.log("_p"))).alias("h")))
        rows = ent.groupBy("k").agg(
            (F.sum(F.col("size") * F.greatest("h", F.lit(0.0))) / F.sum("size")).alias("score")
        ).collect()
    finally:
        if own:
            cached.unpersist()
    return spark.createDataFrame(sorted((int(r["k"]), float(r["score"])) for r in rows),
                                 "k int, score double")


def center_sums(vectors: DataFrame, centers: Centers, features: str = "features"
                ) -> dict[int, tuple[int, list[float]]]:
    """For each centre with at least one nearest vector: (count, per-dimension sums)."""
    return center_sums_of_each(vectors, [centers], features)[0]


def center_sums_of_each(vectors: DataFrame, center_sets: Sequence[Centers],
                        features: str = "features") -> list[dict[int, tuple[int, list[float]]]]:
    """``center_sums`` for several sets of centres in one pass over the vectors.

    Each task reads its vectors as Arrow batches (see ``vector_block``), reduces them to
    per-centre counts and sums, and emits them as (centre, position, value) rows, so the
    shuffle carries k x (d + 1) rows per task and set, and the driver receives as many per set.
    """
    import pyarrow as pa

    ordered = [sorted(centers, key=lambda t: t[0]) for centers in center_sets]
    dim = len(ordered[0][0][1])
    shared = vectors.sparkSession.sparkContext.broadcast(
        [(np.array([i for i, _ in own], dtype=np.int64),
          np.array([v for _, v in own], dtype=np.float64)) for own in ordered])
    nearest = nearest_kernel()

    def partial(batches):
        sets = shared.value
        counts = [np.zeros(len(ids), dtype=np.int64) for ids, _ in sets]
        sums = [np.zeros((len(ids), dim)) for ids, _ in sets]
        for batch in batches:
            if not batch.num_rows:
                continue
            x = vector_block(batch.column(0), dim)
            columns = np.ascontiguousarray(x.T)
            for (ids, c), n, total in zip(sets, counts, sums):
                pos = np.searchsorted(ids, nearest(x, ids, c)[0])
                n += np.bincount(pos, minlength=len(ids))
                for j in range(dim):
                    total[:, j] += np.bincount(pos, weights=columns[j], minlength=len(ids))
        for at, ((ids, _), n, total) in enumerate(zip(sets, counts, sums)):
            hit = np.nonzero(n)[0]
            # long format: one row per (centre, position); position -1 carries the count
            block = np.column_stack([n[hit].astype(np.float64), total[hit]])
            yield pa.RecordBatch.from_pydict({
                "fit": np.full(block.size, at, dtype=np.int32),
                "cluster": np.repeat(ids[hit], dim + 1),
                "pos": np.tile(np.arange(-1, dim, dtype=np.int32), len(hit)),
                "v": block.ravel()})

    parts = vectors.select(features).mapInArrow(partial, "fit int, cluster long, pos int, v double")
    try:
        rows = parts.groupBy("fit", "cluster", "pos").agg(F.sum("v").alias("v")).collect()
    finally:
        shared.unpersist()
    found: list[dict[int, tuple[int, list[float]]]] = [{} for _ in ordered]
    for r in sorted(rows, key=lambda r: r["pos"]):  # the count comes first
        if r["pos"] < 0:
            found[r["fit"]][r["cluster"]] = (int(round(r["v"])), [0.0] * dim)
        else:
            found[r["fit"]][r["cluster"]][1][r["pos"]] = r["v"]
    return found


def refine_centers(vectors: DataFrame, centers: Centers, features: str = "features",
                   max_rounds: int = 20, tol: float = 1e-4) -> Centers:
    """Lloyd rounds from supplied centres until no centre moves more than ``tol``."""
    return refine_together(vectors, [centers], features, max_rounds, tol)[0]


def refine_together(vectors: DataFrame, center_sets: Sequence[Centers], features: str = "features",
                    max_rounds: int = 20, tol: float = 1e-4) -> list[Centers]:
    """``refine_centers`` for several sets of centres, whose rounds share their passes.

    A round assigns every vector to its nearest centre (ties to the lowest id) and moves
    each centre to the mean of its vectors; a centre with no vectors stays. Each round is
    one pass over the persisted vectors for all sets that still move.
    """
    cached, owned = _persisted(vectors)
    current = [sorted(((i, list(c)) for i, c in own), key=lambda t: t[0]) for own in center_sets]
    moving = list(range(len(current)))
    try:
        for _ in range(max_rounds):
            if not moving:
                break
            still = []
            for at, sums in zip(moving, center_sums_of_each(cached, [current[m] for m in moving], features)):
                means = {i: [v / n for v in s] for i, (n, s) in sums.items()}
                moved = [(i, means.get(i, c)) for i, c in current[at]]
                if max(math.dist(new, old) for (_, new), (_, old) in zip(moved, current[at])) > tol:
                    still.append(at)
                current[at] = moved
            moving = still
    finally:
        if owned:
            cached.unpersist()
    return current


def farthest(scored: DataFrame, n: int, distance: str = "distance") -> DataFrame:
    """Rows at least as far as the ``n``-th largest ``distance``; rows tied at that bound are
    all kept, so the result may exceed ``n`` rows. Null distances never qualify.

    The bound is a top-n: each task keeps its ``n`` largest distances and one task merges
    those, so its cost grows with ``n`` and the task count, not with the data. It enters the
    plan as a scalar subquery, and the rows are then kept by a per-row comparison.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    d = F.col(distance)
    # nulls sort last and min skips them, so they never set the bound
    bound = (scored.select(d.alias("_d")).orderBy(F.col("_d").desc_nulls_last())
             .limit(n).agg(F.min("_d")))
    return scored.where(d >= bound.scalar())


def keyed_sample(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of
    ``seed`` and the row's key columns.

    The decision depends only on the row's key, never on partitioning or task retries, so a
    re-run, a lost executor or a different cluster size keeps exactly the same rows. Keys
    should identify rows (for a Parquet table: file path and row index).
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_cols])
    u = F.col("_u")
    return (df.withColumn("_u", h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
                          / F.lit(float(1 << 53)))
            .where(u < F.lit(fraction)).drop("_u"))
