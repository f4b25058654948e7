"""Jobs over the labelled connection log: parsing, statistics, scoring supplied centres,
k-means fits, sweeps over k and exports.

``connection_log`` holds one headerless comma-separated record per row (column ``value``);
``supplied_centers`` holds given cluster centres ``(center_id, center)`` in feature order.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import csv_vector_line, fixed_width_line
from quarry.operators import clustering, features, label_classifier, quantiles, records
from quarry.operators.relational import ordered_positions
from quarry.session import new_work_dir, read_table
from quarry.sinks.text import write_lines, write_ordered_lines
from quarry.sources import literal
from quarry.sources.text import in_even_parts, spread

SEED = 42
RAW_KS = (5, 10, 15, 20, 25, 30, 35, 40)
STANDARDIZED_KS = (60, 70, 80, 90, 100)


def connection_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw record lines, spread over every core when the table is a single split."""
    return spread(read_table(spark, folder, "connection_log").select("value"))


def connection_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records as ``(label, features)``."""
    return records.parse_records(connection_lines(spark, folder))


def held_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``connection_vectors`` for jobs that persist them: no task holds more than its share."""
    lines = read_table(spark, folder, "connection_log").select("value")
    return records.parse_records(in_even_parts(lines))


def supplied(spark: SparkSession, folder: str) -> clustering.Centers:
    """The supplied centres, size-checked and collected."""
    return clustering.collect_centers(read_table(spark, folder, "supplied_centers"))


# -- parsing and statistics -------------------------------------------------------------

def connection_parse(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Parse record lines into ``(label, features)`` and put the lines that do not parse in the
    new folder ``quarantine``; the run is rejected when no line is valid."""
    return records.parse_with_quarantine(
        connection_lines(spark, folder),
        quarantine or f"{new_work_dir(spark, 'connection-parse')}/quarantine")


def label_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Records per label over every line, most frequent first: ``(position, label, count)``."""
    return records.label_histogram(read_table(spark, folder, "connection_log"))


def log_series(spark: SparkSession, folder: str) -> DataFrame:
    """``(x, ln_x)`` for x = 1 to the number of valid records: the logarithms that entropy
    scores over those records need, made by the executors."""
    n = connection_vectors(spark, folder).count()
    return literal.log_series(spark, n).select(F.col("x").cast("double").alias("x"), "ln_x")


def write_label_histogram(spark: SparkSession, folder: str) -> str:
    """Write ``label count`` lines, most frequent first, to a new folder; print and return its path."""
    path = f"{new_work_dir(spark, 'label-histogram')}/lines"
    line = F.concat_ws(" ", "label", F.col("count").cast("string"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_ordered_lines(label_histogram(spark, folder), line, [F.col("position")], path, parts)
    print(path)
    return path


def feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dimension count, sum, sum of squares, mean and population deviation."""
    return features.feature_stats(connection_vectors(spark, folder))


def label_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: the number of valid records and their mean feature vector,
    ``(label, n, center)``; a profile of each kind of connection and a labelled set of
    starting centres."""
    return features.group_means(connection_vectors(spark, folder), "label")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid vector standardized by the per-dimension mean and population deviation.

    The records are parsed once into a persisted frame that feeds both the statistics and
    the standardized table written to the job's folder, which is what is returned.
    """
    work = new_work_dir(spark, "standardize")
    parsed = held_vectors(spark, folder).persist()
    try:
        scaled = features.standardize(parsed).select("label", "features")
        return spark.read.parquet(_write_parquet(scaled, f"{work}/standardized"))
    finally:
        parsed.unpersist()


def keyed_sample(spark: SparkSession, folder: str, fraction: float = 0.05,
                 seed: int = SEED) -> DataFrame:
    """A repeatable Bernoulli sample of the log lines, valid or not.

    Each line's fate depends only on the seed and its place in the table (file and row
    index), so duplicates are drawn independently and re-runs keep the same lines.
    """
    lines = read_table(spark, folder, "connection_log").select(
        "value", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    return clustering.keyed_sample(lines, fraction, seed, ["_file", "_row"]).select("value")


# -- supplied centres --------------------------------------------------------------------

def assign_supplied_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid vector's nearest supplied centre and Euclidean distance."""
    assigned = clustering.assign(connection_vectors(spark, folder), supplied(spark, folder))
    return assigned.select("label", "cluster", "distance")


def mean_distance_supplied(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, n, mean_distance)`` of the vectors to their nearest supplied centre."""
    centers = supplied(spark, folder)
    assigned = clustering.assign(connection_vectors(spark, folder), centers)
    return clustering.mean_distance(assigned, len(centers))


def cluster_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(cluster, label, count)`` of nearest supplied centre against label."""
    assigned = clustering.assign(connection_vectors(spark, folder), supplied(spark, folder))
    return clustering.cluster_label_counts(assigned)


def cluster_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """``(cluster, size, entropy)`` of each supplied-centre cluster's labels."""
    return clustering.cluster_entropy(cluster_label_counts(spark, folder))


def entropy_score_supplied(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, n, score)``: size-weighted mean label entropy of the supplied-centre clusters."""
    centers = supplied(spark, folder)
    assigned = clustering.assign(connection_vectors(spark, folder), centers)
    ent = clustering.cluster_entropy(clustering.cluster_label_counts(assigned))
    return clustering.entropy_score(ent, len(centers))


def supplied_center_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """``(center_id, size)``: valid vectors nearest to each supplied centre, 0 for a centre
    that attracts none (ties to the lowest id, so of two equal centres only the first
    gathers vectors)."""
    vectors = connection_vectors(spark, folder).select("features")
    sized = clustering.center_sizes(spark, vectors, supplied(spark, folder),
                                    id_col="center_id", id_type="long")
    return sized.select("center_id", "size")


def label_distance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: ``n``, ``mean_distance`` and ``max_distance`` of its valid records to their
    nearest supplied centre, a profile for choosing per-label anomaly thresholds."""
    assigned = clustering.assign(connection_vectors(spark, folder), supplied(spark, folder))
    return assigned.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                         F.avg("distance").alias("mean_distance"),
                                         F.max("distance").alias("max_distance"))


def farthest_connections(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Valid records at least as far from their nearest supplied centre as the ``n``-th
    farthest one (ties at that distance kept): ``(label, cluster, distance, features)``.

    These are the candidates for a review of unusual connections: records no supplied
    centre explains well. The distance bound is a top-n over all records, so nothing but
    ``n`` distances per task is gathered; scoring is a per-row projection with no shuffle.
    """
    scored = clustering.assign(connection_vectors(spark, folder), supplied(spark, folder),
                               once=True)
    return clustering.farthest(scored.select("label", "cluster", "distance", "features"), n)


def _report(counts: DataFrame, path: str, num_partitions: int = 1) -> DataFrame:
    """Write fixed-width ``cluster label count`` lines ordered by cluster, then label, and
    return them with their 1-based position."""
    order = [F.col("cluster").asc(), F.col("label").asc()]
    line = fixed_width_line("cluster", "label", "count")
    write_ordered_lines(counts, line, order, path, num_partitions)
    ranked = ordered_positions(counts.withColumn("line", line), order)
    return ranked.select("position", "line")


def cluster_label_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The supplied-centre cluster-by-label counts as a fixed-width text report.

    The count table is written once, to ``counts`` under ``output``; the lines in ``report``
    and the returned positions both read that table, so the records are parsed and scored once.
    """
    work = output or new_work_dir(spark, "cluster-label-report")
    counts = spark.read.parquet(_write_parquet(cluster_label_counts(spark, folder),
                                               f"{work}/counts"))
    return _report(counts, f"{work}/report")


def nearest_center_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export ``cluster,f1,...,f38`` lines (nearest supplied centre, no label) and return
    ``(cluster, features)``.

    The assigned rows are written once as Parquet, to ``rows`` under ``output``; the text in
    ``lines`` is written from that table, so records are parsed and scored once.
    """
    work = output or new_work_dir(spark, "nearest-center-export")
    assigned = clustering.assign(connection_vectors(spark, folder), supplied(spark, folder))
    rows = spark.read.parquet(_write_parquet(assigned.select("cluster", "features"),
                                             f"{work}/rows"))
    write_lines(rows, csv_vector_line("cluster", "features"), f"{work}/lines")
    return rows


def _write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def kmeans_refine_supplied(spark: SparkSession, folder: str) -> DataFrame:
    """Lloyd rounds from the supplied centres (20 at most, stopping when no centre moves
    more than 1e-4); ``(center_id, center, size)`` of the final centres."""
    centers = supplied(spark, folder)
    vectors = held_vectors(spark, folder).select("features").persist()
    try:
        final = clustering.refine_centers(vectors, centers)
        return clustering.center_sizes(spark, vectors, final, id_col="center_id",
                                       id_type="long")
    finally:
        vectors.unpersist()


# -- fitted k-means ----------------------------------------------------------------------

def kmeans_fit(spark: SparkSession, folder: str, k: int = 100, seed: int = SEED) -> DataFrame:
    """Fit k-means on the raw vectors; ``(cluster, center, size)`` per returned centre."""
    vectors = held_vectors(spark, folder).select("features").persist()
    try:
        centers = clustering.fit_kmeans(vectors, k, seed)
        return clustering.center_sizes(spark, vectors, centers)
    finally:
        vectors.unpersist()


def fitted_distances(spark: SparkSession, folder: str, k: int = 100,
                     seed: int = SEED) -> DataFrame:
    """Fit k-means and give every valid record ``(label, cluster, distance)`` to its nearest
    fitted centre, for ranking unusual connections.

    The parsed records are persisted for the fit and written once with their distances, so
    the returned frame does not parse or score again when it is read.
    """
    work = new_work_dir(spark, "fitted-distances")
    vectors = held_vectors(spark, folder).persist()
    try:
        centers = clustering.fit_kmeans(vectors.select("features"), k, seed)
        assigned = clustering.assign(vectors, centers).select(
            "label", F.col("cluster").cast("int").alias("cluster"), "distance")
        return spark.read.parquet(_write_parquet(assigned, f"{work}/distances"))
    finally:
        vectors.unpersist()


def fitted_farthest_connections(spark: SparkSession, folder: str, k: int = 100, n: int = 100,
                                seed: int = SEED) -> DataFrame:
    """Fit k-means on the raw vectors and return the valid records at least as far from
    their nearest fitted centre as the ``n``-th farthest one (ties kept):
    ``(label, cluster, distance, features)``.

    This is the anomaly review against a fitted model rather than supplied centres. The
    parsed records are persisted for the fit and both scoring passes (the top-n distance
    bound and the rows beyond it); the few resulting rows are written to the job's folder
    before the records are released.
    """
    work = new_work_dir(spark, "fitted-farthest")
    vectors = held_vectors(spark, folder).persist()
    try:
        centers = clustering.fit_kmeans(vectors.select("features"), k, seed)
        scored = clustering.assign(vectors, centers, once=True).select(
            "label", F.col("cluster").cast("int").alias("cluster"), "distance", "features")
        far = clustering.farthest(scored, n)
        return spark.read.parquet(_write_parquet(far, f"{work}/farthest"))
    finally:
        vectors.unpersist()


def fitted_cluster_label_report(spark: SparkSession, folder: str, k: int = 2,
                                seed: int = SEED) -> DataFrame:
    """Fit k-means and count records per (cluster, label); the fixed-width lines ordered by
    cluster, then label, are printed.

    The count table (at most k x labels rows) is written once to the job's folder and both
    the printed report and the result read it.
    """
    work = new_work_dir(spark, "fitted-cluster-label-report")
    vectors = held_vectors(spark, folder).persist()
    try:
        centers = clustering.fit_kmeans(vectors.select("features"), k, seed)
        counts = clustering.cluster_label_counts(clustering.assign(vectors, centers))
        counts = counts.select(F.col("cluster").cast("int").alias("cluster"), "label", "count")
        result = spark.read.parquet(_write_parquet(counts, f"{work}/counts"))
    finally:
        vectors.unpersist()
    report = result.orderBy("cluster", "label").select(
        fixed_width_line("cluster", "label", "count").alias("line"))
    for row in report.toLocalIterator():
        print(row["line"])
    return result


def raw_k_sweep(spark: SparkSession, folder: str, ks=RAW_KS, seed: int = SEED,
                parallelism: int | None = None) -> DataFrame:
    """Write the label histogram, then fit k-means on raw vectors for each k and report the
    mean distance to the nearest centre: ``(k, score)``. Fits share one persisted copy of the
    vectors and up to ``parallelism`` of them run at once."""
    write_label_histogram(spark, folder)
    return clustering.k_sweep(held_vectors(spark, folder).select("features"), ks, seed,
                              parallelism=parallelism)


def _standardized(vectors: DataFrame) -> DataFrame:
    """``vectors`` standardized and persisted; the parsed copy is released before any fit."""
    parsed = vectors.persist()
    try:
        scaled = features.standardize(parsed).persist()
        scaled.count()
        return scaled
    finally:
        parsed.unpersist()


def standardized_k_sweep(spark: SparkSession, folder: str, ks=STANDARDIZED_KS,
                         seed: int = SEED, parallelism: int | None = None) -> DataFrame:
    """Write the label histogram, standardize, then fit k-means for every k, up to
    ``parallelism`` at once, and report the mean distance of the standardized vectors:
    ``(k, score)``."""
    write_label_histogram(spark, folder)
    scaled = _standardized(held_vectors(spark, folder).select("features"))
    try:
        return clustering.k_sweep(scaled, ks, seed, parallelism=parallelism)
    finally:
        scaled.unpersist()


def standardized_entropy_sweep(spark: SparkSession, folder: str, ks=STANDARDIZED_KS,
                               seed: int = SEED, parallelism: int | None = None) -> DataFrame:
    """Fit k-means on standardized vectors for each k and score each fit by size-weighted
    label entropy: ``(k, score)``."""
    scaled = _standardized(held_vectors(spark, folder))
    try:
        return clustering.entropy_sweep(scaled, ks, seed, parallelism=parallelism)
    finally:
        scaled.unpersist()


def connection_label_classifier(spark: SparkSession, folder: str, model: str | None = None,
                                share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Learn to tell a record's label from its other fields and test that on held-out records.

    The trained model is saved in the new folder ``model`` and read back to predict. Copies of
    a line count once, and about ``share`` of the lines are held out. Returns
    ``(label, predicted, count)`` over the held-out lines.
    """
    model = model or f"{new_work_dir(spark, 'label-classifier')}/model"
    held_out = label_classifier.held_out("value", share, seed)
    rows = label_classifier.record_fields(connection_lines(spark, folder)).persist()
    try:
        label_classifier.fit_label_tree(rows.where(~held_out), seed=seed).write().save(model)
    finally:
        rows.unpersist()
    predicted = PipelineModel.load(model).transform(rows.where(held_out))
    return predicted.groupBy("label", "predicted").count()


def cluster_sample_export(spark: SparkSession, folder: str, output: str | None = None,
                          k: int = 100, fraction: float = 0.05, seed: int = SEED) -> DataFrame:
    """Fit k-means on all raw vectors, keep a repeatable ``fraction`` of the valid records,
    and write them as ``cluster,f1,...,f38`` lines; returns ``(cluster, features)``.

    Rows are sampled before they are assigned, so only the kept rows are scored.
    """
    lines = read_table(spark, folder, "connection_log").select(
        "value", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    return export_cluster_sample(spark, lines, output or new_work_dir(spark, "cluster-sample"),
                                 k, fraction, seed, key_cols=["_file", "_row"])


def export_cluster_sample(spark: SparkSession, lines: DataFrame, output: str, k: int = 100,
                          fraction: float = 0.05, seed: int = SEED,
                          key_cols: list[str] | None = None) -> DataFrame:
    """The export job over any frame of record lines (column ``value``).

    The sample is keyed on ``key_cols``. Without them each line is numbered by its place in
    the input's splits before anything is spread over the cores, so the same splits give the
    same sample on any number of cores.
    """
    if not key_cols:
        key_cols = ["_line"]
        lines = lines.withColumn("_line", F.monotonically_increasing_id())
    parsed = records.parse_records(in_even_parts(lines.select("value", *key_cols)),
                                   keep=tuple(key_cols)).persist()
    try:
        centers = clustering.fit_kmeans(parsed.select("features"), k, seed)
        sample = clustering.keyed_sample(parsed, fraction, seed, key_cols)
        out = (clustering.assign(sample, centers)
               .select(F.col("cluster").cast("int").alias("cluster"), "features"))
        rows = _write_parquet(out, f"{output.rstrip('/')}/rows")
        result = spark.read.parquet(rows)
        write_lines(result, csv_vector_line("cluster", "features"), f"{output.rstrip('/')}/lines")
        return result
    finally:
        parsed.unpersist()


def connection_feature_quantiles(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """How each feature is distributed within each label: ``(label, pos, percentile, n, value)``.

    The log's summaries are added to the collection ``summaries``, and the report is made from all
    summaries there, so earlier logs need not be read again.
    """
    summaries = summaries or f"{new_work_dir(spark, 'feature-quantiles')}/summaries"
    vectors = connection_vectors(spark, folder)
    quantiles.feature_summaries(vectors).write.mode("append").parquet(summaries)
    return quantiles.feature_quantiles(spark.read.parquet(summaries))
