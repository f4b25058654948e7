"""Streaming jobs over folders of line files: running token counts and label counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering, records
from quarry.streaming.counts import (hourly_token_counts, label_counts, latest_snapshot, most_frequent,
                                     run_complete, token_counts)


# Oracle for the final running token count: every value split at single spaces, leading and
# inner empty tokens kept, trailing ones dropped, case and punctuation kept.
STREAM_WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS value
           FROM line_stream WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT value, count(*) AS "count" FROM w GROUP BY value
"""

# Oracle for the final running label count over every record line.
STREAM_LABEL_HISTOGRAM_SQL = """
WITH t AS (SELECT value, rtrim(value, ',') AS r FROM connection_log),
     l AS (SELECT CASE WHEN value = '' THEN '' ELSE split_part(r, ',', -1) END AS label
           FROM t WHERE value = '' OR r <> '')
SELECT label, count(*) AS "count" FROM l GROUP BY label
"""


def line_file_stream(spark: SparkSession, source: str, schema: str,
                     files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files arriving in ``source``, ``files_per_batch`` at a time."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def stream_word_count(spark: SparkSession, source: str | DataFrame, output: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Running count of every space-separated token of the lines arriving in ``source``, a
    folder of Parquet files or any stream with a column ``value``.

    The complete table is written after every micro-batch under ``output/snapshots``; state
    lives in ``output/checkpoint``, so running again resumes where the last run stopped.
    Returns the latest complete table ``(value, count)``.
    """
    lines = source if isinstance(source, DataFrame) else line_file_stream(
        spark, source, "seq long, sent_at timestamp_ntz, value string", files_per_batch)
    q = run_complete(token_counts(lines), f"{output}/snapshots", f"{output}/checkpoint")
    q.awaitTermination()
    return latest_snapshot(spark, f"{output}/snapshots")


def stream_label_histogram(spark: SparkSession, source: str | DataFrame, output: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Running count of record labels over the record lines arriving in ``source``.

    Same layout and restart behaviour as ``stream_word_count``; returns ``(label, count)``.
    """
    lines = source if isinstance(source, DataFrame) else line_file_stream(
        spark, source, "value string", files_per_batch)
    q = run_complete(label_counts(lines), f"{output}/snapshots", f"{output}/checkpoint")
    q.awaitTermination()
    return latest_snapshot(spark, f"{output}/snapshots")


def stream_hourly_top_words(spark: SparkSession, lines: DataFrame, output: str, n: int = 10,
                            until_stopped: bool = False) -> DataFrame:
    """The ``n`` most frequent words of each hour in any stream of ``(sent_at, value)`` lines.

    After every micro-batch the current ``(hour, value, count)`` is written under
    ``output/snapshots``; running again with the same ``output`` resumes. Returns the latest
    result once the waiting lines are done or, with ``until_stopped``, the query is stopped.
    """
    q = run_complete(hourly_token_counts(lines), f"{output}/snapshots", f"{output}/checkpoint",
                     available_now=not until_stopped, result=lambda counts: most_frequent(counts, n))
    q.awaitTermination()
    return latest_snapshot(spark, f"{output}/snapshots")


def stream_connection_alerts(spark: SparkSession, lines: DataFrame, centers: clustering.Centers,
                             output: str, quarantine: str | None = None, threshold: float = 10_000,
                             until_stopped: bool = False) -> DataFrame:
    """Alerts ``(value, cluster, distance)`` for the records in any stream of lines that lie
    farther than ``threshold`` from every centre.

    Each micro-batch adds a folder of alerts under ``output/alerts`` and one of invalid lines
    under ``quarantine``. A batch that is repeated after a stop rewrites its own folders, so
    no alert is lost or doubled. Ends like ``stream_hourly_top_words``.
    """
    quarantine = quarantine or f"{output}/quarantine"

    def save(batch: DataFrame, batch_id: int) -> None:
        scored = clustering.assign(records.parse_records(batch, keep=("value",)), centers, once=True)
        alerts = scored.where(F.col("distance") > threshold).select(
            "value", F.col("cluster").cast("long").alias("cluster"), "distance")
        alerts.write.mode("overwrite").parquet(f"{output}/alerts/epoch={batch_id}")
        records.quarantine_records(batch).write.mode("overwrite").parquet(f"{quarantine}/epoch={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", f"{output}/checkpoint").foreachBatch(save)
    (writer if until_stopped else writer.trigger(availableNow=True)).start().awaitTermination()
    return spark.read.parquet(f"{output}/alerts").drop("epoch")
