"""Running counts over streams of text lines.

The aggregates are ordinary streaming ``groupBy().count()`` plans: Spark keeps one state
row per key in its checkpointed state store, so a restart resumes without losing or
double-counting lines. Counts run from the start and never expire (no watermark), so state
grows with the number of distinct keys, as an all-time count must.

Each micro-batch's complete result is written as its own snapshot folder
(``<snapshots>/epoch=<batch id>``); a retried batch rewrites the same folder, so output is
idempotent. The memory sink is for tests only: it lives on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import last_field, word_tokens


KEPT_SNAPSHOTS = 2


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of text lines read from a TCP socket (column ``value``).

    The socket source keeps no offsets, so it cannot replay after a failure; use it for
    demonstrations and a file or message-bus source in production.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def token_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Running count of every space-separated token, case and punctuation kept.

    Output columns ``value`` (the token) and ``count``.
    """
    toks = lines.select(F.explode(word_tokens(F.col(column), fold=False)).alias("value"))
    return toks.groupBy("value").count()


def label_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Running count of record labels: the last comma-separated field of each line.

    A line without commas is its own label; a line made only of commas is skipped.
    Output columns ``label`` and ``count``.
    """
    labels = lines.select(last_field(F.col(column)).alias("label")).where(
        F.col("label").isNotNull())
    return labels.groupBy("label").count()


def hourly_token_counts(lines: DataFrame) -> DataFrame:
    """Running count ``(hour, value, count)`` of the non-empty tokens of ``value`` in the clock
    hour of ``sent_at``. Lines count in the hour they were sent, however late they arrive."""
    toks = lines.select("sent_at", F.explode(F.split("value", " ")).alias("value"))
    return (toks.where("value <> ''").groupBy(F.window("sent_at", "1 hour").alias("w"), "value").count()
            .select(F.col("w.start").alias("hour"), "value", "count"))


def most_frequent(counts: DataFrame, n: int) -> DataFrame:
    """Of each hour, the tokens that fewer than ``n`` others exceed in count; ties stay."""
    by_count = Window.partitionBy("hour").orderBy(F.desc("count"))
    return counts.withColumn("_rank", F.rank().over(by_count)).where(F.col("_rank") <= n).drop("_rank")


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_complete(agg: DataFrame, snapshots: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None,
                 result: Callable[[DataFrame], DataFrame] = lambda table: table) -> StreamingQuery:
    """Start ``agg`` in complete mode, writing the whole result table after every batch.

    ``snapshots`` is a folder, or ``"console"`` to print each complete table instead.
    With ``available_now`` the query processes what is there (in as many micro-batches as
    the source's per-trigger limits give) and stops; otherwise it runs on ``processing_time``
    until stopped. Of the snapshots that this run writes, the last ``KEPT_SNAPSHOTS`` stay: one for
    those who read while the next is written. ``result`` turns the complete table into the one that a snapshot holds.
    """
    written: list[str] = []

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        path = f"{snapshots.rstrip('/')}/epoch={batch_id}"
        result(batch).write.mode("overwrite").parquet(path)
        written.append(path)
        while len(written) > KEPT_SNAPSHOTS:
            _remove(batch.sparkSession, written.pop(0))

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if snapshots == "console":
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.foreachBatch(write_snapshot)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    """The most recent complete result written by ``run_complete``.

    The batch ids are partition values, listed when the folder is opened, so the latest
    one is taken from that listing instead of scanning every snapshot written so far; the
    read then prunes to that one folder.
    """
    all_snaps = spark.read.parquet(snapshots)
    epochs = [int(m.group(1)) for f in all_snaps.inputFiles()
              if (m := re.search(r"/epoch=(\d+)/", f))]
    if not epochs:
        raise ValueError(f"no snapshot under {snapshots}")
    return all_snaps.where(F.col("epoch") == F.lit(max(epochs))).drop("epoch")
