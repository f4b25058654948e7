"""Small literal tables and numeric series."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def pairs_frame(spark: SparkSession, pairs: Iterable[tuple[str, int]],
                key: str = "word", count: str = "count") -> DataFrame:
    """Distribute literal ``(key, count)`` pairs as a DataFrame."""
    return spark.createDataFrame(list(pairs), f"{key} string, {count} long")


def number_series(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Doubles ``1.0 .. n`` in step 1, generated by the executors (column ``x``)."""
    return spark.range(1, n + 1, 1, partitions).select(F.col("id").cast("double").alias("x"))


def log_series(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """``(x, ln x)`` for x = 1 .. n, computed in parallel."""
    return number_series(spark, n, partitions).withColumn("ln_x", F.log(F.col("x")))
