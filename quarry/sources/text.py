"""Text-line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_EACH = 100_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (no header), column ``value``."""
    return spark.read.text(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a frame over ``min_partitions`` tasks (default: every core) when its
    splits would keep at most half of them busy.

    A small file that reads as one or two splits gets spread so CPU-heavy parsing uses every
    core. An input with more splits is returned as it is: a shuffle of the whole input to
    gain less than a doubling of parallelism costs more than it saves, and a large input
    already has far more splits than cores.
    """
    sc = df.sparkSession.sparkContext
    want = min_partitions or sc.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= want:
        return df.repartition(want)
    return df


def in_even_parts(df: DataFrame) -> DataFrame:
    """``df`` in tasks of about ``ROWS_EACH`` rows at most, for rows that are kept in memory.

    A compressed split can hold millions of short lines, which take many times its size once
    parsed. The rows are counted first, which for Parquet reads only the file footers. Small
    inputs are spread as by ``spread``.
    """
    parts = -(-df.count() // ROWS_EACH)
    return df.repartition(parts) if parts > df.sparkSession.sparkContext.defaultParallelism else spread(df)
