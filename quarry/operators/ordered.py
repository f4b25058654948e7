"""Looking back and ahead among the ordered rows of a group, however large the group.

A window over a group puts all its rows into one task. Here rows are dealt into ranges by group
and order, so a large group spans many ranges. Windows see one range at a time, and what a row
needs from the ranges beside its own is carried over from short summaries. Only the groups at a
range's two ends can continue elsewhere, so there are no more than two summaries per range.

In every function ``order`` has to tell a group's rows apart, and groups are never null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

RANGE = "_range"


def in_ranges(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` dealt into ranges by ``group`` and ``order``, saved with the range's number."""
    checkpoint_root(rows.sparkSession)
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartitionByRange(ranges, group, *order)
            .withColumn(RANGE, F.spark_partition_id()).checkpoint())


def _carry(ranged: DataFrame, group: str, order: list[str], name: str, local: Callable[[WindowSpec], Column],
           summary: Column, across: Callable[[WindowSpec], Column], joined: Callable[[Column, Column], Column]) -> DataFrame:
    ends = (ranged.groupBy(RANGE).agg(F.min(group).alias("low"), F.max(group).alias("high"))
            .select(F.explode(F.array_distinct(F.array("low", "high"))).alias(group))
            .groupBy(group).count().where("count > 1").select(group))
    summaries = (ranged.join(F.broadcast(ends), group, "left_semi").groupBy(group, RANGE)
                 .agg(summary.alias("_summary")))
    carried = summaries.select(group, RANGE, across(Window.partitionBy(group).orderBy(RANGE)).alias("_carried"))
    inside = Window.partitionBy(group, RANGE).orderBy(*order)
    return (ranged.withColumn("_local", local(inside)).join(F.broadcast(carried), [group, RANGE], "left")
            .withColumn(name, joined(F.col("_local"), F.col("_carried"))).drop("_local", "_carried"))


def with_last(ranged: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """``name``: the last ``value`` that is not null, up to and including each row."""
    key = F.struct(*order)
    return _carry(ranged, group, order, name,
                  lambda w: F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                  F.max_by(value, F.when(F.col(value).isNotNull(), key)),
                  lambda w: F.last("_summary", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                  lambda own, before: F.coalesce(own, before))


def with_sum(ranged: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """``name``: the sum of ``value`` up to and including each row."""
    return _carry(ranged, group, order, name,
                  lambda w: F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.sum(value),
                  lambda w: F.sum("_summary").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                  lambda own, before: F.coalesce(own + before, own, before))


def with_previous(ranged: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """``name``: ``value`` of the row before; null in the first row."""
    held = F.struct(F.col(value).alias("value"))
    return _carry(ranged, group, order, name, lambda w: F.lag(held).over(w),
                  F.max_by(held, F.struct(*order)), lambda w: F.lag("_summary").over(w),
                  lambda own, before: F.coalesce(own, before)["value"])


def with_next(ranged: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """``name``: ``value`` of the row after; null in the last row."""
    held = F.struct(F.col(value).alias("value"))
    return _carry(ranged, group, order, name, lambda w: F.lead(held).over(w),
                  F.min_by(held, F.struct(*order)), lambda w: F.lead("_summary").over(w),
                  lambda own, after: F.coalesce(own, after)["value"])
