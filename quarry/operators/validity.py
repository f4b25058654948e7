"""Validity periods: how long each version of a shop held, and when shops held an address together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import in_ranges, with_next, with_previous, with_sum
from quarry.operators.versions import PRECEDENCE

VALUES = ("name", "hours", "openingHours", "address", "district", "category")


def history(shops: DataFrame) -> DataFrame:
    """``(_id, *VALUES, valid_from, valid_to)``: one row for each unchanged stretch of a shop's versions.

    Of versions crawled at the same time, the one with the greatest values counts. A version
    equal to the one before it continues its period. The last period has no end.
    """
    single = (shops.groupBy("_id", "crawled_at").agg(F.max(F.struct(*PRECEDENCE[1:])).alias("v"))
              .select("_id", "crawled_at", F.struct(*[F.col(f"v.{name}") for name in VALUES]).alias("values")))
    order = ["crawled_at"]
    compared = with_previous(in_ranges(single, "_id", order), "_id", order, "values", "before")
    starts = compared.where(~F.col("values").eqNullSafe(F.col("before"))).drop("before")
    return (with_next(starts, "_id", order, "crawled_at", "valid_to")
            .select("_id", "values.*", F.col("crawled_at").alias("valid_from"), "valid_to"))


def as_of(periods: DataFrame, time: str) -> DataFrame:
    """The rows of a history that were valid at ``time``, such as ``2026-03-01 12:00:00``."""
    moment = F.lit(time).cast("timestamp_ntz")
    return periods.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def shared_addresses(shops: DataFrame, most_days: int = 90) -> DataFrame:
    """``(address, from_time, to_time, shops)``: periods in which two shops or more had an address.

    A crawled row holds until the same shop's next crawl, at most ``most_days``. Addresses are
    compared in lower case without spaces. A period lasts as long as the number of shops stays
    the same.
    """
    crawls = in_ranges(shops.select("_id", "crawled_at").distinct(), "_id", ["crawled_at"])
    until = with_next(crawls, "_id", ["crawled_at"], "crawled_at", "next").select(
        "_id", "crawled_at", F.least("next", F.col("crawled_at") + F.make_dt_interval(F.lit(most_days))).alias("end"))
    listed = (shops.select("_id", "crawled_at", F.lower(F.replace("address", F.lit(" "), F.lit(""))).alias("address"))
              .where("address <> ''").distinct().join(until, ["_id", "crawled_at"]))
    changes = (listed.select("address", F.inline(F.array(
        F.struct(F.col("crawled_at").alias("time"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("time"), F.lit(-1).alias("change")))))
        .groupBy("address", "time").agg(F.sum("change").alias("change")).where("change <> 0"))
    ranged = in_ranges(changes, "address", ["time"])
    counted = with_next(with_sum(ranged, "address", ["time"], "change", "shops"), "address", ["time"], "time", "to_time")
    return counted.where("shops >= 2").select("address", F.col("time").alias("from_time"), "to_time", "shops")
