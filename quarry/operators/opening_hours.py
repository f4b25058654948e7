"""Reading opening hours written as free text.

Readable are ``24h`` and ``全天`` (all day), and ranges such as ``9:00-12:30,14:00-2:00``; spaces
and the width of the colon don't matter. A shop's open hours are a bit mask: bit h is set if
it is open at h o'clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_DAY = ("24h", "全天")
CLOCK = r"(?:[01]?[0-9]|2[0-4]):[0-5][0-9]"
RANGES = rf"\A{CLOCK}-{CLOCK}(?:,{CLOCK}-{CLOCK})*\z"
DAY = 24 * 60
EVERY_HOUR = (1 << 24) - 1


def _minutes(clock: Column) -> Column:
    parts = F.split(clock, ":")
    return F.get(parts, 0).cast("int") * 60 + F.get(parts, 1).cast("int")


def _range_mask(text: Column) -> Column:
    """Mask of one range: it holds its opening time but not its closing time."""
    ends = F.split(text, "-")
    opens, closes = _minutes(F.get(ends, 0)), _minutes(F.get(ends, 1))
    closes = F.when(closes > opens, closes).otherwise(closes + DAY)
    first = F.ceil(opens / 60)
    hours = F.least(F.ceil(closes / 60) - first, F.lit(24))
    bits = ((F.pow(F.lit(2.0), hours) - 1) * F.pow(F.lit(2.0), first % 24)).cast("long")
    return bits.bitwiseOR(F.shiftright(bits, 24)).bitwiseAND(F.lit(EVERY_HOUR))


def open_mask(hours: str) -> Column:
    """Mask of the hours at which a text says open; null if the text is null or unreadable."""
    text = F.translate(hours, "： ", ":")
    ranges = F.aggregate(F.split(text, ","), F.lit(0).cast("long"),
                         lambda mask, part: mask.bitwiseOR(_range_mask(part)))
    return F.when(text.isin(*ALL_DAY), F.lit(EVERY_HOUR).cast("long")).when(text.rlike(RANGES), ranges)


def open_by_hour(shops: DataFrame) -> DataFrame:
    """``(district, hour, open_shops, readable_shops)``: 24 rows for each district.

    A shop is one ``_id``; several rows of it in a district count as one shop, open when any
    of them is. A null district is a district. Rows without an ``_id`` are no shops.
    """
    each = (shops.select("district", "_id", open_mask("hours").alias("mask"))
            .groupBy("district", "_id").agg(F.bit_or("mask").alias("mask"))
            .withColumn("mask", F.when(F.col("_id").isNotNull(), F.col("mask"))))
    is_open = [F.count(F.when(F.col("mask").bitwiseAND(F.lit(1 << h)) != 0, 1)) for h in range(24)]
    return (each.groupBy("district").agg(F.array(*is_open).alias("open"),
                                         F.count("mask").alias("readable_shops"))
            .select("district", "readable_shops", F.posexplode("open").alias("hour", "open_shops"))
            .select("district", "hour", "open_shops", "readable_shops"))


def unreadable_hours(shops: DataFrame) -> DataFrame:
    """``(hours, count)``: rows of each opening-hours value that can't be read, null included."""
    return (shops.groupBy("hours").agg(F.count(F.lit(1)).alias("count"))
            .where(open_mask("hours").isNull()))
