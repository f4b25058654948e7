"""What users did before, and how many were active: jobs over a table of timed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import in_ranges, with_last

# a sketch of 2^14 registers is off by about 0.8%, and exact for small numbers
SKETCH_BITS = 14


def last_clicks(events: DataFrame) -> DataFrame:
    """Every purchase with the same user's latest click up to its time:
    ``(event_id, ts, user_id, value, click_id, click_ts)``.

    Of clicks at the same time, the highest id wins. Purchases without a user, a time or a click
    have nulls there. Repeated events count once.
    """
    purchases = events.where("event_type = 'purchase'").select("event_id", "ts", "user_id", "value").distinct()
    clicks = (events.where("event_type = 'click' and ts is not null and user_id is not null")
              .select("event_id", "ts", "user_id").distinct()
              .withColumn("value", F.lit(None).cast("double"))
              .withColumn("click", F.struct(F.col("event_id").alias("click_id"), F.col("ts").alias("click_ts"))))
    able = F.col("ts").isNotNull() & F.col("user_id").isNotNull()
    no_click = F.lit(None).cast(clicks.schema["click"].dataType)
    # a click at the time of a purchase comes before it
    both = (clicks.withColumn("bought", F.lit(0))
            .unionByName(purchases.where(able).withColumn("click", no_click).withColumn("bought", F.lit(1))))
    order = ["ts", "bought", "event_id", "value"]
    found = with_last(in_ranges(both, "user_id", order), "user_id", order, "click", "last").where("bought = 1")
    return (found.select("event_id", "ts", "user_id", "value", "last")
            .unionByName(purchases.where(~able).withColumn("last", no_click))
            .select("event_id", "ts", "user_id", "value", "last.click_id", "last.click_ts"))


def daily_summaries(events: DataFrame) -> DataFrame:
    """``(day, event_type, users)``: a mergeable sketch of the users active on each day."""
    return (events.where("ts is not null and user_id is not null")
            .groupBy(F.to_date("ts").alias("day"), "event_type")
            .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")))


def active_users(summaries: DataFrame) -> DataFrame:
    """``(period, start, event_type, users)`` per day and per week, from daily summaries alone.

    Several summaries of a day, from events that came in several batches, count together.
    """
    periods = F.array(F.struct(F.lit("day").alias("period"), F.col("day").alias("start")),
                      F.struct(F.lit("week").alias("period"), F.trunc("day", "week").alias("start")))
    return (summaries.select(F.inline(periods), "event_type", "users").groupBy("period", "start", "event_type")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")))
