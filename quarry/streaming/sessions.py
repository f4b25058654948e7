"""User sessions and failed purchases while events arrive, in any order and however late.

Events have ``event_id``, ``ts`` (without zone), ``user_id`` and ``event_type``. Results are logs of
micro-batches: each batch writes its own folder, and a repeated batch writes the same one again, so
a restart neither loses nor doubles anything. With a lateness limit, Spark's watermark tells which
events are too late and which state can go; without one, everything is remembered.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

EPOCH = "1970-01-01"
MICROS = 1_000_000
# users are dealt into so many groups; a saved stream can only go on with the same number
USER_GROUPS = 16_384
# start and end in microseconds, ids of the events, ids of the purchases among them
Session = tuple[int, int, set[int], set[int]]
CHANGES = "user_id long, start long, end long, events long, purchases long"


def micros(ts: str) -> Column:
    """A time without zone as microseconds since 1970, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts))


def from_micros(column: str) -> Column:
    seconds = (F.col(column).cast("decimal(20,0)") / F.lit(MICROS)).cast("decimal(18,6)")
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def merge(sessions: Iterable[Session], gap: int) -> list[Session]:
    """Sessions by start, those no more than ``gap`` microseconds apart joined."""
    merged: list[Session] = []
    for start, end, events, purchases in sorted(sessions, key=lambda s: s[0]):
        if merged and start - merged[-1][1] <= gap:
            first, last, own, bought = merged[-1]
            merged[-1] = (first, max(last, end), own | events, bought | purchases)
        else:
            merged.append((start, end, events, purchases))
    return merged


def changes(before: list[Session], after: list[Session]) -> list[tuple[int, int, int, int]]:
    """``(start, end, events, purchases)`` of new and changed sessions; 0 events where one is gone."""
    counted = lambda sessions: {s: (e, len(own), len(bought)) for s, e, own, bought in sessions}
    old, new = counted(before), counted(after)
    return [(start, *new.get(start, (start, 0, 0))) for start in sorted(old.keys() | new.keys())
            if old.get(start) != new.get(start)]


def session_changes(events: DataFrame, gap_minutes: int = 120, lateness: str | None = None) -> DataFrame:
    """A stream of changed sessions ``(user_id, start, end, events, purchases)``.

    Sessions are the state, kept for groups of users, as calling Python for each user would take
    most of the time. New events extend sessions, or join two into one. With ``lateness`` (such as
    ``3 days``) events later than that are left out, and sessions that no event can reach any more
    leave the state; their last counts stand.
    """
    gap = gap_minutes * 60 * MICROS
    timed = (events.where("ts is not null and user_id is not null")
             .select("user_id", "event_id", micros("ts").alias("at"),
                     F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("bought"))
             .withColumn("time", F.timestamp_micros("at")))
    if lateness:
        timed = timed.withWatermark("time", lateness)

    def update(key: tuple[Any], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        users = {user: [(start, end, set(own), set(bought)) for start, end, own, bought in kept]
                 for user, kept in (json.loads(state.get[0]) if state.exists else [])}
        oldest = state.getCurrentWatermarkMs() * 1000 if lateness else None
        new: dict[int, list[Session]] = {}
        for batch in batches:
            for user, at, event, bought in zip(*(batch[c].tolist() for c in ("user_id", "at", "event_id", "bought"))):
                if oldest is None or at >= oldest:
                    new.setdefault(user, []).append((at, at, {event}, {event} if bought else set()))
        rows = []
        for user, arrived in new.items():
            before = users.get(user, [])
            users[user] = merge(before + arrived, gap)
            rows += [(user, *row) for row in changes(before, users[user])]
        if lateness:
            users = {user: left for user, own in users.items() if (left := [s for s in own if s[1] + gap >= oldest])}
        if users:
            state.update((json.dumps([[user, [[s, e, sorted(own), sorted(bought)] for s, e, own, bought in kept]]
                                      for user, kept in users.items()]),))
            if lateness:
                state.setTimeoutTimestamp(max(oldest, min(s[1] for own in users.values() for s in own) + gap) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(rows, columns=["user_id", "start", "end", "events", "purchases"])

    timeout = GroupStateTimeout.EventTimeTimeout if lateness else GroupStateTimeout.NoTimeout
    return (timed.withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).cast("int")).groupBy("users")
            .applyInPandasWithState(update, CHANGES, "sessions string", "update", timeout))


def current_sessions(spark: SparkSession, log: str) -> DataFrame:
    """``(user_id, session_start, session_end, events, purchases)`` by the latest changes in ``log``."""
    latest = (spark.read.parquet(log).groupBy("user_id", "start")
              .agg(F.max_by(F.struct("end", "events", "purchases"), "epoch").alias("last")))
    return latest.where("last.events > 0").select(
        "user_id", from_micros("start").alias("session_start"), from_micros("last.end").alias("session_end"),
        "last.events", "last.purchases")


def failed_purchases(events: DataFrame, within_minutes: int = 60, lateness: str | None = None) -> DataFrame:
    """A stream of purchases with each error of the same user in the ``within_minutes`` after them:
    ``(user_id, purchase_id, purchase_ts, error_id, error_ts)``.

    Both kinds wait for each other, by user and stretch of time, so even a user with very many
    events is spread over tasks.
    """
    span = within_minutes * 60 * MICROS

    def kind(name: str) -> DataFrame:
        own = (events.where((F.col("event_type") == name) & F.col("ts").isNotNull() & F.col("user_id").isNotNull())
               .select("user_id", F.col("event_id").alias(f"{name}_id"), F.col("ts").alias(f"{name}_ts"),
                       F.timestamp_micros(micros("ts")).alias(f"{name}_time")))
        own = own.withWatermark(f"{name}_time", lateness) if lateness else own
        return own.dropDuplicates()

    stretch = lambda name: F.floor(F.unix_micros(f"{name}_time") / F.lit(span))
    purchases = kind("purchase").withColumn("stretch", F.explode(F.array(stretch("purchase"), stretch("purchase") + 1)))
    errors = kind("error").withColumn("error_stretch", stretch("error")).withColumnRenamed("user_id", "error_user")
    soon = ((F.col("user_id") == F.col("error_user")) & (F.col("stretch") == F.col("error_stretch"))
            & (F.col("error_time") > F.col("purchase_time"))
            & (F.col("error_time") <= F.col("purchase_time") + F.expr(f"INTERVAL {within_minutes} MINUTES")))
    return purchases.join(errors, soon).select("user_id", "purchase_id", "purchase_ts", "error_id", "error_ts")


def write_log(stream: DataFrame, log: str, checkpoint: str, mode: str, until_stopped: bool = False) -> None:
    """Write each micro-batch of ``stream`` to its own folder under ``log``, until the waiting events
    are done or, with ``until_stopped``, the query is stopped."""
    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/epoch={batch_id}")

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(save)
    (writer if until_stopped else writer.trigger(availableNow=True)).start().awaitTermination()
