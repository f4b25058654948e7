"""Jobs over the users' events: clicks behind purchases, active users, and two watches over the live stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import user_activity
from quarry.session import new_work_dir, read_table
from quarry.streaming import sessions

# Every purchase with the same user's latest click up to its time.
LAST_CLICK_SQL = """
WITH p AS (SELECT DISTINCT event_id, ts, user_id, value FROM events WHERE event_type = 'purchase')
SELECT p.*, (SELECT max({'t': c.ts, 'i': c.event_id}) FROM events c
             WHERE c.event_type = 'click' AND c.user_id = p.user_id AND c.ts <= p.ts).i AS click_id,
       (SELECT max(c.ts) FROM events c
        WHERE c.event_type = 'click' AND c.user_id = p.user_id AND c.ts <= p.ts) AS click_ts
FROM p
"""

# Exact numbers of distinct users, which the sketched ones come near.
ACTIVE_USERS_SQL = """
WITH e AS (SELECT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT 'day', CAST(ts AS DATE), event_type, count(DISTINCT user_id) FROM e GROUP BY ALL
UNION ALL SELECT 'week', CAST(date_trunc('week', ts) AS DATE), event_type, count(DISTINCT user_id) FROM e GROUP BY ALL
"""

# Sessions after all events: runs of a user's events at most two hours apart.
SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id, event_type = 'purchase' AS p FROM events
           WHERE ts IS NOT NULL AND user_id IS NOT NULL),
     g AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 2 HOUR, true) AS new
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
     n AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY user_id ORDER BY ts) AS s FROM g)
SELECT user_id, min(ts), max(ts), count(DISTINCT event_id),
       count(DISTINCT CASE WHEN p THEN event_id END)
FROM n GROUP BY user_id, s
"""

# Purchases that an error event of the same user follows within an hour.
FAILED_PURCHASES_SQL = """
SELECT DISTINCT p.user_id, p.event_id, p.ts, e.event_id, e.ts
FROM events p JOIN events e ON p.user_id = e.user_id
     AND e.ts > p.ts AND e.ts <= p.ts + INTERVAL 1 HOUR WHERE p.event_type = 'purchase' AND e.event_type = 'error'
"""


def purchase_last_click(spark: SparkSession, folder: str) -> DataFrame:
    """Credit every purchase to the last click its user made before it."""
    return user_activity.last_clicks(read_table(spark, folder, "events"))


def active_users(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """How many different users were active per day and per week, by kind of event.

    Daily summaries are added to the collection ``summaries``, and the report is made from all
    summaries there. So later events only need to be read once, by a call for their folder.
    """
    summaries = summaries or f"{new_work_dir(spark, 'active-users')}/daily"
    user_activity.daily_summaries(read_table(spark, folder, "events")).write.mode("append").parquet(summaries)
    return user_activity.active_users(spark.read.parquet(summaries))


def stream_user_sessions(spark: SparkSession, events: DataFrame, output: str, gap_minutes: int = 120,
                         lateness: str | None = None, until_stopped: bool = False) -> DataFrame:
    """Users' sessions in any stream of events, joined again when late events close a gap.

    Changes are added under ``output/sessions`` with every micro-batch, where
    ``sessions.current_sessions`` reads the present state at any time. Running again with the same
    ``output`` resumes. Returns the sessions once the waiting events are done or, with
    ``until_stopped``, the query is stopped.
    """
    changed = sessions.session_changes(events, gap_minutes, lateness)
    sessions.write_log(changed, f"{output}/sessions", f"{output}/checkpoint", "update", until_stopped)
    return sessions.current_sessions(spark, f"{output}/sessions")


def stream_failed_purchases(spark: SparkSession, events: DataFrame, output: str, within_minutes: int = 60,
                            lateness: str | None = None, until_stopped: bool = False) -> DataFrame:
    """Purchases that the same user's error event follows, in any stream of events.

    Reports are added under ``output/reports`` as events arrive. Ends and resumes like
    ``stream_user_sessions``.
    """
    found = sessions.failed_purchases(events, within_minutes, lateness)
    sessions.write_log(found, f"{output}/reports", f"{output}/checkpoint", "append", until_stopped)
    return spark.read.parquet(f"{output}/reports").drop("epoch")
