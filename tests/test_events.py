"""Clicks behind purchases, active users, sessions and failed purchases. All events are made up."""

import random
from datetime import datetime, timedelta

import pytest

from quarry.operators import user_activity
from quarry.operators.ordered import in_ranges, with_last, with_next, with_previous, with_sum
from quarry.plans import events as jobs
from quarry.streaming import sessions
from tests.conftest import assert_same_rows, duck

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def made_up(count=3000, hot=0.5, days=9):
    """Events with a hot user, equal times, nulls and repeated rows."""
    draw = random.Random(1)
    rows = []
    for i in range(count):
        user = 1 if draw.random() < hot else draw.choice([None, *range(2, 40)])
        ts = None if draw.random() < 0.02 else datetime(2026, 3, 1) + timedelta(minutes=draw.randint(0, days * 1440))
        rows.append((i % (count - 50), ts, user, draw.choice(["click", "purchase", "error", "Click", None]),
                     draw.choice([None, 1.5, 2.0]), None))
    return rows + rows[:80]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    import duckdb
    df = spark.createDataFrame(made_up(), SCHEMA)
    path = str(tmp_path_factory.mktemp("events") / "events.parquet")
    df.write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM '{path}/*.parquet'")
    return spark.read.parquet(path), con


def test_groups_over_many_ranges_equal_plain_windows(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["hot"] * 9 + ["b", "c"]), i, draw.choice([None, i])) for i in range(900)]
    ranged = in_ranges(spark.createDataFrame(rows, "g string, t int, v int"), "g", ["t"])
    assert ranged.where("g = 'hot'").select("_range").distinct().count() > 3
    found = ranged
    for step, name in ((with_last, "last"), (with_sum, "sum"), (with_previous, "previous"), (with_next, "next")):
        found = step(found, "g", ["t"], "v", name)
    got = {(r["g"], r["t"]): (r["last"], r["sum"], r["previous"], r["next"]) for r in found.collect()}
    for group in ("hot", "b", "c"):
        own = sorted((t, v) for g, t, v in rows if g == group)
        values = [v for _, v in own]
        for i, (t, _) in enumerate(own):
            seen = [v for v in values[:i + 1] if v is not None]
            assert got[group, t][0] == (seen[-1] if seen else None)
            assert (got[group, t][1] or 0) == sum(seen)
            assert got[group, t][2:] == (values[i - 1] if i else None, values[i + 1] if i + 1 < len(own) else None)


def test_last_clicks(table):
    events, con = table
    assert_same_rows(user_activity.last_clicks(events).collect(), con.execute(jobs.LAST_CLICK_SQL).fetchall())
    assert user_activity.last_clicks(events.where("false")).count() == 0


def test_active_users_from_summaries_of_several_batches(spark, table, tmp_dir):
    events, con = table
    for part in range(3):
        user_activity.daily_summaries(events.where(f"event_id % 3 = {part}")).write.mode("append").parquet(f"{tmp_dir}/days")
    got = {tuple(r)[:3]: r["users"] for r in user_activity.active_users(spark.read.parquet(f"{tmp_dir}/days")).collect()}
    want = {tuple(r)[:3]: r[3] for r in con.execute(jobs.ACTIVE_USERS_SQL).fetchall()}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())


def test_sketches_stay_within_five_percent(spark):
    events = spark.range(200_000).selectExpr("id % 70000 user_id", "timestamp_ntz'2026-03-04 05:06:07' ts", "'view' event_type")
    for row in user_activity.active_users(user_activity.daily_summaries(events)).collect():
        assert abs(row["users"] - 70_000) < 3500


@pytest.mark.parametrize("lateness", [None, "3000 days"])
@pytest.mark.parametrize("job, sql", [(jobs.stream_user_sessions, jobs.SESSIONS_SQL),
                                      (jobs.stream_failed_purchases, jobs.FAILED_PURCHASES_SQL)])
def test_streams_resume_and_equal_all_events_at_once(spark, table, tmp_dir, job, sql, lateness):
    events, con = table
    for part in (1, 0):  # later ids, and so any times, arrive first
        events.where(f"event_id % 2 = {part}").coalesce(2).write.mode("append").parquet(f"{tmp_dir}/in")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/in")
        found = job(spark, stream, f"{tmp_dir}/out", lateness=lateness)
    assert_same_rows(found.collect(), con.execute(sql).fetchall())


def test_sessions_past_the_limit_are_forgotten_but_stay_reported(spark, tmp_dir):
    day = lambda n, hour=0: datetime(2026, 3, n, hour)
    batches = [[(1, day(1)), (2, day(1, 1))], [(3, day(9))], [(4, day(1, 2)), (5, day(9, 1))]]
    for batch in batches:
        rows = [(event, ts, 7, "view", None, None) for event, ts in batch]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_dir}/in")
        found = jobs.stream_user_sessions(spark, stream, f"{tmp_dir}/out", lateness="2 days")
    assert sorted(tuple(r) for r in found.collect()) == [(7, day(1), day(1, 1), 2, 0), (7, day(9), day(9, 1), 2, 0)]


def test_many_users_share_few_states(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(sessions, "USER_GROUPS", 3)
    rows = [(event, datetime(2026, 3, 1 + event // 40), event % 40, "view", None, None) for event in range(80)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/in")
    changed = sessions.session_changes(spark.readStream.schema(SCHEMA).parquet(f"{tmp_dir}/in"))
    query = (changed.writeStream.outputMode("update").format("memory").queryName("few_states")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("few_states").distinct().count() == 80
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3


def test_merging_sessions():
    a, b, c = (0, 5, {1}, set()), (20, 20, {2}, {2}), (12, 12, {3}, set())
    assert sessions.merge([b, a], 8) == [a, b]
    joined = sessions.merge([a, b, c], 8)
    assert joined == [(0, 20, {1, 2, 3}, {2})]
    assert sessions.changes([a, b], joined) == [(0, 20, 3, 1), (20, 20, 0, 0)]


def test_jobs_on_the_given_tables(spark, sf0001):
    con = duck(sf0001, ["events"])
    assert_same_rows(jobs.purchase_last_click(spark, sf0001).collect(), con.execute(jobs.LAST_CLICK_SQL).fetchall())
    assert jobs.active_users(spark, sf0001).count() == len(con.execute(jobs.ACTIVE_USERS_SQL).fetchall())
