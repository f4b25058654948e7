"""History, shared addresses, census and neighbours of shops. All shops are made up."""

import json
import math
import random
from datetime import datetime, timedelta

import duckdb
import pytest

from quarry.operators import census, validity

SCHEMA = ("_id string, name string, hours string, openingHours array<string>, address string, district string, "
          "category string, crawled_at timestamp_ntz")


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    draw = random.Random(1)
    some = lambda *values: draw.choice([None, *values])
    rows = [(draw.choice(["hot"] * 4 + list("abcdefgh")), some("A", "B"), some("", "9-5"), some([], ["Mon"], ["Mon", "Tue"]),
             draw.choice([None, "", " ", "1 High St", "1 high st", "2 Low Rd"]), some("X"), some("x", "y"),
             datetime(2026, 1, 1) + timedelta(hours=8 * draw.randint(0, 700))) for _ in range(1500)]
    path = str(tmp_path_factory.mktemp("shops") / "shops.parquet")
    spark.createDataFrame(rows + rows[:60], SCHEMA).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shops AS SELECT * FROM '{path}/*.parquet'")
    return spark.read.parquet(path), con


def test_history_as_of_a_time(table):
    shops, con = table
    periods = validity.history(shops)
    for time in ("2026-01-05 00:00:00", "2026-04-01 08:00:00", "2030-01-01 00:00:00", "2020-01-01 00:00:00"):
        latest = con.execute(f"SELECT _id, max(crawled_at) FROM shops WHERE crawled_at <= '{time}' GROUP BY _id").fetchall()
        valid = {r["_id"]: r["valid_from"] for r in validity.as_of(periods, time).collect()}
        assert valid.keys() == {shop for shop, _ in latest} and all(valid[shop] <= crawl for shop, crawl in latest)


def metres(a, b):
    low, high = math.radians(a[1]), math.radians(b[1])
    square = (math.sin((high - low) / 2) ** 2
              + math.cos(low) * math.cos(high) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2)
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, square)))
