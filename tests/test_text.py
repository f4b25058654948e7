"""Tokenizing, splitting and length expressions, and spreading small inputs, on hand-made
cases."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from quarry.operators.words import merge_tallies, word_count
from quarry.sources.text import spread


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_word_count_matches_python(spark):
    lines = ["Red  blue", "blue  blue", "Red blue. ", "", "   ", None, "a\tb, A\tB"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r["word"]: r["count"] for r in word_count(df, "value").collect()}
    expected = Counter()
    for line in lines:
        if line is None:
            continue
        s = line.lower()
        for ch in ".,!?\n":
            s = s.replace(ch, " ")
        expected.update(s.split(" ") if s == "" else s.rstrip(" ").split(" ") if s.strip(" ") else [])
    assert got == dict(expected)
    no_empty = word_count(df, "value", drop_empty=True).collect()
    assert "" not in {r["word"] for r in no_empty}


def test_merge_tallies_adds_counts_and_keeps_case(spark):
    stored = spark.createDataFrame(
        [("Kalo", 2), ("kalo", 1), ("kalo", 4), (None, 9), ("x", None)], "word string, count int")
    new = spark.createDataFrame([("kalo", 3), ("new", 1)], "word string, count long")
    got = {r["word"]: r["count"] for r in merge_tallies(stored, new).collect()}
    assert got == {"Kalo": 2, "kalo": 8, "new": 1}


def test_euclidean_distance_column(spark):
    import math
    from quarry.functions.numeric import euclidean_distance
    df = spark.createDataFrame([([0.0, 0.0, 7.0], [50.0, 1.0, 7.0])], "a array<double>, b array<double>")
    got = df.select(euclidean_distance("a", "b")).first()[0]
    assert got == math.sqrt(2501)


def test_spread_only_widens_inputs_that_fill_at_most_half_the_tasks(spark):
    one = spark.range(0, 100, 1, 1)
    assert spread(one, 8).rdd.getNumPartitions() == 8
    assert spread(spark.range(0, 100, 1, 4), 8).rdd.getNumPartitions() == 8
    five = spark.range(0, 100, 1, 5)
    assert spread(five, 8) is five
    assert sorted(r[0] for r in spread(one, 8).collect()) == list(range(100))
