"""Quantile summaries and the search index against plain versions. All records and texts are made up."""

import json
import math
import random
from collections import Counter

import pytest

from quarry.operators import quantiles, text_index
from quarry.plans import connections


def check_quantiles(rows, values):
    """Every value is one of the label's and has the asked rank, within 0.1% or one."""
    assert len(rows) == len({(r["label"], r["pos"], r["percentile"]) for r in rows}) == 7 * len(values)
    last = {}
    for r in sorted(rows, key=lambda r: r["percentile"]):
        own = values[r["label"], r["pos"]]
        allowed, rank = max(1, 0.001 * len(own)), len(own) * r["percentile"] / 100
        assert r["n"] == len(own) and r["value"] in own
        assert sum(x < r["value"] for x in own) <= rank + allowed and sum(x <= r["value"] for x in own) >= rank - allowed
        assert r["value"] >= last.get((r["label"], r["pos"]), -math.inf)
        last[r["label"], r["pos"]] = r["value"]


def test_quantiles_from_merged_summaries(spark, tmp_dir):
    draw = random.Random(1)
    rows = [("few", [float(i), 0.0]) for i in range(5)] + [("one", [7.5, -1.0])]
    rows += [("many", [draw.lognormvariate(0, 3), float(draw.randint(0, 3))]) for _ in range(60_000)]
    records = spark.createDataFrame(rows, "label string, features array<double>")
    for part in records.randomSplit([1.0, 2.0], 3):
        quantiles.feature_summaries(part).write.mode("append").parquet(f"{tmp_dir}/summaries")
    values = {}
    for label, features in rows:
        for pos, value in enumerate(features):
            values.setdefault((label, pos), []).append(value)
    check_quantiles(quantiles.feature_quantiles(spark.read.parquet(f"{tmp_dir}/summaries")).collect(), values)


def test_quantiles_of_the_given_log(spark, sf0001):
    values = {}
    for row in connections.connection_parse(spark, sf0001).collect():
        for pos, value in enumerate(row["features"]):
            values.setdefault((row["label"], pos), []).append(value)
    check_quantiles(connections.connection_feature_quantiles(spark, sf0001).collect(), values)


def plain_index(texts):
    last = {}
    for shop, version, text in texts:
        last[shop] = max(last.get(shop, (version, text)), (version, text))
    counts = {shop: Counter(w for w in text.lower().translate(str.maketrans(".,!?\n", "     ")).split(" ") if w)
              for shop, (_, text) in last.items()}
    counts = {shop: c for shop, c in counts.items() if c}
    usual = sum(c.total() for c in counts.values()) / max(1, len(counts))
    holding = Counter(word for c in counts.values() for word in c)
    return {(word, shop): (f, math.log(1 + (len(counts) - holding[word] + 0.5) / (holding[word] + 0.5))
                           * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * c.total() / usual)))
            for shop, c in counts.items() for word, f in c.items()}


def test_added_texts_give_the_index_of_all_texts(spark, tmp_dir):
    draw = random.Random(2)
    text = lambda: " ".join(draw.choice(["Tea", "tea.", "bar", "the", "the", "茶", "a\tb", "", "Ok!\n"]) for _ in range(draw.randint(0, 30)))
    texts = [(f"s{draw.randint(0, 60)}", draw.randint(1, 5), text()) for _ in range(300)]
    for start in (0, 100, 200, 100):  # texts that come again change nothing
        text_index.add_texts(spark.createDataFrame(texts[start:start + 100], "_id string, version long, text string"), tmp_dir)
    entries = text_index.read_index(spark, tmp_dir)
    got, want = {(r["word"], r["_id"]): (r["count"], r["weight"]) for r in entries.collect()}, plain_index(texts)
    assert got.keys() == want.keys() and entries.count() == len(got)
    assert all(got[k] == (want[k][0], pytest.approx(want[k][1], rel=1e-12)) for k in want)
    scores = Counter()
    for (word, shop), (_, weight) in want.items():
        if word in ("tea", "茶"):
            scores[shop] += weight
    found = text_index.search(entries, "Tea, 茶 tea?", 5).collect()
    assert [r["_id"] for r in found] == [s for s, _ in sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:5]]
