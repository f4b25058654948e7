"""Record parsing, statistics, standardization and supplied-centre scores on small rows."""

from __future__ import annotations

import math

import pytest

from quarry.operators import clustering, records


def _line(values, label, text=("tcp", "http", "SF")):
    """A 42-field record line: field 0, three text fields, 37 numbers, label."""
    nums = [str(v) for v in values]
    return ",".join([nums[0], *text, *nums[1:], label])


def _vec(a, b, c):
    # 38 features: a, b, c followed by zeros
    return [a, b, c] + [0] * 35


# Made-up record lines in the 42-field layout.
GOOD = [
    _line(_vec(0, 0, 7), "normal."),
    _line(_vec(0, 2, 7), "normal."),
    _line(_vec(100, 0, 7), "normal."),
    _line(_vec(100, 2, 7), "flood."),
]
ODD_VALID = [
    _line([" 7"] + ["1e3"] + [0] * 36, "normal."),  # leading space and exponent
    _line(_vec(0, 0, 7), "normal.") + ",,",          # trailing empty fields dropped
]
# Deliberately corrupted lines, made up for the test.
INVALID = [
    "",
    ",,,",
    _line(_vec(0, 0, 7), "normal.").rsplit(",", 5)[0],  # cut short
    _line(_vec(0, 0, 7), "normal.") + ",extra",          # one field too many
    _line(["?"] + [0] * 37, "normal."),                  # '?' in a number field
    _line(_vec(0, 0, 7), ""),                             # empty label: only 41 fields
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(x,) for x in GOOD + ODD_VALID + INVALID], "value string")


def test_parse_keeps_valid_lines_verbatim(spark, lines):
    got = records.parse_records(lines).collect()
    assert len(got) == len(GOOD) + len(ODD_VALID)
    feats = sorted(tuple(r["features"]) for r in got)
    assert (7.0, 1000.0) == feats[-1][:2] or any(f[:2] == (7.0, 1000.0) for f in feats)
    assert all(len(r["features"]) == 38 for r in got)
    assert sorted(r["label"] for r in got).count("normal.") == 5


def test_quarantine_holds_every_invalid_line(spark, lines):
    bad = sorted(r["value"] for r in records.quarantine_records(lines).collect())
    assert bad == sorted(INVALID)


def test_parse_with_quarantine_rejects_input_without_valid_lines(spark, tmp_dir):
    only_bad = spark.createDataFrame([(x,) for x in INVALID], "value string")
    with pytest.raises(ValueError):
        records.parse_with_quarantine(only_bad, f"{tmp_dir}/q")


def test_label_histogram_counts_every_line(spark, lines):
    got = {r["label"]: (r["count"], r["position"]) for r in records.label_histogram(lines).collect()}
    # ",,," has no label; "" is its own label; a cut-short line keeps its last field
    assert got["normal."][0] == 6
    assert got[""][0] == 1
    positions = sorted(p for _, p in got.values())
    assert positions == list(range(1, len(got) + 1))


def test_supplied_centre_scores(spark):
    v = records.parse_records(spark.createDataFrame([(x,) for x in GOOD], "value string"))
    one = [(0, [50.0, 1.0, 7.0] + [0.0] * 35)]
    assigned = clustering.assign(v, one)
    md = clustering.mean_distance(assigned, 1).first()
    assert md["k"] == 1 and md["n"] == 4
    assert md["mean_distance"] == pytest.approx(math.sqrt(50 ** 2 + 1), rel=1e-12)
    two = [(0, [0.0, 1.0, 7.0] + [0.0] * 35), (1, [100.0, 1.0, 7.0] + [0.0] * 35)]
    counts = clustering.cluster_label_counts(clustering.assign(v, two))
    ent = {r["cluster"]: r for r in clustering.cluster_entropy(counts).collect()}
    assert ent[0]["entropy"] == 0 and ent[1]["entropy"] == pytest.approx(math.log(2))
    score = clustering.entropy_score(clustering.cluster_entropy(counts), 2).first()
    assert score["score"] == pytest.approx(math.log(2) / 2)


def test_ties_go_to_lowest_id(spark):
    v = spark.createDataFrame([([1.0, 1.0],), ([5.0, 5.0],)], "features array<double>")
    centers = [(7, [3.0, 3.0]), (2, [3.0, 3.0]), (4, [3.0, 3.0])]
    got = {r["cluster"] for r in clustering.assign(v, centers).collect()}
    assert got == {2}


def test_mean_distance_of_nothing_fails(spark):
    v = spark.createDataFrame([], "features array<double>")
    with pytest.raises(Exception):
        clustering.mean_distance(clustering.assign(v, [(0, [0.0])]), 1).collect()
