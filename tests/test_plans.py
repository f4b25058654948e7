"""Physical plans: filters reach the Parquet scan, scans read only needed columns, and only
the nearest-centre kernel runs Python."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path
from quarry.plans import connections


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_assignment_uses_one_arrow_kernel_and_no_join(spark, sf001):
    plan = _plan(connections.assign_supplied_centers(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "Join" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_label_counts_pre_aggregate(spark, sf001):
    plan = _plan(connections.cluster_label_counts(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_farthest_scores_once_per_pass_with_a_top_n_bound(spark, sf001):
    plan = _plan(connections.farthest_connections(spark, sf001))
    # one pass for the distance bound, one for the rows; each runs the kernel once
    assert plan.count("ArrowEvalPython") == 2
    assert "TakeOrderedAndProject(limit=100" in plan
    assert "Join" not in plan


def test_label_centroids_pre_aggregate_without_python(spark, sf001):
    plan = _plan(connections.label_centroids(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_avg" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_label_histogram_is_written_in_order(spark, sf0001):
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        path = connections.write_label_histogram(spark, sf0001)
    assert printed.getvalue() == f"{path}\n"
    want = connections.label_histogram(spark, sf0001).orderBy("position").collect()
    got = [line for part in sorted(Path(path.removeprefix("file:")).glob("part-*"))
           for line in part.read_text().splitlines()]
    assert got == [f"{r['label']} {r['count']}" for r in want]
