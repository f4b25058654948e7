"""Jobs that keep parsed records in memory hold them in tasks of bounded size."""

from __future__ import annotations

import pytest

from quarry.plans import connections
from quarry.sources import text

JOBS = ["standardized_entropy_sweep",
        "raw_k_sweep",
        "standardized_k_sweep",
        "kmeans_fit",
        "cluster_sample_export",
        "fitted_cluster_label_report",
        "fitted_distances",
        "fitted_farthest_connections",
        "standardize_features",
        "kmeans_refine_supplied"]


class Parsed(Exception):
    pass


@pytest.mark.parametrize("job", JOBS)
def test_tasks_hold_no_more_rows_as_the_log_grows(spark, tmp_dir, monkeypatch, job):
    record = "0,tcp,http,SF," + "1," * 37 + "normal."  # made up for the test
    spark.createDataFrame([(record,)] * 300, "value string").coalesce(1).write.parquet(f"{tmp_dir}/connection_log.parquet")
    spark.createDataFrame([(0, [1.0] * 38)], "center_id long, center array<double>").write.parquet(
        f"{tmp_dir}/supplied_centers.parquet")

    def parse(lines, **_):
        raise Parsed(lines.rdd.getNumPartitions())

    monkeypatch.setattr(text, "ROWS_EACH", 2)
    monkeypatch.setattr(connections.records, "parse_records", parse)
    with pytest.raises(Parsed, match="^150$"):
        getattr(connections, job)(spark, tmp_dir)
