"""Inputs that are valid but unusual: line ends, many numbers, JSON forms, path forms."""

import os
import time

import pytest
from pyspark.sql import functions as F

from quarry.functions.numeric import is_decimal_text
from quarry.operators.records import parse_records
from quarry.plans import connections


def test_line_of_many_numbers_with_a_late_fault_is_refused_quickly(spark):
    fields = ["0", "tcp", "http", "SF", *["1234567890"] * 36, "?", "normal."]
    df = spark.createDataFrame([(",".join(fields),)], "value string")
    start = time.time()
    assert parse_records(df).count() == 0
    assert time.time() - start < 20
    assert spark.range(1).select(is_decimal_text(F.lit(" -1.e3 "))).first()[0]


DOCUMENTS = ['{"a":1}', '{"a":1}\r', '\t{"a":1}', '{"a":\n1}', ' {} ', '{"a":{"b":[1,2]}}']
BROKEN = ['{"a":1} trailing junk', '{"a":1}{"b":2}', '{"a":1}] x', '{"a":1},{"b":2}', '[{"a":1}]', '1', '', '{',
          '{"a":1,"a":2}', '{"a" 1}']


def test_exports_go_where_the_caller_says(spark, sf0001, tmp_dir):
    lines = spark.read.parquet(f"{sf0001}/connection_log.parquet")
    n = connections.connection_parse(spark, sf0001, f"{tmp_dir}/bad").count()
    bad = spark.read.parquet(f"{tmp_dir}/bad") if any(
        f.endswith(".parquet") for f in os.listdir(f"{tmp_dir}/bad")) else spark.read.text(f"{tmp_dir}/bad")
    assert n + bad.count() == lines.count()
    report = connections.cluster_label_report(spark, sf0001, f"{tmp_dir}/report")
    want = [r["line"] for r in report.orderBy("position").collect()]
    assert [r["value"] for r in spark.read.text(f"{tmp_dir}/report/report").collect()] == want
    rows = connections.nearest_center_export(spark, sf0001, f"{tmp_dir}/nearest")
    text = spark.read.text(f"{tmp_dir}/nearest/lines")
    assert text.count() == rows.count() == n
    assert {len(r["value"].split(",")) for r in text.collect()} == {39}


def test_exported_sample_keeps_the_same_lines_on_any_number_of_cores(spark, sf0001, tmp_dir, monkeypatch):
    lines = spark.read.parquet(f"{sf0001}/connection_log.parquet").select("value")
    found = []
    for cores in (2, 7):
        monkeypatch.setattr(connections, "spread", lambda df, n=cores: df.repartition(n))
        out = connections.export_cluster_sample(spark, lines, f"{tmp_dir}/{cores}", k=3, fraction=0.2)
        found.append(sorted(r["features"] for r in out.collect()))
    assert found[0] == found[1] and found[0]


def test_log_series_ends_at_the_number_of_valid_records(spark, sf0001, tmp_dir):
    import math
    rows = sorted(map(tuple, connections.log_series(spark, sf0001).collect()))
    assert len(rows) == connections.connection_vectors(spark, sf0001).count()
    assert rows[0] == (1.0, 0.0) and rows[-1] == (len(rows), pytest.approx(math.log(len(rows))))
    spark.createDataFrame([("no record",)], "value string").write.parquet(f"{tmp_dir}/connection_log.parquet")
    assert connections.log_series(spark, tmp_dir).count() == 0
