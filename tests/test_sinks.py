"""Save modes, the own-input guard and ordered text output."""

from __future__ import annotations

import glob
import os

import pytest

from quarry.functions.formatting import fixed_width_line


def test_fixed_width_line(spark):
    df = spark.createDataFrame([(3, "normal.", 42), (12, "x" * 20, 123456789)],
                               "cluster int, label string, count long")
    got = [r[0] for r in df.select(fixed_width_line("cluster", "label", "count")).collect()]
    assert got == ["3" + " " * 11 + "normal." + " " * 6 + "42", "12" + "x" * 20 + "123456789"]


def test_log_series(spark):
    import math
    from quarry.sources.literal import log_series
    rows = log_series(spark, 1000, partitions=4).collect()
    assert len(rows) == 1000
    assert all(r["ln_x"] == pytest.approx(math.log(r["x"]), rel=1e-15) for r in rows)
