"""Labelled connection records: parse text lines into (label, features) and count labels.

A record line is headerless comma-separated text with 42 fields. Field 0 and fields 4..40
are numbers (38 features), fields 1..3 are protocol, service and flag text, and field 41 is
the label, kept verbatim. Parsing is one regular-expression check plus one array cast per
line, so it stays inside generated code and needs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import DECIMAL_NUMBER
from quarry.functions.text import last_field
from quarry.operators.relational import ordered_positions

N_FIELDS = 42

# Whole-line shape of a valid record: a number, three free text fields, 37 numbers, a
# non-empty label, then any trailing commas (trailing empty fields are dropped by the split).
_VALID_LINE = (
    f"^{DECIMAL_NUMBER},[^,]*,[^,]*,[^,]*,(?:{DECIMAL_NUMBER},){{37}}[^,]+,*\\z"
)


def is_valid_record(value) -> Column:
    """True when a line has exactly 42 fields and fields 0 and 4..40 are decimal numbers."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c.rlike(_VALID_LINE), F.lit(False))


def _features(value: Column) -> Column:
    fields = F.split(value, ",", -1)
    nums = F.concat(F.slice(fields, 1, 1), F.slice(fields, 5, 37))
    return nums.cast("array<double>")


def parse_records(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()
                  ) -> DataFrame:
    """Valid lines as ``(label string, features array<double>)``; invalid lines are left out.

    Each line yields zero or one record (an ``inline`` of an optional one-element array), so
    the shape check runs once per line and label and features are taken without re-checking.
    Being a generator rather than a filter, the check stays where the lines are: after a
    spread of a single-split input it runs on every core instead of in the scan task.
    ``keep`` names further input columns to carry along.
    """
    v = F.col(value)
    record = F.struct(F.element_at(F.split(v, ",", -1), N_FIELDS).alias("label"),
                      _features(v).alias("features"), *[F.col(c) for c in keep])
    return lines.select(F.inline(F.when(is_valid_record(v), F.array(record))))


def quarantine_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that do not parse as records, with their original text."""
    return lines.select(value).where(~is_valid_record(F.col(value)))


def parse_with_quarantine(lines: DataFrame, quarantine_path: str, value: str = "value",
                          require_rows: bool = True) -> DataFrame:
    """Parse record lines, write the invalid ones to ``quarantine_path`` as Parquet and
    return the valid ``(label, features)`` rows.

    With ``require_rows`` the run is rejected when no line is valid. The check reads only
    until the first valid line, so it does not cost a second full pass.
    """
    quarantine_records(lines, value).write.mode("errorifexists").parquet(quarantine_path)
    parsed = parse_records(lines, value)
    if require_rows and not parsed.limit(1).count():
        raise ValueError("no valid record line in the input")
    return parsed


def label_histogram(lines: DataFrame, value: str = "value") -> DataFrame:
    """Count every line per label, valid or not, most frequent first.

    The label is the last comma-separated field (trailing empty fields dropped); a line
    without commas is its own label and a line made only of commas has none and is skipped.
    Returns ``position`` (1-based rank by descending count, ties by label), ``label``,
    ``count``. The grouping is a partial-then-final aggregate, so a hot label costs one
    counter per task before the shuffle.
    """
    labels = (lines.select(last_field(F.col(value)).alias("label"),
                           F.col(value).isNull().alias("_null"))
              .where(~F.col("_null") & ~((F.col("label").isNull()))))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    return rank_by_count(counts, "label")


def rank_by_count(counts: DataFrame, key: str) -> DataFrame:
    """Add a 1-based ``position`` by descending count, ties by key ascending (nulls first)."""
    ranked = ordered_positions(counts, [F.col("count").desc(), F.col(key).asc_nulls_first()])
    return ranked.select("position", key, "count")
