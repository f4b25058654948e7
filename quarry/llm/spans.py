"""Spans found in texts: their written form and columns."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from quarry.llm.texts import map_texts

# kind, first code point, code point after the last
Span = tuple[str, int, int]


class Covered:
    """The stretches of a text that given spans cover, for looking up overlaps by bisection."""

    def __init__(self, spans: Sequence[Span] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, span: Span) -> bool:
        """Whether ``span`` shares a character with a covered stretch."""
        at = bisect_left(self.starts, span[2])
        return at > 0 and self.ends[at - 1] > span[1]

    def add(self, span: Span) -> None:
        """Cover ``span``, which meets no stretch so far."""
        at = bisect_left(self.starts, span[1])
        self.starts.insert(at, span[1])
        self.ends.insert(at, span[2])


SPAN_TYPE = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                                  StructField("end", IntegerType())]))


def find_spans(docs: DataFrame, keep: Sequence[str], text: str,
               prepare: Callable[[], Callable[[str], tuple[list[Span], list[Span]]]]) -> DataFrame:
    """Columns ``keep``, ``rule_spans`` (found by fixed rules) and ``spans`` (all) of every row."""
    def make():
        find = prepare()

        def compute(texts):
            found = [find(t) for t in texts]
            as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
            return [[as_rows(rules) for rules, _ in found], [as_rows(spans) for _, spans in found]]
        return compute

    return map_texts(docs, keep, text, [StructField("rule_spans", SPAN_TYPE),
                                        StructField("spans", SPAN_TYPE)], make)


def written(spans: str):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
