"""Quality rules as a short-circuit cascade.

Each rule rejects texts by one measure. Rules are tried on a sample first: how long each takes
and how many texts it rejects. The cascade then runs them by rejections per second, and stops
at the first that rejects. The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField

from quarry.llm.texts import map_texts

SYMBOLS = "#*$%&|<>"
REPEATED_WINDOW = 5


class Measures:
    """Measures of one text, each computed when a rule first asks for it.

    Words are separated by ASCII white space.
    """

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.text.encode().split(b"\n") if line.split(None, 1))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.encode().split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside runs of five words that occur more than once in the text."""
        w = self.words
        runs = list(zip(*(w[i:] for i in range(REPEATED_WINDOW))))
        if len(set(runs)) == len(runs):
            return 0
        count, total, reach = Counter(runs), 0, 0
        for i, run in enumerate(runs):
            if count[run] > 1:
                total += i + REPEATED_WINDOW - max(i, reach)
                reach = i + REPEATED_WINDOW
        return total

    @cached_property
    def n_shouted(self) -> int:
        """Words of two letters or more in capitals only."""
        return sum(1 for word in self.text.split() if len(word) > 1 and word.isupper())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


def too_short(m: Measures) -> bool:
    return m.n_words < 10


def repeats_itself(m: Measures) -> bool:
    return 100 * m.n_repeat_words > 20 * m.n_words


BASE_RULES = (Rule("too_short", too_short), Rule("repeats_itself", repeats_itself))
RULES = (
    *BASE_RULES,
    Rule("odd_word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 25 * m.n_words),
    Rule("many_symbols", lambda m: 2 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("mostly_capitals", lambda m: 2 * m.n_shouted > m.n_words),
)


def order_rules(rules: tuple[Rule, ...], sample: list[str]) -> tuple[Rule, ...]:
    """``rules`` by texts rejected per second on ``sample``, best first."""
    def worth(rule: Rule) -> float:
        texts = [Measures(t) for t in sample]
        start = time.perf_counter()
        rejected = sum(map(rule.rejects, texts))
        return rejected / max(time.perf_counter() - start, 1e-9)

    return tuple(sorted(rules, key=worth, reverse=True))


MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...], keep: list[str], measured: bool = False,
                text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``kept``: whether no rule rejects the text.

    Rules run in the given order until one rejects. With ``measured``, the counts that the
    rules use and ``base_failed`` (too short or repeating itself) come first, computed for
    every text. Null, empty and blank texts have no words and are rejected as too short.
    """
    fields = [StructField(name, LongType()) for name in MEASURED] * measured
    fields += [StructField("base_failed", BooleanType())] * measured

    def compute(texts):
        columns: list[list] = [[] for _ in range(len(fields) + 1)]
        for m in map(Measures, texts):
            row = [getattr(m, name) for name in MEASURED] * measured
            row += [any(rule.rejects(m) for rule in BASE_RULES)] * measured
            for column, value in zip(columns, [*row, not any(rule.rejects(m) for rule in rules)]):
                column.append(value)
        return columns

    return map_texts(docs, keep, text, [*fields, StructField("kept", BooleanType())], lambda: compute)
