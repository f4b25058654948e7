"""Personal data in texts: fixed rules, and boosted trees over candidate spans.

E-mail and network addresses, card and phone numbers in their usual forms are found by rules.
Other spellings are proposed by generous patterns: addresses written with "at" and "dot", and
digits grouped in any way. Boosted trees look at each proposal's format and context. They
learn from all the texts themselves: proposals that the rules confirm are examples
of personal data, as they stand and rewritten in other spellings. The others are
counter-examples, unless they have the form of such a spelling. What scores above the threshold, chosen
for precision on examples kept aside, is added to the rules' spans. Examples with the same features
are counted where the texts are, so the trees grow from a short table of counts.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from quarry.llm.boosting import BoostedTrees
from quarry.llm.spans import Covered, Span, find_spans
from quarry.llm.texts import map_texts
from quarry.session import checkpoint_root

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "address", "number")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT, DOT = r"(?:@| ?[(\[]at[)\]] ?| at )", r"(?:\.| ?[(\[]dot[)\]] ?| dot )"
ADDRESS = re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}{AT}[\w-]{{1,63}}(?:{DOT}[\w-]{{1,63}})+", re.I)
NUMBER = re.compile(r"\+?\(?[0-9](?:[ ().:/-]{0,3}[0-9])+")
HINT = re.compile(r"@|[(\[]at[)\]]| dot ", re.I)
SPELLINGS = ((" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", "."), (" (at) ", "."),
             (" at ", " dot "))
HIDDEN = re.compile(r"[(\[](?:at|dot)[)\]]| dot ", re.I)
# found in every text with a candidate, and in few others; Java and Python read it alike
HOLDS_CANDIDATE = r"(?i)@|[(\[]at[)\]]| dot |[0-9](?:[ ().:/-]{0,3}[0-9]){6}|\+[0-9]"
# words before a span that tell what it is
CUES = re.compile(r"(mail|contact|write)|(phone|tel|call|mobile|fax)|(card|visa|account|iban|ssn|passport)"
                  r"|(version|section|page|figure|license|isbn|no\.)", re.I)
CONTEXT = 24
# the spelling of a candidate, its features, and 1 if it is personal data
EXAMPLE_TYPE = ArrayType(StructType([StructField("form", StringType()), StructField("features", ArrayType(DoubleType())),
                                     StructField("personal", IntegerType())]))


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> list[Span]:
    """The longest run of permitted characters before each @ with a domain after it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > free and (text[start - 1].isascii() and text[start - 1].isalnum()
                                           or text[start - 1] in "._%+-"):
            start -= 1
        if domain and start < at:
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def rule_spans(text: str) -> list[Span]:
    """Spans of the four usual forms, by kind and then position."""
    found = emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def candidates(text: str) -> list[Span]:
    """Proposed spans, which may overlap each other and the rules' spans."""
    found = [("address", *m.span()) for m in ADDRESS.finditer(text)] if HINT.search(text) else []
    return found + [("number", *m.span()) for m in NUMBER.finditer(text)
                    if m.end() - m.start() >= 7 and len(_digits(m[0])) >= 7]


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate as numbers."""
    kind, start, end = span
    own = text[start:end]
    groups = [len(g) for g in re.findall(r"[0-9]+", own)] or [0]
    cue = [0] * 4
    for m in CUES.finditer(text, max(0, start - CONTEXT), start):
        cue[m.lastindex - 1] = 1
    before, after = text[start - 1:start], text[end:end + 1]
    return [kind == "address", len(own), sum(groups), len(groups), max(groups), groups[0], groups[-1],
            own.startswith("+"), own.count("(") + own.count("["), own.count("."), own.count("-"), own.count(" "),
            "@" in own, len(re.split(r"[. ]", own)[-1]), before.isalnum(), after.isalnum(), *cue]


@dataclass
class SpanModel:
    """Trees and the score from which a candidate counts as personal data."""

    trees: BoostedTrees
    threshold: float = 2.0

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        rules = rule_spans(text)
        covered = Covered(rules)
        proposed = [c for c in candidates(text) if not covered.meets(c)] if self.threshold <= 1 else []
        if not proposed:
            return rules, rules
        scores = self.trees.score(np.array([list(map(_coarse, features(text, c))) for c in proposed]))
        added: list[Span] = []
        taken = Covered()
        for i in np.argsort(-scores, kind="stable").tolist():
            if scores[i] >= self.threshold and not taken.meets(proposed[i]):
                added.append(proposed[i])
                taken.add(proposed[i])
        return rules, sorted(rules + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def respelled(span: Span, text: str) -> list[str]:
    """Other spellings of an address or a phone number that the rules found."""
    kind, own = span[0], text[span[1]:span[2]]
    if kind == "email":
        name, _, host = own.partition("@")
        return [name + at + host.replace(".", dot) for at, dot in SPELLINGS]
    groups = re.findall("[0-9]+", own)
    if kind != "phone" or len(groups) < 3:  # without a plus, fewer groups may be any number
        return []
    found = [own[1:]]
    if len("".join(groups[1:])) >= 7:  # as written inside the country
        found += [" ".join(groups[1:]), "-".join(groups[1:]), f"{groups[1]} {'-'.join(groups[2:])}",
                  f"({groups[1]}) {'-'.join(groups[2:])}"]
    return found


def form(candidate: Span, text: str) -> str:
    """What candidates of the same spelling share."""
    own = text[candidate[1]:candidate[2]]
    if candidate[0] == "number":
        return re.sub("[0-9]", "0", own)
    return "hidden" if HIDDEN.search(own) else "address"


def _coarse(value: float) -> float:
    """``value``, beyond 16 with its first four binary digits only."""
    step = 1 << max(0, int(value).bit_length() - 4) if value > 16 else 1
    return float(value // step * step)


def examples(text: str) -> list[tuple[str, tuple[float, ...], int]]:
    """Form, features and kind (1: personal data) of the candidates in ``text``.

    What the rules confirm is personal data, also in other spellings; only those have their form
    given. Other candidates are not.
    """
    found = []
    own = lambda form, text, candidate, kind: found.append((form, tuple(map(_coarse, features(text, candidate))), kind))
    rules = rule_spans(text)
    covered = Covered(rules)
    for candidate in candidates(text):
        if covered.meets(candidate):
            own("", text, candidate, 1)
        else:
            own(form(candidate, text), text, candidate, 0)
    for rule in rules:
        before, after = text[max(0, rule[1] - CONTEXT):rule[1]], text[rule[2]:rule[2] + 1]
        for spelling in respelled(rule, text):
            changed, place = before + spelling + after, Covered([("", len(before), len(before) + len(spelling))])
            for candidate in candidates(changed):
                if place.meets(candidate):
                    own(form(candidate, changed), changed, candidate, 1)
    return found


def common_texts(count: int = 200) -> list[str]:
    """Made-up texts with contact data and with everyday numbers that are no personal data."""
    draw = random.Random(5)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    day = lambda: f"{draw.randint(1950, 2030)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"
    return [f"Call +{draw.randint(1, 99)} {draw.choice(['{} {}-{}', '({}) {}-{}', '{} {} {}'])}, or write to ".format(
                digits(3), digits(3), digits(4)) + f"name{digits(2)}@host{digits(1)}.com. From {day()} to {day()}, "
            f"version {digits(1)}.{digits(2)}.{digits(4)}, no. {digits(8)}, {digits(4)}.{digits(4)} of it, "
            f"ISBN 978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}; look at site{digits(1)}.com @ noon."
            for _ in range(count)]


def _fit(counts: Counter, precision: float) -> SpanModel:
    """Trees and threshold from how often each (features, kind) occurs; a fifth is kept aside."""
    if not counts:
        return SpanModel(BoostedTrees())
    rows = sorted(counts)
    x, y = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows], float)
    ends = np.cumsum([counts[r] for r in rows])
    aside = np.diff((ends + 4) // 5, prepend=0)  # every fifth example, from the first
    times = np.diff(ends, prepend=0) - aside
    trees = BoostedTrees().fit(x[times > 0], y[times > 0], times[times > 0])
    scores = trees.score(x)
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum((y * aside)[order]) / np.maximum(1, np.cumsum(aside[order]))
    last = np.append(np.diff(scores[order]) != 0, True)  # equal scores are taken together
    good = np.flatnonzero((right >= precision) & last)
    return SpanModel(trees, max(0.5, float(scores[order][good[-1]])) if len(good) else 2.0)


def _too_few(counts: Counter, least: int) -> bool:
    personal = sum(n for (_, kind), n in counts.items() if kind)
    return bool(counts) and min(personal, counts.total() - personal) < least


def _count(texts: list[str]) -> Counter:
    """How often each (features, kind) occurs in ``texts``, without what may be of either kind."""
    found = [e for text in texts for e in examples(text)]
    either = {"hidden"} | {form for form, _, kind in found if kind}
    return Counter((own, kind) for form, own, kind in found if kind or form not in either)


def fit_span_model(texts: list[str], precision: float = 0.95, least: int = 50) -> SpanModel:
    """Learn which candidates the rules would confirm, from their format and context.

    Candidates that the rules don't confirm, but in the form of another spelling, may be of either
    kind and teach nothing. A fifth of the candidates is kept aside. The threshold is the lowest
    score from which at least ``precision`` of those are confirmed; if no score is good enough,
    nothing is added to the rules' spans. Where the texts have fewer than ``least`` examples of
    either kind, common ones join them. Texts without any candidate need no trees.
    """
    counts = _count(texts)
    return _fit(_count(texts + common_texts()) if _too_few(counts, least) else counts, precision)


def _count_table(docs: DataFrame, text: str) -> DataFrame:
    """``(form, features, personal, times)`` of all candidates in ``docs``."""
    def make():
        return lambda texts: [[[dict(zip(("form", "features", "personal"), e)) for e in examples(t)] for t in texts]]

    found = map_texts(docs.where(F.col(text).rlike(HOLDS_CANDIDATE)), [], text,
                      [StructField("examples", EXAMPLE_TYPE)], make)
    return found.select(F.inline("examples")).groupBy("form", "features", "personal").agg(F.count("*").alias("times"))


def learn_span_model(docs: DataFrame, text: str = "text", precision: float = 0.95, least: int = 50) -> SpanModel:
    """``fit_span_model`` on every text of a table.

    The driver gets one row for each different set of features, with its count.
    """
    checkpoint_root(docs.sparkSession)

    def count(found: DataFrame) -> Counter:
        personal = found.where("personal = 1")
        others = (found.where("personal = 0 and form <> 'hidden'")
                  .join(personal.select("form").distinct(), "form", "left_anti"))
        rows = personal.unionByName(others).groupBy("features", "personal").agg(F.sum("times").alias("times"))
        return Counter({(tuple(r["features"]), r["personal"]): r["times"] for r in rows.collect()})

    found = _count_table(docs, text).checkpoint()
    counts = count(found)
    if _too_few(counts, least):
        common = docs.sparkSession.createDataFrame([(t,) for t in common_texts()], f"`{text}` string")
        counts = count(found.unionByName(_count_table(common, text)))
    return _fit(counts, precision)


def find_personal_data(docs: DataFrame, model: SpanModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep``, ``rule_spans`` and ``spans`` of every row.

    Spans are (kind, start, end) in code points, by kind and then position. Null and empty
    texts have none; repeated rows get the same spans.
    """
    return find_spans(docs, keep, text, lambda: model.find)
