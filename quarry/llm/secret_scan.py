"""Secrets in texts: assigned values, access keys, long hex strings and high-entropy strings.

Beside fixed patterns, every long unbroken string is looked at through a sliding window. For
hex digits, digits with letters of one case, and base-64 characters, the Shannon entropy of the window is kept up to date
from character counts as it moves. Where it passes the limit of the string's class, the string
is random enough to be a key. An allow-list keeps known harmless strings out.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame

from quarry.llm.spans import Covered, Span, find_spans

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "entropy")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# bits per character in a window of twenty: random hex has about 3.3, random base 64 about 4.1
HEX_BITS, BASE64_BITS = 3.0, 3.8
HEX_ONLY = re.compile(r"[0-9a-fA-F]+")
# digits with letters of one case, as in base 36 and base 32: 99 of 100 random windows have more bits
ONE_CASE = ((re.compile(rf"(?<![A-Za-z0-9])[a-z0-9]{{{WINDOW},}}(?![A-Za-z0-9])"), 3.4),
            (re.compile(rf"(?<![A-Za-z0-9])[A-Z0-9]{{{WINDOW},}}(?![A-Za-z0-9])"), 3.3))
# strings that look random but are no secrets: examples, identifiers, checksums with a label
ALLOWED = (r"(?i)example|sample|dummy|x{6,}|0{8,}|1234567890",
           r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}",
           r"(?i)sha(?:1|256|384|512)-.*")


def highest_entropy(string: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of any window of ``string``."""
    gain = [0.0] + [n * math.log2(n) for n in range(1, window + 2)]
    counts: dict[str, int] = {}
    total = least = 0.0
    for i, c in enumerate(string):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += gain[n + 1] - gain[n]
        if i >= window:
            old = string[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += gain[n - 1] - gain[n]
        if i == window - 1 or i >= window and total < least:
            least = total
    return math.log2(window) - least / window if len(string) >= window else 0.0


def is_random(string: str) -> bool:
    """Whether some window is as mixed as random characters of the string's class.

    Keys mix letters and digits; words and joined words, numbers and paths don't pass.
    """
    def passes(part: str, bits: float) -> bool:
        return not part.isdigit() and not part.isalpha() and highest_entropy(part) >= bits

    if HEX_ONLY.fullmatch(string):
        return passes(string, HEX_BITS)
    mixed = (any(c.isdigit() for c in string) and any(c.islower() for c in string)
             and any(c.isupper() for c in string))
    return (mixed and highest_entropy(string) >= BASE64_BITS
            or any(passes(part, bits) for pattern, bits in ONE_CASE for part in pattern.findall(string)))


class SecretFinder:
    """Finds the spans of one text; ``allowed`` are patterns of harmless strings."""

    def __init__(self, allowed: tuple[str, ...] = ALLOWED):
        self.allowed = [re.compile(p) for p in allowed]

    def rules(self, text: str) -> list[Span]:
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        """Spans of the fixed patterns, and all spans; each by start, then kind."""
        rules = self.rules(text)
        covered, added = Covered(rules), []
        for m in CANDIDATE.finditer(text):
            span = ("entropy", *m.span())
            if not covered.meets(span) and is_random(m[0]) and not any(p.search(m[0]) for p in self.allowed):
                added.append(span)
        return rules, sorted(rules + added, key=lambda s: (s[1], KINDS.index(s[0]))) if added else rules


def find_secrets(docs: DataFrame, keep: list[str], allowed: tuple[str, ...] = ALLOWED,
                 text: str = "text") -> DataFrame:
    """Columns ``keep``, ``rule_spans`` and ``spans`` of every row.

    Spans are (kind, start, end) in code points. The allow-list suppresses strings found by
    their entropy; the fixed patterns always count. Null and empty texts have no spans;
    repeated rows get the same ones.
    """
    return find_spans(docs, keep, text, lambda: SecretFinder(allowed).find)
