"""Toxicity of texts by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and digits used as
letters become Latin letters, everything else a space. One Aho-Corasick pass then finds every
term that starts a word, with exception phrases that cancel the terms inside them. The summed
weights, set against the text's length, give the score.

Terms, weights and exceptions are learned from labelled texts. A term is the beginning of a
word, so it also covers inflected and compound forms.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from quarry.llm.texts import map_texts

# letters of other alphabets that look like the Latin letters below them
LOOK_ALIKES = str.maketrans("абвеікмнорстухѕјԁһαβεικνορτυχ",
                            "abbeikmhopctyxsjdhabeikvoptux")
# digits and signs written in place of letters
DIGIT_LETTERS = str.maketrans("013457@$", "oieastas")
SEPARATORS = str.maketrans({c: " " for c in map(chr, range(128)) if not c.isalnum()})
FOLDS = {**SEPARATORS, **LOOK_ALIKES, **DIGIT_LETTERS}

SHORTEST_TERM = 3
LONGEST_TERM = 12
# phrases in which a usual term is harmless; learned ones are added
HARMLESS = ("clown fish", "trash can", "trash bin")


def fold(text: str) -> str:
    """``text`` in folded form, with a space before the first word."""
    return " " + text.lower().translate(FOLDS)


@dataclass
class Lexicon:
    """Learned terms with weights, exception phrases and the weights of the final score."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = HARMLESS
    total_weight: float = 1.0
    density_weight: float = 1.0
    bias: float = -3.0

    def matcher(self) -> ahocorasick.Automaton | None:
        if not self.terms:
            return None
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(" " + term, (len(term) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found


def weigh(folded: str, matcher: ahocorasick.Automaton | None) -> float:
    """Summed weight of the terms in a folded text that no exception phrase covers."""
    hits = [(end - length + 1, end, weight) for end, (length, weight) in matcher.iter(folded + " ")] \
        if matcher else []
    harmless = [(start, end) for start, end, weight in hits if weight is None]
    if not harmless:
        return sum(weight for _, _, weight in hits)
    starts, ends = np.array(harmless).T
    total, reach = 0.0, np.maximum.accumulate(ends)
    for start, end, weight in hits:
        if weight is not None:
            at = int(np.searchsorted(starts, start, side="right")) - 1
            total += weight if at < 0 or reach[at] < end else 0.0
    return total


def measures(folded: str, matcher: ahocorasick.Automaton | None) -> tuple[float, float]:
    """The two inputs of the score: total weight, and weight per hundred words."""
    weight = weigh(folded, matcher)
    return math.log1p(weight), math.log1p(100 * weight / (folded.count(" ") + 10)) if weight else 0.0


def learn_terms(texts: list[tuple[str, int]], least: int) -> dict[str, float]:
    """Word beginnings in at least ``least`` toxic texts and hardly any others, by log odds.

    Of beginnings that say the same, the longest one with unchanged coverage is kept, and
    none that starts with another kept one.
    """
    words = [(frozenset(folded.split()), label) for folded, label in texts]
    starts = lambda word: {word[:n] for n in range(SHORTEST_TERM, min(len(word), LONGEST_TERM) + 1)}
    toxic = Counter(s for own, label in words if label for s in set().union(*map(starts, own)))
    toxic = {s: n for s, n in toxic.items() if n >= least}
    clean = Counter(s for own, label in words if not label
                    for s in set().union(*map(starts, own)) & toxic.keys())
    n_toxic = sum(label for _, label in words)
    n_clean = len(words) - n_toxic
    odds = {s: math.log((n + 0.5) / (n_toxic + 1)) - math.log((clean[s] + 0.5) / (n_clean + 1))
            for s, n in toxic.items() if n >= 20 * clean[s]}
    longer = {s[:-1] for s in odds if len(s) > SHORTEST_TERM and toxic.get(s[:-1]) == toxic[s]}
    kept: dict[str, float] = {}
    for s in sorted(odds.keys() - longer, key=len):
        if odds[s] > 3 and not any(s[:n] in kept for n in range(SHORTEST_TERM, len(s))):
            kept[s] = odds[s]
    return kept


def learn_exceptions(texts: list[tuple[str, int]], terms: dict[str, float], least: int) -> list[str]:
    """Matched words, alone or with a neighbour, in ``least`` clean texts and no toxic one."""
    matcher = Lexicon(terms, ()).matcher()
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for folded, label in texts if matcher else ():
        words = folded.split()
        line = " " + " ".join(words)
        found = set()
        for end, _ in matcher.iter(line):
            at = line.count(" ", 0, end) - 1
            found.update(" ".join(words[i:j]) for i, j in ((at, at + 1), (at - 1, at + 1), (at, at + 2))
                         if i >= 0)
        seen[label].update(found)
    return sorted(p for p, n in seen[0].items() if n >= least and not seen[1][p])


def fit_lexicon(examples: list[tuple[str, int]], steps: int = 400) -> Lexicon:
    """Learn a lexicon from (text, label) pairs; label 1 is toxic.

    Without both kinds of text nothing can be learned, and every text then scores low.
    """
    texts = [(fold(text), label) for text, label in examples]
    n_toxic = sum(label for _, label in texts)
    if not 0 < n_toxic < len(texts):
        return Lexicon()
    least = max(4, n_toxic // 60)
    terms = learn_terms(texts, least)
    exceptions = (*HARMLESS, *learn_exceptions(texts, terms, least))
    lexicon = Lexicon(terms, tuple(dict.fromkeys(exceptions)))
    matcher = lexicon.matcher()
    x = np.array([(*measures(folded, matcher), 1.0) for folded, _ in texts])
    y = np.array([label for _, label in texts], float)
    w = np.array([0.5, 0.5, -2.0])
    for _ in range(steps):  # Newton's method needs no step size; the ridge keeps it finite
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = 1e-2 * np.array([1.0, 1.0, 0.0])
        gradient = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge + 1e-9), gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    lexicon.total_weight, lexicon.density_weight, lexicon.bias = map(float, w)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, keep: list[str],
                   text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``score``, 0 to 1, of every row.

    Null and empty texts score as texts without any term. Repeated rows score alike.
    """
    def prepare():
        matcher = lexicon.matcher()

        def compute(texts):
            x = np.array([measures(fold(t), matcher) for t in texts]).reshape(-1, 2)
            z = x @ [lexicon.total_weight, lexicon.density_weight] + lexicon.bias
            return [1 / (1 + np.exp(-np.clip(z, -30, 30)))]
        return compute

    return map_texts(docs, keep, text, [StructField("score", DoubleType())], prepare)
