"""Source divergence and phrase collocations against plain versions. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import collocations, divergence


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_value(items):
    return sorted(items, key=lambda item: (-item[1], item[0].encode()))


def plain_divergence(rows, least, top):
    counts, holding, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    for lang, docs in holding.items():
        kept = [term for term, n in docs.items() if n >= least]

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10 ** 9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}
        sources = {s: c for (other, s), c in counts.items() if other == lang}
        own = {s: shares(c) for s, c in sources.items()}
        everywhere = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = by_value((o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in sources if o != s)
            apart = by_value((t, own[s][t] - everywhere[t]) for t in kept if sources[s][t] and own[s][t] > everywhere[t])
            found |= {(lang, s, "pair", item, value, i + 1) for i, (item, value) in enumerate(pairs)}
            found |= {(lang, s, "term", item, value, i + 1) for i, (item, value) in enumerate(apart[:top])}
    return found


def made_up(seed, size):
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("ab", "Ca", "dé", "字", "e-", "f3", "g.") for b in "klmnopq"]
    text = lambda: " ".join(draw.choice(words[draw.randint(0, 30):]) for _ in range(draw.randint(0, 60)))
    sources = [f"s{i}" for i in range(20)] + ["hot"] * 15 + ["É", "", None]
    rows = [(text(), draw.choice(["en", "fr", None, ""]), draw.choice(sources)) for _ in range(size)]
    return rows + [(None, "en", "s1"), ("", "xx", "alone"), ("12 34", "xx", "other"), ("rare", "yy", None)] + rows[:40]


def test_divergence_equals_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    rows = made_up(1, 900)
    docs = spark.createDataFrame([(i, *row, 0) for i, row in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, term int")
    got = [tuple(r) for r in divergence.source_divergence(docs, 30, 5).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 30, 5)
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_quadtree_equals_the_full_matrix():
    draw = np.random.default_rng(2)
    for rows, columns, filled in ((3, 5, 4), (40, 130, 300), (70, 20, 900), (2, 600, 0)):
        empty = draw.integers(1, 50, rows)
        full = np.repeat(empty[:, None], columns, axis=1)
        at = draw.choice(rows * columns, filled, replace=False)
        full.ravel()[at] = draw.integers(1, 10 ** 9, filled)
        tree = divergence.Quadtree(at // columns, at % columns, full.ravel()[at], empty)
        used = tree.width
        want = np.abs(full[:, None, :used] - full[None, :, :used]).sum(2)
        assert (np.triu(tree.differences(), 1) == np.triu(want, 1)).all()


def test_long_texts_are_split_between_terms(monkeypatch):
    text = "Word, é字b 3 " * 50
    whole = list(divergence.terms(text))
    monkeypatch.setattr(divergence, "SPLIT_BYTES", 7)
    assert sum(divergence.terms(text), []) == sum(whole, []) and len(list(divergence.terms(text))) > 20


def plain_collocations(rows, least, most):
    counts, total, found = defaultdict(Counter), Counter(), set()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und" if lang is None else lang] += len(words)
            for n in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most])}
    return found


@pytest.mark.parametrize("block", [4_000_000, 50])
def test_collocations_equal_the_plain_version(spark, monkeypatch, block):
    """Small blocks cut texts anywhere; their suffixes still count once."""
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    monkeypatch.setattr(collocations, "SPLIT_BYTES", 100 if block == 50 else 10 ** 6)
    draw = random.Random(3)
    words = ["new", "York", "city", "a", "b", "of", "the", "É", "字", "\x1f", "x'y"] + [f"w{i}" for i in range(20)]
    glue = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b"]
    text = lambda: "".join(draw.choice(words) + draw.choice(glue) for _ in range(draw.randint(0, 80)))
    rows = [(text() + "New york city " * draw.randint(0, 3), draw.choice(["en", "fr", None, ""])) for _ in range(400)]
    rows += [(None, "en"), ("", "en"), (" . ", "xx"), *rows[:30], ("hot pair " * 3000, "en")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "text string, lang string, word int")
    got = [tuple(r) for r in collocations.collocations(docs, 10, 40).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_collocations(rows, 10, 40)
    assert collocations.collocations(docs.where("false")).count() == 0
