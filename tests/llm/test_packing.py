"""Sequence packing: plans, places and token ids against plain versions. All texts are made up."""

import os
import random
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequences_in(counts, plan, size):
    """Number of sequences of a plan that places exactly ``counts``."""
    placed = {}
    for filling, times in plan:
        assert times > 0 and sum(length * n for length, n in filling) <= size
        for length, n in filling:
            placed[length] = placed.get(length, 0) + n * times
    assert placed == counts
    return sum(times for _, times in plan)


def fewest(lengths, size):
    """Exhaustive search over a few documents."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in {room: j for j, room in enumerate(rooms) if room >= lengths[i]}.values():
            place(i + 1, rooms[:j] + [rooms[j] - lengths[i]] + rooms[j + 1:])
        place(i + 1, rooms + [size - lengths[i]])
    place(0, [])
    return best


def test_plans_equal_exhaustive_search():
    draw = random.Random(1)
    for _ in range(150):
        size = draw.choice([10, 30])
        lengths = sorted((draw.randint(size // 5, size * 3 // 4) for _ in range(draw.randint(0, 9))), reverse=True)
        counts = {n: lengths.count(n) for n in lengths}
        best = fewest(lengths, size)
        assert packing.fewest_sequences(counts, size) <= best
        assert sequences_in(counts, packing.complete_sequences(counts, size), size) == best


def test_search_beats_best_fit_where_documents_fit_exactly():
    draw, size, counts = random.Random(2), 1000, {}
    for _ in range(200):
        a = draw.randint(200, 480)
        b = draw.randint(200, 800 - a)
        for length in (a, b, size - a - b):
            counts[length] = counts.get(length, 0) + 1
    plain = sequences_in(counts, packing.best_fit(counts, size), size)
    assert 200 <= sequences_in(counts, packing.complete_sequences(counts, size), size) < plain


def test_plan_grows_with_lengths_not_documents():
    counts = {length: 10 ** 9 for length in range(1, 101)}
    plan = packing.complete_sequences(counts, 100)
    assert len(plan) < 10_000 and sequences_in(counts, plan, 100) == packing.fewest_sequences(counts, 100)


def test_domination():
    free = {6: 1, 3: 2, 2: 2}
    assert packing.dominated(((3, 2),), 0, free)  # one of six takes the place of two of three
    assert not packing.dominated(((6, 1),), 0, free)
    assert packing.dominated(((2, 1),), 1, free)  # one of three also fits


def test_ids_equal_the_tokenizer():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    with open(FILE, encoding="utf-8") as file:
        encode = packing.WordTokenizer(file.read()).encode
    parts = ["a", "É", "é", "́", " ", "  ", "\x01", "\x1c", "\x85", "\xa0", "\n", "\t", "'s", "'LL", "12", "×", "ΑΣ", "İ",
             "ſ", "<|endoftext|>", "字", "🙂", "ß", "K", "&", "don't", "\x7f", "​", "|", "l'été"]
    draw = random.Random(3)
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(5000)] + ["x" * 50_000]
    for text, ids in zip(texts, encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.fixture()
def documents(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice("abcdefgh") for _ in range(draw.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " \n", "a " * 25, "a " * 16, *["b c d"] * 200]
    rows = [(i, text, -1, "x") for i, text in enumerate(texts)] + [(None, "a b", -1, "x"), (5, "z", -1, "x"), (5, "z", -1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, piece_id int, sequence_ids string")


def test_every_piece_has_its_own_place(spark, documents):
    pieces = packing.cut_documents(documents, FILE, ["doc_id", "text"], size=16)
    packed = packing.pack_pieces(pieces, ["doc_id", "piece", "token_ids"], size=16).toPandas()
    tokenizer = Tokenizer.from_file(FILE)
    want = []
    for row in documents.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        want += [(row["doc_id"], i // 16, i, ids[i:i + 16]) for i in range(0, len(ids), 16)]
    got = [(None if r.doc_id != r.doc_id else int(r.doc_id), r.piece, r.start, np.frombuffer(r.token_ids, "<u4").tolist())
           for r in packed.itertuples()]
    assert sorted(got, key=str) == sorted(want, key=str)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == np.cumsum([0, *own["length"][:-1]]).tolist() and own["length"].sum() <= 16
    counts = packed["length"].value_counts().to_dict()
    assert packed["sequence_id"].nunique() == sequences_in(counts, packing.complete_sequences(counts, 16), 16)


def test_sequences_hold_the_ids_in_order(spark, documents):
    pieces = packing.cut_documents(documents, FILE, ["doc_id"], size=16)
    packed = packing.pack_pieces(pieces, ["doc_id", "piece", "token_ids"], size=16).checkpoint()
    joined = {r["sequence_id"]: bytes(r["token_ids"]) for r in packing.sequences(packed).collect()}
    for row in packed.collect():
        start = 4 * row["offset"]
        assert joined[row["sequence_id"]][start:start + 4 * row["length"]] == bytes(row["token_ids"])
    assert sum(map(len, joined.values())) == 4 * packed.agg({"length": "sum"}).first()[0]


def test_empty_table(spark, documents):
    pieces = packing.cut_documents(documents.where("false"), FILE, ["doc_id"])
    assert packing.pack_pieces(pieces, ["doc_id", "piece"]).count() == 0


def test_bound_never_passes_a_plan():
    for lengths in combinations_with_replacement(range(1, 8), 4):
        counts = {n: lengths.count(n) for n in lengths}
        assert packing.fewest_sequences(counts, 7) <= fewest(sorted(lengths, reverse=True), 7)
