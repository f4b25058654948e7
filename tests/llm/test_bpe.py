"""Encoding equals the reference tokenizer library's; decoding gives the text back."""

import os
import random

import pytest
import tiktoken

from quarry.llm import bpe

ODD = ["", " ", "\n", "a", "  two  spaces ", "tab\tand \n newline", "it's we'll 'tis", "naïve ½ 中文 🙂",
       "\x1c\x1d odd \x85 spaces\xa0", "x" * 5000, "ab" * 3000, "<|endoftext|>", "1234567 8.9"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(rank_file):
    return bpe.codec(bpe.read_ranks(rank_file))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def ids(packed):
    return memoryview(packed).cast("I").tolist()


def test_encoding_equals_library(codec, library):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choice("aeinrst  \n'sé中1½.,🙂") for _ in range(draw.randint(0, 60)))
                   for _ in range(3000)]
    for text, packed in zip(texts, codec.encode(texts)):
        assert ids(packed) == library.encode_ordinary(text)
        assert codec.decode(packed) == text.encode()


def test_single_and_shared_queue_agree(codec):
    words = [w.encode() for w in ("aaaaaaa", "internationalization", "xyxyxyxy", "éééé")]
    together = bpe.merge_together(words, codec.single, codec.pairs)
    assert [ids(p) for p in together] == [bpe.merge(w, codec.ranks) for w in words]


def test_lower_rank_made_by_a_merge_goes_first():
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256, b"ab": 257, b"cd": 258}
    own = bpe.Codec(ranks)
    library = tiktoken.Encoding("small", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    for word in ("abcd", "abcdab", "cdabcd", "ababcab"):
        want = library.encode_ordinary(word)
        assert bpe.merge(word.encode(), ranks) == want
        assert ids(bpe.merge_together([word.encode()], own.single, own.pairs)[0]) == want


def test_table_with_nulls_repeats_and_other_columns(spark, rank_file, library):
    rows = [(1, "hello world", "x"), (1, "hello world", "x"), (None, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = bpe.encode_texts(docs, rank_file, ["doc_id"], decoded=True)
    got = sorted((r["doc_id"] or 0, ids(r["token_ids"]), bytes(r["decoded"])) for r in encoded.collect())
    hello = library.encode_ordinary("hello world")
    assert got == [(0, [], b""), (1, hello, b"hello world"), (1, hello, b"hello world"), (3, [], b"")]
    texts = bpe.decode_ids(encoded, rank_file).select("text").collect()
    assert sorted(r["text"] for r in texts) == ["", "", "hello world", "hello world"]
    assert bpe.encode_texts(docs.where("false"), rank_file, ["doc_id"]).count() == 0
