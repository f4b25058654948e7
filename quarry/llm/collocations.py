"""Phrases whose words come together far more often than apart.

Phrases of two and three words are counted in suffix trees that are cut off after three words.
The trees are split by their first words, the prefixes, so that each part fits in memory and
grows on its own: a part holds all suffixes with the same two first words. Where both of those are
among the most frequent words of all, the prefix is extended by the third word and the phrase's
total is added up from several parts. Tasks count the suffixes they meet, in blocks
of numbers with a word list, and a part's tree merges the blocks; every node's count is the total of
the leaves below it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import pieces
from quarry.session import checkpoint_root

# characters that end a piece become line breaks, tabs become spaces
ENDS = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
TOKEN = re.compile(rb"\n|[^ \n]+")
LEAST_COUNT, FIRST, INSIDE_PERCENT = 10, 2000, 50
SCORE_ONE = 1_000_000
NO_LANGUAGE = "und"

SPLIT_BYTES = 1_000_000
BLOCK_WORDS, BLOCK_VOCABULARY, COUNTED = 4_000_000, 1_000_000, 300_000
# suffixes that a part's tree may hold; words with more than one in so many are frequent; their
# pairs are spread over so many parts
PART_SUFFIXES, FREQUENT_SHARE, SPREAD = 3_000_000, 250, 32
RANKED_IN = 64


def slices(text: str) -> Iterator[bytes]:
    """A text in lower case, cut at spaces, a bounded part at a time."""
    plain = text.encode().lower().translate(ENDS)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + SPLIT_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end]
        start = end


def _texts(docs: DataFrame, lang: str, text: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for batch in batches:
        for start, stop in pieces(batch.column(1)):
            yield from zip(*[c.to_pylist() for c in batch.slice(start, stop - start).columns])


def count_words(texts: DataFrame) -> DataFrame:
    """``(lang, word, count)`` over all texts, added up in each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[str, Counter] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, words in counted.items():
                words.pop(b"\n", None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()),
                     pa.array(words.values(), pa.int64())], names=["lang", "word", "count"])
            counted.clear()

        for lang, text in _rows(batches):
            own = counted.setdefault(lang, Counter())
            for part in slices(text):
                own.update(TOKEN.findall(part))
            if sum(map(len, counted.values())) > COUNTED:
                yield from passed_on()
        yield from passed_on()

    return (texts.mapInArrow(count, "lang string, word string, count long")
            .groupBy("lang", "word").agg(F.sum("count").alias("count")))


class Vocabulary(dict):
    """Numbers words in the order in which they are met; a piece's end is 0."""

    def __init__(self):
        super().__init__({b"\n": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class SuffixBlock:
    """The words of one language in order, until their suffixes are counted."""

    def __init__(self, carried: list[bytes] = ()):
        self.vocabulary = Vocabulary()
        self.stream = [np.array([self.vocabulary[word] for word in carried], np.int64)]
        self.size = len(carried)

    def add(self, part: bytes) -> None:
        tokens = TOKEN.findall(part)
        self.stream.append(np.fromiter(map(self.vocabulary.__getitem__, tokens), np.int64, len(tokens)))
        self.size += len(tokens)

    def is_full(self) -> bool:
        return self.size >= BLOCK_WORDS or len(self.vocabulary) >= BLOCK_VOCABULARY

    def count(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Words by number, the different suffixes of two or three words, and their counts.

        The last two words start no suffix here; they are the next block's first ones.
        """
        words, size = list(self.vocabulary), len(self.vocabulary)
        stream = np.concatenate(self.stream)
        one, two, three = stream[:-2], stream[1:-1], stream[2:]
        phrase = (one > 0) & (two > 0)
        keys, counts = np.unique((one[phrase] * size + two[phrase]) * size + three[phrase], return_counts=True)
        return words, np.stack([keys // (size * size), keys // size % size, keys % size]), counts

    def last_words(self) -> list[bytes]:
        words = list(self.vocabulary)
        return [words[i] for i in np.concatenate(self.stream)[-2:]]


BLOCKS = pa.schema([("part", pa.int64()), ("lang", pa.string()), ("words", pa.binary()), ("size", pa.int64()),
                    ("suffixes", pa.binary())])


def split_block(lang: str, block: SuffixBlock, frequent: set[tuple[str, bytes]], parts: int) -> pa.RecordBatch:
    """One row for each part of the trees: the words it needs, its suffixes and their counts."""
    words, suffixes, counts = block.count()
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    often = np.array([(lang, word) in frequent for word in words])
    one, two, three = suffixes
    part = hashes[one] * 31 + hashes[two] + crc32(lang.encode())
    part = (part + np.where(often[one] & often[two], hashes[three] % SPREAD * 7919, 0)) % parts
    order = np.argsort(part, kind="stable")
    rows = []
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
        used, numbers = np.unique(suffixes[:, own], return_inverse=True)
        data = np.concatenate([numbers.reshape(3, -1), counts[None, own]]).astype("<u4").tobytes()
        rows.append((int(part[own[0]]), lang, b"\n".join(words[i] if i else b"" for i in used.tolist()), len(data),
                     pa.compress(data, codec="zstd", asbytes=True)))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), BLOCKS)] if rows else
                                      [pa.array([], f.type) for f in BLOCKS], schema=BLOCKS)


def suffix_blocks(texts: DataFrame, frequent: set[tuple[str, bytes]], parts: int) -> DataFrame:
    """Blocks of counted suffixes, each with the part of the trees it belongs to."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, SuffixBlock] = {}
        for lang, text in _rows(batches):
            own = blocks.setdefault(lang, SuffixBlock())
            for part in slices(text):
                own.add(part)
                if own.is_full():
                    yield split_block(lang, own, frequent, parts)
                    own = blocks[lang] = SuffixBlock(own.last_words())
            own.add(b"\n")
            if sum(b.size for b in blocks.values()) > 2 * BLOCK_WORDS:
                for other in list(blocks):
                    blocks[other].add(b"\n\n")
                    yield split_block(other, blocks.pop(other), frequent, parts)
        for lang, own in blocks.items():
            own.add(b"\n\n")
            yield split_block(lang, own, frequent, parts)

    return texts.mapInArrow(count, "part long, lang string, words binary, size long, suffixes binary")


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ``keys`` in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[firsts], np.add.reduceat(counts[order], firsts)


def grow_tree(blocks: pd.DataFrame, frequent: set[tuple[str, bytes]], least: int) -> pd.DataFrame:
    """The phrases in one part of the trees that occur ``least`` times.

    Those of two frequent words have more leaves in other parts and are passed on with any count.
    """
    found = []
    for lang, own in blocks.groupby("lang"):
        vocabulary, merged, counts = Vocabulary(), [], []
        for words, size, data in zip(own["words"], own["size"], own["suffixes"]):
            numbers = np.fromiter((vocabulary[w or b"\n"] for w in words.split(b"\n")), np.int64)
            *suffixes, count = np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True), "<u4").reshape(4, -1)
            merged.append(numbers[np.stack(suffixes)])
            counts.append(count.astype(np.int64))
        (one, two, three), count = np.concatenate(merged, axis=1), np.concatenate(counts)
        words, size = list(vocabulary), len(vocabulary)
        pairs, pair = np.unique(one * size + two, return_inverse=True)
        leaves, leaf_counts = _totals(pair * size + three, count)
        _, pair_counts = _totals(leaves // size, leaf_counts)
        often = np.array([(lang, word) in frequent for word in words])
        shown = (pair_counts >= least) | often[pairs // size] & often[pairs % size]
        high = (leaf_counts >= least) & (leaves % size > 0)
        text = np.array([word.decode() for word in words], object)
        above = pairs[leaves[high] // size]
        found.append(pd.DataFrame({
            "lang": lang, "one": text[np.concatenate([pairs[shown], above]) // size],
            "two": text[np.concatenate([pairs[shown], above]) % size],
            "three": np.concatenate([np.full(shown.sum(), None, object), text[leaves[high] % size]]),
            "count": np.concatenate([pair_counts[shown], leaf_counts[high]])}))
    return pd.concat(found)


def count_phrases(texts: DataFrame, words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, one, two, three, count)`` of all phrases that occur ``least`` times; ``three`` is
    null in those of two words. ``words`` is what ``count_words`` gives."""
    total = words.agg(F.sum("count")).first()[0] or 0
    # fewer than FREQUENT_SHARE words can be that frequent
    frequent = {(r["lang"], r["word"].encode()) for r in
                words.where(F.col("count") * FREQUENT_SHARE > total).select("lang", "word").collect()}
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_SUFFIXES))
    return (suffix_blocks(texts, frequent, parts).groupBy("part")
            .applyInPandas(lambda blocks: grow_tree(blocks, frequent, least),
                           "lang string, one string, two string, three string, count long")
            .groupBy("lang", "one", "two", "three").agg(F.sum("count").alias("count")).where(F.col("count") >= least))


def score(together: str, first: str, rest: str) -> Column:
    """Square of a phrase's count over the product of its parts' counts, in millionths."""
    wide = {c: F.col(c).cast("decimal(16,0)") for c in (together, first, rest)}
    return F.call_function("div", wide[together] * wide[together] * F.lit(SCORE_ONE).cast("decimal(7,0)"),
                           wide[first] * wide[rest])


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = FIRST, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``most`` best phrases of each language.

    A phrase of two or three words occurs ``a`` times and falls into two parts with counts
    ``l`` and ``r`` where they hold together least; a language has ``n`` words. Equal scores go by
    ``a``, then by phrase. A pair that mostly occurs inside one longer phrase is left out. Phrases
    never cross punctuation or texts. A null language is ``und``; null and empty texts have no phrases.
    """
    checkpoint_root(docs.sparkSession)
    texts = _texts(docs, lang, text)
    words = count_words(texts).checkpoint()
    phrases = count_phrases(texts, words, least).checkpoint()
    pairs, triples = phrases.where("three is null").drop("three"), phrases.where("three is not null")

    def pair(one: str, two: str, count: str) -> DataFrame:
        return pairs.select("lang", F.col("one").alias(one), F.col("two").alias(two), F.col("count").alias(count))

    def word(name: str, count: str) -> DataFrame:
        return words.where(F.col("count") >= least).select("lang", F.col("word").alias(name), F.col("count").alias(count))

    inside = (triples.select("lang", F.inline(F.array(F.struct("one", "two"), F.struct(
        F.col("two").alias("one"), F.col("three").alias("two")))), "count")
        .groupBy("lang", "one", "two").agg(F.max("count").alias("longer")))
    of_two = (pairs.join(inside, ["lang", "one", "two"], "left")
              .where(F.coalesce(100 * F.col("longer") < INSIDE_PERCENT * F.col("count"), F.lit(True)))
              .join(word("one", "l"), ["lang", "one"]).join(word("two", "r"), ["lang", "two"])
              .select("lang", F.concat_ws(" ", "one", "two").alias("phrase"), F.col("count").alias("a"), "l", "r")
              .withColumn("score", score("a", "l", "r")))
    cut = (triples.withColumnRenamed("count", "a").join(word("one", "l1"), ["lang", "one"])
           .join(pair("one", "two", "l2"), ["lang", "one", "two"])
           .join(pair("two", "three", "r1"), ["lang", "two", "three"]).join(word("three", "r2"), ["lang", "three"])
           .withColumn("s1", score("a", "l1", "r1")).withColumn("s2", score("a", "l2", "r2")))
    second = F.col("s2") < F.col("s1")
    of_three = cut.select("lang", F.concat_ws(" ", "one", "two", "three").alias("phrase"), "a",
                          F.when(second, F.col("l2")).otherwise(F.col("l1")).alias("l"),
                          F.when(second, F.col("r2")).otherwise(F.col("r1")).alias("r"),
                          F.least("s1", "s2").alias("score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the best of each language are among the best of its parts, which no task has to rank alone
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_IN))
    best = (of_two.unionByName(of_three).withColumn("part", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= most))
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
