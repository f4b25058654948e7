"""How far the sources of a language lie apart in their words.

Every source of a language gives each of the language's common terms a share, in billionths, by
smoothed counts. Two sources differ by the sum of the differences of their shares, a source
stands out by the terms to which it gives more than the language does.

The counts form a matrix of sources by terms that is mostly empty. Blocks of its columns are
quadtrees: a quadrant is empty, a small leaf, or four quadrants. All pairs of sources go down a
tree together. Where both are empty their difference is the same for every term, so one
multiplication prices the whole quadrant; only leaves with counts are compared term by term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import pieces
from quarry.session import checkpoint_root

# bytes of terms: letters, in lower case, and everything beyond ASCII; the rest separates
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
SHARE, SMOOTHING = 1_000_000_000, 5
LEAST_DOCS, TOP_TERMS = 30, 50
LEAF = 16
# entries counted before they leave a task, bytes of a text split at a time, and terms in a block
COUNTED, SPLIT_BYTES, BLOCK_TERMS = 300_000, 1_000_000, 1024

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                    ("count", pa.int64()), ("docs", pa.int64())])


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in order, a bounded part at a time."""
    plain = text.encode().translate(TERM_BYTES)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + SPLIT_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def count_terms(docs: DataFrame, least_docs: int = LEAST_DOCS, lang: str = "lang", source: str = "source",
                text: str = "text") -> DataFrame:
    """``(lang, source, term, count)``: occurrences of terms in at least ``least_docs`` documents of
    their language.

    Every lang and source that occur together also have a row with an empty term and no counts.
    Null counts as empty. Each task adds up what it has seen before it passes counts on. Most
    terms are rare; they go as soon as the counts of a term stand together.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, holding) in counted.items():
                names = list(occurrences)
                size = len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                     pa.array(names, pa.binary()).cast(pa.string()), pa.array(occurrences.values(), pa.int64()),
                     pa.array([holding[name] for name in names], pa.int64())], schema=COUNTS)
            counted.clear()

        for batch in batches:
            for start, stop in pieces(batch.column(2)):
                part = batch.slice(start, stop - start)
                for lang, source, text in zip(*[c.to_pylist() for c in part.columns]):
                    occurrences, holding = counted.setdefault((lang, source), (Counter({b"": 0}), Counter()))
                    seen = set()
                    for some in terms(text):
                        occurrences.update(some)
                        seen.update(some)
                    holding.update(seen)
                if sum(len(c) for c, _ in counted.values()) > COUNTED:
                    yield from passed_on()
        yield from passed_on()

    filled = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n)
                           for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return (filled.mapInArrow(count, "lang string, source string, term string, count long, docs long")
            .withColumn("docs", in_lang).where((F.col("docs") >= least_docs) | (F.col("term") == ""))
            .groupBy("lang", "term", "source").agg(F.sum("count").alias("count")))


def share(count: Column, total: Column, kept: Column) -> Column:
    """A term's smoothed share in billionths, from 1, in exact arithmetic; null without kept terms."""
    wide = [c.cast("decimal(19,0)") for c in (count, total, kept)]
    return F.call_function("div", (wide[0] + SMOOTHING) * SHARE,
                           F.nullif(wide[1] + wide[2] * SMOOTHING, F.lit(0).cast("decimal(1,0)"))) + 1


class Quadtree:
    """A block of the matrix: ``shares`` where a source (row) has a term (column), else ``empty``.

    A quadrant's side is a power of two, down to ``LEAF``; ``levels`` holds the places of those
    with entries, by side.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, empty: np.ndarray):
        self.empty, self.width = empty, int(columns.max(initial=-1)) + 1
        self.side = LEAF
        while self.side < max(len(empty), self.width):
            self.side *= 2
        self.levels, side = {}, LEAF
        while side <= self.side:
            self.levels[side] = set(zip((rows // side).tolist(), (columns // side).tolist()))
            side *= 2
        order = np.lexsort((columns // LEAF, rows // LEAF))
        leaves = np.stack([rows // LEAF, columns // LEAF], 1)[order]
        firsts = np.flatnonzero(np.any(np.diff(leaves, axis=0, prepend=-1), axis=1))
        self.entries = {tuple(leaves[part[0]].tolist()): order[part[0]:part[-1] + 1] for part in
                        np.split(np.arange(len(order)), firsts[1:]) if len(part)}
        self.rows, self.columns, self.shares = rows, columns, shares

    def leaf(self, row: int, column: int) -> np.ndarray:
        """Shares of a leaf's sources for its terms."""
        width = min(LEAF, self.width - column * LEAF)
        full = np.repeat(self.empty[row * LEAF:(row + 1) * LEAF, None], width, axis=1)
        own = self.entries.get((row, column))
        if own is not None:
            full[self.rows[own] - row * LEAF, self.columns[own] - column * LEAF] = self.shares[own]
        return full

    def differences(self) -> np.ndarray:
        """Sum over all terms of the difference of shares, for each pair of rows (upper half)."""
        total = np.zeros((len(self.empty),) * 2, np.int64)
        waiting = [(self.side, 0, 0, 0)]
        while waiting:
            side, upper, lower, column = waiting.pop()
            width = min(side, self.width - column * side)
            if width <= 0 or lower * side >= len(self.empty):
                continue
            one, other = slice(upper * side, (upper + 1) * side), slice(lower * side, (lower + 1) * side)
            if (upper, column) not in self.levels[side] and (lower, column) not in self.levels[side]:
                total[one, other] += width * np.abs(self.empty[one, None] - self.empty[None, other])
            elif side == LEAF:
                a, b = self.leaf(upper, column), self.leaf(lower, column)
                total[one, other] += np.abs(a[:, None, :] - b[None, :, :]).sum(2)
            else:
                waiting += [(side // 2, i, j, k) for i in (2 * upper, 2 * upper + 1)
                            for j in (2 * lower, 2 * lower + 1) if i <= j for k in (2 * column, 2 * column + 1)]
        return total


def block_differences(block: pd.DataFrame) -> pd.DataFrame:
    """Differences ``(lang, a, b, value)`` of all pairs of sources over one block of terms.

    Rows without a term give each source's share of terms that it doesn't have.
    """
    bare = block["term"].isna()
    sources = block[bare].sort_values("source")
    held = block[~bare]
    # terms that few sources have stand together, which leaves larger quadrants empty
    common = held["term"].value_counts()
    row = pd.Series(np.arange(len(sources)), index=sources["source"])
    tree = Quadtree(row[held["source"]].to_numpy(), pd.Index(common.index).get_indexer(held["term"]),
                    held["share"].to_numpy(np.int64), sources["share"].fillna(0).to_numpy(np.int64))
    total = tree.differences()
    a, b = np.triu_indices(len(sources), 1)
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": block["lang"].iloc[0], "a": names[a], "b": names[b], "value": total[a, b]})


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS, lang: str = "lang",
                      source: str = "source", text: str = "text") -> DataFrame:
    """``(lang, source, part, item, value, rank)`` of every source of every language.

    Part ``pair`` has the difference to each other source of the language. Part ``term`` has
    the ``top`` terms to which the source gives more than its language, and how much more.
    Both rank by falling value, then by item. Only terms in at least ``least_docs`` documents of a
    language count; without any, all differences are 0. Null texts, languages and sources count
    as empty ones, repeated rows each time; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_terms(docs, least_docs, lang, source, text).checkpoint()
    held = counts.where("term <> ''")
    kept = held.groupBy("lang", "term").agg(F.sum("count").alias("everywhere"))
    languages = kept.groupBy("lang").agg(F.sum("everywhere").alias("in_lang"), F.count("*").alias("terms"))
    by_lang = (counts.where("term = ''").groupBy("lang").agg(F.count("*").alias("sources"))
               .join(languages, "lang", "left").na.fill(0)
               .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / F.greatest(
                   F.lit(BLOCK_TERMS), "sources"))).cast("long")))
    sources = (counts.groupBy("lang", "source").agg(F.sum("count").alias("in_source"))
               .join(by_lang, "lang").checkpoint())
    shares = (held.join(kept, ["lang", "term"]).join(sources, ["lang", "source"])
              .withColumn("share", share(F.col("count"), F.col("in_source"), F.col("terms"))))

    block = F.pmod(F.xxhash64("term"), "blocks")
    bare = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                          "source", F.lit(None).cast("string").alias("term"),
                          share(F.lit(0), F.col("in_source"), F.col("terms")).alias("share"))
    pairs = (shares.select("lang", block.alias("block"), "source", "term", "share").unionByName(bare)
             .groupBy("lang", "block").applyInPandas(block_differences, "lang string, a string, b string, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    differences = pairs.select("lang", F.inline(both), "value").withColumn("part", F.lit("pair"))

    more = F.col("share") - share(F.col("everywhere"), F.col("in_lang"), F.col("terms"))
    standing_out = shares.select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(by_value)
    terms_apart = standing_out.withColumn("rank", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    return (differences.withColumn("rank", rank).unionByName(terms_apart)
            .select("lang", "source", "part", "item", "value", "rank"))
