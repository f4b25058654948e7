"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits, each the majority vote of a text's hashed word shingles. All pairs
of different fingerprints within the radius are found, without an index that could miss some:
fingerprints are packed into tiles of equal population count, and two tiles are compared, by
exclusive-or and bit count, only if their counts differ by no more than the radius.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from quarry.llm.components import connected
from quarry.llm.texts import map_texts
from quarry.session import checkpoint_root

HASH_SEED = 42
TILE = 16_384
ROWS_AT_ONCE = 16
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, words_each: int) -> int:
    """Signed 64-bit fingerprint of a text; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[min(words_each, len(words)) - 1:]
    starts = (ends - lengths)[:len(last)]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, len(last), SHINGLES_AT_ONCE):
        spans = zip(starts[i:i + SHINGLES_AT_ONCE].tolist(), last[i:i + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(last), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], words_each: int, text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``fingerprint`` of every row; ASCII letters count in lower case.

    A text shorter than a shingle is one shingle; null, empty and blank texts have
    fingerprint 0.
    """
    return map_texts(docs, keep, text, [StructField("fingerprint", LongType())],
                     lambda: lambda texts: [[fingerprint(t, words_each) for t in texts]])


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Links that join what lies within ``radius`` in two tiles, or in one if right is None.

    They are enough to connect all close pairs, but no more than there are fingerprints.
    """
    both = left if right is None else np.concatenate([left, right])
    other, offset = (left, 0) if right is None else (right, len(left))
    group = np.arange(len(both))
    links = []
    for top in range(0, len(left), ROWS_AT_ONCE):
        rows = left[top:top + ROWS_AT_ONCE, None]
        close = np.bitwise_count(rows ^ other[None, :]) <= radius
        for i in np.flatnonzero(close.any(1)).tolist():
            near = np.flatnonzero(close[i]) + offset
            apart = near[group[near] != group[top + i]]
            while len(apart):
                links.append((int(both[top + i]), int(both[apart[0]])))
                group[group == group[apart[0]]] = group[top + i]
                apart = apart[group[apart] != group[top + i]]
    return links


def close_fingerprints(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints within ``radius`` bits.

    ``distinct`` has one column, ``fingerprint``, without repeats. A population count with
    more than ``tile`` fingerprints is spread over several tiles; only the sizes of the 65
    possible counts come to the driver.
    """
    counted = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    sizes = {r["ones"]: r["count"] for r in counted.groupBy("ones").count().collect()}
    parts = F.array(*[F.lit(-(-sizes.get(ones, 0) // tile)) for ones in range(65)])
    tiles = (counted.withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.get(parts, "ones")))
             .groupBy("ones", "part").agg(F.collect_list("fingerprint").alias("values")))

    def meeting(low, high):
        """Every tile whose population count lies between the two."""
        counts = F.sequence(F.greatest(low, F.lit(0)), F.least(high, F.lit(64)))
        return F.flatten(F.transform(counts, lambda ones: F.transform(
            F.slice(F.sequence(F.lit(0), F.get(parts, ones)), F.lit(1), F.get(parts, ones)),
            lambda part: F.struct(ones.alias("ones"), part.cast("long").alias("part")))))

    own = F.struct("ones", F.col("part").cast("long").alias("part"))
    lower = tiles.select("values", own.alias("x"), F.explode(
        meeting(F.col("ones"), F.col("ones") + radius)).alias("y")).where("x <= y")
    upper = tiles.select(F.col("values").alias("others"), own.alias("y"), F.explode(
        meeting(F.col("ones") - radius, F.col("ones"))).alias("x")).where("x < y")
    pairs = lower.join(upper, ["x", "y"], "left").select("values", "others")

    def compare(batches):
        for batch in batches:
            for values, others in zip(batch["values"], batch["others"]):
                left = np.asarray(values, np.int64).view(np.uint64)
                right = None if others is None else np.asarray(others, np.int64).view(np.uint64)
                found = np.array(tile_links(left, right, radius), np.uint64).reshape(-1, 2)
                yield pd.DataFrame(found.view(np.int64), columns=["a", "b"])

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words_each: int = 4, radius: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; the
    component is the least id reachable over links. Equal texts share a fingerprint, so
    copies are compared once, however many there are. Rows without an id are grouped too,
    but never name a component that has an id; repeated rows stay.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, [doc_id], words_each, text).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first")).checkpoint()
    groups = connected(close_fingerprints(firsts.select("fingerprint"), radius))
    named = (firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    least = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return (marked.join(named.join(least, "group").select("fingerprint", "component_id"), "fingerprint")
            .select(doc_id, "fingerprint", "component_id"))
