"""Exact top-k search by inner product over an impact-ordered index.

Vectors have whole-number components. In each block of candidates, every dimension has
posting segments by impact: the candidates whose component has a certain binary magnitude.
Segments are processed from the largest impact down, adding to the scores of a whole block of
queries at once. What the unprocessed rest can still add is bounded by the two vectors'
lengths. Work stops once that proves all but a few candidates out of the best k, and the
possible members are scored again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = 4096
QUERIES = 512
FEW = 0.01


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    values = table.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, values.reshape(len(ids), -1)


def segments(values: np.ndarray) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Posting segments ``(dimension, rows)`` of each impact level, largest first."""
    level = np.frexp(np.abs(values).astype(np.float64))[1]
    for impact in range(int(level.max(initial=0)), 0, -1):
        found = [(d, np.flatnonzero(level[:, d] == impact)) for d in range(values.shape[1])]
        yield [(d, rows) for d, rows in found if len(rows)]


def possible_members(values: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Which candidates (rows) can be among the k best of which queries (columns)."""
    x, q = values.astype(np.float64), queries.astype(np.float64)
    scores = np.zeros((len(x), len(q)))
    rest = (x * x).sum(1)
    length = np.sqrt((q * q).sum(1))
    slack = 1e-9 * np.sqrt(rest)
    possible = np.ones(scores.shape, bool)
    if len(x) <= k:
        return possible
    for level in segments(values):
        for d, rows in level:
            scores[rows] += x[rows, d, None] * q[None, :, d]
            rest[rows] -= x[rows, d] ** 2
        open_ended = (np.sqrt(np.maximum(rest, 0)) + slack)[:, None] * length
        bar = np.partition(scores - open_ended, len(x) - k, axis=0)[len(x) - k]
        possible = scores + open_ended >= bar
        if possible.mean() <= FEW:
            break
    return possible


def search_block(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best candidates of one block for each query of one block."""
    out: list[list] = [[], [], []]
    if len(candidates) and len(queries):
        ids, values = _vectors(candidates)
        query_ids, wanted = _vectors(queries)
        # more than k, as a query may meet itself here
        own = np.unique(ids[np.isin(ids, query_ids)], return_counts=True)[1].max(initial=0)
        possible = possible_members(values, wanted, k + int(own))
        for j, query in enumerate(query_ids.tolist()):
            rows = np.flatnonzero(possible[:, j] & (ids != query))
            scores = values[rows] @ wanted[j]
            best = np.lexsort((ids[rows], -scores))[:k]
            for column, found in zip(out, ([query] * len(best), ids[rows][best], scores[best])):
                column.extend(found)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in
                     zip(("query_id", "vec_id", "score"), out)})


def whole_vectors(vectors: DataFrame, scale: int, vec_id: str, embedding: str) -> DataFrame:
    """``(vec_id, values)``: each component times ``scale``, rounded down.

    Rows without an id or vector, with an empty vector, or with a component that is null or
    not finite are left out; rows repeating both id and vector count once.
    """
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < float("inf")))
    return (vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & usable)
            .select(F.col(vec_id).alias("vec_id"), F.transform(
                embedding, lambda x: F.floor(x.cast("double") * scale)).alias("values"))
            .distinct())


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
          vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest scores of each query, ties by id.

    ``is_query`` selects query rows by ``vec_id``; every other row of the same dimension is a
    candidate. Queries and candidates meet in blocks of fixed size, so no task holds more
    than one block of each. An id with several vectors is found by its best one.
    """
    rows = whole_vectors(vectors, scale, vec_id, embedding)
    wanted = rows.where(is_query)
    blocks, query_blocks = -(-rows.count() // CANDIDATES) or 1, -(-wanted.count() // QUERIES) or 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["size", "block", "query_block"]
    left = (rows.select("*", F.size("values").alias("size"), own(blocks).alias("block"))
            .withColumn("query_block", every(query_blocks)).groupBy(*cell))
    right = (wanted.select("*", F.size("values").alias("size"), own(query_blocks).alias("query_block"))
             .withColumn("block", every(blocks)).groupBy(*cell))
    found = left.cogroup(right).applyInArrow(
        lambda candidates, queries: search_block(candidates, queries, k),
        "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
