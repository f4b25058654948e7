"""A bounded, repeatable sample of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: CRC-32 of its id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    text: str = "text") -> list[tuple[str, int]]:
    """At most ``most`` (text, label) pairs of documents that are not held out.

    The rows with the smallest hash of their id are taken, so the same tables give the same
    sample whatever their order. Rows without an id or a label, and documents whose text is
    null or empty, teach nothing and are left out. The chosen ids are broadcast: ``most``
    rows of two numbers.
    """
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
              .where(F.col("_id").isNotNull() & F.col("_label").isin(0, 1) & ~held_out("_id"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(most))
    rows = (docs.select(F.col("doc_id").alias("_id"), F.col(text).alias("_text"))
            .join(F.broadcast(chosen), "_id").where(F.length("_text") > 0)
            .select("_text", "_label").distinct().limit(most).collect())
    return sorted((r["_text"], r["_label"]) for r in rows)


def bounded_sample(docs: DataFrame, most: int, doc_id: str = "doc_id", text: str = "text",
                   holding: str | None = None) -> list[str]:
    """At most ``most`` non-empty texts, spread evenly over the table by the hash of their id.

    With ``holding``, only texts in which that regular expression is found. The texts with the
    smallest hashes are taken, so the same table gives the same sample whatever its order.
    """
    able = docs.where(F.length(text) > 0)
    if holding is not None:
        able = able.where(F.col(text).rlike(holding))
    parts = max(1, able.count() // max(1, most))
    rows = (able.where(F.pmod(F.xxhash64(doc_id), F.lit(parts)) == 0)
            .select(F.xxhash64(doc_id).alias("_hash"), F.col(text).alias("_text"))
            .orderBy("_hash", "_text").limit(most).collect())
    return sorted(r["_text"] for r in rows)
