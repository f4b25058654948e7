"""A saved search index over texts that change: words, where they occur, and how much they tell.

The index is a folder of segments. Each holds the latest version of every text that came with it and
its word counts. Adding texts writes a new segment and leaves the others alone. Where a text is in
several segments its latest version counts, so the index always equals one built from all texts at
once. Weights depend on all texts and are computed on reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import word_tokens

# how fast more occurrences of a word stop to matter, and how much long texts are discounted
SATURATION, LENGTH_SHARE = 1.2, 0.75


def add_texts(texts: DataFrame, index: str) -> None:
    """Add ``texts`` (_id, version, text) as a new segment of ``index``.

    Of each ``_id``, the text with the greatest version counts; of equal versions, the greatest text.
    """
    segment = uuid.uuid4().hex
    latest = (texts.groupBy("_id").agg(F.max(F.struct("version", "text")).alias("last"))
              .select("_id", F.col("last.version").alias("version"), F.col("last.text").alias("text")))
    latest.write.mode("errorifexists").parquet(f"{index}/texts/segment={segment}")
    saved = texts.sparkSession.read.parquet(f"{index}/texts/segment={segment}")
    words = saved.select("_id", F.explode(word_tokens("text")).alias("word")).where("word <> ''")
    (words.groupBy("_id", "word").agg(F.count("*").alias("count"))
     .write.mode("errorifexists").parquet(f"{index}/words/segment={segment}"))


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """``(word, _id, count, weight)`` of every word in every text.

    A word weighs more the fewer texts have it, the more often it occurs and the shorter the text.
    """
    string = lambda df: df.withColumn("segment", F.col("segment").cast("string"))
    texts = string(spark.read.parquet(f"{index}/texts"))
    last = texts.groupBy("_id").agg(F.max(F.struct("version", "text", "segment"))["segment"].alias("segment"))
    counts = string(spark.read.parquet(f"{index}/words")).join(last, ["_id", "segment"]).drop("segment")
    lengths = counts.groupBy("_id").agg(F.sum("count").alias("length"))
    totals = lengths.agg(F.count("*").alias("texts"), F.avg("length").alias("usual"))  # one row
    holding = counts.groupBy("word").agg(F.count("*").alias("holding"))
    rare = F.log(1 + (F.col("texts") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    often = F.col("count") * (SATURATION + 1) / (F.col("count") + SATURATION * (
        1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("usual")))
    return (counts.join(lengths, "_id").join(holding, "word").crossJoin(F.broadcast(totals))
            .select("word", "_id", "count", (rare * often).alias("weight")))


def search(entries: DataFrame, phrase: str, most: int = 10) -> DataFrame:
    """``(_id, score)`` of the texts in which the words of ``phrase`` weigh most; ties by id."""
    asked = entries.sparkSession.range(1).select(F.explode(F.array_distinct(word_tokens(F.lit(phrase)))).alias("word"))
    return (entries.join(F.broadcast(asked), "word").groupBy("_id").agg(F.sum("weight").alias("score"))
            .orderBy(F.desc("score"), "_id").limit(most))
