"""Mixing sources to target weights by Pareto order sampling.

Every source has a target, in words. What exceeds its size is met by whole copies of all its
documents. The rest is a sample: longer documents get a higher inclusion probability, each
document draws random odds, and documents are taken in the order of random odds divided by
inclusion odds until the words are there. The draw depends on the document alone, so reruns
and other partitionings take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
ORDER_BINS = 16_384


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with each source's ``target`` in words.

    Weights repeat over the sources in code-point order, null last, and share out the sum of
    all sizes. No target exceeds ``most`` times its source's size; the excess goes to the
    others by weight. Sources reach that limit in the order of limit over weight, so a running
    sum gives the share per weight with the first ones at their limit. It rises as long as
    the next source is over its limit and falls after that: the highest is the right one.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double")
    limit = F.col("source_size") * float(most)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything).cast("double")
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = left / (F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sources.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("share", share)
            .withColumn("share", F.max("share").over(everything))
            .select("source", "source_size",
                    F.least("limit", F.col("share") * F.col("weight")).alias("target")))


def inclusion(sized: DataFrame, need: DataFrame) -> DataFrame:
    """``sized`` with ``chance``: probability in proportion to size, summing to ``need`` words.

    Where that passes 1 a document is certain. Which ones is settled on a table of sizes in
    steps of an eighth of a power of two, at most a few hundred rows per source.
    """
    step = F.floor(F.log2("size") * 8).cast("int")
    steps = (sized.where("size > 0").groupBy("source_key", step.alias("step"))
             .agg(F.sum("size").cast("double").alias("words"), F.max("size").alias("longest"),
                  F.sum(F.col("size").cast("double") * F.col("size")).alias("squares")))
    longer = Window.partitionBy("source_key").orderBy(F.desc("step"))
    above = F.coalesce(F.sum("words").over(longer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    upto = Window.partitionBy("source_key").orderBy("step")
    rate = F.greatest(F.col("need") - above, F.lit(0.0)) / F.sum("squares").over(upto)
    rates = (steps.join(need, "source_key").withColumn("rate", rate)
             .where(F.col("rate") * F.col("longest") <= 1)
             .groupBy("source_key").agg(F.max(F.struct("step", "rate")).alias("top")))
    return (sized.join(rates, "source_key", "left")
            .withColumn("chance", F.when(F.col("size") == 0, F.lit(0.0))
                        .when(F.col("top").isNull() | (step > F.col("top.step")), F.lit(1.0))
                        .otherwise(F.col("top.rate") * F.col("size")))
            .drop("top"))


def take_words(ranked: DataFrame) -> DataFrame:
    """``ranked`` (source_key, order, size, need ...) with ``sampled``: whether a document is taken.

    Documents are taken by ascending ``order``, 0 to 1, while that brings the words nearer to
    ``need``. Words are first summed over narrow bins of the order; only the bin in which a
    source's sum passes its need is ranked row by row.
    """
    binned = ranked.withColumn("bin", F.floor(F.col("order") * ORDER_BINS))
    running = Window.partitionBy("source_key").orderBy("bin")
    bins = (binned.groupBy("source_key", "bin").agg(F.sum("size").alias("words"),
                                                    F.first("need").alias("need"))
            .withColumn("upto", F.sum("words").over(running))
            .where(F.col("upto") > F.col("need"))
            .groupBy("source_key").agg(F.min(F.struct("bin", (F.col("upto") - F.col("words"))
                                                      .alias("before"))).alias("cut")))
    placed = binned.join(bins, "source_key", "left")
    inside = F.coalesce(F.col("bin") == F.col("cut.bin"), F.lit(False))
    by_order = Window.partitionBy("source_key").orderBy("order", "row_key")
    last = (placed.where(inside)
            .withColumn("middle", F.col("cut.before") + F.sum("size").over(by_order) - F.col("size") / 2)
            .withColumn("sampled", F.col("middle") < F.col("need")))
    whole = placed.where(~inside).withColumn(
        "sampled", F.coalesce(F.col("bin") < F.col("cut.bin"), F.lit(True)) & (F.col("need") > 0))
    return whole.unionByName(last.drop("middle")).drop("bin", "cut")


def random_odds(seed: int, *columns: str) -> Column:
    """Odds of a uniform draw that depends only on the seed and the columns' values."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return draw / (1 - draw)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 42, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", drawn_by: str | None = None) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` of every row; ``taken`` counts words.

    A document's size is its number of words, 0 for null and empty texts, which are never
    taken. A null source is a source. Rows repeated with the same id and size share their
    draw and are ranked in an arbitrary but fixed order of equals; nothing is dropped. With
    ``drawn_by``, that column takes the id's place in the draw.
    """
    checkpoint_root(docs.sparkSession)
    sized = (docs.select(F.col(doc_id).alias("doc_id"), F.col(drawn_by or doc_id).alias("drawn_by"),
                         F.col(source).alias("source"),
                         F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
             .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
             .checkpoint())
    sources = (sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size")))
    targets = (source_targets(sources.select("source", "source_size"), weights, most)
               .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
               .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(
                   F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
               .withColumn("need", F.greatest(
                   F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
               .drop("source").checkpoint())
    chances = inclusion(sized, targets.select("source_key", "need")).join(targets, "source_key")
    odds = random_odds(seed, "drawn_by", "size") * (1 - F.col("chance"))
    ranked = (chances.withColumn("order", F.when(F.col("chance") > 0, odds / (odds + F.col("chance")))
                                 .otherwise(F.lit(1.0)))
              .withColumn("row_key", F.xxhash64(F.lit(seed + 1), "drawn_by", "size")))
    return take_words(ranked).select(
        F.col("doc_id").alias(doc_id), "size", "source_size", "target",
        (F.col("size") * (F.col("copies") + F.col("sampled").cast("int"))).cast("long").alias("taken"))
