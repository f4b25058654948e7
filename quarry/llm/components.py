"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


ROWS_EACH = 10_000


def settled(table: DataFrame, before: int | None = None) -> tuple[DataFrame, int]:
    """``table`` checkpointed, in no more partitions than its rows need, and its row count.

    ``before`` is a row count that it can't exceed much. Tables that shrink from round to
    round would otherwise keep writing one small file for each of many partitions.
    """
    if before is not None:
        table = table.coalesce(1 + before // ROWS_EACH)
    saved = table.checkpoint()
    rows = saved.count()
    return saved.coalesce(1 + rows // ROWS_EACH), rows


def connected(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link; a component's name is its least node.

    In each round every node joins the neighbour that comes first in that round's hash
    order, and links between joined nodes carry over. About half of the nodes go each round,
    also in long chains, so the rounds grow with the logarithm of the largest component.
    Each round's tables are checkpointed: a lost executor costs one round. Links with a null
    end and links of a node to itself join nothing.
    """
    checkpoint_root(links.sparkSession)
    edges, left_over = settled(links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
                               .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
                               .distinct())
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("name", F.col("node"))
    turn = 0
    while left_over:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # a seed given as text stays out of the generated code, so all rounds share one compilation
        order, own = (F.xxhash64(F.lit(str(turn)), end) if turn else F.col(end) for end in ("b", "a"))
        turn += 1
        joined, _ = settled(both.groupBy("a").agg(F.min(order).alias("first"), F.min_by("b", order).alias("b"))
                            .select("a", F.when(F.col("first") < own, F.col("b")).otherwise(F.col("a")).alias("to")),
                            2 * left_over)
        names = (names.join(joined.withColumnRenamed("a", "name"), "name", "left")
                 .select("node", F.coalesce("to", "name").alias("name")))
        edges, left_over = settled(
            edges.join(joined, "a").select(F.col("to").alias("a"), "b")
            .join(joined.select(F.col("a").alias("b"), F.col("to").alias("c")), "b")
            .select(F.least("a", "c").alias("a"), F.greatest("a", "c").alias("b"))
            .where("a <> b").distinct(), left_over)
    names, _ = settled(names)
    least = names.groupBy("name").agg(F.min("node").alias("component"))
    return names.join(least, "name").select("node", "component")
