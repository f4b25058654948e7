"""Counts of shops and crawls with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = {"district": "all_districts", "category": "all_categories", "month": "all_months"}


def shop_census(shops: DataFrame) -> DataFrame:
    """Distinct shops and crawls by district, category and month, and by every subset of these.

    A column left out by a subtotal is null and its ``all_`` flag true; a null value of its own
    has a false flag. Repeated rows are first reduced, so a total is added up from one row per
    shop and never from a set of ids.
    """
    crawls = shops.select("district", "category", F.trunc("crawled_at", "month").alias("month"), "_id",
                          "crawled_at").distinct()
    names, each = list(LEVELS), ["_id", "crawled_at"]
    sets = [[*kept, *each] for n in range(len(names) + 1) for kept in combinations(names, n)]
    flags = [F.grouping(name).cast("boolean").alias(flag) for name, flag in LEVELS.items()]
    single = crawls.groupingSets([[F.col(c) for c in s] for s in sets], *names, *each).agg(*flags)
    keys = [*LEVELS.values(), *names]
    return (single.groupBy(*keys, "_id").agg(F.count("*").alias("crawls"))
            .groupBy(*keys).agg(F.count("*").alias("shops"), F.sum("crawls").alias("crawls")))
