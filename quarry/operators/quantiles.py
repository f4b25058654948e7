"""How each feature is distributed within each label, from summaries that later logs are added to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# ranks are off by about 0.0004 of a label's records at most, in 99 of 100 sketches
SKETCH_SIZE = 16_000


def feature_summaries(records: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``(label, pos, sketch)``: a mergeable quantile sketch of every feature within every label."""
    return (records.select("label", F.posexplode("features").alias("pos", "value")).groupBy("label", "pos")
            .agg(F.kll_sketch_agg_double("value", F.lit(size)).alias("sketch")))


def feature_quantiles(summaries: DataFrame, percentiles: tuple[int, ...] = PERCENTILES,
                      size: int = SKETCH_SIZE) -> DataFrame:
    """``(label, pos, percentile, n, value)`` over all summaries of a label and feature together."""
    merged = summaries.groupBy("label", "pos").agg(F.kll_merge_agg_double("sketch", F.lit(size)).alias("sketch"))
    each = F.array(*[F.struct(F.lit(p).alias("percentile"), F.kll_sketch_get_quantile_double(
        "sketch", F.lit(p / 100)).alias("value")) for p in percentiles])
    return (merged.select("label", "pos", F.kll_sketch_get_n_double("sketch").alias("n"), F.inline(each))
            .select("label", "pos", "percentile", "n", "value"))
