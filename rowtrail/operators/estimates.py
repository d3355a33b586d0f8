"""Sketch-based estimates for sizing merges and clusters. Only sketches or counts are shuffled, never input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtrail.functions.times import utc_day

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_day(
    df: DataFrame, key: str, time_col: str, trailing_days: int
) -> DataFrame:
    """Estimate distinct keys for each UTC day with data (``on_day``) and the window ending on it (``trailing``)."""
    daily_sketches = df.groupBy(utc_day(time_col).alias("_seen")).agg(
        F.hll_sketch_agg(key, SKETCH_BITS).alias("_sketch")
    )
    return (
        daily_sketches.withColumn(
            "day",
            F.explode(F.sequence("_seen", F.date_add("_seen", trailing_days - 1))),
        )
        .groupBy("day")
        .agg(
            F.max(
                F.when(F.col("day") == F.col("_seen"), F.hll_sketch_estimate("_sketch"))
            ).alias("on_day"),
            F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("trailing"),
        )
        .filter("on_day IS NOT NULL")
    )


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: Column, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``percent``, with the exact ``row_count`` and a non-interpolated ``quantile``."""
    fractions = [percent / 100 for percent in percents]
    aggregated = df.groupBy(*group_cols).agg(
        F.count(value).alias("row_count"),
        F.lit(list(percents)).alias("percent"),
        F.percentile_approx(value, fractions, QUANTILE_ACCURACY).alias("quantile"),
    )
    return aggregated.select(
        *group_cols, "row_count", F.inline(F.arrays_zip("percent", "quantile"))
    )


def find_heavy_hitters(df: DataFrame, key: Column, share: float) -> DataFrame:
    """Return each ``key`` making up at least ``share`` of the non-null keys, with its exact ``count`` and the ``total``.

    A frequent-items sketch finds at most ``2 / share`` candidates, and a second pass counts only those.
    """
    keys = df.select(key.alias("key")).filter("key IS NOT NULL")
    candidates = keys.freqItems(["key"], share / 2).first()[0]
    counts = keys.groupBy(
        F.when(F.col("key").isin(candidates), F.col("key")).alias("key")
    ).count()
    with_total = counts.withColumn("total", F.sum("count").over(Window.partitionBy()))
    return with_total.filter(
        F.isnotnull("key") & (F.col("count") / F.col("total") >= share)
    )
