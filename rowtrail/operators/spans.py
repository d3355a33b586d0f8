"""Interval merging per key, and sessionization of changes into bursts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.functions.times import time_bucket_index
from rowtrail.operators.changes import ChangeLayout
from rowtrail.operators.ordered import Ordering, before


def merge_intervals(
    intervals: DataFrame,
    ordering: Ordering,
    *aggregates: Column,
    gap: timedelta | int = 0
) -> DataFrame:
    """Merge each key's intervals that overlap, touch or are at most ``gap`` apart, and aggregate each merged group.

    ``ordering`` must sort each key by the start and end columns, with no ties.
    """
    start, end = ordering.order
    with_max_end = ordering.scan(intervals, _reach=before(end, "max"))
    new_group_start = F.when(
        F.isnull("_reach") | (F.col(start) - F.lit(gap) > F.col("_reach")), F.col(start)
    )
    with_group_start = ordering.scan(
        with_max_end, _opened=before(new_group_start, "max")
    )
    merged_start = F.coalesce(new_group_start, "_opened").alias(start)
    return with_group_start.groupBy(*ordering.keys, merged_start).agg(
        F.max(end).alias(end), *aggregates
    )


def aggregate_partial_bursts(
    changes: DataFrame, layout: ChangeLayout, gap: timedelta
) -> DataFrame:
    """Pre-aggregate changes by key and time bucket. Each bucket is ``gap`` wide, so it never spans two bursts."""
    bucket = time_bucket_index(layout.time, gap // timedelta(microseconds=1)).alias(
        "_slot"
    )
    return (
        changes.groupBy(*layout.identity, bucket)
        .agg(
            F.min(layout.time).alias("first_change"),
            F.max(layout.time).alias("last_change"),
            F.count("*").alias("changes"),
            F.count_if(layout.has("u")).alias("updates"),
        )
        .drop("_slot")
    )


def merge_bursts(bursts: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge partial or previously computed bursts. Consecutive changes in a burst are at most ``gap`` apart."""
    bounds = ("first_change", "last_change")
    totals = [F.sum(name).alias(name) for name in ("changes", "updates")]
    return merge_intervals(
        bursts.groupBy(*keys, *bounds).agg(*totals),
        Ordering.plan(bursts, keys, bounds),
        *totals,
        gap=gap
    )
