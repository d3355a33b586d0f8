"""Match deletes to the tombstones that must follow them for log compaction to remove their keys."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.functions.intervals import enclosing_cells, decompose_interval
from rowtrail.operators.keyed import join_by_key
from rowtrail.operators.ordered import Ordering, RunningAggregate, after

_GROUP_KEYS = ("kafka_partition", "msg_key")


def match_next_tombstone(
    messages: DataFrame, max_delay: timedelta, row_count: int | None = None
) -> DataFrame:
    """Return each delete with the ``tombstone_offset`` of its key's next tombstone, if that tombstone matches.

    ``messages`` holds deletes and tombstones, distinguished by ``is_tombstone``. A tombstone matches a delete if it
    has the same partition and non-null key, a higher offset, and a broker timestamp from zero to ``max_delay`` later.
    If timestamps are out of order, a later tombstone could match instead; those deletes are flagged ``is_unsure``
    for ``search_tombstones`` to resolve.
    """
    candidates = messages.filter("msg_key IS NOT NULL OR NOT is_tombstone")
    scanned = Ordering.plan(candidates, _GROUP_KEYS, ["kafka_offset"], row_count).scan(
        candidates,
        _next_offset=_aggregate_later_tombstones("kafka_offset"),
        _next_time=_aggregate_later_tombstones("kafka_timestamp"),
        _earliest_time=_aggregate_later_tombstones("kafka_timestamp", "min"),
    )
    deleted_at = F.col("kafka_timestamp")
    deadline = F.col("kafka_timestamp") + F.lit(max_delay)
    is_matched = F.col("_next_time").between(deleted_at, deadline)
    return scanned.filter("NOT is_tombstone").select(
        *messages.drop("is_tombstone").columns,
        F.when(is_matched, F.col("_next_offset")).alias("tombstone_offset"),
        (~is_matched & (F.col("_earliest_time") <= deadline))
        .eqNullSafe(True)
        .alias("is_unsure"),
    )


def search_tombstones(
    deletes: DataFrame, messages: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Set each delete's ``tombstone_offset`` to the lowest matching offset, even if timestamps are out of order.

    Each delete's time window is decomposed into cells. The next tombstone by offset is then found per cell, which
    avoids a range join.
    """
    deletes = deletes.drop("tombstone_offset")
    time_micros = F.unix_micros("kafka_timestamp")
    window_micros = max_delay // timedelta(microseconds=1) + 1
    tombstones = join_by_key(
        messages.filter("is_tombstone"),
        deletes.select(*_GROUP_KEYS).distinct(),
        _GROUP_KEYS,
        "left_semi",
    )
    cells = deletes.withColumn(
        "_cell", F.explode(decompose_interval(time_micros, time_micros + window_micros))
    ).unionByName(
        tombstones.withColumn(
            "_cell", F.explode(enclosing_cells(time_micros, window_micros))
        ),
        allowMissingColumns=True,
    )
    ordering = Ordering.plan(cells, [*_GROUP_KEYS, "_cell"], ["kafka_offset"])
    scanned = ordering.scan(
        cells, _next_offset=_aggregate_later_tombstones("kafka_offset")
    ).filter("is_tombstone IS NULL")
    return scanned.groupBy(*deletes.columns).agg(
        F.min("_next_offset").alias("tombstone_offset")
    )


def _aggregate_later_tombstones(column: str, how: str = "nearest") -> RunningAggregate:
    return after(F.when(F.col("is_tombstone"), F.col(column)), how)
