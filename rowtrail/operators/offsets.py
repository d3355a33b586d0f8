"""Kafka offset tracking: consumed ranges, consumer lag and offset gaps.

An *offset log* has one row per micro-batch and partition, with ``batch_id``, ``kafka_partition``, the consumed range
``[start_offset, end_offset)``, ``batch_time`` and ``is_committed``. Messages must come from a single topic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.operators.ordered import Ordering, before
from rowtrail.sources.scratch import materialize, materialize_and_count
from rowtrail.sources.topics import POSITION_COLUMNS, broadcast_offsets


def get_restart_offsets(offset_log: DataFrame) -> DataFrame:
    """Return the ``start_offset`` to resume each partition from: the end of its last committed range."""
    return (
        offset_log.filter("is_committed")
        .groupBy("kafka_partition")
        .agg(F.max("end_offset").alias("start_offset"))
    )


def enclosing_ranges(offset_log: DataFrame) -> DataFrame:
    """Return one offset range per partition, covering all of its ranges in the offset log."""
    return offset_log.groupBy("kafka_partition").agg(
        F.min("start_offset").alias("start_offset"),
        F.max("end_offset").alias("end_offset"),
    )


def ranges_between(
    offset_log: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the offset range per partition read by batches with a ``batch_time`` in ``[since, until)``."""
    return enclosing_ranges(
        offset_log.filter(
            (F.col("batch_time") >= since) & (F.col("batch_time") < until)
        )
    )


def consumed_ranges(messages: DataFrame, batch_id: int) -> DataFrame:
    """Build the offset log entries for a completed micro-batch of messages."""
    return messages.groupBy("topic", "kafka_partition").agg(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.min("kafka_offset").alias("start_offset"),
        (F.max("kafka_offset") + 1).alias("end_offset"),
        F.current_timestamp().alias("batch_time"),
        F.lit(True).alias("is_committed"),
    )


def compute_consumer_lag(messages: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Return each partition's offset range, committed offset and backlog of messages at or above that offset."""
    committed_offsets = broadcast_offsets(get_restart_offsets(offset_log))
    is_pending = F.expr("start_offset IS NULL OR kafka_offset >= start_offset")
    return (
        messages.join(committed_offsets, "kafka_partition", "left")
        .groupBy("kafka_partition")
        .agg(
            F.count("*").alias("messages"),
            F.min("kafka_offset").alias("earliest_offset"),
            (F.max("kafka_offset") + 1).alias("next_offset"),
            F.max("start_offset").alias("committed_offset"),
            F.count_if(is_pending).alias("backlog"),
            F.min(F.when(is_pending, F.col("kafka_timestamp"))).alias("oldest_pending"),
        )
    )


def gaps(messages: DataFrame) -> DataFrame:
    """Find each range of missing offsets between two messages of a partition, with those messages' timestamps.

    Gaps are detected in offset bitmaps; only the messages adjacent to a gap are looked up afterwards.
    """
    bitmaps, word_count = materialize_and_count(
        _build_offset_bitmaps(messages, {"bits": F.lit(True)})
    )
    scanned = Ordering.plan(bitmaps, ["kafka_partition"], ["_word"], word_count).scan(
        bitmaps, _highest_before=before(F.expr(_highest_offset("bits")))
    )
    run_starts = "filter(sequence(0, 63), place -> getbit(bits & ~shiftleft(bits, 1), place) = 1)"
    lower_bits = "nullif(bits & ~shiftleft(-1L, _place), 0)"
    gap_boundaries = materialize(
        scanned.withColumn("_place", F.expr(f"explode({run_starts})"))
        .selectExpr(
            "kafka_partition",
            f"coalesce({_highest_offset(lower_bits)}, _highest_before) + 1 AS first_missing",
            "_word * 64 + _place - 1 AS last_missing",
        )
        .filter("first_missing <= last_missing")
        .withColumn(
            "kafka_offset",
            F.expr("explode(array(first_missing - 1, last_missing + 1))"),
        )
    )
    return (
        messages.join(gap_boundaries, list(POSITION_COLUMNS))
        .groupBy("kafka_partition", "first_missing", "last_missing")
        .agg(
            F.expr("last_missing - first_missing + 1").alias("missing"),
            F.min_by("kafka_timestamp", "kafka_offset").alias("time_before"),
            F.max_by("kafka_timestamp", "kafka_offset").alias("time_after"),
        )
    )


def count_per_batch(
    messages: DataFrame, offset_log: DataFrame, **conditions: Column
) -> DataFrame:
    """Count the messages in each batch's offset ranges that match each named condition.

    To avoid a range join, messages are packed into one bitmap per 64 offsets before the shuffle. A range's count is
    then a difference of prefix sums: the set bits below its end minus those below its start. Ranges may overlap.
    """
    unpivot_expr = "stack(2, start_offset, -1, greatest(start_offset, end_offset), 1) AS (_at, _sign)"
    boundaries = offset_log.selectExpr(
        "batch_id", "kafka_partition", unpivot_expr
    ).withColumn("_word", F.shiftright("_at", 6))
    timeline, row_count = materialize_and_count(
        _build_offset_bitmaps(messages, conditions).unionByName(
            boundaries, allowMissingColumns=True
        )
    )

    # A bitmap row has a null batch_id, so it sorts before the range boundaries in the same word.
    scanned = Ordering.plan(
        timeline, ["kafka_partition"], ["_word", "batch_id"], row_count
    ).scan(
        timeline,
        _bitmap=before(F.when(F.isnull("batch_id"), F.struct("_word", *conditions))),
        **{f"_{name}_so_far": before(F.bit_count(name), "sum") for name in conditions},
    )

    def build_prefix_sum(name: str) -> str:
        count_at_or_above = (
            f"bit_count(shiftrightunsigned(_bitmap.`{name}`, CAST(_at & 63 AS INT)))"
        )
        return f"(coalesce(`_{name}_so_far`, 0) - IF(_bitmap._word = _word, {count_at_or_above}, 0))"

    totals = (
        F.expr(f"sum(_sign * {build_prefix_sum(name)})").alias(name)
        for name in conditions
    )
    return scanned.filter("batch_id IS NOT NULL").groupBy("batch_id").agg(*totals)


def _build_offset_bitmaps(
    messages: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Return one row per partition and 64-offset ``_word``, with a bitmap of matching messages for each condition."""
    bit_mask = F.expr("shiftleft(1L, CAST(kafka_offset & 63 AS INT))")
    return messages.groupBy(
        "kafka_partition", F.shiftright("kafka_offset", 6).alias("_word")
    ).agg(
        *(
            F.bit_or(F.when(condition, bit_mask).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )


def _highest_offset(bitmap_expr: str) -> str:
    return f"_word * 64 + length(bin({bitmap_expr})) - 1"
