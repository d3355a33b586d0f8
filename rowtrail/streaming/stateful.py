"""Stateful streaming jobs that incrementally maintain a result in a keyed table.

None of them uses a watermark, so late data is never dropped. Each batch rewrites only the keys it changes.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtrail.functions.framing import is_tombstone
from rowtrail.operators.changes import ChangeLayout, all_not_null
from rowtrail.operators.decoding import decode
from rowtrail.operators.envelopes import envelope_type
from rowtrail.operators.keyed import join_by_key
from rowtrail.operators.spans import aggregate_partial_bursts, merge_bursts
from rowtrail.operators.tombstones import match_next_tombstone, search_tombstones
from rowtrail.session import cached
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.topics import ARRIVAL_ORDER
from rowtrail.streaming.copies import deduplicate
from rowtrail.streaming.job import MicroBatch, TableJob
from rowtrail.tables.versioned import Snapshot, Table


class UpsertJob(TableJob):
    """Upserts the updates of a streaming aggregation by ``keys``. Rows matching ``deleted`` delete their key."""

    output_mode = "update"

    def __init__(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        table: str,
        checkpoint: str,
        deleted: Column | None = None,
    ):
        # Spark 4.1 cannot cache a micro-batch that has an aggregate's sort order. Wrapping rows in a struct hides it.
        wrapped_df = updates.select(F.struct("*").alias("update"))
        super().__init__(
            wrapped_df, Table(updates.sparkSession, table, keys), checkpoint
        )
        self.deleted = deleted

    def commit(self, batch: MicroBatch, row_count: int) -> None:
        updates = batch.rows.select("update.*")
        if self.deleted is None:
            batch.upsert(self.table, updates)
        else:
            batch.upsert(
                self.table,
                updates.filter(~self.deleted),
                removed=updates.filter(self.deleted),
            )


def create_latest_per_key_job(
    messages: DataFrame, table: str, checkpoint: str
) -> UpsertJob:
    """Create a job that keeps the latest message per topic and key, like log compaction. Tombstones delete the key."""
    latest_message = F.max_by(
        F.struct(*ARRIVAL_ORDER, "msg_value"), F.struct(*ARRIVAL_ORDER)
    )
    keys = ["topic", "msg_key"]
    updates = (
        messages.filter("msg_key IS NOT NULL")
        .groupBy(*keys)
        .agg(latest_message.alias("last"))
        .select(*keys, "last.*")
    )
    return UpsertJob(
        updates, keys, table, checkpoint, deleted=is_tombstone(F.col("msg_value"))
    )


def create_operation_windows_job(
    changes: DataFrame,
    layout: ChangeLayout,
    arrival_col: str,
    window_duration: str,
    table: str,
    checkpoint: str,
) -> UpsertJob:
    """Create a job that counts ``changes`` and tracks ``last_arrival`` per operation and tumbling event-time window."""
    valid_df = changes.filter(all_not_null([layout.operation, layout.time]))
    counts = (
        deduplicate(
            valid_df.select(*layout.order, layout.operation, layout.time, arrival_col),
            layout.order,
        )
        .groupBy(F.window(layout.time, window_duration), layout.operation)
        .agg(F.count("*").alias("changes"), F.max(arrival_col).alias("last_arrival"))
    )
    updates = counts.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    )
    return UpsertJob(
        updates.drop("window"), ["window_start", layout.operation], table, checkpoint
    )


class EditSessionsJob(TableJob):
    """Sessionizes each key's changes into bursts: runs of one or more changes, each at most ``gap`` after the last.

    New changes are merged only with nearby stored bursts, so a late change can bridge two bursts. Spark's built-in
    session windows would either require a watermark or rewrite every session in every batch.
    """

    def __init__(
        self,
        changes: DataFrame,
        layout: ChangeLayout,
        gap: timedelta,
        table: str,
        checkpoint: str,
    ):
        edits = changes.filter(layout.changes_a_row() & F.isnotnull(layout.time))
        edits = edits.select(
            *layout.order, *layout.identity, layout.operation, layout.time
        )
        bursts_table = Table(
            changes.sparkSession,
            table,
            (*layout.identity, "first_change"),
            sort_by=["last_change"],
        )
        super().__init__(deduplicate(edits, layout.order), bursts_table, checkpoint)
        self.layout, self.gap = layout, gap

    def commit(self, batch: MicroBatch, row_count: int) -> None:
        partial_bursts = aggregate_partial_bursts(batch.rows, self.layout, self.gap)
        base = self.table.latest()
        partial_bursts = partial_bursts.withColumn("is_stored", F.lit(False))
        if base.exists:
            partial_bursts = partial_bursts.unionByName(
                self._within_reach(base, batch.rows).withColumn(
                    "is_stored", F.lit(True)
                )
            )
        with cached(partial_bursts):
            merged_bursts = merge_bursts(partial_bursts, self.layout.identity, self.gap)
            batch.upsert(
                self.table, merged_bursts, removed=partial_bursts.filter("is_stored")
            )

    def _within_reach(self, base: Snapshot, changes: DataFrame) -> DataFrame:
        keys = self.layout.identity
        time_col = self.layout.time
        gap = F.lit(self.gap)
        time_ranges = changes.groupBy(*keys).agg(
            (F.min(time_col) - gap).alias("_from"), (F.max(time_col) + gap).alias("_to")
        )
        # The batch-wide time bounds are pushed down to the scan, so files of older bursts are skipped.
        bounds = changes.agg(
            F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
        ).first()
        min_time, max_time = (F.timestamp_micros(F.lit(bound)) for bound in bounds)
        overlaps_batch = (F.col("last_change") >= min_time - gap) & (
            F.col("first_change") <= max_time + gap
        )
        stored_bursts = base.live_rows(changes.select(*keys).distinct()).filter(
            overlaps_batch
        )
        return join_by_key(
            stored_bursts,
            time_ranges,
            keys,
            "left_semi",
            F.expr("last_change >= _from AND first_change <= _to"),
        )


class TombstoneMatchJob(TableJob):
    """Maintains one row per delete event on a CDC topic, with the offset of its matching tombstone, if any.

    A partition delivers its messages in offset order, so a tombstone never arrives before its delete. The only state
    is the unmatched deletes, which are stored as live rows and become settled once matched. Each batch loads only
    those whose key has a tombstone in that batch.
    """

    def __init__(
        self,
        messages: DataFrame,
        registry: SchemaRegistry,
        key_ddl: str,
        max_delay: timedelta,
        table: str,
        checkpoint: str,
    ):
        decoded_df = decode(
            messages, registry, envelope_type(StructType.fromDDL(key_ddl))
        )
        deletes_and_tombstones = decoded_df.filter(
            "status = 'tombstone' OR record.op = 'd'"
        ).select(
            *ARRIVAL_ORDER,
            "msg_key",
            "record.before.*",
            F.expr("status = 'tombstone'").alias("is_tombstone")
        )
        deletes_table = Table(
            messages.sparkSession,
            table,
            (*ARRIVAL_ORDER, "msg_key"),
            sort_by=["kafka_timestamp"],
        )
        super().__init__(deletes_and_tombstones, deletes_table, checkpoint)
        self.within = max_delay

    def commit(self, batch: MicroBatch, row_count: int) -> None:
        base, events = self.table.latest(), batch.rows
        if batch.is_in(base):
            return
        pending_deletes = (
            self._waiting_for(base, events.filter("is_tombstone"))
            if base.stored_live_rows
            else None
        )
        if pending_deletes is not None:
            events = events.unionByName(
                pending_deletes.drop("tombstone_offset").withColumn(
                    "is_tombstone", F.lit(False)
                )
            )
            row_count += pending_deletes.count()
        with cached(match_next_tombstone(events, self.within, row_count)) as deletes:
            unresolved_df = deletes.filter("is_unsure")
            if unresolved_df.count():
                deletes = deletes.filter("NOT is_unsure").unionByName(
                    search_tombstones(unresolved_df, batch.rows, self.within)
                )
            is_matched = F.isnotnull("tombstone_offset")
            updates = deletes.drop("is_unsure")
            base.upsert(
                updates,
                "match",
                removed=pending_deletes,
                settled=is_matched,
                progress=batch.progress,
            )

    def _waiting_for(self, base: Snapshot, tombstones: DataFrame) -> DataFrame:
        min_micros = F.lit(
            tombstones.agg(F.min(F.unix_micros("kafka_timestamp"))).first()[0]
        ).cast("long")
        is_recent = F.col("kafka_timestamp") >= F.timestamp_micros(min_micros) - F.lit(
            self.within
        )
        return base.live_rows(
            tombstones.select("kafka_partition", "msg_key").distinct(), is_recent
        )
