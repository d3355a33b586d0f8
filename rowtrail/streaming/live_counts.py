"""Live source row counts per group, maintained incrementally from a change stream that may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.operators.changes import ChangeLayout
from rowtrail.operators.keyed import first_per_key
from rowtrail.session import cached
from rowtrail.streaming.job import MicroBatch, TableJob
from rowtrail.tables.versioned import Table


class LiveCountsJob(TableJob):
    """Maintains a table with the ``live_rows`` count for each non-empty ``group``, including the null group.

    A state table stores each key's latest change by log position, including deletes, so an older change cannot
    overwrite it. Each batch subtracts the superseded changes from the counts and adds their replacements. Only a
    truncate requires a full scan of the state.
    """

    def __init__(
        self,
        changes: DataFrame,
        layout: ChangeLayout,
        group_col: Column,
        table: str,
        checkpoint: str,
    ):
        if layout.scope:
            raise ValueError(
                "a report counts one source table, so its layout cannot have a scope"
            )
        spark = changes.sparkSession
        super().__init__(
            changes.filter(layout.has("t") | layout.changes_a_row()),
            Table(spark, table),
            checkpoint,
        )
        self.layout = layout
        self.group = group_col.alias("group")
        self.last_changes = Table(
            spark, f"{table}/last_changes", layout.keys, sort_by=layout.keys
        )

    def load_snapshot(self, snapshot_df: DataFrame) -> None:
        """Initialize the state and counts from the source snapshot that precedes the log. No-op if already loaded."""
        if not (state := self.last_changes.latest()).exists:
            initial_position = F.array().cast("array<bigint>").alias("position")
            live_df = snapshot_df.select(
                *self.layout.keys,
                self.group,
                initial_position,
                F.lit(True).alias("is_live"),
            )
            state = state.overwrite(live_df, "load", expected_rows=snapshot_df.count())
        if not (report := self.table.latest()).exists:
            report.overwrite(
                _sum_counts_by_group(_weighted_live_rows(state.rows(), 1)), "load"
            )

    def commit(self, batch: MicroBatch, row_count: int) -> None:
        state = self.last_changes.latest()
        keys = self.layout.keys
        if batch.is_in(state):
            return
        changes = batch.rows.withColumn("position", self.layout.position(batch.rows))
        prev_truncated_at = state.commit.progress.get("truncated_at", [])
        truncated_at = max(
            prev_truncated_at,
            changes.filter(self.layout.has("t")).agg(F.max("position")).first()[0]
            or [],
        )
        not_truncated = F.col("position") >= F.lit(truncated_at).cast("array<bigint>")
        is_live = (~self.layout.has("d")).alias("is_live")
        incoming_df = changes.filter(self.layout.changes_a_row()).select(
            *keys, self.group, "position", is_live
        )

        if not state.exists:
            previous_df = incoming_df.limit(0)
        elif truncated_at > prev_truncated_at:
            previous_df = state.live_rows()
            row_count = row_count + state.stored_live_rows
        else:
            previous_df = state.live_rows(
                incoming_df.select(*keys).distinct(), state.key_filter(incoming_df)
            )
        latest_df = first_per_key(
            previous_df.unionByName(incoming_df).filter(not_truncated),
            keys,
            [F.desc("position")],
        )
        with cached(previous_df), cached(latest_df):
            # Commit the report first: a retry can only recompute the same delta while the state is unchanged.
            report = self.table.latest()
            if not batch.is_in(report):
                counts = _weighted_live_rows(latest_df, 1).union(
                    _weighted_live_rows(previous_df, -1)
                )
                counts = counts.union(report.rows()) if report.exists else counts
                report.overwrite(
                    _sum_counts_by_group(counts), "update", progress=batch.progress
                )
            write_fn = (
                state.replace_live if truncated_at > prev_truncated_at else state.upsert
            )
            write_fn(
                latest_df,
                "update",
                progress=batch.progress | {"truncated_at": truncated_at},
                expected_rows=row_count,
            )


def _weighted_live_rows(latest_changes: DataFrame, weight: int) -> DataFrame:
    return latest_changes.filter("is_live").select(
        "group", F.lit(weight).cast("long").alias("live_rows")
    )


def _sum_counts_by_group(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("group")
        .agg(F.sum("live_rows").alias("live_rows"))
        .filter("live_rows > 0")
    )
