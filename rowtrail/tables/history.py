"""An SCD Type 2 history table and the merge operations that maintain it."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.operators.changes import (
    ChangeCounts,
    ChangeLayout,
    as_open_versions,
    count_changes,
)
from rowtrail.operators.scd2 import apply_changes, apply_snapshot
from rowtrail.session import cached
from rowtrail.tables.versioned import SMALL_ROWS, Snapshot, Table

log = logging.getLogger(__name__)

# Up to this many open versions per change, rewriting them all is cheaper than looking up the changed keys.
REWRITE_RATIO = 4


class HistoryTable(Table):
    """An SCD Type 2 table that stores closed versions as settled rows and open versions as live rows.

    A merge therefore never reads or rewrites a closed version, and a small batch writes only the keys it changes.
    Files are sorted by key, so it also scans only the ranges that contain those keys.

    Each merge is a single commit, so versions are closed and opened atomically. Every version records the commits
    that opened and closed it in ``opened_commit`` and ``closed_commit``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: ChangeLayout,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(
            spark, location, layout.identity, partition_by, sort_by=layout.identity
        )
        self.layout = layout

    def adopt(self, versions: DataFrame) -> Snapshot:
        """Create the table by importing an existing history as is. Commit numbering continues from its last commit."""
        annotated_df = _with_commit_columns(versions).withColumn(
            "opened_commit", F.expr("coalesce(opened_commit, 0L)")
        )
        metrics = {
            "rows": F.count("*"),
            "last_commit": F.expr("max(greatest(opened_commit, closed_commit))"),
        }
        base = self._missing()
        is_closed = F.expr("is_current IS NOT TRUE")
        return base.overwrite(
            annotated_df,
            "adopt",
            settled=is_closed,
            metrics=metrics,
            expected_rows=versions.count(),
        )

    def bootstrap(self, changes: DataFrame) -> Snapshot:
        """Create the table from an initial batch of changes. Raises FileExistsError if the table already exists."""
        return self._replace(self._missing(), changes, "create")

    def rebuild(self, changes: DataFrame, **write_options) -> Snapshot:
        """Overwrite the table with the history built from a complete change log."""
        return self._replace(self.latest(), changes, "rebuild", **write_options)

    def merge(
        self,
        changes: DataFrame,
        *,
        counts: ChangeCounts | None = None,
        always_commit: bool = False,
        metrics: Mapping[str, int] | None = None,
    ) -> Snapshot:
        """Apply a batch of changes to the open versions in one commit, creating the table if it does not exist.

        A batch with no applicable changes is a no-op, unless ``always_commit`` is set.
        """
        counts = counts or count_changes(changes, self.layout)
        base = self.latest()
        if not always_commit and counts.changes == (
            0 if base.exists else counts.truncates
        ):
            if counts.truncates:
                log.warning(
                    "ignoring a truncate: there is no table at %s yet", self.root
                )
            return base
        return self._merge(
            base, changes, counts, partial(apply_changes, layout=self.layout), metrics
        )

    def merge_dump(self, dump_df: DataFrame, dump_time: datetime) -> Snapshot:
        """Synchronize the open versions with a full dump of the source, for sources without a change log."""
        base = self.latest()
        if base.commit.live:
            order_cols = [
                name
                for name in (*self.layout.order, "opened_commit")
                if name in base.schema.names
            ]
            merged_df = apply_snapshot(base.live_rows(), dump_df, dump_time, order_cols)
        else:
            merged_df = as_open_versions(dump_df, F.lit(dump_time))
        versions, write_options = self._stamped(base, merged_df)
        return base.replace_live(
            versions,
            "merge dump",
            expected_rows=base.stored_live_rows or dump_df.count(),
            **write_options,
        )

    def _missing(self) -> Snapshot:
        base = self.latest()
        if base.exists:
            raise FileExistsError(f"there is already a table at {self.root}")
        return base

    def _merge(
        self,
        base: Snapshot,
        changes: DataFrame,
        counts: ChangeCounts,
        apply_fn: Callable[..., DataFrame],
        metrics: Mapping[str, int] | None = None,
        progress: dict | None = None,
    ) -> Snapshot:
        def apply_and_commit(
            write_fn: Callable[..., Snapshot],
            open_versions: DataFrame | None,
            open_count: int,
        ) -> Snapshot:
            merged_df = apply_fn(
                changes,
                open_versions=open_versions,
                counts=counts,
                open_count=open_count,
            )
            versions, write_options = self._stamped(base, merged_df, metrics, progress)
            operation = "merge" if base.exists else "create"
            return write_fn(
                versions,
                operation,
                expected_rows=counts.changes + open_count,
                **write_options,
            )

        stored_count = base.stored_live_rows
        if counts.truncates or stored_count <= REWRITE_RATIO * counts.changes:
            return apply_and_commit(
                base.replace_live,
                base.live_rows() if stored_count else None,
                stored_count,
            )
        changed_keys = (
            changes.filter(self.layout.is_usable())
            .select(*self.layout.identity)
            .distinct()
        )
        upsert = partial(base.upsert, removed=changed_keys)
        open_versions = base.live_rows(changed_keys, base.key_filter(changed_keys))
        if stored_count <= SMALL_ROWS:
            return apply_and_commit(upsert, open_versions, stored_count)
        # A corrupted history may have a very large number of open versions for one key, which then requires slicing.
        with cached(open_versions):
            return apply_and_commit(upsert, open_versions, open_versions.count())

    def _replace(
        self, base: Snapshot, changes: DataFrame, operation: str, **write_options
    ) -> Snapshot:
        counts = count_changes(changes, self.layout)
        versions, write_options = self._stamped(
            base, apply_changes(changes, self.layout, counts=counts), **write_options
        )
        return base.overwrite(
            versions, operation, expected_rows=counts.changes, **write_options
        )

    def _next_number(self, base: Snapshot) -> int:
        """Return the commit number to record on row versions for the commit after ``base``."""
        return base.commit.version + 1 + (self._adopted_commits if base.exists else 0)

    def _stamped(
        self,
        base: Snapshot,
        merged_df: DataFrame,
        metrics: Mapping[str, int] | None = None,
        progress: dict | None = None,
    ) -> tuple[DataFrame, dict]:
        """Set the commit number on versions the next commit opens or closes. Return the versions and write options."""
        commit_number = self._next_number(base)
        versions = _with_commit_columns(merged_df).withColumns(
            {
                "opened_commit": F.expr(f"coalesce(opened_commit, {commit_number}L)"),
                "closed_commit": F.expr(
                    f"IF(is_current, closed_commit, {commit_number}L)"
                ),
            }
        )
        metrics = {
            **(metrics or {}),
            "rows_opened": F.expr(f"count_if(opened_commit = {commit_number})"),
            "rows_closed": F.expr("count_if(NOT is_current)"),
        }
        return versions, {
            "settled": F.expr("NOT is_current"),
            "metrics": metrics,
            "progress": progress,
        }

    @cached_property
    def _adopted_commits(self) -> int:
        return self.at(0).commit.metrics.get("last_commit") or 0


def _with_commit_columns(versions: DataFrame) -> DataFrame:
    missing_cols = [
        name
        for name in ("opened_commit", "closed_commit")
        if name not in versions.columns
    ]
    return versions.withColumns(
        {name: F.expr("CAST(NULL AS BIGINT)") for name in missing_cols}
    )
