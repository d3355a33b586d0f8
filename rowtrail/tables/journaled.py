"""An SCD Type 2 history that handles out-of-order, arbitrarily batched and duplicate changes."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.operators.changes import ChangeLayout, Extent, count_changes
from rowtrail.operators.keyed import join_by_key
from rowtrail.operators.lookups import join_salted
from rowtrail.operators.scd2 import apply_changes
from rowtrail.session import cached
from rowtrail.tables.history import HistoryTable
from rowtrail.tables.versioned import Snapshot, Table, WrongTable

log = logging.getLogger(__name__)

# A tick is the first component of a log position. Tick columns are top-level and sorted, so scans can skip older files.
OPENED_TICK = "opened_tick"
CLOSED_TICK = "closed_tick"
MAX_BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class JournalCheckpoint:
    """Journal state recorded in a history commit.

    Attributes:
        folder: the journal directory, relative to the table root.
        applied: the latest journal version applied to the history.
        reached: the high-water mark, i.e. the highest log position in that version.
        written_by: the table version that wrote this checkpoint.
        ordered_by: the columns that make up a log position.
        sealed_journal, sealed_commit: changes and versions up to these are never rolled back.
        sealed_position: the highest log position among the sealed changes.
    """

    folder: str = "journal"
    applied: int = -1
    reached: list[int] | None = None
    written_by: int = -1
    ordered_by: list[str] | None = None
    sealed_journal: int = -1
    sealed_commit: int = -1
    sealed_position: list[int] | None = None

    def seals_off(self, extent: Extent) -> bool:
        return bool(
            extent.changes
            and self.sealed_position
            and extent.first < self.sealed_position
        )


class JournaledHistory(HistoryTable):
    """A history table that journals every valid change and always matches a replay of the journal in log order.

    Changes past the high-water mark are merged directly. Otherwise the batch is deduplicated against the journal, and
    each key is rolled back to its earliest new change, or new truncate, and replayed from the journal. A late-arriving
    change can therefore close, add or retract versions, and there is no limit on lateness.

    Rows from other kinds of commit, such as an adopted history, a dump or a rebuild, are never rolled back: older
    changes are applied on top of them.
    """

    def __init__(self, spark: SparkSession, location: str, layout: ChangeLayout):
        super().__init__(spark, location, layout)
        self.sort_by = (CLOSED_TICK, *layout.identity)

    def absorb(
        self,
        changes: DataFrame,
        *,
        base: Snapshot | None = None,
        extent: Extent | None = None,
        metrics: Mapping[str, int] | None = None,
        progress: dict | None = None,
    ) -> Snapshot:
        """Append a batch to the journal and update the history in one commit, even if no version changes.

        The journal is written first. If a run fails right after that, the next call applies the pending entries.
        """
        base = base or self.latest()
        checkpoint = self._bookmark(base)
        journal = self._journal(checkpoint).latest()
        extent = extent or Extent.of(changes, self.layout)
        all_new = journal.commit.version == checkpoint.applied and not self._is_late(
            extent, checkpoint
        )
        if extent.changes:
            entries = self._entries(changes)
            entries = (
                entries if all_new else self._without_copies(entries, journal, extent)
            )
            journal = journal.append(entries)
        if journal.commit.version > checkpoint.applied:
            changes = journal.written_since(checkpoint.applied)
            extent = extent if all_new else Extent.of(changes, self.layout)

        max_position = max(
            filter(None, (checkpoint.reached, extent.last)), default=None
        )
        next_checkpoint = replace(
            checkpoint,
            applied=journal.commit.version,
            reached=max_position,
            written_by=base.commit.version + 1,
        )
        progress = {
            **base.commit.progress,
            **(progress or {}),
            "journal": asdict(next_checkpoint),
        }
        if not extent.changes:
            return base.note(
                "no change",
                {**(metrics or {}), "rows_opened": 0, "rows_closed": 0},
                progress,
            )
        if checkpoint.seals_off(extent):
            log.warning(
                "changes older than the last rebuild or dump of %s are applied on top of it",
                self.root,
            )
        if self._is_late(extent, checkpoint) and CLOSED_TICK in base.schema.names:
            return self._wind_back(
                base, journal, checkpoint, changes, extent, metrics, progress
            )
        return self._merge(
            base, changes, extent.counts, self._ticked_versions, metrics, progress
        )

    def can_place(self, extent: Extent) -> bool:
        """Return whether the changes can be applied in log order, i.e. no rebuild or dump has advanced past them."""
        return not self._bookmark(self.latest()).seals_off(extent)

    def new_journal(self, applied: DataFrame, extent: Extent) -> dict:
        """Start a journal with the positions of the changes a rebuild applies, and return the progress to commit."""
        checkpoint = JournalCheckpoint(f"journal-{uuid4().hex}", reached=extent.last)
        self._journal(checkpoint).latest().append(
            self._entries(applied).select(OPENED_TICK, *self._change_id)
        )
        return {"journal": asdict(replace(checkpoint, applied=0))}

    @property
    def _change_id(self) -> list[str]:
        return [*self.layout.identity, *self.layout.order]

    def _bookmark(self, base: Snapshot) -> JournalCheckpoint:
        checkpoint = JournalCheckpoint(**base.commit.progress.get("journal", {}))
        ordered_by = list(self.layout.position_columns)
        if checkpoint.ordered_by not in (None, ordered_by):
            raise WrongTable(
                f"the history at {self.root} is ordered by {checkpoint.ordered_by}, not {ordered_by}"
            )
        checkpoint = replace(checkpoint, ordered_by=ordered_by)
        if checkpoint.written_by == base.commit.version:
            return checkpoint
        last_commit = self._next_number(base) - 1
        return replace(
            checkpoint,
            sealed_journal=checkpoint.applied,
            sealed_commit=last_commit,
            sealed_position=checkpoint.reached,
        )

    def _journal(self, checkpoint: JournalCheckpoint) -> Table:
        return Table(
            self.spark,
            str(self.root / checkpoint.folder),
            sort_by=(OPENED_TICK,),
            known_version=checkpoint.applied,
        )

    def _entries(self, changes: DataFrame) -> DataFrame:
        if conflicts := sorted(
            {OPENED_TICK, CLOSED_TICK}.intersection(changes.columns)
        ):
            raise ValueError(
                f"rename the columns {conflicts}: a history has its own by those names"
            )
        return changes.filter(self.layout.is_usable()).withColumn(
            OPENED_TICK, self.layout.position(changes)[0]
        )

    def _is_late(self, extent: Extent, checkpoint: JournalCheckpoint) -> bool:
        if not extent.changes or checkpoint.reached is None:
            return False
        # A phased batch is applied as a unit, so additions to the latest batch also count as late.
        return (
            extent.first[:1] if self.layout.phase_batch else extent.first
        ) <= checkpoint.reached

    def _without_copies(
        self, entries: DataFrame, journal: Snapshot, extent: Extent
    ) -> DataFrame:
        # Rebuilds ignore phases, so their ticks come from the first order column, which is second in a phased position.
        max_tick = max(extent.last[:2]) if self.layout.phase_batch else extent.last[0]
        existing = journal.settled_rows().filter(
            F.col(OPENED_TICK).between(extent.first[0], max_tick)
        )
        return join_by_key(
            entries, existing.select(*self._change_id), self._change_id, "left_anti"
        )

    def _ticked_versions(self, changes: DataFrame, **options) -> DataFrame:
        layout = replace(self.layout, order=(OPENED_TICK, *self.layout.order))
        versions = apply_changes(changes, layout, closed_by=CLOSED_TICK, **options)
        return versions.withColumn(CLOSED_TICK, F.col(CLOSED_TICK)[OPENED_TICK])

    def _wind_back(
        self,
        base: Snapshot,
        journal: Snapshot,
        checkpoint: JournalCheckpoint,
        late_changes: DataFrame,
        extent: Extent,
        metrics: Mapping[str, int] | None,
        progress: dict,
    ) -> Snapshot:
        keys = self.layout.identity
        is_truncate = self.layout.has("t")
        rollback_ticks = (
            late_changes.filter(~is_truncate)
            .groupBy(*keys)
            .agg(F.min(OPENED_TICK).alias("_since"))
        )
        key_filter = F.lit(True) if extent.truncates else base.key_filter(late_changes)

        def filter_affected(df: DataFrame, condition: Column) -> DataFrame:
            """Filter rows by a condition on ``_since``, the tick to which their key is rolled back."""
            how = "left" if extent.truncates else "inner"
            if extent.changes <= MAX_BROADCAST_KEYS:
                df = join_by_key(df, F.broadcast(rollback_ticks), keys, how)
            else:
                df = join_salted(df, rollback_ticks, keys, self.layout.order, how)
            return df.withColumn(
                "_since", F.least("_since", F.lit(extent.first_truncate))
            ).filter(condition)

        recently_closed = F.expr(
            f"{CLOSED_TICK} >= {extent.first[0]} AND closed_commit > {checkpoint.sealed_commit}"
        )
        versions = base.live_rows(where=key_filter).union(
            base.settled_rows().filter(recently_closed & key_filter)
        )
        affected = filter_affected(
            versions, F.expr(f"is_current OR {CLOSED_TICK} >= _since")
        )
        entries = journal.written_since(checkpoint.sealed_journal).filter(
            F.col(OPENED_TICK) >= extent.first[0]
        )
        to_replay = filter_affected(
            entries.filter(~is_truncate & key_filter),
            F.expr(f"{OPENED_TICK} >= _since"),
        ).drop("_since")
        to_replay = to_replay.union(entries.filter(is_truncate))

        with cached(affected), cached(to_replay):
            was_open = F.expr(
                f"opened_commit <= {checkpoint.sealed_commit} OR {OPENED_TICK} < _since"
            )
            affected_count, open_count, closed_count = affected.agg(
                F.count("*"), F.count_if(was_open), F.count_if(~F.col("is_current"))
            ).first()
            counts = count_changes(to_replay, self.layout)
            open_versions = affected.filter(was_open).drop("closed_commit", CLOSED_TICK)
            merged = self._ticked_versions(
                to_replay,
                open_versions=open_versions,
                open_from="_since",
                counts=counts,
                open_count=open_count,
            )
            merged, options = self._stamped(
                base,
                merged,
                {**(metrics or {}), "rows_rewound": affected_count},
                progress,
            )
            # Record net counts so that the metrics of all commits still sum to the table totals.
            options["metrics"]["rows_opened"] -= affected_count - open_count
            options["metrics"]["rows_closed"] -= closed_count
            options["withdrawn"] = affected.filter("NOT is_current").select(
                *keys, CLOSED_TICK, "closed_commit"
            )
            options["expected_rows"] = counts.changes + open_count
            if extent.truncates:
                return base.replace_live(merged, "wind back", **options)
            return base.upsert(
                merged, "wind back", removed=affected.filter("is_current"), **options
            )
