"""The main streaming job: merges a CDC stream into an SCD Type 2 history table, one micro-batch at a time."""

import logging
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtrail.functions.times import MICROS_PER_SECOND, time_bucket_index
from rowtrail.functions.widening import conform_to_schema
from rowtrail.operators.changes import ChangeLayout, Extent
from rowtrail.operators.envelopes import RowShape, decode_changes
from rowtrail.session import cached
from rowtrail.sources.capped import CappedTopic
from rowtrail.sources.lease import holding_lease
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.topics import ARRIVAL_ORDER, MESSAGE_KEY, MESSAGE_SCHEMA
from rowtrail.streaming.job import DEFAULT_TRIGGER, MicroBatch, MicroBatchJob
from rowtrail.streaming.report import BatchReport
from rowtrail.tables.journaled import JournaledHistory
from rowtrail.tables.versioned import Table, WrongTable

log = logging.getLogger(__name__)

PHASE_SLOT = 5 * MICROS_PER_SECOND


class HistoryJob(MicroBatchJob):
    """Merges a stream of flattened changes into a history table, in the order defined by the layout.

    The table is the only state, and is independent of batch boundaries, arrival order and duplicate delivery. A job
    with a new checkpoint can therefore replay the entire log while readers continue to see the complete history.
    Every non-empty batch produces one commit with its metrics, even if it changes no row versions.
    """

    table: JournaledHistory

    def __init__(
        self,
        changes: DataFrame | CappedTopic,
        layout: ChangeLayout,
        table: str,
        checkpoint: str,
    ):
        super().__init__(
            changes, JournaledHistory(changes.sparkSession, table, layout), checkpoint
        )

    def load_snapshot(self, snapshot_df: DataFrame) -> None:
        """Bootstrap the table from the initial snapshot that precedes the log. No-op if the table exists."""
        if not self.table.latest().exists:
            empty_df = self.spark.createDataFrame([], self.source.schema)
            self.table.bootstrap(
                conform_to_schema(
                    snapshot_df, self.changes_of(empty_df).drop("failure").schema
                )
            )

    def restart(self, trigger: str | None = DEFAULT_TRIGGER) -> Self:
        """Stop the job, discard the checkpoint and replay the log from the beginning."""
        self.stop()
        return self.start(trigger, discard_checkpoint=True)

    def process(self, batch: MicroBatch) -> None:
        base = self.table.latest()
        if batch.is_in(base):
            return
        with cached(self.changes_of(batch.rows)) as changes:
            report = BatchReport.of(changes, self.table.layout)
            if not report.operations:
                return
            report.log(f"batch {batch.number}")
            if report.failures:
                self.keep_failures(batch, changes)
            flat_df = changes.drop("failure")
            self.table.absorb(
                flat_df,
                base=base,
                extent=report.extent,
                metrics=report.metrics,
                progress=batch.progress,
            )

    def changes_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the flattened changes in a source batch."""
        return batch_df

    def keep_failures(self, batch: MicroBatch, changes: DataFrame) -> None:
        """Store rows with a non-null ``failure``. By default they are only counted and logged."""


class TopicHistoryJob(HistoryJob):
    """Decodes a topic of framed CDC envelopes into a history table, ordered by broker timestamp, partition and offset.

    Args:
        messages: the topic as a stream, from ``Topic.stream`` or ``read_rate_limited_topic``.
        registry: the path of the schema registry table. It is reloaded for every batch, so new schema versions and
            their columns are picked up without a restart.
        subject: the registry subject of the envelopes.
        row_spec: the key and time fields of the source table.
        table, checkpoint: the paths of the history table and the job's checkpoint.
        quarantine: the path at which to store undecodable messages for ``reprocess_quarantine``.
        phased: reduce each 5-second bucket of broker time and apply it in phases: truncate, update, delete, insert.
            Do not change this setting for an existing table.
    """

    def __init__(
        self,
        messages: DataFrame | CappedTopic,
        registry: str,
        subject: str,
        row_spec: RowShape,
        table: str,
        checkpoint: str,
        *,
        quarantine: str | None = None,
        phased: bool = False,
    ):
        super().__init__(messages, topic_layout(row_spec, phased), table, checkpoint)
        self.registry = registry
        self.subject = subject
        self.shape = row_spec
        self.phased = phased
        self.quarantine = (
            Table(self.spark, quarantine, MESSAGE_KEY) if quarantine else None
        )

    def changes_of(self, batch_df: DataFrame) -> DataFrame:
        return _decode_topic_changes(
            batch_df, self.registry, self.subject, self.shape, self.phased
        )

    def keep_failures(self, batch: MicroBatch, changes: DataFrame) -> None:
        if self.quarantine:
            batch.upsert(self.quarantine, _select_failures(changes))


def reprocess_quarantine(
    spark: SparkSession,
    registry: str,
    subject: str,
    row_spec: RowShape,
    table: str,
    quarantine: str,
    phased: bool = False,
) -> int:
    """Retry decoding the messages quarantined by a ``TopicHistoryJob`` and return the number recovered.

    Recovered changes are merged at their original log position before they are removed from the quarantine, so
    rerunning is idempotent, even after an interruption. Fails while a running job holds the writer lease. Raises
    WrongTable if a rebuild or dump merge is newer than those changes; rebuild the table to recover them.
    """
    history = JournaledHistory(spark, table, topic_layout(row_spec, phased))
    quarantine_table = Table(spark, quarantine, MESSAGE_KEY)
    if not quarantine_table.latest().exists:
        return 0
    if not history.latest().exists:
        raise FileNotFoundError(f"there is no table at {table}")
    with holding_lease(history.root):
        quarantine_snapshot = quarantine_table.latest()
        messages = quarantine_snapshot.rows().select(
            *StructType.fromDDL(MESSAGE_SCHEMA).names
        )
        with cached(
            _decode_topic_changes(messages, registry, subject, row_spec, phased)
        ) as changes:
            recovered_count = changes.filter("failure IS NULL").count()
            if recovered_count:
                extent = Extent.of(changes, history.layout)
                if not history.can_place(extent):
                    raise WrongTable(
                        f"a rebuild or dump of {table} is newer than the recovered changes; rebuild it"
                    )
                history.absorb(
                    changes.drop("failure"),
                    extent=extent,
                    metrics={"recovered": recovered_count},
                )
                quarantine_snapshot.replace_live(
                    _select_failures(changes),
                    "recover",
                    metrics={"recovered": recovered_count},
                )
    log.info("recovered %d messages from %s", recovered_count, quarantine)
    return recovered_count


def topic_layout(row_spec: RowShape, phased: bool = False) -> ChangeLayout:
    return ChangeLayout(
        row_spec.keys, ARRIVAL_ORDER, phase_batch="_slot" if phased else None
    )


def _decode_topic_changes(
    messages: DataFrame, registry: str, subject: str, row_spec: RowShape, phased: bool
) -> DataFrame:
    changes = decode_changes(
        messages,
        SchemaRegistry.read(messages.sparkSession, registry),
        subject,
        row_spec,
    )
    return (
        changes.withColumn(
            "_slot", time_bucket_index("kafka_timestamp", PHASE_SLOT) * PHASE_SLOT
        )
        if phased
        else changes
    )


def _select_failures(changes: DataFrame) -> DataFrame:
    return changes.filter(F.isnotnull("failure")).select("failure.*")
