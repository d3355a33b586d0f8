"""Rebuilds a history table by replaying an entire topic in source log sequence number (LSN) order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.operators.changes import ChangeLayout
from rowtrail.operators.envelopes import RowShape, decode_changes
from rowtrail.operators.keyed import first_per_key
from rowtrail.session import cached
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.scratch import materialize
from rowtrail.sources.topics import ARRIVAL_ORDER, MESSAGE_KEY
from rowtrail.streaming.history import topic_layout
from rowtrail.streaming.report import BatchReport
from rowtrail.tables.history import HistoryTable
from rowtrail.tables.journaled import JournaledHistory
from rowtrail.tables.versioned import Table


def rebuild_history(
    messages_df: DataFrame,
    registry: SchemaRegistry,
    subject: str,
    row_spec: RowShape,
    table_path: str,
    quarantine_path: str | None = None,
) -> HistoryTable:
    """Overwrite a history table by replaying a topic in ``source.lsn`` order.

    This reorders late-arriving changes and deduplicates redeliveries, keeping the first message per key and LSN.
    Undecodable messages are logged, counted in the commit metrics and written to ``quarantine_path``, if given. The
    commit records which messages were decoded, so a ``TopicHistoryJob`` on the same table applies exactly the rest.
    """
    spark = messages_df.sparkSession
    history = HistoryTable(
        spark, table_path, ChangeLayout(row_spec.keys, ("lsn", *ARRIVAL_ORDER))
    )
    # Fail fast on a wrong table type or an unregistered subject, before anything is overwritten.
    history.latest()
    registry.by_subject(subject)
    changes_df = materialize(
        decode_changes(messages_df, registry, subject, row_spec, with_lsn=True)
    )
    report = BatchReport.of(changes_df, topic_layout(row_spec))
    report.log("rebuild")
    if quarantine_path:
        failed_df = changes_df.filter("failure IS NOT NULL").select("failure.*")
        Table(spark, quarantine_path, MESSAGE_KEY).latest().overwrite(failed_df)

    progress = JournaledHistory(spark, table_path, topic_layout(row_spec)).new_journal(
        changes_df, report.extent
    )
    valid_df = changes_df.filter(history.layout.is_usable() & F.isnotnull("lsn")).drop(
        "failure"
    )
    with cached(
        first_per_key(valid_df, ["lsn", *row_spec.keys], ARRIVAL_ORDER)
    ) as deduplicated_df:
        history.rebuild(deduplicated_df, metrics=report.metrics, progress=progress)
    return history
