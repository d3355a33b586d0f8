"""Batch decoding without data loss: failed messages are stored in a quarantine table for reprocessing."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rowtrail.operators.decoding import decode, failures
from rowtrail.session import cached
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.topics import MESSAGE_KEY, MESSAGE_SCHEMA
from rowtrail.tables.versioned import Table

log = logging.getLogger(__name__)


class QuarantiningDecoder:
    """Writes decoded records to one table and failed messages, with their raw bytes, to another.

    Both are keyed by topic and position, and records are committed before their messages are removed from quarantine.
    Runs are therefore idempotent: a rerun, or a failure between the two commits, never loses or duplicates a message.
    """

    def __init__(
        self, spark: SparkSession, output: DataType | str, decoded: str, quarantine: str
    ):
        self.output = output
        self.decoded = Table(spark, decoded, MESSAGE_KEY)
        self.quarantine = Table(spark, quarantine, MESSAGE_KEY)

    def ingest(self, messages_df: DataFrame, registry: SchemaRegistry) -> None:
        """Decode messages and upsert each into the decoded or quarantine table. Tombstones are skipped."""
        decoded_df = decode(messages_df, registry, self.output)
        with cached(
            decoded_df.withColumn(
                "msg_value", F.expr("IF(error IS NULL, NULL, msg_value)")
            )
        ) as results_df:
            self._store(results_df, was_quarantined=False)
            snapshot = self.quarantine.latest().upsert(
                failures(results_df), metrics={"errors": F.count("*")}
            )
        log.info("quarantined %d messages", snapshot.commit.metrics["errors"])

    def reprocess(self, registry: SchemaRegistry) -> int:
        """Retry only the quarantined messages, move those that now decode to the decoded table, and return their count.

        Raises WrongTable if the decoded table is of a different type, such as a history table.
        """
        self.decoded.latest()
        quarantine_snapshot = self.quarantine.latest()
        if not quarantine_snapshot.exists:
            return 0
        messages_df = quarantine_snapshot.rows().select(
            *StructType.fromDDL(MESSAGE_SCHEMA).names
        )
        with cached(decode(messages_df, registry, self.output)) as results_df:
            recovered_count = results_df.filter("status = 'ok'").count()
            if recovered_count:
                self._store(results_df, was_quarantined=True)
                quarantine_snapshot.replace_live(
                    failures(results_df),
                    "reprocess",
                    metrics={"recovered": recovered_count},
                )
        log.info("recovered %d messages from %s", recovered_count, self.quarantine.root)
        return recovered_count

    def _store(self, results_df: DataFrame, was_quarantined: bool) -> None:
        records_df = results_df.filter("status = 'ok'").select(
            *MESSAGE_KEY,
            "kafka_timestamp",
            "record",
            F.lit(was_quarantined).alias("was_quarantined")
        )
        self.decoded.latest().upsert(records_df, metrics={"successes": F.count("*")})
