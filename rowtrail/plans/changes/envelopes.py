"""Capture-side jobs on CDC envelopes before serialization, and audits of their before and after images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.functions.framing import hex_columns
from rowtrail.jobs.publish import publish
from rowtrail.jobs.rebuild import rebuild_history
from rowtrail.operators import change_audit
from rowtrail.operators.envelopes import (
    TABLE_COLUMNS,
    capture_changes,
    changed_key,
    flatten_changes,
    to_snapshot_envelopes,
    table_columns,
)
from rowtrail.operators.lineage import resolve_key_lineage
from rowtrail.plans.dataset import (
    CAPTURED_TABLE,
    CHANGE_SUBJECT,
    CHANGE_TOPIC,
    CUSTOMER_SPEC,
    CUSTOMER_SCHEMA,
    SNAPSHOT_TAKEN_AT,
    TOPIC_PREFIX,
    VALIDITY_SCHEMA,
    Dataset,
)
from rowtrail.sources.topics import FolderTopic

PUBLISHED_PARTITIONS = 12


def snapshot_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customers that existed before capture began as snapshot envelopes with their target topic."""
    envelopes = to_snapshot_envelopes(
        Dataset(spark, sf_dir).read("source_customers"),
        *CAPTURED_TABLE,
        SNAPSHOT_TAKEN_AT,
    )
    routed = capture_changes(envelopes, [CAPTURED_TABLE], TOPIC_PREFIX)
    return routed.select(
        "after.id", "before", "after", "op", "ts_ms", *table_columns(), "topic"
    )


def capture_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter a multi-table change log to the captured table and add the target topic."""
    captured = capture_changes(
        Dataset(spark, sf_dir).read("change_envelopes"), [CAPTURED_TABLE], TOPIC_PREFIX
    )
    return captured.select("seq", "topic", "op", changed_key("id"))


def flatten_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each envelope into its key, new attribute values, operation and typed timestamps."""
    changes = flatten_changes(
        Dataset(spark, sf_dir).read("change_envelopes"),
        CUSTOMER_SPEC,
        keep=["seq", *table_columns()],
    )
    return changes.select(
        "seq", *TABLE_COLUMNS, *CUSTOMER_SPEC.fields, "operation", "cdc_timestamp"
    )


def publish_changes_to_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the captured table's changes to a topic using schema version 1 and return the hex-encoded messages."""
    messages = spark.read.parquet(_publish_changes(Dataset(spark, sf_dir)).location)
    return messages.select(
        "seq", F.isnull("msg_value").alias("is_tombstone"), "topic", *hex_columns()
    )


def capture_to_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline end to end: capture and publish the changes, then build the history table from the topic."""
    data = Dataset(spark, sf_dir)
    messages = _publish_changes(data).read(spark)
    history = rebuild_history(
        messages, data.registry, CHANGE_SUBJECT, CUSTOMER_SPEC, data.output("history")
    )
    return history.read_as(f"lsn bigint, {CUSTOMER_SCHEMA}, {VALIDITY_SCHEMA}")


def column_change_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the columns changed by each update, with their old and new values."""
    column_changes = change_audit.find_changed_columns(
        Dataset(spark, sf_dir).read("change_envelopes"), "seq", CUSTOMER_SPEC.keys
    )
    return column_changes.select(
        "seq", "column_name", *TABLE_COLUMNS, "id", "old_value", "new_value"
    )


def before_image_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find updates and deletes whose before-image name or email differs from the last logged value.

    A mismatch suggests that a change was lost.
    """
    mismatches = change_audit.find_before_image_mismatches(
        Dataset(spark, sf_dir).read("change_envelopes"), "seq", "id", ["name", "email"]
    )
    return mismatches.withColumnRenamed("previous", "previous_seq")


def capture_lag_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the lag between source commit and capture, per table and hour."""
    return change_audit.summarize_capture_lag(
        Dataset(spark, sf_dir).read("change_envelopes"), "seq"
    )


def key_change_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each primary key change to the row's final id and the number of hops to reach it."""
    key_changes = change_audit.find_key_changes(
        Dataset(spark, sf_dir).read("change_envelopes"), "seq", "id"
    )
    return resolve_key_lineage(key_changes, TABLE_COLUMNS, "seq")


def _publish_changes(data: Dataset) -> FolderTopic:
    source = (
        F.col("source").withField("lsn", F.col("seq")).withField("txId", F.col("tx_id"))
    )
    captured = capture_changes(
        data.read("change_envelopes"), [CAPTURED_TABLE], TOPIC_PREFIX
    ).withColumn("source", source)
    topic = FolderTopic(data.output("topic"), CHANGE_TOPIC)
    rejected = publish(
        captured,
        data.registry,
        topic,
        CUSTOMER_SPEC.keys,
        "seq",
        partitions=PUBLISHED_PARTITIONS,
        version=1,
    )
    rejected.write.parquet(data.output("rejected"))
    return topic
