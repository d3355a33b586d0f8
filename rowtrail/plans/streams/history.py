"""Streaming jobs that maintain the customer history table."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.operators.changes import ChangeLayout
from rowtrail.operators.envelopes import (
    RowShape,
    flatten_changes,
    to_snapshot_envelopes,
)
from rowtrail.plans.dataset import (
    ARRIVAL_STEPS,
    AUDIT_SCHEMA,
    CAPTURED_TABLE,
    CHANGE_SUBJECT,
    CONTACT_SCHEMA,
    CUSTOMER_SPEC,
    CUSTOMER_CONTACT_SPEC,
    CUSTOMER_SCHEMA,
    DELIVERY_ORDER,
    SNAPSHOT_TAKEN_AT,
    LOG_ORDER_LAYOUT,
    POSITION_SCHEMA,
    VALIDITY_SCHEMA,
    VERSION_SCHEMA,
    Dataset,
)
from rowtrail.sources.capped import CappedTopic
from rowtrail.sources.replay import Replay
from rowtrail.sources.topics import ARRIVAL_ORDER
from rowtrail.streaming.delay import hold_out_latest_messages, measure_delay
from rowtrail.streaming.history import HistoryJob, TopicHistoryJob

DELIVERY_ORDER_LAYOUT = replace(LOG_ORDER_LAYOUT, order=DELIVERY_ORDER)
LATENCY_TARGET_SECONDS = 10
TIMED_DELIVERIES, MESSAGES_PER_DELIVERY = 3, 20
AUDITED_BATCH_SHARE = 0.4
AUDITED_METRICS = (
    "messages",
    "successes",
    "errors",
    "rows_opened",
    "rows_closed",
    "rows_rewound",
)


def stream_topic_to_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job: stream framed change messages into the SCD2 history, quarantining any that fail to decode."""
    data = Dataset(spark, sf_dir)
    job = _create_topic_job(
        data,
        data.change_topic.stream(spark),
        CUSTOMER_SPEC,
        quarantine=data.output("quarantine"),
    )
    job.catch_up()
    return job.table.read_as(
        f"{POSITION_SCHEMA}, {CUSTOMER_SCHEMA}, {VALIDITY_SCHEMA}, {AUDIT_SCHEMA}"
    )


def stream_topic_to_history_phased(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job in phases: deduplicate each 5-second window, then apply truncates, updates, deletes, inserts."""
    data = Dataset(spark, sf_dir)
    job = _create_topic_job(
        data, data.change_topic.stream(spark), CUSTOMER_CONTACT_SPEC, phased=True
    )
    job.catch_up()
    return job.table.read_as(f"{POSITION_SCHEMA}, {CONTACT_SCHEMA}, {VALIDITY_SCHEMA}")


def history_evolving_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job with schema evolution: the history keeps every column the source adds, widens or drops."""
    data = Dataset(spark, sf_dir)
    job = _create_topic_job(
        data, data.change_topic.stream(spark), replace(CUSTOMER_SPEC, fields=None)
    )
    job.catch_up()
    source_rows = job.changes_of(job.source).drop(
        "operation", "cdc_timestamp", "failure", *ARRIVAL_ORDER
    )
    return job.table.read_as(
        f"{POSITION_SCHEMA}, {source_rows.schema.toDDL()}, {VALIDITY_SCHEMA}"
    )


def batch_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job on a rate-limited topic and return the message, decoding and merge metrics of each batch."""
    data = Dataset(spark, sf_dir)
    max_batch_size = max(
        math.ceil(AUDITED_BATCH_SHARE * data.change_topic.read(spark).count()), 1
    )
    job = _create_topic_job(
        data, CappedTopic(spark, data.change_topic, max_batch_size), CUSTOMER_SPEC
    )
    job.catch_up()
    metrics = [
        F.coalesce(F.col("metrics")[name], F.lit(0)).alias(name)
        for name in AUDITED_METRICS
    ]
    return job.table.commits().select("version", "committed_at", "operation", *metrics)


def stream_insert_to_table_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the latency until a few new changes are readable in the preloaded history, using the default trigger."""
    data = Dataset(spark, sf_dir)
    messages, held_out = hold_out_latest_messages(
        spark, data.change_topic, TIMED_DELIVERIES, MESSAGES_PER_DELIVERY
    )
    latencies = measure_delay(
        _create_topic_job(data, messages, CUSTOMER_SPEC), held_out
    )
    return latencies.withColumn(
        "within_target", F.col("delay_seconds") <= LATENCY_TARGET_SECONDS
    )


def stream_history_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream changes into the existing history, stop midway, and resume from the checkpoint with a new job."""
    data = Dataset(spark, sf_dir)
    replay = Replay.in_steps(data.read("customer_changes"), "seq", 2)
    initial_job = _create_change_log_job(data, replay.stream())
    initial_job.table.adopt(data.read("customer_history"))
    if replay.pending:
        replay.deliver()
        # The first micro-batch starts immediately. The job stops well before the next trigger, leaving the rest unread.
        with initial_job.start(trigger="1 hour"):
            initial_job.wait_for_batch()
            if replay.pending:
                replay.deliver()

    resumed_job = _create_change_log_job(data, replay.stream())
    resumed_job.catch_up()
    return resumed_job.table.read_as(VERSION_SCHEMA)


def stream_history_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the change log into a history table, then restart without the checkpoint. The replay is idempotent."""
    data = Dataset(spark, sf_dir)
    job = _create_change_log_job(data, data.stream("customer_changes"))
    job.catch_up()
    job.restart(trigger=None).wait()
    return job.table.read_as(VERSION_SCHEMA)


def snapshot_then_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start CDC on a populated table: load its initial snapshot as the first commit, then stream the changes."""
    data = Dataset(spark, sf_dir)
    snapshot = flatten_changes(
        to_snapshot_envelopes(
            data.read("source_customers"), *CAPTURED_TABLE, SNAPSHOT_TAKEN_AT
        ),
        CUSTOMER_SPEC,
    )
    job = _create_change_log_job(data, data.stream("customer_changes"))
    job.load_snapshot(snapshot)
    job.catch_up()
    return job.table.read_as(VERSION_SCHEMA)


def stream_history_late_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the history in log order, correcting stored versions when changes arrive late."""
    data = Dataset(spark, sf_dir)
    replay = Replay.in_steps(data.read("customer_changes"), "batch_id", ARRIVAL_STEPS)
    job = _create_change_log_job(data, replay.stream(), LOG_ORDER_LAYOUT)
    job.follow(replay)
    return job.table.read_as(VERSION_SCHEMA)


def _create_topic_job(
    data: Dataset, messages: DataFrame | CappedTopic, row_spec: RowShape, **options
) -> TopicHistoryJob:
    registry_path = data.location("schema_registry")
    table_path = data.output("history")
    checkpoint_path = data.output("checkpoint")
    return TopicHistoryJob(
        messages,
        registry_path,
        CHANGE_SUBJECT,
        row_spec,
        table_path,
        checkpoint_path,
        **options,
    )


def _create_change_log_job(
    data: Dataset, changes: DataFrame, layout: ChangeLayout = DELIVERY_ORDER_LAYOUT
) -> HistoryJob:
    return HistoryJob(
        changes, layout, data.output("history"), data.output("checkpoint")
    )
