"""Stateful streaming jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtrail.functions.framing import hex_columns
from rowtrail.functions.times import utc_day
from rowtrail.plans.dataset import (
    ARRIVAL_STEPS,
    CUSTOMER_SPEC,
    LOG_ORDER_LAYOUT,
    POSITION_SCHEMA,
    Dataset,
)
from rowtrail.sources.replay import Replay
from rowtrail.sources.topics import MESSAGE_SCHEMA, POSITION_COLUMNS
from rowtrail.streaming.appends import FolderAppendJob
from rowtrail.streaming.copies import deduplicate
from rowtrail.streaming.live_counts import LiveCountsJob
from rowtrail.streaming.stateful import (
    EditSessionsJob,
    TombstoneMatchJob,
    create_latest_per_key_job,
    create_operation_windows_job,
)

BURST_GAP = timedelta(seconds=5)
BURST_SCHEMA = "id bigint, first_change timestamp, last_change timestamp, changes bigint, updates bigint"
TOMBSTONE_DEADLINE = timedelta(minutes=10)


def stream_drop_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream and append each change once, regardless of how late duplicates arrive."""
    data = Dataset(spark, sf_dir)
    raw_changes = data.stream("customer_changes").filter("operation IS NOT NULL")
    changes = raw_changes.select(*CUSTOMER_SPEC.fields, "operation", "cdc_timestamp")
    job = FolderAppendJob(
        deduplicate(changes, changes.columns),
        data.output("table"),
        data.output("checkpoint"),
    )
    job.catch_up()
    return job.read()


def stream_operation_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running change counts per operation in one-hour windows of capture time."""
    data = Dataset(spark, sf_dir)
    output_paths = data.output("table"), data.output("checkpoint")
    job = create_operation_windows_job(
        data.stream("customer_changes"),
        LOG_ORDER_LAYOUT,
        "kafka_timestamp",
        "1 hour",
        *output_paths,
    )
    job.catch_up()
    return job.table.read_as(
        "window_start timestamp, operation string, window_end timestamp, changes bigint, last_arrival timestamp"
    )


def stream_latest_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the latest message per application topic and key, treating tombstones as deletes."""
    data = Dataset(spark, sf_dir)
    job = create_latest_per_key_job(
        data.stream("app_topics"), data.output("table"), data.output("checkpoint")
    )
    job.catch_up()
    key, value = hex_columns()
    return job.table.read_as(MESSAGE_SCHEMA).select(
        "topic", key, *POSITION_COLUMNS, "kafka_timestamp", value
    )


def stream_edit_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find bursts of changes to the same customer, where per-batch deduplication would lose versions."""
    data = Dataset(spark, sf_dir)
    output_paths = data.output("table"), data.output("checkpoint")
    job = EditSessionsJob(
        data.stream("customer_changes"), LOG_ORDER_LAYOUT, BURST_GAP, *output_paths
    )
    job.catch_up()
    return job.table.read_as(BURST_SCHEMA).filter("changes >= 2")


def stream_delete_tombstone_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each delete on the change topic to the tombstone that followed within ten minutes, if any."""
    data = Dataset(spark, sf_dir)
    output_paths = data.output("table"), data.output("checkpoint")
    job = TombstoneMatchJob(
        data.change_topic.stream(spark),
        data.registry,
        "id bigint",
        TOMBSTONE_DEADLINE,
        *output_paths,
    )
    job.catch_up()
    return job.table.read_as(f"{POSITION_SCHEMA}, id bigint, tombstone_offset bigint")


def stream_signup_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count active customers per UTC signup date, starting from the source snapshot and updating as changes arrive."""
    data = Dataset(spark, sf_dir)
    replay = Replay.in_steps(data.read("customer_changes"), "batch_id", ARRIVAL_STEPS)
    output_paths = data.output("report"), data.output("checkpoint")
    job = LiveCountsJob(
        replay.stream(), LOG_ORDER_LAYOUT, utc_day("created_at"), *output_paths
    )
    job.load_snapshot(data.read("source_customers"))
    job.follow(replay)
    return job.read().toDF("signup_date", "customers")
