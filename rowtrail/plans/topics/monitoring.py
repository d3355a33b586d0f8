"""Health and load metrics for the topics and for the streaming job that consumes the CDC topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rowtrail.functions.framing import hex_columns, to_lower_hex
from rowtrail.operators import offsets, topic_health
from rowtrail.operators.estimates import find_heavy_hitters
from rowtrail.operators.forecast import forecast_hourly_volume
from rowtrail.plans.dataset import Dataset
from rowtrail.sources.topics import POSITION_COLUMNS

REREAD_WEEK = (datetime(2025, 4, 14, tzinfo=UTC), datetime(2025, 4, 21, tzinfo=UTC))
TRAINING_PERIOD = (datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 2, 22, tzinfo=UTC))


def log_range_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-read the raw CDC messages consumed by one week's micro-batches."""
    dataset = Dataset(spark, sf_dir)
    messages = dataset.change_topic.read(
        spark, offsets.ranges_between(dataset.read("checkpoint_offsets"), *REREAD_WEEK)
    )
    return messages.select(*POSITION_COLUMNS, "kafka_timestamp", *hex_columns())


def schema_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the schema IDs used by each topic, including unregistered IDs."""
    dataset = Dataset(spark, sf_dir)
    return topic_health.summarize_schema_usage(
        dataset.read("customer_topic").union(dataset.read("app_topics")),
        dataset.registry,
    )


def field_drift_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile schema drift per application topic: when each field appeared and disappeared, and how often it is null."""
    dataset = Dataset(spark, sf_dir)
    return topic_health.profile_field_drift(
        dataset.read("app_topics"), dataset.registry
    )


def decode_batch_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, decoded and failed messages for each micro-batch in the offset log."""
    dataset = Dataset(spark, sf_dir)
    return topic_health.batch_decode_counts(
        dataset.read("customer_topic"),
        dataset.read("checkpoint_offsets"),
        dataset.registry,
    )


def decode_success_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the decode success rate over the last 20 non-empty micro-batches."""
    dataset = Dataset(spark, sf_dir)
    messages = dataset.read("customer_topic")
    offset_log = dataset.read("checkpoint_offsets")
    return topic_health.recent_success_rate(
        messages, offset_log, dataset.registry, batches=20
    )


def topic_offsets_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the streaming job's consumer lag for each partition of the CDC topic."""
    dataset = Dataset(spark, sf_dir)
    return offsets.compute_consumer_lag(
        dataset.read("customer_topic"), dataset.read("checkpoint_offsets")
    )


def offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset gaps in the CDC topic, which the streaming job silently skips."""
    return offsets.gaps(Dataset(spark, sf_dir).read("customer_topic"))


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of keyed CDC messages and will skew partitions and merges."""
    hot_keys = find_heavy_hitters(
        Dataset(spark, sf_dir).read("customer_topic"),
        to_lower_hex("msg_key"),
        share=0.01,
    )
    return hot_keys.toDF("key_hex", "messages", "keyed_messages")


def topic_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual hourly volume per application topic for the week after the training period."""
    messages = Dataset(spark, sf_dir).read("app_topics")
    return forecast_hourly_volume(
        messages, "topic", "kafka_timestamp", *TRAINING_PERIOD, horizon_hours=7 * 24
    )
