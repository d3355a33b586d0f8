"""Reports on the customer history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.functions.times import from_epoch_micros
from rowtrail.operators import history_reads
from rowtrail.operators.decoding import decode
from rowtrail.operators.temporal import join_as_of
from rowtrail.plans.dataset import ATTRIBUTES, Dataset
from rowtrail.sources.topics import POSITION_COLUMNS

AS_OF_INSTANT = datetime(2025, 2, 1, tzinfo=UTC)
SEARCHED_NAME = "John"
VERSION_ID = ("seq", "opened_commit")

# The last two sort keys mitigate skew: Spark can spread versions with the same signup time across several tasks.
SIGNUPS_SQL = """
    SELECT name, email,
           date_from_unix_date(CAST(floor(unix_seconds(created_at) / 86400) AS INT)) AS signup_date, created_at
    FROM customers
    ORDER BY created_at DESC NULLS LAST, seq, opened_commit
"""


def _read_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).read("customer_history")


def history_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total and open counts of versions and customers."""
    counts = history_reads.count_versions(_read_history(spark, sf_dir), ["id"])
    return counts.withColumnsRenamed(
        {"keys": "customers", "open_keys": "open_customers"}
    )


def history_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for id, name and email across all versions."""
    return history_reads.describe(_read_history(spark, sf_dir), ["id", "name", "email"])


def history_name_contains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the open and closed versions whose name contains SEARCHED_NAME (case-sensitive)."""
    matches = _read_history(spark, sf_dir).filter(F.col("name").contains(SEARCHED_NAME))
    return matches.select(
        *VERSION_ID, "id", *ATTRIBUTES, "valid_from", "valid_to", "is_current"
    )


def history_current_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current (open) customer versions."""
    return (
        _read_history(spark, sf_dir)
        .filter("is_current")
        .select(*VERSION_ID, "id", *ATTRIBUTES, "valid_from")
    )


def history_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the versions that were valid at AS_OF_INSTANT."""
    valid_versions = history_reads.as_of(_read_history(spark, sf_dir), AS_OF_INSTANT)
    return valid_versions.select(
        *VERSION_ID, "id", *ATTRIBUTES, "valid_from", "valid_to"
    )


def history_at_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the history as of its first commit and as of the midpoint of its commit log."""
    history = _read_history(spark, sf_dir)
    last_commit = history.agg(F.max("opened_commit")).first()[0] or 0
    snapshots = history_reads.as_of_commits(history, [0, last_commit // 2])
    return snapshots.select(
        "table_version",
        *VERSION_ID,
        "id",
        "name",
        "email",
        "valid_from",
        "valid_to",
        "is_current"
    )


def history_commit_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the history's commits with their timestamp, type and row counts."""
    return history_reads.build_commit_log(_read_history(spark, sf_dir))


def history_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the history's commits as a change feed of inserts, updates and deletes for downstream consumers."""
    feed = history_reads.build_change_feed(_read_history(spark, sf_dir), ["id"])
    return feed.select(
        *VERSION_ID, "change_type", "table_version", "changed_at", "id", "name", "email"
    )


def history_signups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the history as the temporary view ``customers`` and list signups by UTC date, newest first."""
    _read_history(spark, sf_dir).createOrReplaceTempView("customers")
    return spark.sql(SIGNUPS_SQL)


def history_latest_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten versions with the latest broker timestamps, as a data freshness check."""
    latest_versions = history_reads.latest(
        _read_history(spark, sf_dir), ["kafka_timestamp", *VERSION_ID], count=10
    )
    return latest_versions.select(
        "place", *VERSION_ID, "id", "name", "email", "is_current", "kafka_timestamp"
    )


def daily_live_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the active customers at the start of each day and the versions opened and closed that day."""
    daily_counts = history_reads.count_daily_active_keys(
        _read_history(spark, sf_dir), ["id"]
    )
    return daily_counts.withColumnRenamed("live_keys", "live_customers")


def events_point_in_time_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each application event with the customer's name and email as of the event time."""
    data = Dataset(spark, sf_dir)
    messages = data.app_topic("events-topic").read(spark)
    decoded = decode(
        messages,
        data.registry,
        "event_id bigint, customer_id bigint, occurred_at bigint",
        errors="skip",
    )
    events = decoded.select(*POSITION_COLUMNS, "record.*").withColumn(
        "occurred_at", from_epoch_micros(F.col("occurred_at"))
    )
    joined = join_as_of(
        events,
        _read_history(spark, sf_dir),
        {"customer_id": "id"},
        "occurred_at",
        ["seq", "name", "email"],
        VERSION_ID,
    )
    return joined.select(
        *events.columns,
        F.col("version.seq").alias("version_seq"),
        "version.name",
        "version.email"
    )
