"""Routing, staging and batch statistics for the flattened change log that feeds the merge step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.operators import change_audit, estimates
from rowtrail.operators.changes import route_changes, stage_changes
from rowtrail.operators.keyed import first_distinct_per_key
from rowtrail.plans.dataset import ATTRIBUTES, LOG_ORDER_LAYOUT, Dataset


def _read_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).read("customer_changes")


def route_operations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each change as a truncate, update, delete or insert, and drop all other rows."""
    routed = route_changes(_read_changes(spark, sf_dir), LOG_ORDER_LAYOUT)
    return routed.select("route", "batch_id", "seq", "id", "operation", "cdc_timestamp")


def stage_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the latest change per batch, customer and operation as an open SCD2 version."""
    staged = stage_changes(_read_changes(spark, sf_dir), LOG_ORDER_LAYOUT, "batch_id")
    metadata_columns = [
        "valid_from",
        "valid_to",
        "is_current",
        "cdc_timestamp",
        "kafka_timestamp",
        "processed_at",
    ]
    return staged.select(
        "seq", "batch_id", "operation", "id", *ATTRIBUTES, *metadata_columns
    )


def batch_operation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in each batch, per operation and in total."""
    return change_audit.count_operations(
        _read_changes(spark, sf_dir), "batch_id", "operation"
    )


def operation_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank operations by frequency across the entire change log."""
    return change_audit.rank_by_frequency(_read_changes(spark, sf_dir), "operation")


def batch_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five changes in each batch."""
    changes = _read_changes(spark, sf_dir).select(
        "batch_id", "seq", "id", "name", "email", "operation", "cdc_timestamp"
    )
    return first_distinct_per_key(changes, ["batch_id"], "seq", count=5)


def late_change_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find out-of-order changes that reached the broker after a newer change for the same customer."""
    late_changes = change_audit.find_out_of_order_changes(
        _read_changes(spark, sf_dir), LOG_ORDER_LAYOUT, "kafka_timestamp"
    )
    return late_changes.withColumn("overtaken_by", F.col("overtaken_by.seq"))


def approx_changed_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct customers changed per day and trailing week, which determines merge size."""
    changes = _read_changes(spark, sf_dir).filter(LOG_ORDER_LAYOUT.changes_a_row())
    daily_counts = estimates.approx_distinct_per_day(
        changes, "id", "kafka_timestamp", trailing_days=7
    )
    return daily_counts.toDF("day", "ids_day", "ids_week")


def approx_delivery_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 capture-to-broker lag per operation, in microseconds."""
    changes = _read_changes(spark, sf_dir).filter(
        "operation IS NOT NULL AND cdc_timestamp IS NOT NULL"
    )
    lag = F.unix_micros("kafka_timestamp") - F.unix_micros("cdc_timestamp")
    quantiles = estimates.approx_quantiles(
        changes, ["operation"], lag, percents=[50, 95, 99]
    )
    return quantiles.select(
        "operation", "percent", "row_count", F.col("quantile").alias("lag_us")
    )
