"""Data quality checks and repairs for the customer history."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.operators import history_quality
from rowtrail.operators.lineage import group_linked_keys
from rowtrail.plans.dataset import LOG_ORDER_LAYOUT, VERSION_SCHEMA, Dataset
from rowtrail.tables.history import HistoryTable

CONTACT_COLUMNS = ("name", "email")


def source_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each customer's open version against a source snapshot."""
    data = Dataset(spark, sf_dir)
    return history_quality.reconcile_with_snapshot(
        data.read("customer_history"), data.read("source_customers"), ["id"]
    )


def history_integrity_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find versions that violate SCD2 invariants as a result of retries, late changes or a faulty initial load."""
    violations = history_quality.find_scd2_violations(
        Dataset(spark, sf_dir).read("customer_history"),
        ["id"],
        ["seq"],
        CONTACT_COLUMNS,
    )
    return violations.select("seq", "opened_commit", "problem", "id")


def history_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a repaired history in which a customer's versions never overlap and at most one is open."""
    data = Dataset(spark, sf_dir)
    repaired = HistoryTable(spark, data.output("repaired"), LOG_ORDER_LAYOUT)
    repaired.adopt(
        history_quality.repair_history(
            data.read("customer_history"), ["id"], ["seq"], CONTACT_COLUMNS
        )
    )
    return repaired.read_as(VERSION_SCHEMA)


def history_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the history by collapsing versions from updates that changed neither name nor email."""
    history = Dataset(spark, sf_dir).read("customer_history")
    return history_quality.compact_history(
        history, ["id"], ["seq", "opened_commit"], CONTACT_COLUMNS
    )


def email_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers that share an email over overlapping intervals, violating the source's unique constraint."""
    return history_quality.find_uniqueness_conflicts(
        Dataset(spark, sf_dir).read("customer_history"), "id", "email"
    )


def linked_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customer ids into identities by current and past emails, ignoring ASCII case and surrounding spaces."""
    normalized_email = F.nullif(
        F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase), F.lit("")
    )
    return group_linked_keys(
        Dataset(spark, sf_dir).read("customer_history"), "id", normalized_email
    )
