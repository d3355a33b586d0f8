"""Batch jobs that build the customer history table or merge changes into an existing one."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtrail.functions.widening import conform_to_schema
from rowtrail.jobs.export import export_version
from rowtrail.jobs.rebuild import rebuild_history
from rowtrail.operators.changes import ChangeCounts, ChangeLayout
from rowtrail.operators.envelopes import (
    TABLE_COLUMNS,
    flatten_changes,
    split_key_changes,
    table_columns,
)
from rowtrail.operators.scd2 import apply_changes
from rowtrail.plans.dataset import (
    AUDIT_SCHEMA,
    CHANGE_SUBJECT,
    CONTACT_SCHEMA,
    CUSTOMER_SPEC,
    CUSTOMER_SCHEMA,
    SNAPSHOT_TAKEN_AT,
    LOG_ORDER_LAYOUT,
    VALIDITY_SCHEMA,
    VERSION_SCHEMA,
    Dataset,
)
from rowtrail.tables.history import HistoryTable
from rowtrail.tables.mirror import upsert_mirror
from rowtrail.tables.versioned import Table

PHASED_LAYOUT = replace(LOG_ORDER_LAYOUT, phase_batch="batch_id")
IMPORTED_VERSION_SCHEMA = (
    f"seq bigint, opened_commit bigint, {CUSTOMER_SCHEMA}, {VALIDITY_SCHEMA}"
)
TABLE_VERSION_SCHEMA = f"seq bigint, source_schema string, source_table string, {CONTACT_SCHEMA}, {VALIDITY_SCHEMA}"
COMMIT_AUDIT_SCHEMA = "batch_id bigint, table_version bigint, total_rows bigint, open_rows bigint, rows_opened bigint, rows_closed bigint"


def scd2_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build every customer version and its validity interval by applying the full change log in log order."""
    versions = apply_changes(
        Dataset(spark, sf_dir).read("customer_changes"), LOG_ORDER_LAYOUT
    )
    return versions.select(*StructType.fromDDL(VERSION_SCHEMA).names)


def rebuild_history_from_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the history table from the raw topic in source order, correcting for late arrivals and redeliveries."""
    data = Dataset(spark, sf_dir)
    messages = data.change_topic.read(spark)
    history = rebuild_history(
        messages, data.registry, CHANGE_SUBJECT, CUSTOMER_SPEC, data.output("history")
    )
    return history.read_as(f"lsn bigint, {CUSTOMER_SCHEMA}, {VALIDITY_SCHEMA}")


def history_bootstrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a new history table from the first batch of changes."""
    data = Dataset(spark, sf_dir)
    changes = data.read("customer_changes")
    history = HistoryTable(spark, data.output("history"), LOG_ORDER_LAYOUT)
    history.bootstrap(
        changes.filter(
            F.col("batch_id") == F.lit(changes.agg(F.min("batch_id")).first()[0])
        )
    )
    return history.read_as(f"{VERSION_SCHEMA}, {AUDIT_SCHEMA}")


def history_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the existing history into a versioned table, then read the full table back by path."""
    data = Dataset(spark, sf_dir)
    _import_history(data, LOG_ORDER_LAYOUT)
    return Table(spark, data.output("history")).read_as(
        f"{IMPORTED_VERSION_SCHEMA}, {AUDIT_SCHEMA}"
    )


def scd2_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all updates as one batch: each customer's latest update closes its open versions and opens a new one."""
    return _merge_as_single_batch(Dataset(spark, sf_dir), "u").read_as(VERSION_SCHEMA)


def scd2_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all deletes as one batch: each customer's latest delete closes its open versions and adds no rows."""
    return _merge_as_single_batch(Dataset(spark, sf_dir), "d").read_as(
        IMPORTED_VERSION_SCHEMA
    )


def scd2_insert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all creates and snapshot reads as one batch, for customers without an open version."""
    return _merge_as_single_batch(Dataset(spark, sf_dir), "c", "r").read_as(
        VERSION_SCHEMA
    )


def scd2_truncate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all truncates as one batch: the first truncate closes every open version."""
    return _merge_as_single_batch(Dataset(spark, sf_dir), "t").read_as(
        IMPORTED_VERSION_SCHEMA
    )


def scd2_apply_phased(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge every batch into the existing history in fixed phases: truncate, update, delete, insert."""
    data = Dataset(spark, sf_dir)
    history = _import_history(data, PHASED_LAYOUT)
    history.merge(data.read("customer_changes"))
    return history.read_as(VERSION_SCHEMA)


def snapshot_diff_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff a full source snapshot against the history and merge the resulting inserts, updates and deletes."""
    data = Dataset(spark, sf_dir)
    history = _import_history(data, LOG_ORDER_LAYOUT)
    history.merge_dump(data.read("source_customers"), SNAPSHOT_TAKEN_AT)
    return history.read_as(VERSION_SCHEMA)


def multi_table_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD2 history of every table in a multi-table change log.

    Validity is based on source commit time, and a primary key change closes the old key's version. The output is
    partitioned by ``source_name``, so a filter on that column reads only one table's files.
    """
    data = Dataset(spark, sf_dir)
    envelopes = split_key_changes(data.read("change_envelopes"), CUSTOMER_SPEC.keys)
    changes = flatten_changes(
        envelopes,
        CUSTOMER_SPEC,
        keep=["seq", *table_columns()],
        time_field="source.ts_ms",
    )
    layout = ChangeLayout(
        CUSTOMER_SPEC.keys,
        ("seq",),
        attributes=("name", "email", "source_name"),
        scope=TABLE_COLUMNS,
    )
    history = HistoryTable(
        spark, data.output("histories"), layout, partition_by=["source_name"]
    )
    history.rebuild(changes.withColumn("source_name", F.concat_ws(".", *TABLE_COLUMNS)))
    return history.read_as(TABLE_VERSION_SCHEMA)


def current_state_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the change log into a current-state mirror of the source table."""
    data = Dataset(spark, sf_dir)
    mirror = Table(spark, data.output("mirror"), CUSTOMER_SPEC.keys)
    mirror.latest().overwrite(data.read("source_customers"), "load")
    updated = upsert_mirror(mirror, data.read("customer_changes"), LOG_ORDER_LAYOUT)
    return updated.rows().select(*CUSTOMER_SPEC.fields, F.col("seq").alias("last_seq"))


def time_travel_after_merges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Commit each batch separately, then join the row counts of every table version to its commit metrics."""
    history = _commit_each_batch(Dataset(spark, sf_dir))
    versions = [
        history.read(version).select(F.lit(version).alias("version"), "is_current")
        for version in range(history.latest().commit.version + 1)
    ]
    if not versions:
        return spark.createDataFrame([], COMMIT_AUDIT_SCHEMA)
    row_counts = (
        reduce(DataFrame.union, versions)
        .groupBy("version")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if("is_current").alias("open_rows"),
        )
    )
    return (
        history.commits()
        .join(row_counts, "version", "left")
        .selectExpr(
            "metrics['batch_id'] AS batch_id",
            "version AS table_version",
            "coalesce(total_rows, 0) AS total_rows",
            "coalesce(open_rows, 0) AS open_rows",
            "metrics['rows_opened'] AS rows_opened",
            "metrics['rows_closed'] AS rows_closed",
        )
    )


def export_history_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Commit each batch separately, export the first and latest table versions as plain Parquet, and read them back."""
    data = Dataset(spark, sf_dir)
    schema = StructType.fromDDL(
        f"table_version bigint, {VERSION_SCHEMA}, {AUDIT_SCHEMA}"
    )
    latest_version = _commit_each_batch(data).latest().commit.version
    if latest_version < 0:
        return spark.createDataFrame([], schema)

    def export_and_read(version: int) -> DataFrame:
        exported = export_version(
            spark, data.output("history"), data.output(f"export-{version}"), version
        )
        return conform_to_schema(
            exported.withColumn("table_version", F.lit(version)), schema
        )

    return reduce(DataFrame.union, map(export_and_read, {0, latest_version}))


def _commit_each_batch(data: Dataset) -> HistoryTable:
    changes = data.read("customer_changes")
    history = HistoryTable(data.spark, data.output("history"), LOG_ORDER_LAYOUT)
    is_usable = LOG_ORDER_LAYOUT.is_usable()
    batch_counts = changes.groupBy("batch_id").agg(
        F.count_if(is_usable), F.count_if(is_usable & LOG_ORDER_LAYOUT.has("t"))
    )
    for batch_id, *counts in batch_counts.orderBy("batch_id").toLocalIterator():
        batch = changes.filter(F.col("batch_id") == batch_id)
        history.merge(
            batch,
            counts=ChangeCounts(*counts),
            always_commit=True,
            metrics={"batch_id": batch_id},
        )
    return history


def _import_history(data: Dataset, layout: ChangeLayout) -> HistoryTable:
    history = HistoryTable(data.spark, data.output("history"), layout)
    history.adopt(data.read("customer_history"))
    return history


def _merge_as_single_batch(data: Dataset, *operations: str) -> HistoryTable:
    history = _import_history(data, PHASED_LAYOUT)
    history.merge(
        data.read("customer_changes")
        .filter(PHASED_LAYOUT.has(*operations))
        .withColumn("batch_id", F.lit(0))
    )
    return history
