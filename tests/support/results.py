"""Discover the built-in queries and validate them against their SQL or row-by-row reference implementations."""

from configparser import ConfigParser
from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from rowtrail.plans.catalog import discover_queries
from rowtrail.plans.dataset import TABLE_SCHEMAS
from rowtrail.plans.statements import get_duckdb_sql
from tests.support.compare import assert_same_rows
from tests.support.expected import Expected, expected_for

# Columns whose values depend on wall-clock time, message wording or micro-batch boundaries.
UNCHECKED_COLUMNS = {"processed_at", "error", "micro_batch", "record"}

EXACT_QUERIES = [
    query
    for name, query in discover_queries().items()
    if get_duckdb_sql(query) or hasattr(Expected, name)
]


def expected_schema(query_name):
    config = ConfigParser()
    config.read(Path(__file__).with_name("result_columns.ini"))
    return StructType.fromDDL(config["columns"][query_name])


def run_statement(statement, folder):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_query_matches_expected(spark, query, folder):
    result_df = query(spark, folder)
    assert (
        result_df.schema.simpleString()
        == expected_schema(query.__name__).simpleString()
    )
    if statement := get_duckdb_sql(query):
        expected = run_statement(statement, folder)
        assert result_df.columns == expected.column_names
        assert_same_rows(result_df, expected.to_pylist(), result_df.columns)
    else:
        checked_columns = [
            name for name in result_df.columns if name not in UNCHECKED_COLUMNS
        ]
        assert_same_rows(
            result_df, getattr(expected_for(folder), query.__name__)(), checked_columns
        )
    if "processed_at" in result_df.columns:
        assert result_df.filter("processed_at IS NULL").isEmpty()
    return result_df
