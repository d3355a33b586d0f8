"""Order-insensitive comparison of results."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def at(seconds):
    """Return the timestamp ``seconds`` after 2025-01-01 00:00 UTC."""
    return (
        None
        if seconds is None
        else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def frozen(value):
    if isinstance(value, dict):
        return tuple((name, frozen(item)) for name, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(frozen, value))
    return f"{value:.10g}" if isinstance(value, float) else value


def assert_same_rows(actual_df, expected, columns=None):
    """Assert that a DataFrame matches the expected dicts or tuples, ignoring row order.

    Compares ``columns`` if given, otherwise all columns except ``processed_at``.
    """
    columns = columns or [name for name in actual_df.columns if name != "processed_at"]
    actual_counts, expected_counts = (
        Counter(
            frozen(
                [row.get(name) for name in columns] if isinstance(row, dict) else row
            )
            for row in rows
        )
        for rows in (collect_rows(actual_df.select(*columns)), expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{columns}: {unexpected.total()} unexpected, such as {sorted(unexpected, key=str)[:3]}; "
        f"{missing.total()} missing, such as {sorted(missing, key=str)[:3]}"
    )
