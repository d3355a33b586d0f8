"""Pushdown predicates that let a Parquet scan skip files and pages that cannot contain a batch's keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

MAX_RANGES = 32
MAX_LISTED_KEYS = 20_000


def build_range_predicate(rows: DataFrame, column: str) -> Column:
    """Build a predicate of at most MAX_RANGES ranges that covers every value of an integer or string column.

    Integers are split at their largest gaps and strings into equal-sized groups. More than MAX_LISTED_KEYS distinct
    values fall back to a single min/max range. For any other column type, the predicate is always true.
    """
    data_type = rows.schema[column].dataType
    key = F.col(f"`{column}`")
    if not isinstance(data_type, (IntegralType, StringType)):
        return F.lit(True)
    distinct_keys = rows.select(key).distinct().limit(MAX_LISTED_KEYS + 1).toArrow()[0]
    if len(distinct_keys) > MAX_LISTED_KEYS:
        return key.isNull() | key.between(*rows.agg(F.min(key), F.max(key)).first())
    values = sorted(distinct_keys.drop_null().to_pylist())
    candidate_splits = range(1, len(values))
    if isinstance(data_type, IntegralType):
        splits = sorted(
            sorted(candidate_splits, key=lambda i: values[i - 1] - values[i])[
                : MAX_RANGES - 1
            ]
        )
    else:
        splits = candidate_splits[:: len(values) // (MAX_RANGES - 1) + 1]
    bounds = zip([0, *splits], [*splits, len(values)]) if values else []
    predicate = key.isNull() if distinct_keys.null_count else F.lit(False)
    for start, stop in bounds:
        predicate |= key.between(values[start], values[stop - 1])
    return predicate
