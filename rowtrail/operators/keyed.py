"""Per-key top-N selection and lookup joins that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtrail.sources.scratch import materialize

BUCKETS_PER_ROW = 16


def first_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    count: int = 1,
) -> DataFrame:
    """Return the first ``count`` rows for each key.

    Spark plans this pattern as a group limit before the shuffle, so each task sends at most ``count`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {count}").drop("_place")
    )


def first_distinct_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, count: int
) -> DataFrame:
    """Like ``first_per_key``, but deduplicated. A key's rows with equal ``order_col`` are assumed to be identical.

    The minima of ``count`` different hash buckets are distinct values, so the largest is an upper bound for the
    result. Only the few rows up to that bound are shuffled.
    """
    bucket = F.pmod(F.hash(order_col), F.lit(BUCKETS_PER_ROW * count))
    minima = first_per_key(
        df.groupBy(*keys, bucket).agg(F.min(order_col).alias("_bound")),
        keys,
        ["_bound"],
        count,
    )
    bounds = minima.groupBy(*keys).agg(
        F.when(F.count("*") == count, F.max("_bound")).alias("_bound")
    )
    is_within_bound = F.isnull("_bound") | (F.col(order_col) <= F.col("_bound"))
    candidates = join_by_key(
        df, materialize(bounds), keys, "left_semi", is_within_bound
    )
    return first_per_key(candidates.distinct(), keys, [order_col], count)


def join_by_key(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup with few rows per key using null-safe equality, keeping the key columns of ``df``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not true of
    a plain join against an aggregate on the same keys. The null-safe condition gives each side its own shuffle. If the
    result is grouped by the same keys again, Spark skips the skew optimization; use ``lookups.join_salted`` instead.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        F.expr(f"`{key}` <=> `{alias}`") for key, alias in key_aliases.items()
    ]
    join_condition = reduce(
        and_,
        (
            key_conditions
            if extra_condition is None
            else [*key_conditions, extra_condition]
        ),
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
