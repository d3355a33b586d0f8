"""Running aggregates per key that stay parallel under data skew.

A window partitioned by key sorts all rows of a key in one task. ``Ordering`` samples the data to find hot keys and
splits each of them into consecutive slices. The window then runs per slice, and a summary with one row per slice
propagates values across slice boundaries. Sampling affects only the split points; results are exact. Without hot
keys, the plan is a regular window.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtrail.functions.search import SortedRows

SLICE_ROWS_SETTING = "spark.rowtrail.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32
MAX_TESTED_VALUES = 256

_slice_columns = (f"_slice_{index}" for index in itertools.count())


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding or following rows with the same key.

    ``how`` is ``nearest``, ``min``, ``max`` or ``sum``. Nulls are ignored, and the current row is excluded.
    """

    how: str
    value: Column | str
    looks_ahead: bool

    def over(self, name: str, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the running aggregate of column ``name`` within one window partition."""
        if self.how == "nearest" and self.looks_ahead:
            return F.expr(f"lead(`{name}`) IGNORE NULLS").over(
                Window.partitionBy(*keys).orderBy(*order)
            )
        # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so reverse the sort order to look ahead.
        direction = F.desc if self.looks_ahead else F.asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        aggregate = (
            F.last(name, ignorenulls=True)
            if self.how == "nearest"
            else F.call_function(self.how, F.col(name))
        )
        return aggregate.over(window)

    def of_slice(self, name: str, sort_key: Column) -> Column:
        """Return the aggregate of column ``name`` over a whole slice."""
        if self.how != "nearest":
            return F.call_function(self.how, F.col(name))
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(name, F.when(F.isnotnull(name), sort_key))

    def combine(self, in_slice: Column, carryover: Column) -> Column:
        """Merge the aggregate within a row's slice with that of the preceding or following slices."""
        if self.how == "sum":
            return F.coalesce(in_slice + carryover, in_slice, carryover)
        return {"nearest": F.coalesce, "min": F.least, "max": F.greatest}[self.how](
            in_slice, carryover
        )


def before(value: Column | str, how: str = "nearest") -> RunningAggregate:
    """Define an aggregate over the preceding rows: the nearest non-null value, ``min``, ``max`` or ``sum``."""
    return RunningAggregate(how, value, looks_ahead=False)


def after(value: Column | str, how: str = "nearest") -> RunningAggregate:
    """Define an aggregate over the following rows: the nearest non-null value, ``min``, ``max`` or ``sum``."""
    return RunningAggregate(how, value, looks_ahead=True)


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first).

    ``cuts`` holds the split points for hot keys.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SortedRows | None = None
    slice_column: str = field(default_factory=lambda: next(_slice_columns))

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> "Ordering":
        """Choose split points by sampling the key and order columns of ``rows``.

        The result is valid for any DataFrame with those columns, so it can be planned on a cheap proxy for an
        expensive one. Pass ``row_count`` to skip the count; an upper bound is sufficient.
        """
        row_count = rows.count() if row_count is None else row_count
        configured_slice_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        slice_rows = max(configured_slice_rows, row_count // MAX_SLICES)
        if row_count <= slice_rows:
            return cls(tuple(keys), tuple(order))
        stride = min(slice_rows, SAMPLES_PER_SLICE)
        sample = rows.select(*keys, *order).sample(fraction=stride / slice_rows, seed=1)
        numbered = sample.withColumn(
            "_number", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        split_points = SortedRows.fetch(
            numbered.filter(F.col("_number") % stride == 0).drop("_number"),
            2 * MAX_SLICES,
        )
        if split_points is None:
            return cls.plan(
                rows, keys, order, 4 * max(row_count, slice_rows * MAX_SLICES)
            )
        return cls(
            tuple(keys), tuple(order), split_points if split_points.size else None
        )

    @property
    def has_large_ties(self) -> bool:
        """Whether more rows tie on the key and order columns than fit in a slice. Tied rows cannot be split."""
        return (
            self.cuts is not None
            and self.cuts.count_distinct((*self.keys, *self.order)) < self.cuts.size
        )

    def without_large_ties(self, rows: DataFrame) -> DataFrame:
        """Deduplicate only if tied rows exceed a slice, as it costs a shuffle. The scan must tolerate duplicates."""
        return (
            rows.dropDuplicates([*self.keys, *self.order])
            if self.has_large_ties
            else rows
        )

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate.

        The result may keep a helper column, which lets a subsequent scan reuse the same shuffle.
        """
        rows = rows.withColumns(
            {name: _to_column(agg.value) for name, agg in aggregates.items()}
        )
        if self.cuts is None:
            return _with_window_aggregates(rows, aggregates, self.keys, self.order)
        if self.slice_column not in rows.columns:
            rows = self.cuts.with_rank(
                rows, self.slice_column, where=self._key_may_be_cut()
            )
        slice_keys = (*self.keys, self.slice_column)
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        slice_summaries = (
            rows.filter(self._key_is_cut())
            .groupBy(*slice_keys)
            .agg(
                *(
                    agg.of_slice(name, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        # There are at most two slices per split point, so MAX_SLICES bounds the broadcast side of the join.
        carryover = _with_window_aggregates(
            slice_summaries, aggregates, self.keys, [self.slice_column]
        ).select(
            F.struct(*slice_keys).alias("_group"),
            F.struct(*aggregates).alias("_beyond"),
        )
        return (
            _with_window_aggregates(rows, aggregates, slice_keys, self.order)
            .join(
                F.broadcast(carryover), F.struct(*slice_keys) == F.col("_group"), "left"
            )
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col("_beyond")[name])
                    for name, agg in aggregates.items()
                }
            )
            .drop("_group", "_beyond")
        )

    def _key_may_be_cut(self) -> Column:
        """Build a cheap prefilter that skips the slice lookup for most keys that are not split."""
        predicate = F.lit(True)
        for key in self.keys:
            if self.cuts.count_distinct([key]) <= MAX_TESTED_VALUES:
                predicate &= F.isnull(key) | F.array_contains(
                    F.array_distinct(self.cuts.column(key)), F.col(key)
                )
        return predicate

    def _key_is_cut(self) -> Column:
        """Check whether a row's key matches the split point at either boundary of its slice."""

        def matches_split_key(split_index: Column) -> Column:
            matches = (
                F.get(self.cuts.column(key), split_index).eqNullSafe(F.col(key))
                for key in self.keys
            )
            return reduce(and_, matches, F.lit(True))

        slice_index = F.col(self.slice_column)
        return self._key_may_be_cut() & (
            matches_split_key(slice_index - 1) | matches_split_key(slice_index)
        )


def _with_window_aggregates(
    rows: DataFrame,
    aggregates: dict[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    return rows.withColumns(
        {name: agg.over(name, keys, order) for name, agg in aggregates.items()}
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
