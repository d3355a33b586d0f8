"""Column layout of flat change logs, and helpers to route, stage and count batches of changes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from rowtrail.operators.keyed import first_per_key

# Maps operation codes (truncate, update, delete, create, snapshot read) to routes, in merge phase order.
ROUTES = {"t": "truncate", "u": "update", "d": "delete", "c": "insert", "r": "insert"}
ROW_OPERATIONS = ("c", "r", "u", "d")
HISTORY_COLUMNS = {
    "valid_from",
    "valid_to",
    "is_current",
    "processed_at",
    "opened_commit",
    "closed_commit",
}
MIN_POSITION = -(2**63) + 1


@dataclass(frozen=True)
class ChangeLayout:
    """Column mapping for a flat change log.

    Attributes:
        keys: Columns that identify a source row.
        order: Columns that define log order. Changes with the same key and order values are duplicates and count once.
        time: Change timestamp column, used for ``valid_from`` and ``valid_to``.
        operation: Operation code column.
        attributes: Additional columns stored with each version. Defaults to all except the operation.
        scope: Columns that identify the source table in a multi-table log. A truncate affects only its own table.
        phase_batch: Optional batch column. If set, each batch is deduplicated to the latest change per key and
            operation and applied in fixed phases (truncate, update, delete, insert) instead of in log order.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    time: str = "cdc_timestamp"
    operation: str = "operation"
    attributes: tuple[str, ...] | None = None
    scope: tuple[str, ...] = ()
    phase_batch: str | None = None

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that identify a source row across all tables in the log."""
        return (*self.scope, *self.keys)

    @property
    def position_columns(self) -> tuple[str, ...]:
        return (self.phase_batch, *self.order) if self.phase_batch else self.order

    def kept_columns(self, changes_df: DataFrame) -> list[str]:
        """Return the columns copied from a change to the version it opens."""
        if self.attributes is None:
            columns = [
                name
                for name in changes_df.columns
                if name not in (self.operation, self.phase_batch)
            ]
        else:
            columns = list(
                dict.fromkeys((*self.order, *self.identity, *self.attributes))
            )
        if conflicting_columns := sorted(HISTORY_COLUMNS.intersection(columns)):
            raise ValueError(
                f"rename the columns {conflicting_columns}: a history has its own by those names"
            )
        return columns

    def position(self, changes_df: DataFrame) -> Column:
        """Return the log position as an integer array: the batch if phased, then the order columns, nulls first."""

        def to_integer(name: str) -> Column:
            dtype = changes_df.schema[name].dataType
            if not isinstance(dtype, (IntegralType, TimestampType)):
                raise TypeError(
                    f"a log position is made of integers and timestamps, but {name} is {dtype.typeName()}"
                )
            value = (
                F.unix_micros(f"`{name}`")
                if isinstance(dtype, TimestampType)
                else F.col(f"`{name}`")
            )
            return F.coalesce(value, F.lit(MIN_POSITION))

        return F.array(*map(to_integer, self.position_columns))

    def has(self, *codes: str) -> Column:
        """Check whether a change has one of the given operation codes."""
        return F.expr(f"`{self.operation}` IN ({', '.join(map(repr, codes))})")

    def changes_a_row(self) -> Column:
        """Check whether a change is a create, snapshot read, update or delete with no null key columns."""
        return self.has(*ROW_OPERATIONS) & all_not_null(self.keys)

    def is_usable(self) -> Column:
        """Check whether a change is valid for a history table: a truncate or row change with a timestamp and scope."""
        return (self.has("t") | self.changes_a_row()) & all_not_null(
            (self.time, *self.scope)
        )


class ChangeCounts(NamedTuple):
    """The number of valid changes in a log, and how many of those are truncates."""

    changes: int
    truncates: int


class Extent(NamedTuple):
    """Statistics for a batch's valid changes: counts, min and max log positions, and the first truncate's position."""

    changes: int = 0
    truncates: int = 0
    first: list[int] | None = None
    last: list[int] | None = None
    first_truncate: int | None = None

    @classmethod
    def of(cls, changes_df: DataFrame, layout: ChangeLayout) -> "Extent":
        return cls(*changes_df.agg(*cls.aggregates(changes_df, layout)).first())

    @staticmethod
    def aggregates(changes_df: DataFrame, layout: ChangeLayout) -> list[Column]:
        position = F.when(layout.is_usable(), layout.position(changes_df))
        truncate_position = F.when(layout.has("t"), position[0])
        return [
            F.count(position),
            F.count(truncate_position),
            F.min(position),
            F.max(position),
            F.min(truncate_position),
        ]

    def plus(self, other: "Extent") -> "Extent":
        field_values = [
            [value for value in pair if value is not None] for pair in zip(self, other)
        ]
        return Extent(
            *(
                agg_fn(values) if values else None
                for agg_fn, values in zip((sum, sum, min, max, min), field_values)
            )
        )

    @property
    def counts(self) -> ChangeCounts:
        return ChangeCounts(self.changes, self.truncates)


def all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def count_changes(changes_df: DataFrame, layout: ChangeLayout) -> ChangeCounts:
    return ChangeCounts(
        *changes_df.filter(layout.is_usable())
        .agg(F.count("*"), F.count_if(layout.has("t")))
        .first()
    )


def route_changes(changes_df: DataFrame, layout: ChangeLayout) -> DataFrame:
    """Label each change with its ``route`` from ROUTES, and drop those with a null or unknown operation."""
    route_map = F.create_map(
        *(F.lit(value) for entry in ROUTES.items() for value in entry)
    )
    return changes_df.filter(layout.has(*ROUTES)).withColumn(
        "route", route_map[F.col(layout.operation)]
    )


def get_latest_per_operation(
    changes_df: DataFrame, layout: ChangeLayout, batch_column: str
) -> DataFrame:
    """Return the latest change per batch, key and operation, breaking timestamp ties by log order."""
    latest_first = [F.desc(name) for name in (layout.time, *layout.order)]
    row_changes_df = changes_df.filter(layout.has(*ROW_OPERATIONS))
    return first_per_key(
        row_changes_df, [batch_column, *layout.identity, layout.operation], latest_first
    )


def as_open_versions(df: DataFrame, valid_from: Column) -> DataFrame:
    """Add the SCD Type 2 validity and audit columns for a newly opened version."""
    return df.withColumns(
        {
            "valid_from": valid_from,
            "valid_to": F.when(F.lit(False), valid_from),
            "is_current": F.lit(True),
            "processed_at": F.current_timestamp(),
        }
    )


def stage_changes(
    changes_df: DataFrame, layout: ChangeLayout, batch_column: str
) -> DataFrame:
    """Stage each batch for the phased merge by deduplicating it and adding the columns of an open version."""
    return as_open_versions(
        get_latest_per_operation(changes_df, layout, batch_column), F.col(layout.time)
    )
