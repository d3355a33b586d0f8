"""SCD Type 2 history: every version of every row, with its validity interval.

The rules, for a change at time ``t``:

========  ==========================================================
c, r      opens a version at ``t`` unless the key has an open one
u         closes the key's open versions at ``t`` and opens one
d         closes the key's open versions at ``t``
t         closes the open versions of every key at ``t``
========  ==========================================================

A key is live after ``c``, ``r`` or ``u`` even if that change was a no-op. The previous change therefore determines
whether a change opens a version, and the next update, delete or truncate closes it. One ordered scan per key finds
both, and the whole log is shuffled once.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.functions.search import SortedRows
from rowtrail.functions.widening import union_widened
from rowtrail.operators.changes import (
    ChangeCounts,
    ChangeLayout,
    as_open_versions,
    count_changes,
    get_latest_per_operation,
)
from rowtrail.operators.ordered import Ordering, after, before

MAX_LISTED_TRUNCATES = 10_000

# Existing open versions have no log position, so they sort first. The tie-breaker only lets them be split into slices.
_TIMELINE_ORDER = ("_position", "_tie_break")
_CLOSING_EXPR = "named_struct('position', _position, 'time', valid_from)"


def apply_changes(
    changes: DataFrame,
    layout: ChangeLayout,
    open_versions: DataFrame | None = None,
    *,
    counts: ChangeCounts | None = None,
    open_count: int | None = None,
    closed_by: str | None = None,
    open_from: str | None = None,
) -> DataFrame:
    """Apply a change log to the open versions of an SCD2 history, or to an empty history.

    Returns the existing versions, closed where applicable, and the new versions opened by the log. Timestamps are
    copied unchanged, so out-of-order timestamps produce an inverted interval. Changes that fail
    ``ChangeLayout.is_usable`` are ignored. ``changes`` is read more than once, so cache it if it is expensive.

    Passing ``counts`` or ``open_count`` saves one pass each. ``closed_by`` names an output column for the log position
    of the change that closed each version. ``open_from`` names a column of ``open_versions`` that holds the leading
    field of the log position; truncates before that position do not close the version.
    """
    counts = counts or count_changes(changes, layout)
    if open_count is None:
        open_count = 0 if open_versions is None else open_versions.count()
    if open_from:
        start_position = F.col(open_from).alias(
            "_batch" if layout.phase_batch else layout.order[0]
        )
        open_versions = open_versions.withColumn(
            "_position", F.struct(start_position)
        ).drop(open_from)
    row_count = counts.changes + open_count
    usable_changes = changes.filter(layout.is_usable())
    row_changes = usable_changes.filter(~layout.has("t"))
    timeline = _build_timeline(row_changes, layout, open_versions)
    output_columns = [
        name
        for name in timeline.columns
        if name not in ("_operation", *_TIMELINE_ORDER)
    ]

    if counts.changes == counts.truncates:
        # There are no row-level changes, so skip the per-key sort.
        with_truncate = _with_next_truncate(
            timeline, usable_changes, layout, counts.truncates, row_count
        )
        return _close_versions(
            with_truncate.withColumn("_next", F.lit(None)), output_columns, closed_by
        )

    ordering = Ordering.plan(timeline, layout.identity, _TIMELINE_ORDER, row_count)
    if layout.phase_batch:
        timeline = _build_timeline(
            get_latest_per_operation(row_changes, layout, layout.phase_batch),
            layout,
            open_versions,
        )
    elif ordering.has_large_ties:
        timeline = _build_timeline(
            row_changes.dropDuplicates([*layout.identity, *layout.order]),
            layout,
            open_versions,
        )
    with_truncate = _with_next_truncate(
        timeline, usable_changes, layout, counts.truncates, row_count
    )
    return _close_versions(
        _filter_opening_rows(with_truncate, ordering, layout), output_columns, closed_by
    )


def _build_timeline(
    changes: DataFrame, layout: ChangeLayout, open_versions: DataFrame | None = None
) -> DataFrame:
    """Convert changes to candidate versions with log positions, and add the open versions, which sort first."""
    position_fields = [f"`{name}`" for name in layout.order]
    if layout.phase_batch:
        phase_expr = f"CASE `{layout.operation}` WHEN 't' THEN 0 WHEN 'u' THEN 1 WHEN 'd' THEN 2 ELSE 3 END"
        position_fields = [
            f"`{layout.phase_batch}` AS _batch",
            f"{phase_expr} AS _phase",
            *position_fields,
        ]
    events = changes.selectExpr(
        *(f"`{name}`" for name in layout.kept_columns(changes)),
        f"`{layout.time}` AS valid_from",
        f"`{layout.operation}` AS _operation",
        f"struct({', '.join(position_fields)}) AS _position",
        "0 AS _tie_break",
    )
    if open_versions is None:
        return events
    tie_break_columns = ("valid_from", "opened_commit", *layout.order)
    tie_break = F.hash(
        *(name for name in open_versions.columns if name in tie_break_columns)
    )
    return union_widened(
        open_versions.withColumns(
            {"_operation": F.lit("open"), "_tie_break": tie_break}
        ),
        events,
    )


def _with_next_truncate(
    timeline: DataFrame,
    changes: DataFrame,
    layout: ChangeLayout,
    truncate_count: int,
    row_count: int,
) -> DataFrame:
    """Add ``_truncate``, the next truncate of the same table after each row.

    Up to ``MAX_LISTED_TRUNCATES`` truncates are collected into a sorted list that every task searches. Above that,
    they are unioned with the timeline and found with an ordered scan per table.
    """
    if not truncate_count:
        return timeline.withColumn(
            "_truncate", F.expr(f"IF(false, {_CLOSING_EXPR}, NULL)")
        )
    truncates = _build_timeline(changes.filter(layout.has("t")), layout)
    scope = layout.scope
    if truncate_count > MAX_LISTED_TRUNCATES:
        combined = union_widened(
            timeline, truncates.dropDuplicates([*scope, "_position"])
        )
        ordering = Ordering.plan(combined, scope, _TIMELINE_ORDER, row_count)
        scanned = ordering.scan(
            combined,
            _truncate=after(F.expr(f"IF(_operation = 't', {_CLOSING_EXPR}, NULL)")),
        )
        return scanned.filter("_operation != 't'")
    sorted_truncates = SortedRows.fetch(
        truncates.select(*scope, "_position", "valid_from"), MAX_LISTED_TRUNCATES
    )
    is_same_table = " AND ".join(
        ["_listed IS NOT NULL", *(f"_listed.`{name}` = `{name}`" for name in scope)]
    )
    closing_expr = (
        "named_struct('position', _listed._position, 'time', _listed.valid_from)"
    )
    return (
        sorted_truncates.with_rank(timeline, "_passed")
        .withColumn("_listed", sorted_truncates.at(F.col("_passed")))
        .withColumn("_truncate", F.expr(f"IF({is_same_table}, {closing_expr}, NULL)"))
    )


def _filter_opening_rows(
    timeline: DataFrame, ordering: Ordering, layout: ChangeLayout
) -> DataFrame:
    """Keep existing versions and changes that open one, adding ``_next``, the key's next update or delete."""
    scanned = ordering.scan(
        timeline,
        _previous=before(
            F.expr(
                "named_struct('is_live', _operation != 'd', 'truncate', _truncate.position)"
            )
        ),
        _next=after(F.expr(f"IF(_operation IN ('u', 'd'), {_CLOSING_EXPR}, NULL)")),
    ).withColumn(
        "_opens",
        # Only the last duplicate of an update applies. A duplicate insert is a no-op, like any insert on a live key.
        F.expr(
            """CASE _operation
                 WHEN 'open' THEN true
                 WHEN 'd' THEN false
                 WHEN 'u' THEN NOT _next.position <=> _position
                 ELSE NOT coalesce(_previous.is_live AND _previous.truncate <=> _truncate.position, false) END"""
        ),
    )
    if not layout.phase_batch:
        return scanned.filter("_opens")
    # A create and a snapshot read in the same phase apply independently: if the first opens a version, both do.
    last_opened_batch = before(
        F.expr("IF(_opens AND _operation IN ('c', 'r'), _position._batch, NULL)")
    )
    return ordering.scan(scanned, _opened_in=last_opened_batch).filter(
        "_opens OR _opened_in = _position._batch"
    )


def _close_versions(
    rows: DataFrame, output_columns: Sequence[str], closed_by: str | None
) -> DataFrame:
    """Close each version at the earlier of its ``_next`` change and its ``_truncate``, if it has either."""
    closing_expr = "least(_next, _truncate)"
    exprs = {name: f"`{name}`" for name in output_columns}
    exprs["valid_to"] = (
        f"coalesce({closing_expr}.time, {exprs.get('valid_to', 'NULL')})"
    )
    exprs["is_current"] = f"{closing_expr} IS NULL"
    exprs["processed_at"] = (
        f"IF(_operation = 'open', {exprs.get('processed_at', 'NULL')}, current_timestamp())"
    )
    if closed_by:
        exprs[closed_by] = f"{closing_expr}.position"
    return rows.selectExpr(*(f"{expr} AS `{name}`" for name, expr in exprs.items()))


def apply_snapshot(
    open_versions: DataFrame,
    dump: DataFrame,
    taken_at: datetime,
    order_by: Sequence[str],
) -> DataFrame:
    """Reconcile the open versions with ``dump``, a full snapshot of the source with one row per key.

    An open version that equals its snapshot row stays open; if several do, only the latest by ``order_by``. All others
    close at ``taken_at``, and each unmatched snapshot row opens a version. Returns the existing and the new versions.
    """
    snapshot_versions = as_open_versions(dump, F.lit(taken_at)).withColumn(
        "_from_dump", F.lit(True)
    )
    combined = union_widened(
        open_versions.withColumn("_from_dump", F.lit(False)), snapshot_versions
    )
    # The snapshot row sorts last among equal rows, so the version that stays open immediately precedes it.
    ordering = Ordering.plan(combined, dump.columns, ["_from_dump", *order_by])
    scanned = ordering.scan(
        combined, _stays=after("_from_dump"), _has_version=before(F.lit(True))
    )
    should_close = F.expr("NOT _from_dump AND NOT _stays <=> true")
    return (
        scanned.filter("NOT _from_dump OR _has_version IS NULL")
        .withColumns(
            {
                "valid_to": F.when(should_close, F.lit(taken_at)).otherwise(
                    F.col("valid_to")
                ),
                "is_current": ~should_close,
            }
        )
        .select(*combined.drop("_from_dump").columns)
    )
