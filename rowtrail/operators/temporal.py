"""Temporal joins from events to the current or point-in-time version in an SCD2 history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.functions.intervals import enclosing_cells, end_micros, decompose_interval
from rowtrail.functions.ranges import build_range_predicate
from rowtrail.operators.changes import all_not_null
from rowtrail.operators.keyed import first_per_key, join_by_key
from rowtrail.operators.lookups import join_salted
from rowtrail.operators.ordered import Ordering, after, before
from rowtrail.sources.scratch import materialize_and_count


def join_current(
    events: DataFrame,
    history: DataFrame,
    on: Mapping[str, str],
    columns: Sequence[str],
    order_by: Sequence[str],
    event_id_columns: Sequence[str],
) -> DataFrame:
    """Add ``version``, a struct with the ``columns`` of the key's open version, or null if it has none.

    ``on`` maps event columns to the history's key columns. If a key has several open versions, the latest by
    ``order_by`` is used. Only keys present in ``events`` are read and ranked, and the join is salted by
    ``event_id_columns`` to handle skew from hot or null keys.
    """
    keys = list(on.values())
    event_keys = events.select(
        *(F.col(name).alias(key) for name, key in on.items())
    ).distinct()
    pruned_history = history.filter(
        F.col("is_current") & build_range_predicate(event_keys, keys[0])
    )
    open_versions = pruned_history.join(event_keys, keys, "left_semi")
    current = first_per_key(open_versions, keys, [F.desc(name) for name in order_by])
    lookup = current.select(
        *(F.col(key).alias(name) for name, key in on.items()),
        F.struct(*columns).alias("version"),
    )
    return join_salted(events, lookup, list(on), event_id_columns)


def join_as_of(
    events: DataFrame,
    history: DataFrame,
    on: Mapping[str, str],
    time_column: str,
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``version``, a struct with the ``columns`` of the version valid at each event's ``time_column``, or null.

    If versions overlap, the latest by ``valid_from`` and then ``order_by`` is used. Events and versions are sorted
    into one timeline per key, which avoids a join explosion on keys that have many of both.
    """
    keys = list(on)
    # Only events have a tie-breaker, so they sort after the versions that start at the same timestamp.
    probes = events.withColumns(
        {
            "_at": F.unix_micros(time_column),
            "_tie_break": F.monotonically_increasing_id(),
        }
    )
    versions = _validity_intervals(history, on, columns, order_by)
    timeline, row_count = materialize_and_count(
        probes.unionByName(versions, allowMissingColumns=True)
    )
    scanned = Ordering.plan(
        timeline, keys, ["_at", "_tie_break", "_rank"], row_count
    ).scan(
        timeline,
        _latest=before(F.expr("IF(_end IS NULL, NULL, struct(_end, _values))")),
        _reach=before("_end", "max"),
        _next_end=after("_end"),
    )

    # An event needs a fallback lookup (_is_hidden) if the most recently started version has ended while an older one
    # is still valid. Only versions that end later than the next version are candidates. Neither case occurs in a
    # history without overlaps.
    flagged, fallback_count = materialize_and_count(
        scanned.filter("_end IS NULL OR _next_end < _end").select(
            *timeline.columns,
            F.expr("IF(_latest._end > _at, _latest._values, NULL)").alias("version"),
            F.expr(
                "_end IS NULL AND coalesce(_latest._end <= _at AND _reach > _at, false)"
            ).alias("_is_hidden"),
        ),
        "_is_hidden",
    )
    resolved = flagged.filter("_end IS NULL AND NOT _is_hidden").select(
        *events.columns, "version"
    )
    if not fallback_count:
        return resolved
    unresolved = flagged.filter("_is_hidden").drop("version")
    fallback = _latest_covering_version(
        unresolved.select(*keys, "_at").distinct(),
        flagged.filter("_end IS NOT NULL"),
        keys,
    )
    return resolved.union(
        join_by_key(unresolved, fallback, [*keys, "_at"]).select(
            *events.columns, "version"
        )
    )


def _validity_intervals(
    history: DataFrame,
    on: Mapping[str, str],
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return non-empty validity intervals as ``[_at, _end)`` in microseconds, with keys renamed to match the events."""
    is_non_empty = F.expr("valid_to IS NULL OR valid_to > valid_from")
    return history.filter(
        all_not_null([*on.values(), "valid_from"]) & is_non_empty
    ).select(
        *(F.col(key).alias(name) for name, key in on.items()),
        F.unix_micros("valid_from").alias("_at"),
        F.struct(*order_by).alias("_rank"),
        end_micros("valid_to").alias("_end"),
        F.struct(*columns).alias("_values"),
    )


def _latest_covering_version(
    event_times: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest version valid at each event time, pre-aggregating per cell to avoid a join explosion."""
    time_ranges = event_times.groupBy(*keys).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last")
    )
    candidates = join_by_key(
        versions, time_ranges, keys, "inner", F.expr("_at <= _last AND _end > _first")
    )
    cells = decompose_interval(
        F.greatest("_at", "_first"), F.least("_end", F.col("_last") + 1)
    )
    latest_per_cell = (
        candidates.withColumn("_cell", F.explode(cells))
        .groupBy(*keys, "_cell")
        .agg(
            F.expr("max_by(struct(_at, _rank, _values), struct(_at, _rank))").alias(
                "_best"
            )
        )
    )
    probes = event_times.withColumn("_cell", F.explode(enclosing_cells(F.col("_at"))))
    # Force a sort-merge join: Spark's size estimate ignores the rows added by explode, so a broadcast is unsafe.
    return (
        join_by_key(probes.hint("merge"), latest_per_cell, [*keys, "_cell"], "inner")
        .groupBy(*keys, "_at")
        .agg(
            F.expr("max_by(_best._values, struct(_best._at, _best._rank))").alias(
                "version"
            )
        )
    )
