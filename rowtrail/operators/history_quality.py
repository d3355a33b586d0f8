"""Data quality checks and repairs for an SCD Type 2 history.

``change_id_cols`` lists the columns that identify the change which opened a version, such as its log position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.functions.intervals import enclosing_cells, end_micros, decompose_interval
from rowtrail.operators.keyed import join_by_key
from rowtrail.operators.lookups import join_salted
from rowtrail.operators.ordered import Ordering, after, before
from rowtrail.operators.spans import merge_intervals
from rowtrail.sources.scratch import materialize, materialize_and_count


def find_scd2_violations(
    history: DataFrame,
    keys: Sequence[str],
    change_id_cols: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return one row per version and violated SCD Type 2 rule (``problem``). Valid versions produce no rows."""
    version_cols = [*change_id_cols, "opened_commit", *keys]
    versions = history.select(
        *version_cols,
        "valid_from",
        "valid_to",
        "is_current",
        _all_null(attributes).alias("_is_blank"),
    )
    open_flag = F.when(F.col("is_current"), True)
    scanned = Ordering.plan(
        versions, keys, ["valid_from", *change_id_cols, "opened_commit"]
    ).scan(
        versions,
        _reach=before(end_micros("valid_to"), "max"),
        _open_before=before(open_flag),
        _open_after=after(open_flag),
    )
    conditions = {
        "reversed": "valid_to < valid_from",
        "empty": "valid_to = valid_from",
        "flag_mismatch": "is_current != (valid_to IS NULL)",
        "several_open": "is_current AND coalesce(_open_before, _open_after)",
        "blank": "_is_blank",
        "overlap": "(valid_to IS NULL OR valid_to > valid_from) AND _reach > unix_micros(valid_from)",
    }
    failed_checks = F.array_compact(
        F.array(
            *(F.when(F.expr(condition), name) for name, condition in conditions.items())
        )
    )
    duplicates = join_by_key(
        versions,
        _find_duplicate_changes(history, change_id_cols),
        change_id_cols,
        "semi",
        F.expr("opened_commit > _first"),
    )
    violations = scanned.select(
        *version_cols, F.explode(failed_checks).alias("problem")
    )
    return violations.union(duplicates.select(*version_cols, F.lit("repeated_change")))


def _find_duplicate_changes(
    history: DataFrame, change_id_cols: Sequence[str]
) -> DataFrame:
    """Return the ``_first`` and ``_last`` commit of each change that was written by multiple commits.

    The result is materialized so that Spark knows its size and, if it is small, can join without shuffling the history.
    """
    first_commit = F.min("opened_commit").alias("_first")
    last_commit = F.max("opened_commit").alias("_last")
    return materialize(
        history.groupBy(*change_id_cols)
        .agg(first_commit, last_commit)
        .filter("_first < _last")
    )


def repair_history(
    history: DataFrame,
    keys: Sequence[str],
    change_id_cols: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Make each key's versions non-overlapping, with at most one open. The repair is idempotent.

    Versions whose attributes are all null are dropped, and changes are deduplicated by keeping the latest write. Each
    ``valid_to`` is then clamped between the version's own start and the start of the next version.
    """
    non_blank = history.filter(~_all_null(attributes))
    deduplicated = join_by_key(
        non_blank,
        _find_duplicate_changes(non_blank, change_id_cols),
        change_id_cols,
        "anti",
        F.expr("opened_commit < _last"),
    )
    scanned = Ordering.plan(history, keys, ["valid_from", *change_id_cols]).scan(
        deduplicated, _next_start=after("valid_from")
    )
    end = F.least("valid_to", "_next_start")
    repaired_cols = {
        "valid_to": F.when(end.isNotNull(), F.greatest(end, "valid_from")),
        "is_current": end.isNull(),
    }
    return scanned.withColumns(repaired_cols).select(*history.columns)


def compact_history(
    history: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Merge each run of contiguous versions with equal ``tracked_cols`` values, counting them in ``versions``.

    ``order_cols`` must uniquely order the versions of a key.
    """
    versions = history.select(
        *order_cols, *keys, *tracked_cols, "valid_from", "valid_to", "is_current"
    )
    start_state, end_state = (
        F.struct(*tracked_cols, F.col(bound).alias("_at"))
        for bound in ("valid_from", "valid_to")
    )
    ordering = Ordering.plan(versions, keys, order_cols)
    boundaries = (
        ordering.scan(
            versions,
            _previous=before(end_state),
            _next=after(start_state),
            _index=before(F.lit(1), "sum"),
        )
        .withColumns(
            {
                "_is_first": ~start_state.eqNullSafe(F.col("_previous")),
                "_is_last": ~end_state.eqNullSafe(F.col("_next")),
                "_edge": F.expr(
                    "struct(valid_to, is_current, coalesce(_index, 0) AS index)"
                ),
            }
        )
        .filter("_is_first OR _is_last")
    )
    runs = ordering.scan(boundaries, _last=after("_edge")).filter("_is_first")
    return runs.withColumn("_last", F.expr("IF(_is_last, _edge, _last)")).select(
        *order_cols,
        *keys,
        *tracked_cols,
        "valid_from",
        "_last.valid_to",
        "_last.is_current",
        F.expr("_last.index - _edge.index + 1").alias("versions"),
    )


def reconcile_with_snapshot(
    history: DataFrame, snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare the open versions with a source snapshot that has one row per key.

    Returns one row per key on either side, with ``open_rows``, the ``changed_columns`` and a ``status`` of
    ``missing``, ``extra``, ``several_open``, ``differs`` or ``match``.
    """
    attributes = [name for name in snapshot.columns if name not in keys]
    values = F.struct(*attributes)
    open_versions = history.filter("is_current")
    stored = open_versions.groupBy(*keys).agg(
        F.count("*").alias("_open"), F.first(values).alias("_stored")
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(F.expr(f"NOT _stored.`{name}` <=> _source.`{name}`"), name)
            for name in attributes
        ),
    )
    status = F.expr(
        """CASE WHEN _open IS NULL THEN 'missing' WHEN _source IS NULL THEN 'extra' WHEN _open > 1 THEN 'several_open'
                WHEN _stored != _source THEN 'differs' ELSE 'match' END"""
    )
    return stored.join(
        snapshot.select(*keys, values.alias("_source")), list(keys), "full"
    ).select(
        *keys,
        status.alias("status"),
        F.coalesce("_open", F.lit(0)).alias("open_rows"),
        F.when(status == "differs", changed_columns).alias("changed_columns"),
    )


def find_uniqueness_conflicts(history: DataFrame, key: str, column: str) -> DataFrame:
    """Find key pairs (``low_id``, ``high_id``) that shared a unique column's value, starting at ``conflict_from``.

    With a value's ownership intervals ranked by start time, each overlaps a contiguous range of later ranks. Ranges
    are joined to ranks on interval cells, so the work scales with the number of actual conflicts, and a value that is
    reassigned across many keys costs no more than a sort.
    """
    intervals = _rank_ownership_intervals(history, key, column)
    rank = F.col("_number")
    earlier = intervals.filter("_number + 1 < _next_clear").select(
        column,
        "_holder",
        F.explode(decompose_interval(rank + 1, F.col("_next_clear"))).alias("_cell"),
    )
    # No range includes rank 0, so a cell's length never exceeds any rank it contains.
    later = intervals.filter("_is_taken").select(
        column,
        F.col("_holder").alias("_other"),
        "_start",
        F.explode(enclosing_cells(rank, rank)).alias("_cell"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode into cells and could trigger a broadcast.
    return (
        earlier.join(later.hint("merge"), [column, "_cell"])
        .groupBy(
            column,
            F.least("_holder", "_other").alias("low_id"),
            F.greatest("_holder", "_other").alias("high_id"),
        )
        .agg(F.timestamp_micros(F.min("_start")).alias("conflict_from"))
    )


def _rank_ownership_intervals(history: DataFrame, key: str, column: str) -> DataFrame:
    """For each value with multiple owners, return the continuous intervals in which one ``_holder`` owned it.

    ``_number`` is the zero-based rank by ``_start``, and ``_next_clear`` is the first rank to start after this interval
    has ended. ``_is_taken`` indicates whether another key owned the value when the interval started.
    """
    intervals = history.select(
        column,
        F.col(key).alias("_holder"),
        F.unix_micros("valid_from").alias("_start"),
        end_micros("valid_to").alias("_end"),
    ).filter(f"`{column}` IS NOT NULL AND _start < _end")
    shared_values = (
        intervals.groupBy(column)
        .agg(F.expr("min(_holder) != max(_holder)").alias("_is_shared"))
        .filter("_is_shared")
    )
    candidates = join_salted(
        intervals, shared_values, [column], ["_holder", "_start"], "left_semi"
    )
    candidates, row_count = materialize_and_count(candidates.distinct())
    merged = merge_intervals(
        candidates,
        Ordering.plan(candidates, [column, "_holder"], ["_start", "_end"], row_count),
    )

    # An end sorts before a start at the same timestamp, so adjacent intervals do not count as overlapping.
    endpoints_sql = "stack(2, _start, 1, _end, -1) AS (_at, _step)"
    ordering = Ordering.plan(
        candidates.selectExpr("*", endpoints_sql),
        [column],
        ["_at", "_step", "_holder"],
        2 * row_count,
    )
    running_counts = ordering.scan(
        merged.selectExpr("*", endpoints_sql),
        _started=before(F.expr("greatest(_step, 0)"), "sum"),
        _holding=before("_step", "sum"),
    )
    return running_counts.groupBy(column, "_holder", "_start").agg(
        F.expr("min(coalesce(_started, 0))").alias("_number"),
        F.max("_started").alias("_next_clear"),
        F.expr("any(_step = 1 AND _holding > 0)").alias("_is_taken"),
    )


def _all_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{name}` IS NULL" for name in columns))
