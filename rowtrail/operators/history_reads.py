"""Queries on an SCD Type 2 history: time travel, summaries, the commit log and the change feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rowtrail.functions.times import MICROS_PER_DAY, time_bucket_index
from rowtrail.operators.lookups import join_salted
from rowtrail.operators.ordered import Ordering, before
from rowtrail.sources.scratch import materialize_and_count

# Sentinel day index for open-ended intervals, later than any real day.
_OPEN_END_DAY = 1 << 40


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at ``timestamp``, in source time."""
    ts = F.lit(timestamp)
    return history.filter(
        (F.col("valid_from") <= ts) & (F.isnull("valid_to") | (F.col("valid_to") > ts))
    )


def as_of_commits(history: DataFrame, commits: Sequence[int]) -> DataFrame:
    """Reconstruct the history as of each commit in a single scan, labelling each result with its ``table_version``."""
    still_open = F.col("closed_commit") > F.col("table_version")
    return (
        history.filter(F.col("opened_commit") <= max(commits))
        .withColumn(
            "table_version",
            F.explode(F.lit(sorted(set(commits))).cast("array<bigint>")),
        )
        .filter("opened_commit <= table_version")
        .withColumn("valid_to", F.when(still_open, None).otherwise(F.col("valid_to")))
        .withColumn(
            "is_current", F.when(still_open, True).otherwise(F.col("is_current"))
        )
    )


def count_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row with the counts ``total_rows``, ``open_rows``, ``keys`` and ``open_keys``."""
    per_key = history.groupBy(*keys).agg(
        F.count("*").alias("versions"), F.count_if("is_current").alias("open")
    )
    return per_key.selectExpr(
        "coalesce(sum(versions), 0) AS total_rows",
        "coalesce(sum(open), 0) AS open_rows",
        "count(*) AS keys",
        "count_if(open > 0) AS open_keys",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of statistics per column. Unlike ``DataFrame.describe``, count, mean and stddev stay numeric."""

    def build_stats(name: str) -> Column:
        numeric_value = (
            F.col(name)
            if isinstance(df.schema[name].dataType, NumericType)
            else F.lit(None)
        ).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.avg(numeric_value).alias("mean"),
            F.stddev_samp(numeric_value).alias("stddev"),
            F.min(name).cast("string").alias("min_value"),
            F.max(name).cast("string").alias("max_value"),
        )

    return df.agg(F.array(*map(build_stats, columns)).alias("columns")).select(
        F.inline("columns")
    )


def latest(df: DataFrame, order_cols: Sequence[str], count: int) -> DataFrame:
    """Return the last ``count`` rows by ``order_cols``, ranked from 1 in ``place``, without a full global sort."""
    newest_first = [F.desc(name) for name in order_cols]
    row_number = F.row_number().over(Window.orderBy(*newest_first))
    return df.orderBy(*newest_first).limit(count).withColumn("place", row_number)


def build_commit_log(history: DataFrame) -> DataFrame:
    """Return the operation, row counts and resulting table size of each commit that opened or closed a version."""
    per_commit, commit_count = materialize_and_count(
        _commit_entries(history)
        .groupBy("table_version")
        .agg(
            F.max(F.when(F.col("_opens"), F.col("processed_at"))).alias("commit_time"),
            F.count_if("_opens").alias("rows_opened"),
            F.count_if(~F.col("_opens")).alias("rows_closed"),
        )
    )
    running_totals = Ordering.plan(
        per_commit, [], ["table_version"], commit_count
    ).scan(
        per_commit,
        _rows=before("rows_opened", "sum"),
        _open=before(F.expr("rows_opened - rows_closed"), "sum"),
    )
    return running_totals.selectExpr(
        "table_version",
        "commit_time",
        "CASE WHEN rows_closed = 0 THEN 'append' WHEN rows_opened = 0 THEN 'close' ELSE 'merge' END AS operation",
        "rows_opened",
        "rows_closed",
        "coalesce(_rows, 0) + rows_opened AS total_rows",
        "coalesce(_open, 0) + rows_opened - rows_closed AS open_rows",
    )


def build_change_feed(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row for each opening and closing of a version, with ``table_version``, ``changed_at`` and ``change_type``.

    If a commit both opens and closes versions of a key, the change types are ``update_new`` and ``update_old``;
    otherwise they are ``insert`` and ``delete``.
    """
    entries = _commit_entries(history)
    group_cols = ["table_version", *keys]
    update_flags = entries.groupBy(*group_cols).agg(
        F.expr("min(_opens) != max(_opens)").alias("_is_update")
    )
    return join_salted(
        entries, update_flags, group_cols, ["valid_from", "valid_to"]
    ).selectExpr(
        """CASE WHEN _is_update THEN IF(_opens, 'update_new', 'update_old')
                ELSE IF(_opens, 'insert', 'delete') END AS change_type""",
        "table_version",
        "IF(_opens, valid_from, valid_to) AS changed_at",
        *(f"`{name}`" for name in history.columns),
    )


def _commit_entries(history: DataFrame) -> DataFrame:
    entries_sql = (
        "stack(2, true, opened_commit, false, closed_commit) AS (_opens, table_version)"
    )
    return history.selectExpr("*", entries_sql).filter("table_version IS NOT NULL")


def count_daily_active_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count keys active at 00:00 and versions opened and closed, per UTC day from the first to the last ``valid_from``.

    Uses a running sum of +1 when a key becomes active and -1 when it stops, so versions are never exploded into days.
    """
    events = history.select(
        F.stack(
            F.lit(2),
            time_bucket_index("valid_from", MICROS_PER_DAY),
            F.lit(1),
            time_bucket_index("valid_to", MICROS_PER_DAY),
            F.lit(0),
        )
    ).selectExpr("col0 AS day", "0 AS change", "col1 AS opened", "1 - col1 AS closed")
    per_day = (
        events.unionByName(_active_key_deltas(history, keys), allowMissingColumns=True)
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("change", "opened", "closed")
            )
        )
    )
    # From here on there is at most one row per calendar day.
    day_window = Window.orderBy("day")
    opening_day = F.when(F.col("opened") > 0, F.col("day"))
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = per_day.withColumns(
        {
            "live_keys": F.sum("change").over(day_window),
            "next_day": F.lead("day").over(day_window),
            "first_day": F.min(opening_day).over(unbounded_window),
            "last_day": F.max(opening_day).over(unbounded_window),
        }
    )
    return (
        running_totals.filter("day BETWEEN first_day AND last_day")
        .withColumn(
            "filled_day",
            F.expr("explode(sequence(day, least(next_day - 1, last_day)))"),
        )
        .selectExpr(
            "date_from_unix_date(CAST(filled_day AS INT)) AS day",
            "live_keys",
            "IF(filled_day = day, opened, 0) AS versions_opened",
            "IF(filled_day = day, closed, 0) AS versions_closed",
        )
    )


def _active_key_deltas(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit a ``change`` of +1 and -1 for each range of days a key is active at midnight, counting overlaps once."""

    def ceil_to_day(time_col: str) -> Column:
        return (
            time_bucket_index(
                F.expr(f"{time_col} - INTERVAL 1 MICROSECOND"), MICROS_PER_DAY
            )
            + 1
        )

    intervals = (
        history.select(
            *keys,
            ceil_to_day("valid_from").alias("_start"),
            F.coalesce(ceil_to_day("valid_to"), F.lit(_OPEN_END_DAY)).alias("_end"),
        )
        .filter("_start < _end")
        .groupBy(*keys, "_start")
        .agg(F.max("_end").alias("_end"))
    )
    # A key now has at most one row per calendar day, however many versions it has.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_start", F.greatest("_start", F.max("_end").over(preceding_window))
        )
        .filter("_start < _end")
        .selectExpr("stack(2, _start, 1, _end, -1) AS (day, change)")
    )
