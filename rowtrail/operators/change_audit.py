"""Change log audits: changed values, missing changes, out-of-order arrivals and capture lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.functions.times import from_epoch_millis, utc_hour
from rowtrail.operators.changes import ROW_OPERATIONS, ChangeLayout, all_not_null
from rowtrail.operators.envelopes import TABLE_COLUMNS, changed_key, table_columns
from rowtrail.operators.keyed import join_by_key
from rowtrail.operators.ordered import Ordering, after, before
from rowtrail.sources.scratch import materialize, materialize_and_count


def count_operations(
    changes_df: DataFrame, batch_column: str, operation_column: str
) -> DataFrame:
    """Return ``row_count`` per batch and operation, including nulls, with the batch total as ``batch_rows``."""
    counts_df = changes_df.groupBy(batch_column, operation_column).agg(
        F.count("*").alias("row_count")
    )
    return join_by_key(
        counts_df,
        counts_df.groupBy(batch_column).agg(F.sum("row_count").alias("batch_rows")),
        [batch_column],
    )


def rank_by_frequency(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value's ``row_count`` and rank (``place``), most frequent first, breaking ties by value."""
    frequencies_df = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    counts_df, n_values = materialize_and_count(
        frequencies_df.withColumn("_rarity", -F.col("row_count"))
    )
    ranked_df = Ordering.plan(counts_df, [], ["_rarity", column], n_values).scan(
        counts_df, _ahead=before(F.lit(1), "sum")
    )
    return ranked_df.select(
        column,
        "row_count",
        F.expr("CAST(coalesce(_ahead, 0) + 1 AS INT)").alias("place"),
    )


def find_changed_columns(
    envelopes_df: DataFrame, order_column: str, keys: Sequence[str]
) -> DataFrame:
    """Return one row per update and changed field, with ``column_name``, ``old_value`` and ``new_value`` as strings."""
    diff_exprs = [
        F.expr(f"""IF(before.`{name}` <=> after.`{name}`, NULL, struct(
                  '{name}' AS column_name,
                  CAST(before.`{name}` AS STRING) AS old_value,
                  CAST(after.`{name}` AS STRING) AS new_value))""")
        for name in envelopes_df.schema["after"].dataType.names
    ]
    updates_df = envelopes_df.filter(
        "op = 'u' AND before IS NOT NULL AND after IS NOT NULL"
    )
    changed_fields = F.inline(F.array_compact(F.array(*diff_exprs)))
    return updates_df.select(
        order_column, *table_columns(), *map(changed_key, keys), changed_fields
    ).distinct()


def find_before_image_mismatches(
    envelopes_df: DataFrame, order_column: str, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Find updates and deletes whose before image does not match the key's previous change, indicating a lost change.

    ``problem`` is ``missing_create`` if the previous change has no after image, or ``missing_update`` if its after
    image differs in ``compare_columns``. ``previous`` is that change's log position.
    """
    check_condition = f"op IN ('u', 'd') AND before.`{key}` IS NOT NULL"
    after_fields, before_fields = (
        ", ".join(f"{image}.`{name}`" for name in compare_columns)
        for image in ("after", "before")
    )
    # A change is written under its new key. If the key changed, the before image is validated under the old key.
    key_events_df = (
        envelopes_df.filter(F.col("op").isin(*ROW_OPERATIONS))
        .select(
            order_column,
            *table_columns(),
            "op",
            "before",
            "after",
            changed_key(key).alias("_key"),
        )
        .withColumn(
            key,
            F.expr(
                f"explode(array_distinct(array(_key, IF({check_condition}, before.`{key}`, _key))))"
            ),
        )
        .filter(all_not_null([*TABLE_COLUMNS, key]))
        .select(
            order_column,
            *TABLE_COLUMNS,
            key,
            F.expr(f"`{key}` = _key").alias("_writes"),
            F.expr(f"IF(after IS NULL, NULL, struct({after_fields}))").alias("_new"),
            F.expr(
                f"IF({check_condition} AND `{key}` = before.`{key}`, struct({before_fields}), NULL)"
            ).alias("_old"),
        )
    )
    written_version = F.when(
        F.col("_writes"),
        F.struct(F.col(order_column).alias("at"), F.col("_new").alias("row")),
    )
    ordering = Ordering.plan(key_events_df, [*TABLE_COLUMNS, key], [order_column])
    scanned_df = ordering.scan(
        ordering.without_large_ties(key_events_df), _last=before(written_version)
    )
    mismatches_df = scanned_df.filter(
        f"_old IS NOT NULL AND _last.at < `{order_column}` AND NOT _last.row <=> _old"
    )
    return mismatches_df.select(
        order_column,
        *TABLE_COLUMNS,
        key,
        F.col("_last.at").alias("previous"),
        F.expr("IF(_last.row IS NULL, 'missing_create', 'missing_update')").alias(
            "problem"
        ),
    ).distinct()


def find_key_changes(envelopes_df: DataFrame, order_column: str, key: str) -> DataFrame:
    """Return the distinct updates that changed a row's key from ``old_id`` to ``new_id``."""
    old_key = F.col(f"before.`{key}`")
    new_key = F.col(f"after.`{key}`")
    updates_df = envelopes_df.filter((F.col("op") == "u") & (old_key != new_key))
    key_changes_df = updates_df.select(
        order_column, *table_columns(), old_key.alias("old_id"), new_key.alias("new_id")
    )
    return key_changes_df.filter(all_not_null(TABLE_COLUMNS)).distinct()


def find_out_of_order_changes(
    changes_df: DataFrame, layout: ChangeLayout, arrival_column: str
) -> DataFrame:
    """Find changes that arrived after a change to the same key with a higher log position.

    Among those newer changes, ``overtaken_at`` is the earliest arrival and ``overtaken_by`` is a struct with the
    highest log position.
    """
    position = F.struct(*layout.order)
    events_df = changes_df.filter(layout.changes_a_row()).select(
        *layout.order, *layout.identity, layout.operation, arrival_column
    )
    events_df, row_count = materialize_and_count(events_df)
    log_ordering = Ordering.plan(events_df, layout.identity, layout.order, row_count)
    arrival_ordering = Ordering.plan(
        events_df, layout.identity, [arrival_column, *layout.order], row_count
    )
    scanned_df = log_ordering.scan(
        log_ordering.without_large_ties(events_df),
        overtaken_at=after(arrival_column, "min"),
    )
    if arrival_ordering.cuts:
        # A sliced scan reads its input twice, so materialize to avoid recomputing the first scan.
        scanned_df = materialize(scanned_df.select(*events_df.columns, "overtaken_at"))
    scanned_df = arrival_ordering.scan(scanned_df, overtaken_by=before(position, "max"))
    out_of_order_df = scanned_df.filter(F.col("overtaken_by") > position)
    return out_of_order_df.select(
        *events_df.columns, "overtaken_by", "overtaken_at"
    ).distinct()


def summarize_capture_lag(
    envelopes_df: DataFrame, order_column: str, percentile: int = 95
) -> DataFrame:
    """Return the change count and the mean, exact percentile and maximum capture lag per table and UTC commit hour.

    The percentile is computed from cumulative counts over distinct lag values, so no group is ever held in memory.
    """
    group_columns = [*TABLE_COLUMNS, "hour_start"]
    lags_df = envelopes_df.select(
        order_column,
        *table_columns(),
        utc_hour(from_epoch_millis(F.col("source.ts_ms"))).alias("hour_start"),
        F.expr("ts_ms - source.ts_ms").alias("_lag"),
    ).filter("_lag IS NOT NULL")
    histogram_df = lags_df.groupBy(*group_columns, "_lag").agg(
        F.count_distinct(order_column).alias("_count")
    )
    cumulative_df = Ordering.plan(lags_df, group_columns, ["_lag"]).scan(
        histogram_df, _below=before("_count", "sum"), _above=after("_count", "sum")
    )
    reaches_percentile = f"(coalesce(_below, 0) + _count) * {100 - percentile} >= coalesce(_above, 0) * {percentile}"
    return cumulative_df.groupBy(*group_columns).agg(
        F.sum("_count").alias("changes"),
        F.expr("sum(CAST(_lag AS DOUBLE) * _count) / sum(_count)").alias("mean_lag_ms"),
        F.expr(f"min(IF({reaches_percentile}, _lag, NULL))").alias(
            f"p{percentile}_lag_ms"
        ),
        F.max("_lag").alias("max_lag_ms"),
    )
