"""A seasonal forecast of hourly volume, for setting batch limits and cluster size."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtrail.functions.times import MICROS_PER_HOUR, time_bucket_index


def forecast_hourly_volume(
    df: DataFrame,
    series_col: str,
    time_col: str,
    train_from: datetime,
    train_until: datetime,
    horizon_hours: int,
) -> DataFrame:
    """Forecast each series' row count per UTC hour from ``train_until`` onwards, alongside the ``actual`` count.

    The model has three layers. The baseline is an hour-of-day profile, shared by all days and scaled to the weekday or
    weekend level. It is then adjusted per hour of each day type, and per day of the week. Both adjustments are shrunk
    according to their signal-to-noise ratio, so a one-off spike in the training data barely affects the forecast.
    """
    start_hour, cutoff_hour = (
        int(ts.timestamp()) // 3600 for ts in (train_from, train_until)
    )
    hourly = _hourly_counts(
        df, series_col, time_col, start_hour, cutoff_hour + horizon_hours
    ).selectExpr(
        "*",
        f"IF(hour < {cutoff_hour}, actual, NULL) AS seen",
        "pmod(hour, 24) AS clock",
        "weekday(date_from_unix_date(CAST(floor(hour / 24) AS INT))) AS weekday",
        "weekday >= 5 AS is_weekend",
    )

    # Every window partition below holds at most one row per hour of the period.
    def window_by(*columns: str) -> WindowSpec:
        return Window.partitionBy(series_col, *columns)

    def mean(*columns: str) -> Column:
        return F.avg("seen").over(window_by(*columns))

    baseline = F.coalesce(
        F.try_divide(mean("clock") * mean("is_weekend"), mean()),
        mean("clock"),
        mean(),
        F.lit(0.0),
    )
    fitted = hourly.repartition(series_col).withColumn("predicted", baseline)
    for group_window in (window_by("clock", "is_weekend"), window_by("weekday")):
        fitted = _adjust_with_shrinkage(fitted, group_window, window_by())
    return fitted.filter(F.col("hour") >= cutoff_hour).select(
        series_col,
        F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"),
        "actual",
        "predicted",
    )


def _hourly_counts(
    df: DataFrame, series_col: str, time_col: str, start_hour: int, end_hour: int
) -> DataFrame:
    """Return the ``actual`` row count per series and ``hour`` of the period, filling missing hours with zero."""
    hour = time_bucket_index(time_col, MICROS_PER_HOUR)
    counts = df.groupBy(
        series_col, F.when(hour.between(start_hour, end_hour - 1), hour).alias("hour")
    ).count()
    grid = (
        counts.select(series_col)
        .distinct()
        .withColumn(
            "hour", F.expr(f"explode(sequence({start_hour}L, {end_hour - 1}L))")
        )
    )
    return grid.join(counts, [series_col, "hour"], "left").select(
        series_col, "hour", F.expr("coalesce(count, 0) AS actual")
    )


def _adjust_with_shrinkage(
    fitted: DataFrame, group_window: WindowSpec, series_window: WindowSpec
) -> DataFrame:
    """Scale each group's prediction towards its observed mean, weighted by ``signal / (signal + noise)``."""
    residual = F.col("seen") - F.col("predicted")
    with_stats = fitted.withColumns(
        {
            "level": F.avg("predicted").over(group_window),
            "departure": F.avg(residual).over(group_window),
            "noise": F.try_divide(
                F.var_samp(residual).over(group_window),
                F.count(residual).over(group_window),
            ),
        }
    ).withColumn(
        "signal",
        F.greatest(
            F.lit(0.0),
            F.avg(F.expr("departure * departure - noise")).over(series_window),
        ),
    )
    factor = F.expr(
        "1 + coalesce(try_divide(departure * signal, level * (signal + noise)), 0)"
    )
    return with_stats.withColumn(
        "predicted", F.greatest(F.lit(0.0), F.col("predicted") * factor)
    )
