"""Tests for approximate queries: estimates against exact values, and forecast accuracy on a holdout period."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from rowtrail.operators.estimates import approx_distinct_per_day, find_heavy_hitters
from rowtrail.operators.forecast import forecast_hourly_volume
from rowtrail.plans.changes.batches import (
    approx_changed_customers,
    approx_delivery_lag_quantiles,
)
from rowtrail.plans.dataset import Dataset
from rowtrail.plans.streams import history as history_streams
from rowtrail.plans.topics.monitoring import TRAINING_PERIOD, topic_volume_forecast
from rowtrail.streaming.delay import measure_delay
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import expected_for


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1", "odd"])
def folder(request, data_folder, odd_folder):
    return (
        odd_folder
        if request.param == "odd"
        else data_folder.replace("sf0.01", request.param)
    )


def test_approx_changed_customers_is_within_five_percent(spark, folder):
    ids_by_day = defaultdict(set)
    for row in collect_rows(Dataset(spark, folder).read("customer_changes")):
        if row["operation"] in ("c", "r", "u", "d") and row["id"] is not None:
            ids_by_day[row["kafka_timestamp"].date()].add(row["id"])
    estimates = collect_rows(approx_changed_customers(spark, folder))
    assert sorted(row["day"] for row in estimates) == sorted(ids_by_day)
    for row in estimates:
        week_ids = set().union(
            *(
                ids_by_day.get(row["day"] - timedelta(days=offset), ())
                for offset in range(7)
            )
        )
        assert [row["ids_day"], row["ids_week"]] == pytest.approx(
            [len(ids_by_day[row["day"]]), len(week_ids)], rel=0.05, abs=2
        )


def test_approx_distinct_is_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "id DIV 2 AS key", "timestamp_seconds(id DIV 300000 * 86400) AS time"
    )
    second_day = (
        approx_distinct_per_day(df, "key", "time", trailing_days=2)
        .orderBy(F.desc("day"))
        .first()
    )
    assert list(second_day[1:]) == pytest.approx([150_000, 300_000], rel=0.03)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    lags = defaultdict(list)
    for row in collect_rows(Dataset(spark, folder).read("customer_changes")):
        if row["operation"] is not None and row["cdc_timestamp"]:
            lags[row["operation"]].append(
                (row["kafka_timestamp"] - row["cdc_timestamp"])
                // timedelta(microseconds=1)
            )
    quantiles = collect_rows(approx_delivery_lag_quantiles(spark, folder))
    assert len(quantiles) == 3 * len(lags)
    for row in quantiles:
        sorted_lags = sorted(lags[row["operation"]])
        min_rank = bisect_left(sorted_lags, row["lag_us"]) + 1
        max_rank = bisect_right(sorted_lags, row["lag_us"])
        tolerance = 0.005 * len(sorted_lags) + 1
        assert row["row_count"] == len(sorted_lags) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_lags) * row["percent"] / 100
            <= max_rank + tolerance
        )


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id < 1000 THEN -1 WHEN id > 99000 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    heavy_hitters_df = find_heavy_hitters(
        spark.range(100_000), F.expr(key_expr), share=0.01
    )
    assert_same_rows(heavy_hitters_df, [(-1, 1_000, 100_000), (-3, 32_667, 100_000)])


def test_forecast_error_is_comparable_to_seasonal_baseline_on_holdout_week(
    spark, folder
):
    messages_df, (start, cutoff) = (
        Dataset(spark, folder).read("app_topics"),
        TRAINING_PERIOD,
    )
    counts = Counter(
        (
            row["topic"],
            row["kafka_timestamp"].replace(minute=0, second=0, microsecond=0),
        )
        for row in collect_rows(messages_df)
    )
    seasonal_buckets = defaultdict(list)
    for hour in (
        start + timedelta(hours=offset) for offset in range((cutoff - start).days * 24)
    ):
        seasonal_buckets[hour.hour, hour.weekday() >= 5].append(hour)

    forecast = collect_rows(topic_volume_forecast(spark, folder))
    squared_errors = []
    baseline_squared_errors = []
    assert len(forecast) == 168 * len({topic for topic, _ in counts})
    for row in forecast:
        topic, hour = row["topic"], row["hour_start"]
        assert row["actual"] == counts[topic, hour] and 0 <= row["predicted"] < math.inf
        seasonal_mean = fmean(
            counts[topic, train_hour]
            for train_hour in seasonal_buckets[hour.hour, hour.weekday() >= 5]
        )
        squared_errors.append((row["predicted"] - row["actual"]) ** 2)
        baseline_squared_errors.append((seasonal_mean - row["actual"]) ** 2)
    assert fmean(squared_errors) <= 1.1 * fmean(baseline_squared_errors)

    train_df = messages_df.filter(F.col("kafka_timestamp") < cutoff)
    train_only_forecast_df = forecast_hourly_volume(
        train_df, "topic", "kafka_timestamp", start, cutoff, 168
    )
    assert_same_rows(
        train_only_forecast_df, forecast, ["topic", "hour_start", "predicted"]
    )


def test_measures_end_to_end_latency_of_small_batches_after_initial_load(
    spark, data_folder, monkeypatch
):
    jobs = []
    monkeypatch.setattr(
        history_streams,
        "measure_delay",
        lambda job, batches: jobs.append(job) or measure_delay(job, batches),
    )
    measurements = collect_rows(
        history_streams.stream_insert_to_table_delay(spark, data_folder)
    )
    assert [row["messages"] for row in measurements] == [20, 20, 20]
    for row in measurements:
        assert row["versions_read"] > 0 and row["readable_at"] > row["published_at"]
        assert row["within_target"] == (0 < row["delay_seconds"] <= 10)
    columns = ["kafka_partition", "kafka_offset", "valid_from", "valid_to"]
    assert_same_rows(
        jobs[0].read(), expected_for(data_folder).stream_topic_to_history(), columns
    )
