"""Tests for ordered scans, binary search and interval decomposition against brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from rowtrail.functions.intervals import (
    OPEN_END_MICROS,
    enclosing_cells,
    decompose_interval,
)
from rowtrail.functions.search import SortedRows
from rowtrail.operators.ordered import SLICE_ROWS_SETTING, Ordering, after, before
from rowtrail.session import session_settings
from tests.support.compare import EPOCH, assert_same_rows, at, create_df, collect_rows

AGGREGATES = {"nearest": lambda values: values[0], "min": min, "max": max, "sum": sum}


@pytest.mark.parametrize(
    "keys", [["key"], ["key", "tag"], []], ids=["one key", "two keys", "no key"]
)
@pytest.mark.parametrize("slice_rows", [1, 25, 10_000])
def test_running_aggregates_are_independent_of_slice_size(spark, keys, slice_rows):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", None, f"cold {rng.randrange(60)}"]),
            "tag": rng.choice([b"", b"\xff"]),
            "time": at(number // 100 * 0.000001) if number > 30 else None,
            "number": number,
            "value": (
                None
                if 100 < number < 300 or rng.random() < 0.4
                else rng.randrange(-50, 50)
            ),
        }
        for number in range(500)
    ]
    outputs = {
        f"{agg}_{direction.__name__}": direction("value", agg)
        for agg in AGGREGATES
        for direction in (before, after)
    }
    schema = "key string, tag binary, time timestamp, number int, value int"
    df = create_df(spark, schema, rng.sample(rows, 500)).repartition(3)
    with session_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        ordering = Ordering.plan(df, keys, ["time", "number"])
    assert (ordering.cuts is None) == (slice_rows > len(rows))

    for index, row in enumerate(rows):
        for direction, window_rows in (
            ("before", rows[:index][::-1]),
            ("after", rows[index + 1 :]),
        ):
            values = [
                r["value"]
                for r in window_rows
                if r["value"] is not None and all(r[key] == row[key] for key in keys)
            ]
            for agg, agg_fn in AGGREGATES.items():
                row[f"{agg}_{direction}"] = agg_fn(values) if values else None
    assert_same_rows(ordering.scan(df, **outputs), rows, ["number", *outputs])


def test_hot_key_is_split_into_bounded_slices(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 10) AS key", "id * id AS position"
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        ordering = Ordering.plan(df, ["key"], ["position"])
    scanned_df = ordering.scan(df, index=before(F.lit(1), "sum"))
    assert (
        scanned_df.groupBy("key", ordering.slice_column)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2_000
    )
    assert scanned_df.agg(F.max("index")).first()[0] == 29_999


def test_sorted_rows_preserve_exact_values_and_respect_row_limit(spark):
    times = [EPOCH.replace(year=1), at(-0.000001), at(0), EPOCH.replace(year=9999)]
    df = create_df(spark, "time timestamp", [(time,) for time in reversed(times)])
    assert SortedRows.fetch(df, at_most=3) is None
    sorted_rows = SortedRows.fetch(df, at_most=4)
    ranked_df = sorted_rows.with_rank(df, "rank").select(
        "rank", sorted_rows.at(F.col("rank") - 1)["time"].alias("time")
    )
    assert_same_rows(ranked_df, enumerate(times, 1))


def test_rank_filter_on_large_sorted_list_plans_and_runs_correctly(spark):
    sorted_rows = SortedRows.fetch(spark.range(0, 100_000, 5), at_most=20_000)
    ranked_df = sorted_rows.with_rank(spark.range(-5, 100_000), "rank")
    assert ranked_df.filter("rank = (id + 5) DIV 5").count() == 100_005


def test_point_shares_exactly_one_cell_with_each_containing_interval(spark):
    bounds = [*range(-9, 10), 1000, 1024, OPEN_END_MICROS - 1, OPEN_END_MICROS]
    intervals = [(start, end) for start in bounds for end in bounds if start < end]
    cells_col = decompose_interval(F.col("start"), F.col("end"))
    cells_df = create_df(spark, "start long, end long", intervals).withColumn(
        "cell", F.explode(cells_col)
    )
    points_df = create_df(spark, "point long", zip(bounds)).withColumn(
        "cell", F.explode(enclosing_cells(F.col("point")))
    )
    expected = [
        (start, end, point)
        for start, end in intervals
        for point in bounds
        if start <= point < end
    ]
    assert_same_rows(
        cells_df.join(points_df, "cell"), expected, ["start", "end", "point"]
    )
    assert (
        max(
            row["count"]
            for row in collect_rows(
                cells_df.groupBy("start", "end", "cell.level").count()
            )
        )
        == 2
    )
