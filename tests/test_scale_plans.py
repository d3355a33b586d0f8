"""Physical plan tests for properties that determine whether jobs scale to large, skewed data."""

import json
import random
import re
import tempfile
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowtrail.operators.history_quality import find_uniqueness_conflicts
from rowtrail.operators.keyed import join_by_key
from rowtrail.operators.lineage import resolve_key_lineage, group_linked_keys
from rowtrail.operators.lookups import Lookup
from rowtrail.operators.temporal import join_as_of
from rowtrail.plans.catalog import discover_queries
from rowtrail.plans.dataset import Dataset
from rowtrail.session import session_settings
from rowtrail.sources import scratch
from rowtrail.tables.journaled import JournaledHistory
from tests.support.compare import assert_same_rows, create_df
from tests.support.logs import LAYOUT


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan(spark, data_folder):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_executed_plan(
            discover_queries()[name](spark, data_folder)
        )


def test_scd2_history_uses_one_shuffle_and_one_sort(plan):
    plan_text = plan("scd2_history")
    assert (
        plan_text.count("Exchange"),
        plan_text.count("Sort ["),
        plan_text.count("Python"),
    ) == (1, 1, 0)


def test_hot_key_is_partitioned_by_slice(plan, small_slices):
    assert re.search(
        r"Exchange hashpartitioning\(id#\d+L, _slice_\d+", plan("scd2_history")
    )


@pytest.mark.parametrize(
    "name", ["decode_envelope", "decode_evolving_rows", "decode_nested_types"]
)
def test_messages_are_decoded_once_and_not_shuffled(plan, name):
    plan_text = plan(name)
    assert (
        plan_text.count("ArrowEvalPython") == 1
        and "hashpartitioning" not in plan_text
        and "msg_key" not in plan_text
    )


def test_encoding_uses_no_python_udfs(plan):
    assert "Python" not in plan("encode_framed_rows")


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("batch_inferred_events", "EqualTo(topic,events-topic)"),
        ("capture_filter", "EqualTo(source.table,customers)"),
        ("log_range_scan", "GreaterThanOrEqual(kafka_offset"),
        ("history_as_of", "LessThanOrEqual(valid_from"),
        ("history_name_contains", "StringContains(name,John)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


def test_staging_applies_partial_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit.*Partial", plan("stage_versions"))


def test_join_to_own_aggregate_splits_skewed_partition(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "100",
    }
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS text"
    )
    with session_settings(spark, skew_conf):
        joined_df = join_by_key(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_as_of_join_avoids_cartesian_product_on_hot_key(spark):
    """One early open version overlaps 200,000 short ones. A Cartesian product would produce 40 billion candidates."""
    history_df = spark.range(200_001).selectExpr(
        "1 AS key",
        "id AS seq",
        "timestamp_seconds(2 * id) AS valid_from",
        "IF(id > 0, timestamp_seconds(2 * id + 1), NULL) AS valid_to",
    )
    seconds_df = spark.range(400_000).where("id % 2 = 0 OR id % 1000 = 1")
    events_df = seconds_df.selectExpr("id", "1 AS key", "timestamp_seconds(id) AS time")
    joined_df = join_as_of(
        events_df, history_df, {"key": "key"}, "time", ["seq"], ["seq"]
    )
    assert (
        joined_df.where("version.seq = IF(id % 2 = 0, id DIV 2, 0)").count()
        == joined_df.count()
        == events_df.count()
    )


def test_value_reused_by_many_keys_conflicts_only_on_overlapping_intervals(spark):
    history_df = spark.range(150_000).selectExpr(
        "id",
        "'shared' AS email",
        "timestamp_seconds(id) AS valid_from",
        "timestamp_seconds(id + IF(id = 70000, 3, 1)) AS valid_to",
    )
    conflicts_df = find_uniqueness_conflicts(history_df, "id", "email")
    assert_same_rows(
        conflicts_df, [(70000, 70001), (70000, 70002)], ["low_id", "high_id"]
    )


def test_long_key_chains_are_fully_resolved(spark):
    key_changes_df = spark.range(300).selectExpr(
        "id AS seq", "id % 7 AS old_id", "(id + 1) % 7 AS new_id"
    )
    expected = [(seq, 300 % 7, 300 - seq) for seq in range(300)]
    assert_same_rows(
        resolve_key_lineage(key_changes_df, [], "seq"),
        expected,
        ["seq", "final_id", "hops"],
    )

    path = random.Random(1).sample(range(60), 60)
    df = create_df(
        spark,
        "id int, link int",
        [(key, index + step) for index, key in enumerate(path) for step in (0, 1)],
    )
    assert_same_rows(
        group_linked_keys(df, "id", F.col("link")), [(key, 0, 60) for key in range(60)]
    )


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    assert scratch.create_scratch_folder(spark, "test").startswith(
        scratch.get_shared_folder(spark)
    )
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.rowtrail.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        scratch.get_shared_folder(spark)


def count_rows_scanned(spark, action):
    """Run an action and return the total rows it reads from files and caches, using a dedicated event log."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "log").read_text().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def test_rows_scanned_for_contiguous_keys_stay_bounded_as_history_grows(
    spark, tmp_path
):
    def build_updates(keys_df, seq_expr):
        changes_df = keys_df.selectExpr(f"{seq_expr} AS seq", "id", "'u' AS operation")
        return changes_df.withColumn("cdc_timestamp", F.timestamp_seconds("seq"))

    rows_scanned = []
    for size in (150_000, 1_500_000):
        history, batch_keys_df = JournaledHistory(
            spark, str(tmp_path / str(size)), LAYOUT
        ), spark.range(70_000, 71_000)
        history.absorb(build_updates(spark.range(size), "id"))
        on_time_df, late_df = (
            build_updates(batch_keys_df, f"{step * size} + id") for step in (3, 2)
        )
        rows_scanned.append(
            [
                count_rows_scanned(spark, partial(history.absorb, df))
                for df in (on_time_df, late_df)
            ]
        )
        assert history.latest().commit.metrics == {
            "rows_rewound": 2000,
            "rows_opened": 1000,
            "rows_closed": 1000,
        }
    assert all(
        0 < large < min(3 * small, 100_000) for small, large in zip(*rows_scanned)
    ), rows_scanned


def test_large_lookup_join_salts_hot_key_without_aqe_or_broadcast(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS key")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, {**conf, "spark.sql.shuffle.partitions": "32"}):
        lookup = Lookup.store(df.groupBy("key").count())
        joined_df = lookup.join(df, ["key"], spread_by=["id"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert (lookup.count, lookup.is_small) == (
            20_001,
            False,
        ) and "Broadcast" not in get_executed_plan(joined_df)
        result = joined_df.toPandas()
    assert len(result) == 30_000 and result["count"].sum() == 20_000 + 10_000**2
    assert result["task"].value_counts().max() < 3_000


@pytest.mark.parametrize(
    "name, passes", [("scd2_history", 5), ("late_change_report", 7)]
)
def test_sliced_plan_has_bounded_scan_count(
    spark, data_folder, small_slices, name, passes
):
    row_count = Dataset(spark, data_folder).read("customer_changes").count()
    assert (
        count_rows_scanned(
            spark, lambda: discover_queries()[name](spark, data_folder).collect()
        )
        <= passes * row_count
    )
