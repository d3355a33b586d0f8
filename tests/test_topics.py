"""Tests for topic sources and replays."""

import json

import pytest

from rowtrail.plans.streams.history import batch_audit
from rowtrail.sources.capped import CappedTopic
from rowtrail.sources.replay import Replay
from rowtrail.sources.topics import FolderTopic, KafkaTopic
from tests.support.compare import assert_same_rows, create_df, collect_rows
from tests.support.expected import expected_for, is_failure


def test_kafka_options_use_earliest_or_explicit_offsets_and_tolerate_data_loss(spark):
    topic = KafkaTopic(
        "broker.test:9092", "shop", partitions=2, options={"kafka.client.rack": "a"}
    )
    offsets_df = create_df(
        spark,
        "kafka_partition int, start_offset long, end_offset long",
        [(1, 5, 2**40)],
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.test:9092",
        "failOnDataLoss": "false",
        "kafka.client.rack": "a",
    }
    assert topic.stream_options() == common_options | {
        "subscribe": "shop",
        "startingOffsets": "earliest",
    }
    assert topic.read_options() == topic.stream_options() | {"endingOffsets": "latest"}
    stream_options = topic.stream_options(offsets_df, max_per_batch=1000)
    batch_options = topic.read_options(offsets_df)
    assert stream_options["maxOffsetsPerTrigger"] == "1000"
    assert json.loads(stream_options["startingOffsets"]) == {"shop": {"0": -2, "1": 5}}
    parsed_options = [
        json.loads(batch_options[name])["shop"]
        for name in ("assign", "startingOffsets", "endingOffsets")
    ]
    assert parsed_options == [[1], {"1": 5}, {"1": 2**40}]


def test_zero_rate_limit_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="cap"):
        CappedTopic(spark, FolderTopic(str(tmp_path)), 0)


def test_replay_delivers_rows_in_order_without_splitting_ties(spark):
    df = spark.range(1000).selectExpr("id", "id DIV 7 AS slot").repartition(3)
    replay = Replay.in_steps(df, "slot", 4)
    row_counts = []
    for _ in replay:
        delivered_df = spark.read.option("recursiveFileLookup", True).parquet(
            replay.location
        )
        row_counts.append(delivered_df.count())
        assert_same_rows(delivered_df, zip(range(row_counts[-1])), ["id"])
    assert row_counts == [7 * 35, 7 * 71, 7 * 107, 1000]


def test_commit_metrics_reconcile_with_message_and_version_counts(spark, odd_folder):
    commits = collect_rows(batch_audit(spark, odd_folder))
    expected = expected_for(odd_folder)
    versions = expected.stream_topic_to_history()
    expected_totals = {
        "messages": len(expected.messages),
        "errors": sum(map(is_failure, expected.messages)),
        "rows_opened": len(versions),
        "rows_closed": sum(not version["is_current"] for version in versions),
    }
    assert {
        metric: sum(commit[metric] for commit in commits) for metric in expected_totals
    } == expected_totals
    assert len(commits) > 2 and any(commit["rows_rewound"] for commit in commits)
