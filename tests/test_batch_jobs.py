"""Tests for the publish, export and quarantine jobs and the CLI. The corrupt messages are synthetic test data."""

import os
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest

import rowtrail
from rowtrail.cli import main
from rowtrail.jobs.export import export_topic
from rowtrail.jobs.publish import publish
from rowtrail.jobs.quarantine import QuarantiningDecoder
from rowtrail.operators.decoding import decode
from rowtrail.operators.envelopes import capture_changes
from rowtrail.plans.dataset import CAPTURED_TABLE, CHANGE_TOPIC, Dataset
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.topics import FolderTopic
from rowtrail.tables.versioned import Table
from tests.support.compare import assert_same_rows, at, create_df, collect_rows


def test_publish_preserves_order_and_round_trips_envelopes(
    spark, odd_folder, small_slices, tmp_path
):
    dataset = Dataset(spark, odd_folder)
    topic = FolderTopic(str(tmp_path), CHANGE_TOPIC)
    envelopes_df = capture_changes(
        dataset.read("change_envelopes"), [CAPTURED_TABLE], "cdc", skipped=["m"]
    )
    rejected = {}
    for predicate in ("seq < 900", "seq >= 900"):
        rejected_df = publish(
            envelopes_df.filter(predicate),
            dataset.registry,
            topic,
            ["id"],
            "seq",
            partitions=3,
            version=1,
        )
        rejected |= dict(rejected_df.collect())
    assert {"$.after.name", "$.source.ts_ms"} <= set(rejected.values())

    topic_df = spark.read.parquet(topic.location)
    by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for message in collect_rows(topic_df.orderBy("kafka_offset")):
        by_partition[message["kafka_partition"]].append(message)
        partitions_by_key[message["msg_key"]].add(message["kafka_partition"])
    assert all(
        len(partitions) == 1 for key, partitions in partitions_by_key.items() if key
    )
    for messages in by_partition.values():
        assert [message["kafka_offset"] for message in messages] == list(
            range(len(messages))
        )
        assert messages == sorted(
            messages, key=lambda message: (message["seq"], message["msg_value"] is None)
        )
        assert messages == sorted(
            messages, key=lambda message: message["kafka_timestamp"]
        )

    schema = envelopes_df.select("before", "after", "op", "ts_ms", "source").schema
    accepted = [
        row
        for row in collect_rows(envelopes_df.distinct())
        if row["seq"] not in rejected
    ]
    assert "m" not in {row["op"] for row in accepted}
    assert_same_rows(
        decode(topic_df, dataset.registry, schema, errors="skip").select(
            "seq", "record.*"
        ),
        accepted,
    )


def test_export_overwrites_previous_export_but_not_other_directories(
    spark, topic, tmp_path
):
    topic.register(id="long")
    topic.send(topic.change(1, "c", id=1), topic.change(2, "d", id=1))
    messages_df = FolderTopic(topic.location).read(spark)
    registry = SchemaRegistry.read(spark, topic.registry)
    for df in (messages_df, messages_df.filter("kafka_offset = 1")):
        export_topic(df, registry, topic.subject, str(tmp_path / "export"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "export")),
        [('{"id":1}', None, "d")],
        ["before", "after", "op"],
    )
    with pytest.raises(FileExistsError):
        export_topic(messages_df, registry, topic.subject, topic.location)


def test_reprocess_recovers_quarantined_messages_exactly_once(spark, topic, tmp_path):
    topic.register(id="long")
    topic.send(topic.change(1, "c", id=1), b"\x00", None)
    old_registry = SchemaRegistry.read(spark, topic.registry)
    topic.register(id="long", name="string")
    topic.send(topic.change(2, "u", id=1, name="a"))
    decoder = QuarantiningDecoder(
        spark, "op string", str(tmp_path / "decoded"), str(tmp_path / "quarantine")
    )
    decoder.ingest(FolderTopic(topic.location).read(spark), old_registry)
    assert [
        decoder.reprocess(SchemaRegistry.read(spark, topic.registry)) for _ in range(2)
    ] == [1, 0]
    assert_same_rows(
        decoder.decoded.read(),
        [(0, False), (3, True)],
        ["kafka_offset", "was_quarantined"],
    )
    assert_same_rows(decoder.quarantine.read(), [(b"\x00",)], ["msg_value"])


def test_cli_maintains_and_queries_history_table(spark, topic, tmp_path, capsys):
    topic.register(id="long", name="string")
    topic.send(topic.change(1, "c", id=1, name="first"), b"\x00")
    source_args = [
        "--topic",
        topic.name,
        "--topic-folder",
        topic.location,
        "--registry",
        topic.registry,
    ]
    table_args = ["--table", str(tmp_path / "table")]
    run_once_args = ["--checkpoint", str(tmp_path / "checkpoint"), "--once"]
    main(["stream", *source_args, *table_args, *run_once_args])
    main(["status", *table_args])
    assert "50.0" in capsys.readouterr().out

    topic.send(topic.change(2, "u", id=1, name="second"))
    main(["restart", *source_args, *table_args, *run_once_args])
    main(["rebuild", *source_args, *table_args])
    create_df(spark, "id long, name string", [(1, "third")]).write.parquet(
        str(tmp_path / "dump")
    )
    main(
        [
            "merge-dump",
            "--dump",
            str(tmp_path / "dump"),
            "--taken-at",
            "2025-01-01",
            *table_args,
        ]
    )
    main(["commits", *table_args])
    assert "merge dump" in capsys.readouterr().out
    for version, name in enumerate(["first", "second", "second", "third"]):
        main(
            [
                "sql",
                "SELECT name FROM history WHERE is_current",
                *table_args,
                "--version",
                str(version),
            ]
        )
        assert name in capsys.readouterr().out

    main(
        [
            "export-table",
            *table_args,
            "--version",
            "1",
            "--output",
            str(tmp_path / "export"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "export")),
        collect_rows(Table(spark, table_args[1]).read(1)),
    )
    main(["recover", "--topic", topic.name, "--registry", topic.registry, *table_args])
    assert "recovered 0" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["reprocess", "--registry", topic.registry, *table_args])
    assert (
        "has the keys" in capsys.readouterr().err
        and Table(spark, table_args[1]).latest().commit.version == 3
    )


def test_stream_continues_adopted_history_and_second_adopt_fails(
    spark, topic, tmp_path, capsys
):
    schema = "id int, name string, valid_from timestamp, valid_to timestamp, is_current boolean"
    create_df(spark, schema, [(1, "old", at(0), None, True)]).write.orc(
        str(tmp_path / "old")
    )
    table_args = ["--table", str(tmp_path / "table")]
    adopt_args = [
        "adopt",
        "--versions",
        str(tmp_path / "old"),
        "--format",
        "orc",
        *table_args,
    ]
    main(adopt_args)
    with pytest.raises(SystemExit):
        main(adopt_args)
    assert "already a table" in capsys.readouterr().err

    topic.register(id="long", name="string")
    topic.send(topic.change(1, "u", id=1, name="new"))
    source_args = [
        "--topic",
        topic.name,
        "--topic-folder",
        topic.location,
        "--registry",
        topic.registry,
    ]
    main(
        [
            "stream",
            *source_args,
            *table_args,
            "--checkpoint",
            str(tmp_path / "checkpoint"),
            "--once",
        ]
    )
    assert_same_rows(
        Table(spark, table_args[1]).read(),
        [("old", False), ("new", True)],
        ["name", "is_current"],
    )


def test_cli_publishes_and_decodes_topics(spark, data_folder, tmp_path, capsys):
    dataset = Dataset(spark, data_folder)
    topic_dir = str(tmp_path / "log")
    registry_args = ["--registry", dataset.location("schema_registry")]
    envelope_args = [
        "--envelopes",
        dataset.location("change_envelopes"),
        "--include",
        "public.customers",
        "--skip",
        "d",
    ]
    main(["publish-changes", *envelope_args, *registry_args, "--output", topic_dir])
    source_args = ["--topic", CHANGE_TOPIC, "--topic-folder", topic_dir, *registry_args]
    export_dir, batch_dir, stream_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("export", "batch", "stream", "state")
    )
    main(["export", *source_args, "--output", export_dir])
    main(
        [
            "decode-batch",
            *source_args,
            "--table",
            batch_dir,
            "--output-type",
            "op string",
        ]
    )
    main(
        [
            "reprocess",
            *registry_args,
            "--table",
            batch_dir,
            "--output-type",
            "op string",
        ]
    )
    main(
        [
            "decode-stream",
            *source_args,
            "--table",
            stream_dir,
            "--checkpoint",
            checkpoint_dir,
            "--once",
        ]
    )
    output_dfs = [
        spark.read.parquet(export_dir),
        Table(spark, batch_dir).read(),
        Table(spark, stream_dir).read(),
    ]
    assert (
        {df.count() for df in output_dfs}
        == {spark.read.parquet(topic_dir).count()}
        != {0}
    )
    main(["run", "history_counts", data_folder])
    assert "open_customers" in capsys.readouterr().out


def test_executors_do_not_need_package_installed(data_folder, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(rowtrail.__file__).parent.parent)!r})
from pyspark.sql import SparkSession
from rowtrail.plans.topics.decoding import decode_envelope
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert decode_envelope(spark, {data_folder!r}).where("op = 'u'").count() > 0
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=300,
    )
