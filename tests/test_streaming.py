"""Streaming job lifecycle tests: restarts, retries, failures, leases and schema evolution.

All change events and malformed messages are synthetic test data.
"""

import random
import time
import uuid
from datetime import timedelta
from decimal import Decimal
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowtrail.jobs.rebuild import rebuild_history
from rowtrail.operators.envelopes import RowShape
from rowtrail.sources import lease
from rowtrail.sources.files import StoragePath
from rowtrail.sources.lease import WriterActive, WriterLease, stop_writer
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.topics import FolderTopic, stream_parquet
from rowtrail.streaming import job as job_module
from rowtrail.streaming.history import HistoryJob, TopicHistoryJob, reprocess_quarantine
from rowtrail.streaming.live_counts import LiveCountsJob
from rowtrail.streaming.report import summarize_job_health
from rowtrail.streaming.stateful import EditSessionsJob
from rowtrail.tables.versioned import WrongTable
from tests.support.compare import assert_same_rows, at, create_df, collect_rows
from tests.support.history_model import HistoryModel
from tests.support.logs import (
    CHANGE_SCHEMA,
    LAYOUT,
    VERSION_COLUMNS,
    change,
    random_log,
)

LATE_SCHEMA_CHANGES = [(1, "c", 1, "a"), (3, "u", 1, "c"), (4, "c", 2, "ignored")]


class FakeChangeLog:
    def __init__(self, spark, folder):
        self.spark, self.location = spark, str(folder)
        folder.mkdir()

    def send(self, *changes):
        create_df(self.spark, CHANGE_SCHEMA, changes).coalesce(1).write.mode(
            "append"
        ).parquet(self.location)

    def stream(self):
        return stream_parquet(self.spark, self.location, CHANGE_SCHEMA)


@pytest.fixture
def log(spark, tmp_path):
    return FakeChangeLog(spark, tmp_path / "log")


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "table"), str(tmp_path / "checkpoint")


def create_history_job(log, table_path, checkpoint_path):
    return HistoryJob(log.stream(), LAYOUT, table_path, checkpoint_path)


def create_topic_job(topic, table_path, checkpoint_path, **options):
    messages_df = FolderTopic(topic.location).stream(topic.spark)
    return TopicHistoryJob(
        messages_df,
        topic.registry,
        topic.subject,
        RowShape(("id",)),
        table_path,
        checkpoint_path,
        **options
    )


def run_and_crash_after_write(job):
    original_process = job.process

    def process_then_fail(batch):
        original_process(batch)
        raise OSError("made to fail")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="made to fail"):
        job.catch_up()
    job.process = original_process


def test_failed_batch_stops_job_and_retry_is_idempotent(log, places):
    log.send(change(1, "u", 1), change(2, "u", 1))
    run_and_crash_after_write(create_history_job(log, *places))
    log.send(change(3, "u", 1))
    job = create_history_job(log, *places)
    job.catch_up()
    assert_same_rows(
        job.table.read(), [(1, at(2)), (2, at(3)), (3, None)], ["seq", "valid_to"]
    )
    assert job.table.latest().commit.version == 1


def test_job_stopped_mid_backlog_resumes_without_loss_or_duplicates(spark, log, places):
    changes = random_log(random.Random(6), 120, truncates=0.02)
    for start in range(0, 120, 30):
        log.send(*changes[start : start + 30])
    rate_limited_df = stream_parquet(spark, log.location, CHANGE_SCHEMA, max_files=1)
    first_job = HistoryJob(rate_limited_df, LAYOUT, *places)
    with first_job.start("0 seconds"):
        first_job.wait_for_batch()
    assert first_job.table.latest().commit.version < 3

    resumed_job = create_history_job(log, *places)
    resumed_job.catch_up()
    assert_same_rows(
        resumed_job.read(),
        HistoryModel().apply_in_order(changes, itemgetter("seq")),
        VERSION_COLUMNS,
    )


def test_restart_skips_applied_changes_and_processes_new_ones(log, places):
    job = create_history_job(log, *places)
    changes = random_log(random.Random(1), 90, truncates=0.03)
    log.send(*changes[:30])
    job.catch_up()
    first_checkpoint = job.checkpoints.current()
    job.restart(trigger=None).wait()
    assert job.checkpoints.current() != first_checkpoint
    before = job.table.at(0).commit
    after = job.table.latest().commit
    assert job.query.lastProgress.numInputRows == 30 and (
        after.live,
        after.settled,
    ) == (before.live, before.settled)

    log.send(*changes[30:60])
    job.restart(trigger=None).wait()
    log.send(*changes[60:])
    job.catch_up()
    assert_same_rows(
        job.table.read(),
        HistoryModel().apply_in_order(changes, itemgetter("seq")),
        VERSION_COLUMNS,
    )


def test_snapshot_is_loaded_once(spark, log, places):
    snapshot_df = create_df(spark, CHANGE_SCHEMA, [change(0, "r", 1)]).drop("seq")
    log.send(change(5, "d", 1))
    for _ in range(2):
        job = create_history_job(log, *places)
        job.load_snapshot(snapshot_df)
        job.catch_up()
    assert_same_rows(
        job.table.read(), [(None, at(0), at(5))], ["seq", "valid_from", "valid_to"]
    )


def test_concurrent_writer_is_rejected_until_first_job_stops(
    log, places, tmp_path, monkeypatch
):
    monkeypatch.setattr(job_module, "LEASE_RENEWAL_SECONDS", 0.1)
    first_job = create_history_job(log, *places)
    second_job = create_history_job(log, places[0], str(tmp_path / "other"))
    with first_job.start():
        with pytest.raises(WriterActive):
            second_job.start()
        assert stop_writer(first_job.output) and not first_job.query.isActive
    second_job.catch_up()
    assert not second_job.table.latest().exists and not stop_writer(second_job.output)


def test_expired_lease_is_reacquired_and_crashed_writer_is_fenced(
    spark, tmp_path, monkeypatch
):
    location = StoragePath(spark, str(tmp_path))
    stale_lease = WriterLease.acquire(location)
    monkeypatch.setattr(lease, "LEASE_SECONDS", 0.01)
    time.sleep(0.05)
    WriterLease.acquire(location).check()
    with pytest.raises(WriterActive):
        stale_lease.check()


def test_history_schema_evolves_while_job_runs(topic, places, tmp_path):
    topic.register(id="int", phone="string", points="int")
    topic.send(
        topic.change(1, "c", id=1, phone="123", points=5), None, b"\x01 not framed"
    )
    job = create_topic_job(topic, *places, quarantine=str(tmp_path / "quarantine"))
    with job.start("100 milliseconds"):
        job.query.processAllAvailable()
        topic.register(id="long", points="long", credit="string")
        topic.send(topic.change(2, "u", id=1, points=2**40, credit="NaN"))
        job.query.processAllAvailable()
    expected = [(1, "123", 5, None, False), (1, None, 2**40, "NaN", True)]
    assert_same_rows(
        job.table.read(), expected, ["id", "phone", "points", "credit", "is_current"]
    )
    assert_same_rows(
        job.quarantine.read(),
        [(b"\x01 not framed", "bad_magic")],
        ["msg_value", "status"],
    )
    expected_metrics = {
        "messages": 3,
        "successes": 2,
        "errors": 1,
        "error_bad_magic": 1,
        "operation_c": 1,
        "rows_opened": 1,
    }
    assert expected_metrics.items() <= job.table.at(0).commit.metrics.items()


def test_rebuild_is_idempotent_and_stream_continues_after_it(spark, topic, places):
    topic.register(id="long", name="string")
    late_change = topic.change(1, "c", id=1, name="a")
    newer_change = topic.change(2, "u", id=1, name="b")
    topic.send(newer_change, late_change, newer_change)
    for _ in range(2):
        messages_df = FolderTopic(topic.location).read(spark)
        registry = SchemaRegistry.read(spark, topic.registry)
        rebuild_history(
            messages_df, registry, topic.subject, RowShape(("id",)), places[0]
        )
    topic.send(topic.change(3, "u", id=1, name="c"))
    job = create_topic_job(topic, *places)
    job.catch_up()
    assert_same_rows(
        job.table.read(),
        [("a", False), ("b", False), ("c", True)],
        ["name", "is_current"],
    )


def test_late_changes_correct_and_retract_versions_across_retry(log, places):
    batches = [
        [
            change(10, "c", 1),
            change(20, "c", 1),
            change(30, "c", 2),
            change(40, "u", 3),
            change(35, "t", None),
        ],
        [change(5, "r", 1), change(15, "d", 1), change(10, "c", 1)],
        [change(17, "u", 1), change(32, "t", None), change(33, "c", 2)],
    ]
    job = create_history_job(log, *places)
    processed = []
    for batch in batches:
        log.send(*batch)
        if len(processed) == 5:
            run_and_crash_after_write(job)
        job.catch_up()
        processed += batch
        assert_same_rows(
            job.table.read(),
            HistoryModel().apply_in_order(processed, itemgetter("seq")),
            VERSION_COLUMNS,
        )


def test_stateful_job_merges_sessions_on_late_change_after_retry(log, places):
    job = EditSessionsJob(log.stream(), LAYOUT, timedelta(seconds=5), *places)
    log.send(change(0, "c", 1), change(10, "u", 1), change(16, "u", 1))
    run_and_crash_after_write(job)
    log.send(change(5, "u", 1), change(10, "u", 1))
    job.catch_up()
    assert_same_rows(
        job.table.read(), [(1, at(0), at(10), 3, 2), (1, at(16), at(16), 1, 1)]
    )


@pytest.mark.parametrize("way", ["recover", "restart"])
def test_changes_with_late_schema_are_applied_once_in_log_order(
    spark, topic, places, tmp_path, way
):
    topic.register(id="long", name="string")
    stale_registry_path = str(tmp_path / "early")
    quarantine_path = str(tmp_path / "quarantine")
    spark.read.parquet(topic.registry).write.parquet(stale_registry_path)
    first, *rest = (
        topic.change(lsn, op, id=key, name=name)
        for lsn, op, key, name in LATE_SCHEMA_CHANGES
    )
    topic.register(id="long", name="string", phone="string")
    topic.send(
        first,
        *(topic.change(2, "u", id=key, name="late", phone="") for key in (1, 2)),
        b"\x00",
        *rest
    )
    job = create_topic_job(topic, *places, quarantine=quarantine_path)
    job.registry = stale_registry_path
    job.catch_up()
    assert_same_rows(
        job.read(),
        [(1, "a", False), (1, "c", True), (2, "ignored", True)],
        ["id", "name", "is_current"],
    )

    job.registry = topic.registry
    if way == "restart":
        job.restart(trigger=None).wait()
    else:
        reprocess_args = (
            topic.registry,
            topic.subject,
            RowShape(("id",)),
            places[0],
            quarantine_path,
        )
        assert [reprocess_quarantine(spark, *reprocess_args) for _ in range(2)] == [
            2,
            0,
        ]
        assert job.table.latest().commit.version == 1
        assert_same_rows(job.quarantine.read(), [(b"\x00",)], ["msg_value"])
    expected = [(1, "a", False), (1, "late", False), (1, "c", True), (2, "late", True)]
    assert_same_rows(job.read(), expected, ["id", "name", "is_current"])
    job.restart(trigger=None).wait()
    assert_same_rows(job.read(), expected, ["id", "name", "is_current"])


def test_quarantine_reprocessing_fails_when_changes_cannot_be_applied_in_order(
    spark, topic, places, tmp_path
):
    topic.register(id="long")
    newer_change = topic.change(2, "d", id=1)
    stale_registry = SchemaRegistry.read(spark, topic.registry)
    topic.register(id="long", name="string")
    topic.send(topic.change(1, "u", id=1, name="old"), newer_change)
    common_args = (
        topic.subject,
        RowShape(("id",)),
        places[0],
        str(tmp_path / "quarantine"),
    )
    assert reprocess_quarantine(spark, topic.registry, *common_args) == 0
    history = rebuild_history(
        FolderTopic(topic.location).read(spark), stale_registry, *common_args
    )
    with pytest.raises(WrongTable, match="rebuild it"):
        reprocess_quarantine(spark, topic.registry, *common_args)
    assert history.read().isEmpty()


def test_error_only_batch_counts_once_in_job_health_and_leaves_history_unchanged(
    topic, places
):
    topic.register(id="long")
    topic.send(topic.change(1, "c", id=1))
    job = create_topic_job(topic, *places)
    job.catch_up()
    versions_before = collect_rows(job.read())
    topic.send(b"\x00", b"\x00")
    run_and_crash_after_write(job)
    job.catch_up()
    assert_same_rows(summarize_job_health(job.table), [(2, 3, 1, 2, Decimal("33.33"))])
    assert collect_rows(job.read()) == versions_before


def test_unknown_subject_fails_job_instead_of_dropping_changes(topic, places):
    topic.register(id="long")
    topic.send(topic.change(1, "c", id=1))
    job = create_topic_job(topic, *places)
    job.subject = "shop-valeu"
    with pytest.raises(
        StreamingQueryException, match="not registered under the subject"
    ):
        job.catch_up()


def test_live_counts_handle_late_changes_and_truncates_across_retry(spark, log, places):
    job = LiveCountsJob(log.stream(), LAYOUT, F.col("name"), *places)
    steps = [
        (
            [change(10, "u", 1, "b"), change(12, "d", 2), change(30, "c", 4)],
            [("b", 2), (None, 1)],
        ),
        (
            [change(5, "u", 1, "x"), change(11, "u", 2, "x"), change(10, "u", 1, "b")],
            [("b", 2), (None, 1)],
        ),
        ([change(20, "t", None), change(21, "c", 1, "a")], [("a", 1), (None, 1)]),
        (
            [change(19, "c", 9, "x"), change(15, "t", None), change(31, "d", 4)],
            [("a", 1)],
        ),
    ]
    for batch_index, (changes, expected) in enumerate(steps):
        job.load_snapshot(
            create_df(spark, "id long, name string", [(1, "a"), (2, "a"), (3, "b")])
        )
        log.send(*changes)
        if batch_index == 0:
            run_and_crash_after_write(job)
        job.catch_up()
        assert_same_rows(job.read(), expected)
