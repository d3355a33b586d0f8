"""Tests for versioned tables and the history and mirror tables built on them."""

import logging
import random
from dataclasses import replace
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from rowtrail.functions import ranges
from rowtrail.tables import versioned
from rowtrail.tables.history import HistoryTable
from rowtrail.tables.mirror import upsert_mirror
from rowtrail.tables.versioned import ConcurrentCommitError, Table
from tests.support.compare import assert_same_rows, at, create_df, collect_rows
from tests.support.history_model import HistoryModel
from tests.support.logs import (
    CHANGE_SCHEMA,
    LAYOUT,
    VERSION_COLUMNS,
    change,
    random_log,
)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "a table")


@pytest.fixture
def log_of(spark):
    return lambda *changes: create_df(spark, CHANGE_SCHEMA, changes).coalesce(1)


def test_all_versions_stay_readable_after_upserts_deletes_and_compaction(
    spark, location, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    rng, table, state, states = (
        random.Random(2),
        Table(spark, location, ["key"]),
        {},
        [],
    )
    keys = [None, *range(80)]
    for version in range(9):
        upsert_keys, delete_keys = rng.sample(
            keys, 70 if version in (0, 7) else 4
        ), rng.sample(keys, 4)
        df = create_df(
            spark, "key int, value int", [(key, version) for key in upsert_keys]
        ).coalesce(1)
        table.latest().upsert(
            df, removed=create_df(spark, "key int", zip(delete_keys)).coalesce(1)
        )
        state = {
            key: value for key, value in state.items() if key not in delete_keys
        } | dict.fromkeys(upsert_keys, version)
        states.append(state)
        assert len(table.latest().commit.live) <= 3
    for version, state in enumerate(states):
        assert_same_rows(Table(spark, location).read(version), state.items())
    assert_same_rows(
        table.commits(),
        [(version, "upsert") for version in range(9)],
        ["version", "operation"],
    )


def test_failed_or_conflicting_write_leaves_table_unchanged(spark, location):
    table = Table(spark, location)
    base_snapshot = table.latest().append(spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        base_snapshot.append(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('made to fail'), id) AS id"
            )
        )
    base_snapshot.append(spark.range(2, 3))
    with pytest.raises(ConcurrentCommitError):
        base_snapshot.append(spark.range(50))
    assert_same_rows(table.read(), zip(range(3)))


def test_read_raises_for_missing_table_or_version(spark, location):
    for read in (Table(spark, location).read, lambda: Table(spark, location).read(3)):
        with pytest.raises(FileNotFoundError):
            read()
    assert (
        Table(spark, location).read_as("id int").count()
        == Table(spark, location).commits().count()
        == 0
    )


def test_schema_evolution_adds_widens_and_retains_columns(spark, location):
    table = Table(spark, location)
    table.latest().append(
        create_df(
            spark,
            "a int, b array<int>, c struct<x int>, old string",
            [(1, [2], {"x": 3}, "o")],
        )
    )
    evolved_df = create_df(
        spark,
        "c struct<y string, x long>, b string, a long",
        [({"y": "y", "x": 4}, "b", 2**40)],
    )
    table.latest().append(evolved_df)
    assert_same_rows(
        table.read(),
        [(1, "[2]", {"x": 3, "y": None}, "o"), (2**40, "b", {"x": 4, "y": "y"}, None)],
    )
    assert table.read(0).dtypes[0] == ("a", "int")


def test_partitioned_table_supports_partition_pruning(spark, location):
    df = create_df(
        spark, "name string, value int", [("a.b", 1), ("007", 2), ("x/y=z", 3)]
    )
    stored_df = Table(spark, location, partition_by=["name"]).latest().append(df).rows()
    assert_same_rows(stored_df, collect_rows(df))
    plan = (
        stored_df.filter("name = '007'")._jdf.queryExecution().executedPlan().toString()
    )
    assert "PartitionFilters: [isnotnull(name" in plan


def test_incremental_merges_match_full_log_replay(spark, location, log_of, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    rng = random.Random(4)
    history = HistoryTable(spark, location, LAYOUT)
    batches = [[change(key, "r", key) for key in range(100)]]
    batches += [
        random_log(rng, 12, keys=10, first=100 + 20 * batch_index)
        for batch_index in range(6)
    ]
    batches += [
        [change(300, "t", None), change(301, "c", 0)],
        random_log(rng, 40, first=400),
    ]
    model = HistoryModel()
    for batch in batches:
        history.merge(log_of(*batch))
        assert_same_rows(
            history.read(),
            model.apply_in_order(batch, itemgetter("seq")),
            VERSION_COLUMNS,
        )


def test_small_batch_writes_only_changed_keys(spark, location, log_of):
    history = HistoryTable(spark, location, LAYOUT)
    first_commit = history.merge(
        log_of(*(change(key, "r", key) for key in range(100)))
    ).commit
    second_commit = history.merge(
        log_of(change(200, "u", 5), change(201, "d", 6))
    ).commit
    assert (
        second_commit.live[0] == first_commit.live[0]
        and second_commit.live[1].rows <= 3
    )
    assert second_commit.metrics == {"rows_opened": 1, "rows_closed": 2}
    changed_df = history.read().filter("id IN (5, 6)")
    assert_same_rows(
        changed_df,
        [(5, 0, 1), (5, 1, None), (6, 0, 1)],
        ["id", "opened_commit", "closed_commit"],
    )


def test_existing_history_rejects_overwrite_and_continues_commit_numbering(
    spark, location, log_of
):
    history = HistoryTable(spark, location, LAYOUT)
    schema = "id long, valid_from timestamp, valid_to timestamp, is_current boolean, opened_commit long"
    existing_df = create_df(spark, schema, [(1, at(0), None, True, 41)])
    history.adopt(existing_df)
    for create in (
        lambda: history.adopt(existing_df),
        lambda: history.bootstrap(log_of(change(1, "c", 2))),
    ):
        with pytest.raises(FileExistsError):
            create()
    history.merge(log_of(change(1, "u", 1)))
    assert_same_rows(
        history.read(), [(41, 42), (42, None)], ["opened_commit", "closed_commit"]
    )
    assert "operation" not in history.read().columns


def test_empty_batch_or_truncate_does_not_create_table(spark, location, log_of, caplog):
    history = HistoryTable(spark, location, LAYOUT)
    with caplog.at_level(logging.WARNING):
        assert not history.merge(log_of()).exists
        assert not history.merge(log_of(change(1, "t", None))).exists
    assert "no table" in caplog.text


@pytest.mark.parametrize("operation", "cd")
def test_merging_inserts_or_deletes_is_idempotent(spark, location, log_of, operation):
    history = HistoryTable(spark, location, replace(LAYOUT, phase_batch="batch"))
    history.merge(log_of(change(1, "r", 1)).withColumn("batch", F.lit(0)))
    batch_df = log_of(change(2, operation, 1), change(3, operation, 2)).withColumn(
        "batch", F.lit(1)
    )
    first_result = collect_rows(history.merge(batch_df).rows())
    assert_same_rows(history.merge(batch_df).rows(), first_result)


def test_merge_dump_syncs_open_versions_and_is_idempotent(spark, location):
    history = HistoryTable(spark, location, LAYOUT)
    history.merge_dump(
        create_df(spark, "id int, name string", [(1, "a"), (2, None), (3, "c")]), at(0)
    )
    for dump_time in (at(1), at(2)):
        history.merge_dump(
            create_df(spark, "id int, name string", [(1, "b"), (2, None), (4, "d")]),
            dump_time,
        )
    closed_versions = [(1, "a", at(0), at(1)), (3, "c", at(0), at(1))]
    open_versions = [
        (1, "b", at(1), None),
        (2, None, at(0), None),
        (4, "d", at(1), None),
    ]
    assert_same_rows(
        history.read(),
        closed_versions + open_versions,
        ["id", "name", "valid_from", "valid_to"],
    )


def test_upsert_mirror_applies_latest_change_per_key_and_is_idempotent(
    spark, location, log_of
):
    mirror = Table(spark, location, ["id"])
    mirror.latest().overwrite(
        create_df(spark, "id long, name string", [(1, "kept"), (2, "old"), (3, "old")])
    )
    changes_df = log_of(
        change(1, "d", 2),
        change(2, "c", 2),
        change(3, "u", 3),
        change(4, "d", 3),
        change(5, "r", 4, "new"),
    )
    for _ in range(2):
        result_df = upsert_mirror(mirror, changes_df, LAYOUT).rows()
        assert_same_rows(
            result_df,
            [(1, "kept", None), (2, None, 2), (4, "new", 5)],
            ["id", "name", "seq"],
        )


@pytest.mark.parametrize(
    "key", ["id * id", "string(id * id)", "nullif(id, 5)", "timestamp_seconds(id)"]
)
@pytest.mark.parametrize("size, listed", [(0, 200), (100, 200), (100, 10)])
def test_range_predicate_covers_all_batch_keys(spark, monkeypatch, key, size, listed):
    monkeypatch.setattr(ranges, "MAX_LISTED_KEYS", listed)
    batch_df = spark.range(0, size, 1, 1).selectExpr(f"{key} AS key")
    assert (
        batch_df.filter(ranges.build_range_predicate(batch_df, "key")).count() == size
    )
