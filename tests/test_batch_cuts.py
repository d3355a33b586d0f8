"""Tests that stored results are independent of micro-batch boundaries. The change logs are synthetic test data."""

import random
from dataclasses import replace
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from rowtrail.tables import journaled, versioned
from rowtrail.tables.journaled import JournaledHistory
from rowtrail.tables.versioned import Table, WrongTable
from tests.support.compare import assert_same_rows, at, create_df
from tests.support.history_model import HistoryModel
from tests.support.logs import (
    CHANGE_SCHEMA,
    LAYOUT,
    VERSION_COLUMNS,
    change,
    random_log,
)

IN_OFFSET_ORDER = "ntile(3) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset)"
ONE_PARTITION_LAGS = (
    "IF(kafka_partition = 0, 2, ntile(2) OVER (ORDER BY kafka_timestamp) - 1)"
)
# Assign consecutive changes and duplicates to different batches.
SCATTERED = "row_number() OVER (ORDER BY seq) % 2"
SPLIT_BY_OFFSET_PARITY = "int(kafka_offset % 2)"


@pytest.fixture
def log_of(spark):
    return (
        lambda *changes: create_df(spark, CHANGE_SCHEMA, changes)
        .coalesce(1)
        .withColumn("slot", F.expr("seq DIV 10"))
    )


@pytest.mark.parametrize(
    "phased, large",
    [(False, True), (True, False)],
    ids=["in order, large", "phased, small"],
)
def test_each_commit_matches_full_replay_in_log_order(
    spark, tmp_path, log_of, monkeypatch, phased, large
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 2)
    if large:
        monkeypatch.setattr(versioned, "SMALL_ROWS", 5)
        monkeypatch.setattr(journaled, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(3)
    log = random_log(rng, 240, keys=12)
    rng.shuffle(log)
    truncates = [
        {**change(seq, "t", None), "name": "truncate"} for seq in (62, 124, 155)
    ]
    log = [entry for entry in log if entry["id"] is not None]
    batches = [
        log[:150] + truncates[::2],
        log[150:165] + log[:5],
        truncates[1:],
        log[165:],
    ]
    table = JournaledHistory(
        spark, str(tmp_path), replace(LAYOUT, phase_batch="slot" if phased else None)
    )
    seen = []
    for batch in batches:
        table.absorb(log_of(*batch))
        seen += batch
        if phased:
            expected = HistoryModel().apply_in_phases(
                seen, lambda entry: entry["seq"] // 10, itemgetter("seq")
            )
        else:
            expected = HistoryModel().apply_in_order(seen, itemgetter("seq"))
        assert_same_rows(Table(spark, str(tmp_path)).read(), expected, VERSION_COLUMNS)


def test_late_change_rewinds_only_affected_key(spark, tmp_path, log_of):
    table = JournaledHistory(spark, str(tmp_path), LAYOUT)
    table.absorb(log_of(*(change(seq, "u", seq % 2) for seq in range(10, 30))))
    metrics = table.absorb(
        log_of(change(1, "c", 7), change(26, "d", 1), change(40, "u", 0))
    ).commit.metrics
    assert metrics == {"rows_rewound": 4, "rows_opened": 2, "rows_closed": 1}
    with pytest.raises(WrongTable, match="ordered by"):
        JournaledHistory(
            spark, str(tmp_path), replace(LAYOUT, phase_batch="slot")
        ).absorb(log_of())


def test_next_batch_applies_journaled_changes_after_failed_merge(
    spark, tmp_path, log_of, monkeypatch
):
    table = JournaledHistory(spark, str(tmp_path), LAYOUT)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "_merge", lambda *_: 1 / 0)
        table.absorb(log_of(change(1, "c", 1)))
    assert_same_rows(
        table.absorb(log_of(change(2, "c", 2))).rows(), [(1,), (2,)], ["seq"]
    )


def test_late_change_does_not_rewind_merged_dump(spark, tmp_path, log_of):
    table = JournaledHistory(spark, str(tmp_path), LAYOUT)
    table.absorb(log_of(change(10, "c", 1, "first"), change(20, "u", 1, "second")))
    table.merge_dump(create_df(spark, "id long, name string", [(1, "dumped")]), at(25))
    versions_df = table.absorb(
        log_of(change(15, "u", 1, "late"), change(20, "u", 1, "second"))
    ).rows()
    expected = [
        ("first", at(20)),
        ("second", at(25)),
        ("dumped", at(15)),
        ("late", None),
    ]
    assert_same_rows(versions_df, expected, ["name", "valid_to"])
