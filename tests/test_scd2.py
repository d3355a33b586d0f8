"""SCD Type 2 tests: explicit scenarios, and random change logs checked against a sequential reference model."""

import random
import re
from dataclasses import replace
from operator import itemgetter

import pytest

from rowtrail.operators import scd2
from rowtrail.operators.changes import ChangeLayout
from rowtrail.operators.scd2 import apply_changes
from tests.support.compare import assert_same_rows, at, create_df
from tests.support.history_model import HistoryModel
from tests.support.logs import CHANGE_SCHEMA, LAYOUT, VERSION_COLUMNS, random_log

# Each scenario is (initial open version, change batch, expected result in log order, expected result in phased mode).
# "uB2" is an update to B at time 2; "A0-2" is a closed version and "A0-" an open one.
SCENARIOS = [
    ("", "cA1", "A1-", "A1-"),
    ("A0-", "uB1", "A0-1 B1-", "A0-1 B1-"),
    ("A0-", "d1", "A0-1", "A0-1"),
    ("A0-", "rB1", "A0-", "A0-"),
    ("", "uB1", "B1-", "B1-"),
    ("", "d1", "", ""),
    ("A0-", "d1 cB2", "A0-1 B2-", "A0-1 B2-"),
    ("A0-", "t1 cB2", "A0-1 B2-", "A0-1 B2-"),
    ("A0-", "uA1", "A0-1 A1-", "A0-1 A1-"),
    ("A5-", "uB3", "A5-3 B3-", "A5-3 B3-"),
    ("A0-", "uB1 uC2", "A0-1 B1-2 C2-", "A0-2 C2-"),
    ("", "cA1 cB2", "A1-", "B2-"),
    ("", "cA1 rB2", "A1-", "A1- B2-"),
    ("", "cA1 uB2", "A1-2 B2-", "B2-"),
    ("", "cA1 d2", "A1-2", "A1-"),
    ("A0-", "uB1 t2", "A0-1 B1-2", "A0-2 B1-"),
    ("A0-", "t1 cB2 t3", "A0-1 B2-3", "A0-1 B2-"),
    ("A0-", "d1 cB2 uC3", "A0-1 B2-3 C3-", "A0-3 C3-1 B2-"),
    ("", "cA1 uB2 d3", "A1-2 B2-3", "B2-3 A1-"),
]


def versions(case, spec):
    matches = re.findall(r"([A-Z])(\d)-(\d?)", spec)
    return [
        (case, "key", name, int(start), int(end) if end else None, not end)
        for name, start, end in matches
    ]


@pytest.mark.parametrize("phase_batch", [None, "load"], ids=["log order", "phased"])
@pytest.mark.parametrize(
    "listed_truncates", [100, 0], ids=["few truncates", "many truncates"]
)
def test_scenarios_in_separate_scopes_with_custom_column_names(
    spark, monkeypatch, phase_batch, listed_truncates
):
    monkeypatch.setattr(scd2, "MAX_LISTED_TRUNCATES", listed_truncates)
    layout = ChangeLayout(
        ("code",),
        ("step",),
        "clock",
        "verb",
        ("name",),
        scope=("case",),
        phase_batch=phase_batch,
    )
    changes = [
        (case, 0, seq, op, None if op == "t" else "key", name or None, int(event_time))
        for case, scenario in enumerate(SCENARIOS)
        for seq, (op, name, event_time) in enumerate(
            re.findall(r"([crudt])([A-Z]?)(\d)", scenario[1])
        )
    ]
    initial_df = create_df(
        spark,
        "`case` int, code string, name string, valid_from int, valid_to int, is_current boolean",
        [
            row
            for case, scenario in enumerate(SCENARIOS)
            for row in versions(case, scenario[0])
        ],
    )
    changes_df = create_df(
        spark,
        "`case` int, load int, step int, verb string, code string, name string, clock int",
        changes,
    )
    expected_specs = [
        phased if phase_batch else in_order for _, _, in_order, phased in SCENARIOS
    ]
    expected = [
        row for case, spec in enumerate(expected_specs) for row in versions(case, spec)
    ]
    assert_same_rows(
        apply_changes(changes_df, layout, initial_df), expected, initial_df.columns
    )


@pytest.mark.parametrize("seed", range(2))
def test_hot_key_with_many_truncates_matches_reference_model(
    spark, small_slices, monkeypatch, seed
):
    monkeypatch.setattr(scd2, "MAX_LISTED_TRUNCATES", 2)
    changes = random_log(random.Random(seed), 500, truncates=0.05)
    expected = HistoryModel().apply_in_order(changes, itemgetter("seq"))
    assert_same_rows(
        apply_changes(create_df(spark, CHANGE_SCHEMA, changes), LAYOUT),
        expected,
        VERSION_COLUMNS,
    )


@pytest.mark.parametrize("operation", "cudt")
def test_deduplicates_heavily_repeated_change(spark, small_slices, operation):
    changes = random_log(random.Random(5), 200, truncates=0.02)
    changes[90].update(id=0, operation=operation, cdc_timestamp=at(90))
    expected = HistoryModel().apply_in_order(changes, itemgetter("seq"))
    changes_df = create_df(spark, CHANGE_SCHEMA, changes + [changes[90]] * 100)
    assert_same_rows(apply_changes(changes_df, LAYOUT), expected, VERSION_COLUMNS)


def test_phased_mode_matches_log_order_for_single_change_batches(spark):
    changes = random_log(random.Random(9), 300, truncates=0.02)
    changes_df = create_df(spark, CHANGE_SCHEMA, changes).selectExpr(
        "*", "seq AS batch"
    )
    expected = HistoryModel().apply_in_order(changes, itemgetter("seq"))
    assert_same_rows(
        apply_changes(changes_df, replace(LAYOUT, phase_batch="batch")),
        expected,
        VERSION_COLUMNS,
    )
