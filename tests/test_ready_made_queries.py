"""Tests for every built-in query with an exact result against its SQL or row-by-row reference implementation.

Each query runs on the stored tables, and on edge-case tables with slices small enough to trigger the hot-key plans.
"""

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from operator import attrgetter

import pytest

from rowtrail.operators.ordered import SLICE_ROWS_SETTING
from rowtrail.plans.history.reads import history_signups
from rowtrail.plans.topics.decoding import decode_errors_skip
from tests.support.compare import collect_rows
from tests.support.expected import expected_for, is_failure
from tests.support.results import EXACT_QUERIES, assert_query_matches_expected


@pytest.fixture(scope="module")
def comparisons(request, spark, data_folder, odd_folder):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""

    def run_comparison(query, tables):
        session = spark.newSession()
        if tables == "odd":
            session.conf.set(SLICE_ROWS_SETTING, "12")
        assert_query_matches_expected(
            session, query, odd_folder if tables == "odd" else data_folder
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["stored", "odd"])
@pytest.mark.parametrize("query", EXACT_QUERIES, ids=attrgetter("__name__"))
def test_query_matches_reference(request, comparisons, query, tables):
    comparisons[request.node.name].result()


def test_signups_are_sorted_by_date_descending_with_nulls_last(spark, odd_folder):
    dates = [
        row["created_at"] for row in collect_rows(history_signups(spark, odd_folder))
    ]
    assert dates == sorted(filter(None, dates), reverse=True) + [None] * dates.count(
        None
    )


def test_skip_mode_logs_counts_after_result_is_collected(spark, odd_folder, caplog):
    messages = expected_for(odd_folder).topic("events-topic")
    failed = sum(map(is_failure, messages))
    expected_log = f"{len(messages) - failed} messages succeeded and {failed} failed"
    deadline = time.monotonic() + 60
    with caplog.at_level(logging.INFO, "rowtrail"):
        decode_errors_skip(spark, odd_folder).collect()
        while expected_log not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.05)
    assert failed and expected_log in caplog.text
