"""Tests for block-wise window matching against a reference that groups by signature."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from rowtrail.llm.blocks import argsort_hashes
from rowtrail.llm.signatures import (
    OWN,
    SOURCE,
    match_first_occurrence,
    find_windows_by_signature,
)
from tests.support.compare import assert_same_rows


def test_argsort_orders_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(1).integers(0, 3000, 1000).astype(np.uint64)
    assert np.array_equal(argsort_hashes(hashes), np.argsort(hashes, kind="stable"))


def test_returns_first_occurrence_and_count_for_frequent_and_unique_signatures(
    spark, either_join
):
    rng = random.Random(1)
    windows_by_signature = defaultdict(list)
    for begin in range(3000):
        signature = rng.choice([-1, 0, rng.randrange(2000)])
        windows_by_signature[signature].append(
            (rng.randrange(-50, 50), begin, begin + 7, rng.choice([None, begin]))
        )
    rows = [
        (signature, *window)
        for signature, windows in windows_by_signature.items()
        for window in windows
    ]
    rows = spark.createDataFrame(
        rows, "signature long, doc_id long, begin int, end int, tag int"
    ).repartition(5)
    expected_matches, expected_lookup = [], []
    for signature, windows in windows_by_signature.items():
        first_and_count = (*min(windows)[:3], len(windows))
        expected_matches += [
            (*window, *first_and_count)
            for window in sorted(windows)[1:]
            if window[3] is not None
        ]
        expected_lookup += [
            (signature, *window[:3], *first_and_count)
            for window in windows
            if 0 <= signature < 500
        ]
    matches = match_first_occurrence(rows, iter, tag=pa.int32())
    assert_same_rows(
        matches.select(*OWN, "tag", *SOURCE, "n_holders"), expected_matches
    )
    lookup_result = find_windows_by_signature(
        spark.range(50_000).selectExpr("id % 500 AS signature"), rows.drop("tag"), iter
    )
    assert_same_rows(
        lookup_result.select("signature", *OWN, *SOURCE, "n_holders"), expected_lookup
    )
