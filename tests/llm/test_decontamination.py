"""Tests for spaced-seed matching against a brute-force comparison of all alignments. All text is synthetic."""

import random
import re

import numpy as np
import pytest

from rowtrail.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from rowtrail.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    document,
    make_edge_case_documents,
    random_words,
    read_parquet_rows,
    table,
    join_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def tokens(text):
    return re.findall(r"\w+", (text or "").casefold())


def max_window_matches(doc_words, item_words):
    """Return the maximum number of matching words in any 13-word window, over all alignments of the two texts."""
    matches = np.equal.outer(np.array(doc_words, object), np.array(item_words, object))
    diagonals = (
        matches.diagonal(offset)
        for offset in range(1 - len(doc_words), len(item_words))
    )
    return int(max(np.convolve(diagonal, np.ones(13)).max() for diagonal in diagonals))


def test_overlaps_match_brute_force_reference(spark, either_join):
    rng = random.Random(1)
    items = [
        random_words(seed, length) for seed, length in enumerate([6, 9, 13, 20, 40])
    ]
    texts = []
    for seed in range(150):
        item = rng.choice(items)
        excerpt = item[rng.randrange(len(item) // 4) :][: rng.randrange(8, 30)]
        perturbed = [word if rng.random() < 0.85 else "other" for word in excerpt]
        texts.append(
            random_words(100 + seed, rng.choice([0, 1, 15]))
            + perturbed
            + random_words(500 + seed, rng.choice([0, 15]))
        )
    scores = {
        (d, i): max_window_matches(text, item)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = [
        (d, i, score)
        for (d, i), score in scores.items()
        if score >= min(10, len(items[i]))
    ]
    docs = table(
        spark,
        "documents",
        [document(doc_id, join_words(text)) for doc_id, text in enumerate(texts)],
    )
    benchmark = table(
        spark,
        "benchmark",
        [(item_id, join_words(item)) for item_id, item in enumerate(items)],
    )
    assert 30 < len(expected) < 120
    assert_same_rows(
        find_overlaps(docs, benchmark), expected, ["doc_id", "item_id", "matched_words"]
    )


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    item = join_words(random_words(77, 15))
    contaminated_rows = [
        document(None, item.upper().replace(" ", ",\n")),
        document(-9000, join_words(random_words(8, 50_000), [item])),
    ]
    docs = table(
        spark,
        "documents",
        [*make_edge_case_documents(), *contaminated_rows, contaminated_rows[0]],
    )
    benchmark = table(
        spark, "benchmark", [(None, item), (None, item), (1, None), (2, ""), (3, "one")]
    )
    expected = (
        [(row["doc_id"], False, 0) for row in make_edge_case_documents()]
        + [(None, True, 1)] * 2
        + [(-9000, True, 1)]
    )
    assert_same_rows(
        flag_contaminated(docs, benchmark),
        expected,
        ["doc_id", "contaminated", "n_items"],
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs, make_edge_case_documents(), ["doc_id", "text"])


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, data_folder):
    items = [
        join_words(tokens(row["text"]))
        for row in read_parquet_rows(data_folder, "benchmark")
    ]
    texts = {
        row["doc_id"]: join_words(tokens(row["text"]))
        for row in read_parquet_rows(data_folder, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert_same_rows(
        benchmark_contamination(spark, data_folder),
        expected.items(),
        ["doc_id", "contaminated"],
    )


def test_short_item_does_not_lower_threshold_for_long_item_with_same_id(spark):
    short_item = random_words(1, 7)
    long_item = random_words(2, 30)
    docs = table(
        spark,
        "documents",
        [document(1, join_words(short_item[:6], random_words(3, 20), long_item[:8]))],
    )
    assert find_overlaps(
        docs,
        table(
            spark,
            "benchmark",
            [(None, join_words(short_item)), (None, join_words(long_item))],
        ),
    ).isEmpty()


def test_empty_benchmark_flags_no_documents(spark):
    flagged = flag_contaminated(
        table(spark, "documents", [document(1, "a b")]), table(spark, "benchmark", [])
    )
    assert [row["contaminated"] for row in collect_rows(flagged)] == [False]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask"):
        SpacedSeeds(masks=("111111",))
