"""Tests for passage deduplication against brute-force subsequence comparison. The texts are synthetic."""

import random
import re
from itertools import count

import numpy as np
import pytest

from rowtrail.llm import passages as passage_search
from rowtrail.llm.compact_windows import (
    PassageSearchConfig,
    Shingled,
    ShingledTexts,
    compute_band_signatures,
    build_compact_windows,
    find_similar_spans_batch,
    find_candidate_spans,
    find_similar_spans,
    select_witness_positions,
)
from rowtrail.llm.passages import remove_repeated_passages, find_repeated_passages
from tests.llm.corpora import (
    document,
    make_edge_case_documents,
    random_words,
    read_parquet_rows,
    table,
    join_words,
)
from tests.support.compare import assert_same_rows, collect_rows

SEARCH = PassageSearchConfig()


def get_shingles(text):
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(5))))


def assert_complete_and_sound(spark, rows):
    """Assert that spans cover every 50-word window seen in an earlier document and mostly match their sources."""
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    covered_offsets = {row["doc_id"]: set() for row in rows}
    for span in collect_rows(find_repeated_passages(table(spark, "documents", rows))):
        passage = texts[span["doc_id"]][span["begin"] : span["end"]]
        assert (
            span["source_id"] < span["doc_id"]
            and len(passage.split()) >= 50
            and span["similarity"] >= 0.8
        )
        assert len(
            get_shingles(passage) & get_shingles(texts[span["source_id"]])
        ) >= 0.8 * len(get_shingles(passage))
        covered_offsets[span["doc_id"]].update(range(span["begin"], span["end"]))
    first_doc_by_window = {}
    for doc_id, text in sorted(texts.items()):
        words = text.lower().split()
        word_offsets = [match.start() for match in re.finditer(rb"\S+", text)]
        for pos in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    hash(tuple(words[pos : pos + 50])), doc_id
                )
                != doc_id
            ):
                assert covered_offsets[doc_id].issuperset(
                    word_offsets[pos : pos + 50]
                ), (doc_id, pos)


def test_word_hashes_match_iff_words_are_equal_at_any_length():
    words = [
        b"x" * length + suffix for length in range(40) for suffix in (b"a", b"b", b"\0")
    ] * 2
    hashes = Shingled.of(
        b" ".join(words), PassageSearchConfig(shingle_words=1)
    ).shingles.tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_each_long_subsequence_maps_to_exactly_one_compact_window_with_its_min_hash():
    hashes = np.random.default_rng(1).integers(0, 30, 200).astype(
        np.uint64
    ) << np.uint64(40)
    starts, min_positions, stops = build_compact_windows(
        hashes, np.array([0, 120, 125]), np.array([120, 123, 200]), 8
    )
    for left, right in ((0, 120), (125, 200)):
        for first in range(left, right):
            for stop in range(first + 8, right + 1):
                (min_pos,) = min_positions[
                    (starts <= first)
                    & (first <= min_positions)
                    & (min_positions < stop)
                    & (stop <= stops)
                ]
                assert hashes[min_pos] == hashes[first:stop].min()


def test_signature_recall_is_high_at_min_length_and_similarity():
    def compute_passage_signatures(words):
        shingles = Shingled.of(join_words(words).encode(), SEARCH).shingles
        bounds = np.array([0]), np.array([len(shingles)])
        return {
            compute_band_signatures(shingles, *bounds, band, SEARCH)[2].item()
            for band in range(SEARCH.bands)
        }

    originals = [random_words(seed, 50) for seed in range(500)]
    assert (
        np.mean(
            [
                bool(
                    compute_passage_signatures(words)
                    & compute_passage_signatures([*words[:25], "other", *words[26:]])
                )
                for words in originals
            ]
        )
        > 0.92
    )


def test_finds_all_exact_duplicates_despite_frequent_passages_and_earlier_partial_copies(
    spark, either_join
):
    rng = random.Random(1)
    passages = [random_words(seed, 50 + seed % 3) for seed in range(20)]
    partial_copies = [passage[2:-1] for passage in passages]
    parts = [
        *partial_copies,
        *passages,
        *passages,
        *[passages[0]] * 60,
        ["la", "di"] * 200,
        ["di", "la"] * 30,
        passages[1] * 3,
    ]
    texts = [
        join_words(
            random_words(100 + n, rng.randrange(30)), part, random_words(900 + n, 9)
        )
        for n, part in enumerate(parts)
    ]
    assert_complete_and_sound(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def test_finds_all_exact_duplicates_in_stored_documents(spark, data_folder):
    assert_complete_and_sound(spark, read_parquet_rows(data_folder, "documents"))


def test_removes_later_duplicates_and_preserves_other_text(spark):
    passage = random_words(50, 160)
    edited = [*passage[:60], "other", *passage[61:110], "two", "more", *passage[110:]]
    unchanged = [
        document(1, join_words(passage)),
        document(4, join_words(random_words(51, 9), passage[:49])),
        *make_edge_case_documents(),
    ]
    unchanged.append(document(None, join_words(passage)))
    near_duplicate = document(2, f"é😀\n{join_words(edited)}\tend")
    repeated_twice = document(3, join_words(passage, ["x"] * 30, passage).upper())
    result = remove_repeated_passages(
        table(
            spark,
            "documents",
            [*unchanged, near_duplicate, near_duplicate, repeated_twice],
        )
    )
    expected = [
        (row["doc_id"], row["text"], 0, [], row["doc_id"] == 1) for row in unchanged
    ]
    expected += [(2, "é😀\n\tend", len(join_words(edited)), [1], True)] * 2
    expected += [(3, " X" * 30 + " ", 2 * len(join_words(passage)), [1], True)]
    assert_same_rows(result, expected)


def replace_words(words, *positions):
    return [
        f"other{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def test_earlier_text_below_similarity_threshold_does_not_mask_near_duplicate(spark):
    variant_groups = []
    for seed in range(100):
        short = random_words(seed, 52)
        long = random_words(100 + seed, 60)
        variant_groups.append((short[:45], short, replace_words(short, 26)))
        variant_groups.append((replace_words(long, 20), long, replace_words(long, 40)))
    parts = [part for group in variant_groups for part in group]
    rows = [
        document(
            n, join_words(random_words(1000 + n, 40), part, random_words(2000 + n, 40))
        )
        for n, part in enumerate(parts)
    ]
    spans = collect_rows(find_repeated_passages(table(spark, "documents", rows)))
    matched_pairs = {(span["doc_id"], span["source_id"]) for span in spans}
    for near_duplicate_ids in (range(2, len(rows), 6), range(5, len(rows), 6)):
        assert (
            np.mean(
                [(doc_id, doc_id - 1) in matched_pairs for doc_id in near_duplicate_ids]
            )
            > 0.9
        )


def compute_signatures(words):
    shingles = Shingled.of(join_words(words).encode(), SEARCH).shingles
    bounds = np.array([0]), np.array([len(shingles)])
    return {
        signature
        for band in range(SEARCH.bands)
        for signature in compute_band_signatures(shingles, *bounds, band, SEARCH)[2]
    }


@pytest.mark.parametrize(("leads", "other_texts"), [(1, 0), (3, 0), (0, 40)])
def test_partial_copies_in_source_or_earlier_texts_do_not_mask_near_duplicate(
    spark, leads, other_texts
):
    texts, true_pairs, candidate_pairs, fillers = (
        [],
        set(),
        set(),
        (random_words(seed, 60) for seed in count(1000)),
    )
    for seed in range(50):
        passage = random_words(seed, 52)
        texts += [
            join_words(next(fillers), passage[:45], next(fillers))
            for _ in range(other_texts)
        ]
        partial_copies = [
            part for _ in range(leads) for part in (next(fillers), passage[:45])
        ]
        texts.append(join_words(*partial_copies, next(fillers), passage, next(fillers)))
        edited = replace_words(passage, 26)
        pair = (len(texts), len(texts) - 1)
        texts.append(join_words(next(fillers), edited, next(fillers)))
        true_pairs.add(pair)
        if compute_signatures(passage) & compute_signatures(edited):
            candidate_pairs.add(pair)
    rows = [document(doc_id, text) for doc_id, text in enumerate(texts)]
    spans = collect_rows(find_repeated_passages(table(spark, "documents", rows)))
    matched_pairs = {(span["doc_id"], span["source_id"]) for span in spans}
    assert candidate_pairs <= matched_pairs <= true_pairs, (
        len(candidate_pairs),
        len(matched_pairs),
        len(true_pairs),
    )
    assert len(candidate_pairs) > 0.9 * len(true_pairs)


def test_candidate_spans_cover_all_similar_spans():
    rng, n_spans = np.random.default_rng(1), 0
    for _ in range(1000):
        source = rng.integers(0, rng.choice([20, 10_000]), 120).astype(np.uint64)
        query = source.copy()
        for pos in rng.integers(0, 120, rng.integers(8)):
            edited = query[pos : pos + rng.integers(1, 30)]
            edited[:] = 10_000 + rng.integers(0, rng.choice([2, 10_000]), len(edited))
        candidate_spans = list(
            find_candidate_spans(query, np.isin(query, source), SEARCH)
        )
        for first, last, _ in find_similar_spans(query, source, SEARCH):
            n_spans += 1
            assert any(low <= first and last <= high for low, high in candidate_spans)
    assert n_spans > 500


def generate_edited_pairs(seed, n_pairs):
    """Yield plain or repetitive texts, each paired with a copy with words replaced, deleted, inserted or repeated."""
    rng = random.Random(seed)
    for _ in range(n_pairs):
        vocab_size, max_run_length = rng.choice([2, 10_000, 10_000]), rng.choice(
            [1, 1, 20]
        )
        runs = (
            [f"w{rng.randrange(vocab_size)}"] * rng.randint(1, max_run_length)
            for _ in range(200)
        )
        source = [word for run in runs for word in run][: rng.randrange(200)]
        edited = source.copy()
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.choice([0, 1, 1, 9])] = rng.choice(
                [[], ["other"], ["other"], source[:30]]
            )
        yield rng.sample([join_words(edited).encode(), join_words(source).encode()], 2)


@pytest.mark.parametrize(
    "search",
    [SEARCH, PassageSearchConfig(min_words=8, shingle_words=2, similarity=0.95)],
)
def test_batch_span_search_matches_per_pair_search(search):
    pairs = list(generate_edited_pairs(1, 1500))
    expected = [
        (pair_index, *span)
        for pair_index, pair in enumerate(pairs)
        for span in find_similar_spans(
            *(Shingled.of(text, search).shingles for text in pair), search
        )
    ]
    queries, sources = (ShingledTexts.of(list(texts), search) for texts in zip(*pairs))
    assert sorted(find_similar_spans_batch(queries, sources, search)) == sorted(
        expected
    )
    assert len(expected) > 500


def test_source_of_any_similar_span_contains_witness_shingle():
    rng, n_similar = np.random.default_rng(1), 0
    for pair in generate_edited_pairs(2, 1000):
        query, source = (Shingled.of(text, SEARCH).shingles for text in pair)
        if any(find_similar_spans(query, source, SEARCH)):
            n_similar += 1
            counts = np.where(
                np.isin(query, source), 100 + query % np.uint64(50), rng.integers(2)
            )
            assert np.isin(
                query[select_witness_positions(query, counts, SEARCH)], source
            ).any()
    assert n_similar > 300


def test_common_line_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, either_join
):
    n_compared = spark.sparkContext.accumulator(0)
    original_compare = passage_search._compare_pieces

    def count_and_compare(search, batches):
        for batch in batches:
            n_compared.add(batch.num_rows)
            yield from original_compare(search, [batch])

    monkeypatch.setattr(passage_search, "_compare_pieces", count_and_compare)
    # Every text contains the line. Each prefix and suffix is shared by a few texts, but no two texts share both.
    common_line, n_texts = random_words(1, 36), 400
    contexts = [
        (random_words(1000 + n % 20, 10), random_words(2000 + n // 20, 10))
        for n in range(n_texts)
    ]
    passages = [[*prefix, *common_line, *suffix] for prefix, suffix in contexts]
    passages.append(replace_words(passages[300], 30))
    rows = [
        document(
            n,
            join_words(random_words(3000 + n, 40), passage, random_words(4000 + n, 40)),
        )
        for n, passage in enumerate(passages)
    ]
    spans = collect_rows(find_repeated_passages(table(spark, "documents", rows)))
    assert {(span["doc_id"], span["source_id"]) for span in spans} == {(n_texts, 300)}
    assert n_compared.value < 50 * n_texts


def test_unmatched_texts_are_not_compared_with_entire_near_duplicate_cluster(
    spark, monkeypatch, either_join
):
    n_candidates = spark.sparkContext.accumulator(0)
    original_filter = passage_search._sift

    def count_and_filter(search, batches):
        for batch in batches:
            n_candidates.add(batch.num_rows)
            yield from original_filter(search, [batch])

    monkeypatch.setattr(passage_search, "_sift", count_and_filter)
    passage = random_words(1, 56)
    n_copies = 1500
    fillers = (f"filler{n}" for n in count())

    def replace_with_fillers(*positions):
        return [
            next(fillers) if pos in positions else word
            for pos, word in enumerate(passage)
        ]

    # A text with three consecutive words replaced matches only a source with fewer or more words at that position.
    texts = [passage, *(replace_with_fillers(10 + n % 36) for n in range(n_copies))]
    shorter_id, longer_id = len(texts), len(texts) + 1
    texts += [
        passage[:26] + passage[29:],
        [*passage[:7], next(fillers), next(fillers), *passage[7:]],
    ]
    edit_pos_by_doc = {
        len(texts) + n: pos
        for n, pos in enumerate([26, 5, *range(12, 18), *range(34, 49)] * 3)
    }
    texts += [
        replace_with_fillers(pos, pos + 1, pos + 2) for pos in edit_pos_by_doc.values()
    ]
    rows = [document(doc_id, join_words(words)) for doc_id, words in enumerate(texts)]
    spans = collect_rows(find_repeated_passages(table(spark, "documents", rows)))
    matches = {
        (edit_pos_by_doc[span["doc_id"]], span["source_id"])
        for span in spans
        if span["doc_id"] in edit_pos_by_doc
    }
    assert matches == {(26, shorter_id), (5, longer_id)}
    assert n_candidates.value < 50 * len(edit_pos_by_doc)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(table(spark, "documents", []))) == []
