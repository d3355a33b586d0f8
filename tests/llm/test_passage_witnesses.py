"""Tests that witness-based candidate pruning never discards a true source. The texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from rowtrail.llm.compact_windows import (
    BLANK,
    MISPLACED,
    ShingleLinks,
    PassageSearchConfig,
    Shingled,
    compute_anchor_distances,
    get_preceding_shingles,
    compute_min_detours,
    needed_misplacements,
    needed_shortcuts,
    find_tight_candidate_spans,
    classify_shingles_by_rarity,
    find_similar_spans,
)
from tests.llm.corpora import join_words

SEARCHES = [
    PassageSearchConfig(),
    PassageSearchConfig(min_words=24, shingle_words=3, similarity=0.7),
]


def apply_random_edits(rng, words, n_edits, preserve_length):
    """Return a copy with words randomly replaced or, unless `preserve_length`, deleted, inserted, repeated or moved."""
    words = words.copy()
    for _ in range(n_edits):
        pos, length = rng.randrange(len(words)), rng.choice([1, 1, 2, 3, 9])
        new_words = [
            rng.choice([*words[:9], "other", f"x{rng.random()}"])
            for _ in words[pos : pos + length]
        ]
        edit_type = 0 if preserve_length else rng.randrange(6)
        words[pos : pos + length] = [
            new_words,
            new_words,
            new_words[1:],
            new_words * 2,
            words[pos - 6 : pos + 1],
            new_words,
        ][edit_type]
        if edit_type == 5:
            words = words[pos:] + words[:pos]
    return words


def hash_shingles(words, search):
    return Shingled.of(join_words(words).encode(), search).shingles.view(np.int64)


@pytest.mark.parametrize("search", SEARCHES)
def test_tight_candidate_spans_cover_all_similar_spans(search):
    rng, n_spans = random.Random(1), 0
    for _ in range(1500):
        vocab_size = rng.choice([3, 30, 10_000])
        words = [
            f"w{rng.randrange(vocab_size)}"
            for _ in range(search.min_words + rng.randrange(10, 50))
        ]
        words, source_words = rng.sample(
            [words, apply_random_edits(rng, words, rng.randint(1, 3), False)], 2
        )
        query = hash_shingles(words, search)
        source = hash_shingles(source_words, search)
        detours = compute_min_detours(join_words(words).encode(), search)
        candidate_spans = list(
            find_tight_candidate_spans(
                query, np.isin(query, source), search, detours, detours
            )
        )
        for first, last, _ in find_similar_spans(query, source, search):
            n_spans += 1
            assert any(low <= first and last <= high for low, high in candidate_spans)
    assert n_spans > 500


def lead_in_links(crowd, asked, search):
    rows_by_source = (
        zip(
            *(
                column.tolist()
                for column in get_preceding_shingles(source, asked, search)
            )
        )
        for source in crowd
    )
    return [
        {
            (shingle, preceding, n)
            for shingle, row in rows
            for n, preceding in enumerate(row)
            if preceding != BLANK
        }
        for rows in rows_by_source
    ]


def anchor_links(crowd, asked, search):
    shared_shingles = [source[np.isin(source, asked)] for source in crowd]
    links_by_source = [
        (
            set(zip(shingles, *compute_anchor_distances(source, asked)))
            if len(shingles)
            else set()
        )
        for shingles, source in zip(shared_shingles, crowd)
    ]
    most_common_links = {
        link[:2]: link
        for link, _ in Counter(
            link for links in links_by_source for link in links
        ).most_common()[::-1]
    }
    return [
        {
            link if most_common_links[link[:2]] == link else (link[0], MISPLACED, 0)
            for link in links
        }
        for links in links_by_source
    ]


@pytest.mark.parametrize("search", SEARCHES)
@pytest.mark.parametrize(
    ("links_of", "needed"),
    [(lead_in_links, needed_shortcuts), (anchor_links, needed_misplacements)],
)
def test_every_true_source_among_near_duplicates_has_rare_shingle_or_required_link(
    search, links_of, needed
):
    rng, n_sources, n_pruned = random.Random(2), 0, 0
    for _ in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(search.min_words + 6)]
        copies = [apply_random_edits(rng, words, 1, n % 3 > 0) for n in range(150)]
        candidates = [hash_shingles(copy, search) for copy in copies]
        shingle_counts, links_by_source = Counter(np.concatenate(candidates)), links_of(
            candidates, hash_shingles(words, search), search
        )
        link_counts = Counter(
            link for source_links in links_by_source for link in source_links
        )
        links = ShingleLinks(
            *np.array([(*link, n_docs) for link, n_docs in link_counts.items()]).T
        )
        for query_words in (
            apply_random_edits(rng, words, rng.randint(1, 3), True) for _ in range(40)
        ):
            query = hash_shingles(query_words, search)
            counts = np.array(
                [shingle_counts[shingle] for shingle in query], np.float32
            )
            rare, common = classify_shingles_by_rarity(
                query,
                counts,
                search,
                compute_min_detours(join_words(query_words).encode(), search),
            )
            required_mask = needed(query, counts * common, links, search)
            if (
                required_mask is None
                or not common.any()
                or not np.isin(query[common], hash_shingles(words, search)).all()
            ):
                continue
            required_links = {
                link
                for link, is_required in zip(link_counts, required_mask)
                if is_required
            }
            for source, source_links in zip(candidates, links_by_source):
                is_source = any(find_similar_spans(query, source, search))
                has_witness = np.isin(query[rare], source).any() or bool(
                    required_links & source_links
                )
                assert has_witness or not is_source
                n_sources = n_sources + is_source
                n_pruned = n_pruned + (not has_witness)
    assert n_sources > 10 and n_pruned > 1000
