"""Tests for SimHash and its near-duplicate search against an all-pairs comparison. The texts are synthetic."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from rowtrail.llm.components import find_connected_components
from rowtrail.llm.queries import simhash_components
from rowtrail.llm.simhash import (
    SimHash,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    document,
    make_edge_case_documents,
    random_words,
    read_parquet_rows,
    table,
    join_words,
)
from tests.support.compare import assert_same_rows, create_df, collect_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[pos : pos + 3]) for pos in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows):
    """Return each row's ID, hex fingerprint and the smallest ID in its connected component."""
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    indices = range(len(rows))
    edges = (
        (a, b)
        for a, b in combinations(indices, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    groups = components(indices, edges)
    member_ids = [
        {rows[member]["doc_id"] for member in groups[index]} - {None}
        for index in indices
    ]
    return [
        (row["doc_id"], f"{fingerprint:016x}", min(ids, default=None))
        for row, fingerprint, ids in zip(rows, fingerprints, member_ids)
    ]


def test_stored_document_components_match_all_pairs_reference(spark, data_folder):
    assert_same_rows(
        simhash_components(spark, data_folder),
        reference_components(read_parquet_rows(data_folder, "documents")),
    )


def test_groups_edge_case_rows_and_near_duplicates_and_keeps_one_row_per_group(
    spark, either_join
):
    original = random_words(5, 900)
    rows = [
        document(pos, join_words(original[:pos], ["other"], original[pos + 1 :]))
        for pos in range(40)
    ] + make_edge_case_documents()
    docs = table(spark, "documents", rows)
    expected = reference_components(rows)
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS bits"
    assert_same_rows(
        find_near_duplicate_groups(docs).selectExpr("doc_id", hex_expr, "component_id"),
        expected,
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in expected
        if doc_id == component_id
    }
    assert_same_rows(
        deduplicated, [(doc_id,) for doc_id, _ in representatives], ["doc_id"]
    )


@pytest.mark.parametrize(
    "simhash",
    [
        SimHash(),
        SimHash(crowded_above=3),
        SimHash(max_distance=3, crowded_above=3),
        SimHash(max_distance=1, segments=3),
    ],
    ids=["default", "crowded", "wider", "narrower"],
)
def test_finds_exactly_the_pairs_within_max_hamming_distance(spark, simhash):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flippable_bits = [0, 1, 5, 20, 21, 30, 31, 32, 33, 42, 50, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
        for _ in range(500)
    )
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    actual_pairs = find_near_duplicate_pairs(
        create_df(spark, "fingerprint long", zip(fingerprints)), simhash
    ).collect()
    expected_pairs = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= simhash.max_distance
    }
    assert {tuple(sorted(pair)) for pair in actual_pairs} == expected_pairs


def test_merges_components_when_edges_span_multiple_tasks(spark):
    chain = [(node, node + 1) for node in range(120)]
    star = [(-1, -node) for node in range(1, 60)]
    edges = [*chain, *star, (500, 501), (501, 500), (2**63 - 1, -(2**63))]
    roots = dict(
        find_connected_components(
            create_df(spark, "a long, b long", edges), links_per_task=40
        ).rows.collect()
    )
    groups = components({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other in roots if roots[other] == roots[node]}
        for node in roots
    } == groups


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(table(spark, "documents", []))) == []
