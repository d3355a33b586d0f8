"""Tests for quality signals against a pure-Python reference, and for host-level filtering. The texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from rowtrail.llm.quality import (
    SIGNAL_COLUMNS,
    BetaPrior,
    drop_low_quality,
    evaluate_document_quality,
)
from tests.llm.corpora import (
    document,
    make_edge_case_documents,
    random_words,
    table,
    join_words,
)
from tests.support.compare import assert_same_rows, create_df, collect_rows

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def reference_signals(text):
    words = WORD.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_for_every_row(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "A",
        "é#",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\u2028",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)
    ] + ["x " * 30_000]
    rows = [
        *(document(doc_id, text) for doc_id, text in enumerate(texts)),
        *make_edge_case_documents(),
    ]
    signals = evaluate_document_quality(
        table(spark, "documents", rows), "source"
    ).select("row.doc_id", *SIGNAL_COLUMNS)
    assert_same_rows(
        signals,
        [(row["doc_id"], *reference_signals(row["text"] or "")) for row in rows],
    )


def test_rules_pass_at_threshold_and_fail_beyond_it(spark):
    cases = {
        join_words(random_words(1, 50)): [],
        join_words(random_words(1, 49)): ["too_short"],
        join_words(random_words(1, 25), random_words(2, 50), random_words(1, 25)): [],
        join_words(random_words(1, 25), random_words(2, 49), random_words(1, 25)): [
            "repetitive"
        ],
        join_words(random_words(1, 50)) + "#" * 5: [],
        join_words(random_words(1, 50)) + "#" * 6: ["symbols"],
        "ok\n" * 4 + join_words(random_words(1, 50)): ["duplicate_lines"],
        join_words(word * 4 for word in random_words(1, 50)): ["word_length"],
    }
    evaluated = evaluate_document_quality(
        table(spark, "documents", [document(1, text) for text in cases]),
        "source",
        ["*"],
    )
    assert_same_rows(evaluated.select("row.text", "failed_rules"), cases.items())


def test_high_failure_rate_blocks_large_host_but_not_small_host(spark, either_join):
    host_counts = {f"good {i}": (30, i % 4) for i in range(30)} | {
        "spam": (60, 54),
        "unlucky": (3, 2),
    }
    rows = [
        document(
            hash((host, i)),
            "short" if i < n_failed else join_words(random_words(i, 60)),
            host,
        )
        for host, (n_docs, n_failed) in (host_counts | {None: (20, 19)}).items()
        for i in range(n_docs)
    ]
    docs = table(spark, "documents", rows)
    filtered = drop_low_quality(docs, "source")
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered,
        [row for row in rows if row["text"] != "short" and row["source"] != "spam"],
        ["doc_id"],
    )


def test_single_host_with_few_documents_is_not_blocked(spark):
    rows = [
        document(0, join_words(random_words(1, 60))),
        document(1, None),
        document(2, ""),
        document(3, "short"),
    ]
    assert_same_rows(
        drop_low_quality(table(spark, "documents", rows), "source"), [(0,)], ["doc_id"]
    )


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(1)
    doc_counts = [1, 2, 5, 20, 400] * 2000
    failure_rates = [rng.betavariate(2, 8) for _ in doc_counts]
    host_counts = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in zip(doc_counts, failure_rates)
    ]
    prior = BetaPrior.fit(create_df(spark, "n_docs long, n_failed long", host_counts))
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(10, rel=0.25),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(evaluate_document_quality(table(spark, "documents", []), "source"))
        == []
    )
