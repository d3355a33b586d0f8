"""Tests for domain classification on held-out labels and sampling rate fitting. The inline corpora are synthetic."""

from collections import Counter

import numpy as np
import pytest

from rowtrail.llm.corpus import DOMAIN_WEIGHTS, get_domain_labels, read_table
from rowtrail.llm.mixing import FitConfig, fit_mixture, fit_rates
from tests.llm.corpora import document, make_edge_case_documents, table
from tests.support.compare import create_df, collect_rows

MEMBERSHIP_SCHEMA = (
    "doc_id long, text_hash long, n_rows long, n_tokens long, posteriors array<double>"
)
LABEL_SCHEMA = "doc_id long, domain string"


def fit_rates_and_count_tokens(
    spark, token_counts, posteriors, weights, config=FitConfig()
):
    """Return the fitted sampling rates and the per-domain token totals recomputed from them."""
    rows = [
        (doc_id, 0, 1, *row)
        for doc_id, row in enumerate(zip(token_counts.tolist(), posteriors.tolist()))
    ]
    mixture = fit_rates(
        create_df(spark, MEMBERSHIP_SCHEMA, rows).coalesce(2),
        dict(zip("abc", weights)),
        config,
    )
    result = mixture.rates.orderBy("doc_id").toPandas()
    totals = (result["rate"] * token_counts).to_numpy() @ posteriors
    assert totals == pytest.approx(list(mixture.expected_tokens.values()))
    return result, totals


def test_soft_memberships_meet_targets_when_some_rates_are_zero(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 1000, 3000)
    posteriors = rng.dirichlet([0.8, 0.4, 0.2], 3000)
    result, totals = fit_rates_and_count_tokens(
        spark, token_counts, posteriors, [3, 3, 4]
    )
    assert totals / token_counts.sum() == pytest.approx([0.3, 0.3, 0.4], abs=1e-3)
    assert (
        result["rate"].min() == 0
        and (result["n_copies"] - result["rate"]).abs().max() < 1
    )
    assert result["n_copies"].sum() == pytest.approx(result["rate"].sum(), rel=0.03)


def test_unreachable_target_is_sampled_at_max_rate(spark):
    posteriors = np.eye(2)[[0] * 9 + [1]]
    result, totals = fit_rates_and_count_tokens(
        spark, np.full(10, 10), posteriors, [1, 1], FitConfig(max_rate=2)
    )
    assert totals == pytest.approx([50, 20], abs=0.1) and result["rate"].max() == 2


def test_upsamples_rare_domain_to_target_weight_when_uncapped(spark):
    posteriors = np.eye(3)[[0] * 197 + [1] * 2 + [2]]
    result, totals = fit_rates_and_count_tokens(
        spark, np.full(200, 10), posteriors, [3, 1, 1]
    )
    assert totals == pytest.approx([1200, 400, 400], abs=1) and result[
        "rate"
    ].max() == pytest.approx(40, abs=0.1)


def test_reports_shortfall_for_unmet_target(spark, caplog):
    memberships = create_df(
        spark, MEMBERSHIP_SCHEMA, [(1, 0, 1, 90, [1.0, 0.0]), (2, 0, 1, 10, [0.0, 1.0])]
    )
    mixture = fit_rates(memberships, {"a": 1, "b": 1}, FitConfig(max_rate=2))
    assert mixture.shortfall == pytest.approx({"a": 0, "b": 30}, abs=0.1)
    assert (
        "domain b is 30 short of its 50 tokens" in caplog.text
        and "domain a" not in caplog.text
    )


def test_classifies_held_out_documents_and_matches_domain_weights(spark, data_folder):
    docs = read_table(spark, data_folder, "documents")
    labels = get_domain_labels(docs, read_table(spark, data_folder, "labels"))
    mixture = fit_mixture(docs, labels.where("doc_id % 3 > 0"), DOMAIN_WEIGHTS)
    held_out = dict(labels.where("doc_id % 3 = 0 AND domain IS NOT NULL").collect())
    predicted = dict(mixture.rates.select("doc_id", "domain").collect())
    assert (
        np.mean([predicted[doc_id] == domain for doc_id, domain in held_out.items()])
        > 0.9
    )
    total = sum(mixture.target_tokens.values())
    assert {
        domain: tokens / total for domain, tokens in mixture.expected_tokens.items()
    } == pytest.approx(DOMAIN_WEIGHTS, abs=0.005)


def test_assigns_rates_to_edge_case_rows_and_splits_mixed_text_across_domains(
    spark, either_join
):
    domain_rows = [
        document(1, "cat dog " * 3000),
        document(2, "red blue " * 3000),
        document(3, "cat blue"),
    ]
    docs = table(spark, "documents", [*domain_rows, *make_edge_case_documents()])
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(1, "pets"), (1, "pets"), (2, "hues"), (3, None), (None, "pets"), (7, "lost")],
    )
    mixture = fit_mixture(
        docs, labels, {"pets": 1, "hues": 1, "lost": 5}, FitConfig(size=2)
    )
    rates = {row["doc_id"]: row for row in collect_rows(mixture.rates)}
    assert list(mixture.target_tokens) == ["pets", "hues"] and rates[3][
        "posteriors"
    ] == pytest.approx([0.5, 0.5])
    assert (rates[9020]["n_rows"], rates[9020]["n_tokens"]) == (2, 80)
    sample = mixture.sample(docs)
    non_blank_ids = [
        row["doc_id"]
        for row in [*domain_rows, *make_edge_case_documents()]
        if (row["text"] or "").strip()
    ]
    assert sample.columns == docs.columns
    assert Counter(map(tuple, sample.select("doc_id", "copy").collect())) == Counter(
        (doc_id, copy) for doc_id in non_blank_ids for copy in (0, 1)
    )


def test_keeps_natural_sampling_rates_without_labels(spark):
    docs = table(spark, "documents", [document(1, "a b"), document(2, None)])
    rates = fit_mixture(docs, create_df(spark, LABEL_SCHEMA, []), DOMAIN_WEIGHTS).rates
    assert sorted(
        map(tuple, rates.select("doc_id", "domain", "n_copies").collect())
    ) == [(1, None, 1), (2, None, 0)]
