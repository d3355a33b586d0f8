"""Resamples a corpus to match target domain weights, given probabilistic domain assignments.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` is expected to add ``r * t * p[k]`` tokens to
domain ``k``. Projected gradient descent finds non-negative rates that minimize the squared error between these totals
and the targets. Each step is one Spark SQL aggregation over the posteriors that collects only one value per domain.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.llm.domains import DomainModel, TrainingConfig
from rowtrail.llm.text import ROW_KEY, pack_rows
from rowtrail.operators.lookups import Lookup
from rowtrail.sources.scratch import materialize

log = logging.getLogger(__name__)

CHECKPOINT_INTERVAL = 8
# Fraction of the mean token count per domain. Prevents a nearly empty domain from outweighing the others.
RIDGE_PENALTY = 0.01
TOTAL_TOKENS_SQL = "double(n_rows * n_tokens)"


@dataclass(frozen=True)
class FitConfig:
    """Rate fitting settings. ``size`` is the ratio of mixture to corpus tokens; ``max_rate`` optionally caps rates.

    Fitting stops when no domain total changes by more than ``tolerance`` times the mixture's token count in one step,
    or after ``max_steps``.
    """

    size: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 64
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates`` per document, with target and expected token counts per domain.

    ``rates`` has the columns of ``DomainModel.predict``, the most likely ``domain`` (ties go to the first), ``rate``
    and ``n_copies``. The latter is the rate after hash-based stochastic rounding, which is unbiased and deterministic.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    @property
    def shortfall(self) -> dict[str, float]:
        """The number of tokens by which each domain is expected to fall short of its target."""
        return {
            domain: max(target - self.expected_tokens[domain], 0.0)
            for domain, target in self.target_tokens.items()
        }

    def sample(self, docs: DataFrame) -> DataFrame:
        """Emit each row ``n_copies`` times, adding or overwriting ``domain``, ``rate`` and a zero-based ``copy``."""
        rate_lookup = Lookup.store(
            self.rates.filter("n_copies > 0").select(
                *ROW_KEY, "domain", "rate", "n_copies"
            )
        )
        sampled_docs = rate_lookup.shuffle_join(pack_rows(docs), ROW_KEY, "inner")
        copies = sampled_docs.selectExpr(
            "*", "explode(sequence(0, n_copies - 1)) AS copy"
        )
        row = F.col("row")
        for name in ("domain", "rate", "copy"):
            row = row.withField(name, F.col(name))
        return copies.select(row.alias("row")).select("row.*")


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    fit_config: FitConfig = FitConfig(),
    training_config: TrainingConfig = TrainingConfig(),
) -> Mixture:
    """Train a domain classifier on ``labels`` (``doc_id``, ``domain``) and fit document sampling rates to ``targets``.

    Targets are relative token weights. The weight of a domain with no labelled text is redistributed to the others; if
    no weight remains, every rate is ``size``. Infeasible targets are approximated as closely as possible. Null and
    empty texts have no tokens and a rate of zero. Long texts are not truncated. Rows with the same id and text share a
    rate and are all counted; null is treated as a regular id. Other columns are ignored. Empty input produces empty
    output.
    """
    if any(weight < 0 for weight in targets.values()):
        raise ValueError("target weights must not be negative")
    model = DomainModel.fit(docs, labels, list(targets), training_config)
    return fit_rates(
        model.predict(docs),
        {domain: targets[domain] for domain in model.domains},
        fit_config,
    )


def fit_rates(
    predictions: DataFrame,
    targets: Mapping[str, float],
    config: FitConfig = FitConfig(),
) -> Mixture:
    """Fit sampling rates for rows with the ``DomainModel.predict`` schema. Posteriors must be in ``targets`` order."""
    domains = list(targets)
    weights = np.array(list(targets.values()), float)
    rates = materialize(
        predictions.withColumn(
            "rate", F.when(F.col("n_tokens") > 0, config.size).otherwise(0.0)
        )
    )
    expected_tokens = target_tokens = _expected_tokens(rates, len(domains))
    if weights.sum() > 0 and expected_tokens.sum() > 0:
        target_tokens = weights / weights.sum() * expected_tokens.sum()
        rates, expected_tokens = _run_projected_gradient_descent(
            rates, expected_tokens, target_tokens, config
        )
    top_domain_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    uniform = F.shiftrightunsigned(
        F.xxhash64(*ROW_KEY, F.lit(config.seed)), 11
    ) / float(1 << 53)
    sampling_columns = {
        "domain": F.get(F.lit(domains).cast("array<string>"), top_domain_index),
        "n_copies": F.floor(F.col("rate") + uniform).cast("int"),
    }
    mixture = Mixture(
        rates.withColumns(sampling_columns),
        *(
            dict(zip(domains, tokens.tolist()))
            for tokens in (target_tokens, expected_tokens)
        ),
    )
    for domain, shortfall in mixture.shortfall.items():
        if shortfall > config.tolerance * target_tokens.sum():
            log.warning(
                "domain %s is %.0f short of its %.0f tokens",
                domain,
                shortfall,
                mixture.target_tokens[domain],
            )
    return mixture


def _run_projected_gradient_descent(
    rates: DataFrame,
    expected_tokens: np.ndarray,
    target_tokens: np.ndarray,
    config: FitConfig,
) -> tuple[DataFrame, np.ndarray]:
    """Run gradient descent on the squared error until convergence, clipping rates to their bounds after each step.

    Errors are preconditioned with the inverse of the domain overlap matrix. This makes a step size of one stable and,
    when no rate is at a bound, nearly sufficient to converge, regardless of domain overlap or size imbalance.
    """
    overlap = _domain_overlap_matrix(rates, len(target_tokens))
    preconditioner = np.linalg.inv(
        overlap
        + RIDGE_PENALTY * overlap.sum(axis=0).mean() * np.eye(len(target_tokens))
    )
    for step in range(1, config.max_steps + 1):
        updated_rate = F.col("rate") - _dot_posteriors(
            preconditioner @ (expected_tokens - target_tokens)
        )
        projected_rate = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(config.max_rate)
        )
        rates = rates.withColumn(
            "rate", F.when(F.col("n_tokens") > 0, projected_rate).otherwise(0.0)
        )
        if step % CHECKPOINT_INTERVAL == 0:
            rates = materialize(rates)
        previous_tokens = expected_tokens
        expected_tokens = _expected_tokens(rates, len(target_tokens))
        if (
            np.abs(expected_tokens - previous_tokens).max()
            <= config.tolerance * target_tokens.sum()
        ):
            break
    return rates, expected_tokens


def _dot_posteriors(vector: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"posteriors[{i}] * {value!r}D" for i, value in enumerate(vector.tolist())
        )
    )


def _expected_tokens(rates: DataFrame, n_domains: int) -> np.ndarray:
    sum_exprs = [
        f"coalesce(sum(rate * {TOTAL_TOKENS_SQL} * posteriors[{i}]), 0D)"
        for i in range(n_domains)
    ]
    return np.array(rates.selectExpr(*sum_exprs).first() if n_domains else [], float)


def _domain_overlap_matrix(rates: DataFrame, n_domains: int) -> np.ndarray:
    """Sum ``tokens * p[j] * p[k]`` over all documents for each pair of domains."""
    by_domain = rates.select(
        "*", F.posexplode("posteriors").alias("number", "share")
    ).groupBy("number")
    overlap_sums = by_domain.agg(
        *(
            F.expr(f"sum({TOTAL_TOKENS_SQL} * share * posteriors[{i}])")
            for i in range(n_domains)
        )
    )
    return np.array([row[1:] for row in sorted(overlap_sums.collect())])
