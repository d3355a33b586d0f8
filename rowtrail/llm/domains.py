"""A Spark SQL naive Bayes classifier that predicts each document's domain posteriors from hashed word features."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.llm.text import ROW_KEY, text_hash, split_words
from rowtrail.sources.scratch import materialize

# Caps the broadcast model at 64 MiB: one 8-byte weight per bucket and domain.
MAX_WEIGHTS = 1 << 23


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the domain classifier.

    Training uses the ``max_examples`` labelled documents with the lowest id hashes. Each domain's word counts are
    smoothed with ``smoothing_words`` pseudocounts from the pooled distribution. Words are far from independent, so a
    document's effective length is capped at ``evidence_words``; otherwise a mixed-domain document would be assigned
    entirely to one domain.
    """

    max_examples: int = 20_000
    buckets: int = 1 << 14
    smoothing_words: int = 2_000
    evidence_words: int = 50


@dataclass(frozen=True)
class DomainModel:
    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame
    training: TrainingConfig

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        config: TrainingConfig = TrainingConfig(),
    ) -> "DomainModel":
        """Train on the documents whose ``domain`` label, joined on ``doc_id``, is one of ``domains``.

        Other labels, including nulls, are ignored, and duplicate labels count once. Domains with no training words
        are excluded, so the model may have no domains.
        """
        if config.buckets * len(domains) > MAX_WEIGHTS:
            raise ValueError(f"buckets times domains may be {MAX_WEIGHTS} at most")
        valid_labels = labels.select("doc_id", "domain").filter(
            F.isnotnull("doc_id") & F.col("domain").isin(list(domains))
        )
        sampled_labels = (
            valid_labels.distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id", "domain")
            .limit(config.max_examples)
        )
        examples = materialize(sampled_labels)
        # The limit above bounds the size of this broadcast.
        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(examples), "doc_id"
        )
        tokens = labelled_docs.select(
            "domain", F.explode(split_words("text")).alias("word")
        )
        bucket_counts = materialize(
            tokens.groupBy("domain", _word_bucket(config).alias("bucket")).count()
        )
        n_words = dict(bucket_counts.groupBy("domain").sum("count").collect())
        n_examples = dict(examples.groupBy("domain").count().collect())
        seen_domains = tuple(domain for domain in domains if domain in n_words)
        pseudocount = config.smoothing_words * F.sum("count") / sum(n_words.values())
        log_likelihoods = [
            F.log(
                (_domain_word_count(domain) + pseudocount)
                / (n_words[domain] + config.smoothing_words)
            )
            for domain in seen_domains
        ]
        weights = bucket_counts.groupBy("bucket").agg(
            F.array(*log_likelihoods).cast("array<double>").alias("weights")
        )
        return cls(
            seen_domains,
            tuple(log(n_examples[domain]) for domain in seen_domains),
            weights,
            config,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``ROW_KEY`` with ``n_rows``, ``n_tokens`` per row and ``posteriors`` in domain order.

        Tokens are words. Texts with no known words fall back to the priors. Word weights are summed map-side, so
        only the per-document aggregates are shuffled.
        """
        keyed_docs = docs.select("doc_id", text_hash(), "text")
        tokens = keyed_docs.select(
            *ROW_KEY, F.posexplode_outer(split_words("text")).alias("place", "word")
        )
        tokens = tokens.withColumn(
            "bucket", F.when(F.isnotnull("word"), _word_bucket(self.training))
        )
        weight_sums = [
            F.sum(F.col("weights")[i]).alias(f"sum_{i}")
            for i in range(len(self.domains))
        ]
        counts = F.count_if(F.expr("coalesce(place, 0) = 0")).alias("n_rows"), F.count(
            "word"
        ).alias("n_words")
        doc_totals = (
            tokens.join(F.broadcast(self.weights), "bucket", "left")
            .groupBy(*ROW_KEY)
            .agg(*counts, *weight_sums)
        )
        n_tokens = F.expr("n_words DIV n_rows")
        damping = F.try_divide(
            F.least(n_tokens, F.lit(self.training.evidence_words)), F.col("n_words")
        )
        scores = [
            log_prior + F.coalesce(damping * F.col(f"sum_{i}"), F.lit(0.0))
            for i, log_prior in enumerate(self.log_priors)
        ]
        scores = F.array(*scores).cast("array<double>").alias("scores")
        return _softmax(
            doc_totals.select(*ROW_KEY, "n_rows", n_tokens.alias("n_tokens"), scores)
        )


def _word_bucket(config: TrainingConfig) -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(config.buckets))


def _domain_word_count(domain: str) -> Column:
    return F.sum(F.when(F.col("domain") == domain, F.col("count")).otherwise(0))


def _softmax(df: DataFrame) -> DataFrame:
    exp_scores = F.transform(
        "scores", lambda score: F.exp(score - F.array_max("scores"))
    )
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    normalized = df.withColumn("odds", exp_scores).withColumn(
        "posteriors", F.transform("odds", lambda x: x / total)
    )
    return normalized.drop("scores", "odds")
