"""Document-level and host-level quality filters, implemented entirely in Spark SQL.

If most of a host's documents fail, the rest are unlikely to be worth keeping. Raw failure rates would block small
hosts for one bad page, so each rate is shrunk towards a beta prior fitted to all hosts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.llm.text import split_words
from rowtrail.operators.lookups import Lookup
from rowtrail.sources.scratch import materialize

SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
WORD_CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"
# Bounds on the prior's effective sample size, in documents. It is also capped by the number of documents in the fit.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    min_mean_word_length: int = 2
    max_mean_word_length: int = 15
    max_host_failure_rate: float = 0.5
    host_margin_deviations: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each document-level rule to a predicate on the signal columns that is true when the rule fails."""
        n_words = F.col("n_words")
        word_chars = F.col("word_chars")
        min_chars = self.min_mean_word_length * n_words
        max_chars = self.max_mean_word_length * n_words
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeated_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * F.col("n_lines"),
            "word_length": ~word_chars.between(min_chars, max_chars),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by its mean and its effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> "BetaPrior":
        """Fit to per-host ``n_failed`` and ``n_docs`` by the method of moments, weighting all hosts equally."""
        rate = F.col("n_failed") / F.col("n_docs")
        moments = hosts.agg(
            F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs")), F.sum("n_docs")
        )
        mean, variance, sampling_noise, n_docs = moments.first()
        # Sampling alone contributes a variance of mean * (1 - mean) / n_docs. Only the excess is between-host variance.
        excess_variance = (
            variance / (mean * (1 - mean)) - sampling_noise if variance else 0.0
        )
        strength = (
            (1 - sampling_noise) / excess_variance - 1
            if excess_variance > 0
            else MAX_PRIOR_STRENGTH
        )
        return cls(
            mean or 0.0,
            max(min(strength, MAX_PRIOR_STRENGTH, n_docs or 0), MIN_PRIOR_STRENGTH),
        )

    def posterior(self, n_failed: Column, n_docs: Column) -> tuple[Column, Column]:
        """Return the posterior mean and standard deviation of a host's failure rate."""
        rate = (n_failed + self.mean * self.strength) / (n_docs + self.strength)
        return rate, F.sqrt(rate * (1 - rate) / (n_docs + self.strength + 1))


def evaluate_document_quality(
    docs: DataFrame,
    host: Column | str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each document against the quality rules, returning one row per input row.

    The output has a ``row`` struct of ``passthrough_cols``, ``host``, ``SIGNAL_COLUMNS``, ``failed_rules``,
    ``host_failure_rate``, ``host_blocked`` and ``kept``. A document is ``kept`` if it passes every rule and its host's
    posterior failure rate is not significantly above the threshold. ``passthrough_cols`` must include ``doc_id``,
    which is used to distribute the documents of a large host across tasks.

    Null and empty texts have no words and fail as too short. Long texts are not truncated. A document with a null host
    has no host failure rate and is evaluated on its text alone. Duplicate rows are all counted and returned. A value
    exactly at a threshold passes. Other columns are ignored regardless of name. Empty input produces empty output.
    """
    host = F.col(host) if isinstance(host, str) else host
    signals_df = _with_quality_signals(
        docs.select(
            F.struct(*passthrough_cols).alias("row"), host.alias("host"), "text"
        )
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in rules.failures().items()))
    )
    results_df = materialize(
        signals_df.select(
            "row", "host", *SIGNAL_COLUMNS, failed_rules.alias("failed_rules")
        )
    )
    host_lookup = Lookup.store(
        evaluate_host_quality(results_df, rules).select(
            "host", "host_failure_rate", "host_blocked"
        )
    )
    joined_df = host_lookup.join(results_df, ["host"], spread_by=["row.doc_id"]).fillna(
        {"host_blocked": False}
    )
    return joined_df.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    )


def evaluate_host_quality(
    results_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into document counts, a posterior failure rate and a blocked flag."""
    counts = F.count("*").alias("n_docs"), F.count_if(F.size("failed_rules") > 0).alias(
        "n_failed"
    )
    hosts = materialize(
        results_df.filter("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    rate, stddev = BetaPrior.fit(hosts).posterior(F.col("n_failed"), F.col("n_docs"))
    lower_bound = rate - rules.host_margin_deviations * stddev
    # The observed rate must also exceed the threshold, so the prior can prevent a block but never cause one.
    is_blocked = (
        F.least(lower_bound, F.col("n_failed") / F.col("n_docs"))
        > rules.max_host_failure_rate
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_blocked": is_blocked})


def drop_low_quality(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_document_quality``, with all columns unchanged."""
    return (
        evaluate_document_quality(docs, host, ["*"], rules)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_signals(docs: DataFrame) -> DataFrame:
    # Each array is a separate column that is referenced more than once, so Spark computes it only once per row.
    text = F.coalesce("text", F.lit(""))
    tokenized_df = docs.withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER_PATTERN)
            ),
        }
    )
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            "size(array_distinct(flatten(transform(repeats, at -> array(at, at + 1, at + 2)))))"
        ),
    }
    return _with_repeated_trigrams(tokenized_df).withColumns(
        {name: signal.cast("long") for name, signal in signals.items()}
    )


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the positions of the trigrams that occur more than once in ``words``.

    Sorting makes equal trigrams adjacent. All trigrams are first sorted as integers, with a hash in the upper 32 bits
    and the position in the lower 32. The few that share a hash are then sorted and compared as text to rule out
    hash collisions.
    """
    steps = {
        "hashed": """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
            (word, at) -> shiftleft(xxhash64(word, words[at + 1], words[at + 2]), 32) | at))""",
        "suspects": """transform(
            filter(hashed, (entry, i) ->
                shiftright(entry ^ get(hashed, i - 1), 32) = 0 OR shiftright(entry ^ get(hashed, i + 1), 32) = 0),
            entry -> int(entry & 4294967295))""",
        "windows": """sort_array(transform(suspects,
            at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS text, at AS at)))""",
        "repeats": """filter(windows,
            (window, i) -> window.text = get(windows, i - 1).text OR window.text = get(windows, i + 1).text).at""",
    }
    for name, expression in steps.items():
        df = df.withColumn(name, F.expr(expression))
    return df
