"""URL allowlist and blocklist filtering in pure Spark SQL, using an equi-join so that lists can be of any size.

Each URL is expanded into candidate expressions, each a host suffix followed by a path prefix. Candidates are joined to
the rules on the first four bytes of their SHA-256 hash, and each match is then verified against the full digest.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.operators.lookups import Lookup

RULE_COLUMNS = ("verdict", "host", "path")
PAGE_KEY = ("page_id", "url")
HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of SQL literals from a short list of rules. Read long lists from storage instead."""
    raw_df = spark.range(1).select(
        F.explode(F.lit(list(map(list, rules))).cast("array<array<string>>")).alias(
            "rule"
        )
    )
    return raw_df.select(
        *(F.col("rule")[index].alias(name) for index, name in enumerate(RULE_COLUMNS))
    )


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path that follows the host, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_PATH_PATTERN, 2)


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` per input row.

    A rule (``RULE_COLUMNS``) matches its host and all subdomains when its path is a prefix of the URL path. The longest
    rule takes precedence, with ties broken in favour of "block" and then the longer host. If no rule matches, ``rule``
    is null and the verdict is ``default``. This includes null URLs and URLs without ``://``, whose host and path are
    empty. Duplicate pages are preserved, other columns are ignored, and empty input returns no rows. A rule with a null
    path matches all paths. Rules with no host, no verdict, or a non-empty path without a leading slash are ignored.
    """
    rule_lookup = Lookup.store(_hash_rules(rules_df, prefix_bytes))
    # Safe to collect: the sets are bounded by the maximum host label count and the maximum path length.
    host_depths, path_lengths = rule_lookup.rows.agg(
        F.collect_set("depth"), F.collect_set("path_length")
    ).first()
    urls_df = pages_df.select(
        *PAGE_KEY, extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    candidates_df = _with_hashes(
        _build_url_expressions(urls_df, host_depths, path_lengths), prefix_bytes
    ).select(*PAGE_KEY, "prefix", "digest")
    matches_df = rule_lookup.join(
        candidates_df, ["prefix"], "inner", spread_by=PAGE_KEY
    ).filter("digest = rule_digest")
    precedence = F.expr(
        "struct(length(rule), verdict = 'block', -path_length, rule, verdict)"
    )
    best_matches_df = matches_df.groupBy(*PAGE_KEY).agg(F.max(precedence).alias("best"))
    classified_df = Lookup.store(
        best_matches_df.select(*PAGE_KEY, "best.rule", "best.verdict")
    ).join(urls_df, PAGE_KEY)
    return classified_df.fillna({"verdict": default})


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_depth() -> Column:
    return F.size(F.split("host", r"\."))


def _build_url_expressions(
    urls_df: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Build candidate expressions for the host depths and path lengths used by the rules, as no others can match."""
    return (
        urls_df.withColumn("depth", F.explode(F.lit(host_depths).cast("array<int>")))
        .filter(F.col("depth") <= _host_depth())
        .withColumn("path_length", F.explode(F.lit(path_lengths).cast("array<int>")))
        .filter("path_length <= length(path)")
        .withColumn(
            "expression",
            F.expr("substring_index(host, '.', -depth) || left(path, path_length)"),
        )
    )


def _with_hashes(df: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed_df = df.withColumn("digest", F.unhex(F.sha2("expression", 256)))
    return hashed_df.withColumn("prefix", F.substring("digest", 1, prefix_bytes))


def _hash_rules(rules_df: DataFrame, prefix_bytes: int) -> DataFrame:
    valid_rules_df = (
        rules_df.select(
            "verdict",
            _ascii_lower("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .filter(
            "verdict IS NOT NULL AND host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
        )
        .distinct()
        .withColumn("expression", F.concat("host", "path"))
    )
    return _with_hashes(valid_rules_df, prefix_bytes).select(
        "prefix",
        F.col("digest").alias("rule_digest"),
        F.col("expression").alias("rule"),
        "verdict",
        _host_depth().alias("depth"),
        F.length("path").alias("path_length"),
    )
