"""Predefined corpus jobs. Each applies one operator to a full table in a corpus folder."""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.llm.corpus import DOMAIN_WEIGHTS, get_domain_labels, read_table
from rowtrail.llm.decontamination import flag_contaminated
from rowtrail.llm.html_text import main_text
from rowtrail.llm.mixing import fit_mixture
from rowtrail.llm.passages import remove_repeated_passages
from rowtrail.llm.pii import find_pii_spans
from rowtrail.llm.pii_parsers import BASE_KINDS
from rowtrail.llm.quality import SIGNAL_COLUMNS, evaluate_document_quality
from rowtrail.llm.simhash import find_near_duplicate_groups
from rowtrail.llm.url_filters import classify_urls, create_rules_df
from rowtrail.llm.warc import read_archives, write_archives
from rowtrail.sources.scratch import create_scratch_folder

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule from ``URL_RULES``."""
    classified_df = classify_urls(
        read_table(spark, sf_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and return the records read back from them."""
    folder = create_scratch_folder(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    read_result = read_archives(
        spark, folder, with_payloads=False, max_record_bytes=sys.maxsize
    )
    if gap := read_result.gaps.first():
        raise OSError(
            f"the new archive {gap['file']} is damaged at byte {gap['offset']}: {gap['damage']}"
        )
    return read_result.pages().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixture_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target share of tokens and exclude junk."""
    docs = read_table(spark, sf_dir, "documents")
    mixture = fit_mixture(
        docs,
        get_domain_labels(docs, read_table(spark, sf_dir, "labels")),
        DOMAIN_WEIGHTS,
    )
    posterior_by_domain = {
        domain: F.col("posteriors")[index]
        for index, domain in enumerate(mixture.target_tokens)
    }
    posteriors = (
        posterior_by_domain.get(domain, F.lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    )
    return mixture.rates.select(
        "doc_id", "n_tokens", "domain", *posteriors, "rate", "n_copies"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted_df = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds, which need no keyword."""

    def filter_spans(*names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_names = [kind.name for kind in BASE_KINDS]
    spans_df = read_table(spark, sf_dir, "documents").select(
        "doc_id", find_pii_spans("text").alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        F.sha2(format_spans(filter_spans(*base_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in an earlier document."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, verbatim or with a few words replaced."""
    return flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals, its failed rules and whether it and its source pass the filters."""
    quality_df = evaluate_document_quality(
        read_table(spark, sf_dir, "documents"), host="source"
    )
    return quality_df.select(
        "row.doc_id",
        *SIGNAL_COLUMNS,
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )
