"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. It selects the columns of
``documents`` and drops any others. See each stage's operator for how null, empty and duplicate rows are handled; every
stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.llm.corpus import (
    DOCUMENT_COLUMNS,
    DOMAIN_WEIGHTS,
    get_domain_labels,
    read_table,
)
from rowtrail.llm.decontamination import drop_contaminated
from rowtrail.llm.mixing import fit_mixture
from rowtrail.llm.pii import redact_pii
from rowtrail.llm.quality import drop_low_quality
from rowtrail.llm.simhash import SimHash, drop_near_duplicates
from rowtrail.session import build_session
from rowtrail.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from mostly low-quality sources."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS), host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimHash(shingle_words=3, max_distance=2)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_pii(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the domain weights, adding ``domain``, ``rate`` and ``copy``.

    Documents with no words are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    labels = get_domain_labels(docs, read_table(spark, sf_dir, "labels"))
    return fit_mixture(docs, labels, DOMAIN_WEIGHTS).sample(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the mixture")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
