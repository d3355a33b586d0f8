"""Table schemas for a corpus directory and default settings for the built-in corpus jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Each domain's share of tokens in the data mixture. High-quality text is grouped by language; junk spans all languages.
DOMAIN_WEIGHTS = {"en": 0.45, "fr": 0.2, "de": 0.2, "es": 0.15, "junk": 0.0}


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def get_domain_labels(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each labelled document's ``domain``. High-quality but toxic text represents no domain, so it gets null."""
    domain = F.expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN quality = 1 AND toxic = 0 THEN lang END"
    )
    labelled_df = docs_df.select("doc_id", "lang").join(
        labels_df.select("doc_id", "quality", "toxic"), "doc_id"
    )
    return labelled_df.select("doc_id", domain.alias("domain"))
