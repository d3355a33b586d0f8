"""Small test corpora with edge-case rows. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rowtrail.llm.corpus import TABLE_SCHEMAS
from tests.support.compare import create_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row text_hash words host kept fingerprint root node key seed context signature begin end rate domain copy count "
    "path rule verdict payload digest segment place _salt"
).split()


def random_words(seed, length):
    rng = random.Random(seed)
    return [f"w{rng.randrange(50_000)}" for _ in range(length)]


def join_words(*parts):
    return " ".join(word for part in parts for word in part)


def document(doc_id, text, source="site", lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents(first_id=9000):
    """Build documents with nulls in every column, empty and very long texts, duplicate rows and conflicting IDs."""
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "Zwei WÖRTER",
        "😀 é\u00a0é \x0b|\r\n",
        join_words(random_words(1, 60_000)),
    ]
    rows = [document(first_id + offset, text) for offset, text in enumerate(texts)]
    duplicate = document(
        first_id + 20, join_words(random_words(2, 80)), source=None, lang=None
    )
    ids = (None, None, -first_id, -first_id)
    shared_id_rows = [
        document(doc_id, join_words(random_words(seed, 70)))
        for seed, doc_id in enumerate(ids, 3)
    ]
    return [
        *rows,
        duplicate,
        duplicate,
        *shared_id_rows,
        document(None, None, None, None),
    ]


def table(spark, name, rows):
    """Create a corpus DataFrame with extra columns whose names collide with the operators' internal columns."""
    extra_columns = {column: F.lit(-1) for column in CLASHING_NAMES}
    return (
        create_df(spark, TABLE_SCHEMAS[name], rows)
        .coalesce(2)
        .withColumns(extra_columns)
    )


def read_parquet_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
