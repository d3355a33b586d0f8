"""Tests for the built-in corpus jobs and the pipeline. Injected texts and addresses are synthetic."""

import os
import re
import subprocess
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from rowtrail.llm import queries
from rowtrail.llm.corpus import DOCUMENT_COLUMNS, TABLE_SCHEMAS
from rowtrail.plans.statements import get_duckdb_sql
from rowtrail.sources.scratch import materialize
from tests.llm.corpora import (
    document,
    make_edge_case_documents,
    random_words,
    table,
    join_words,
)
from tests.support.compare import assert_same_rows, create_df, collect_rows


def write_corpus(spark, folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, TABLE_SCHEMAS[name], tables.get(name, [])).coalesce(
            1
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.warc_round_trip, queries.quality_verdicts]
)
def test_query_matches_duckdb_reference(spark, data_folder, query):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_folder}/{name}.parquet").create_view(name)
        expected = conn.sql(get_duckdb_sql(query)).to_arrow_table()
    result = query(spark, data_folder)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.mixture_rates, queries.quality_verdicts]
)
def test_sql_operator_plans_contain_no_python_udfs(
    spark, data_folder, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    materialize(query(spark, data_folder))
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item = random_words(70, 20)
    texts = [
        random_words(71, 200),
        random_words(71, 200),
        random_words(72, 60) + item,
        [*random_words(73, 60), "ann@example.org"],
        ["spam"] * 99,
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        labels=[(0, 1, 0), (3, None, None)],
        benchmark=[(1, join_words(item))],
    )
    docs = table(
        spark,
        "documents",
        [
            *(document(n, join_words(text)) for n, text in enumerate(texts)),
            *make_edge_case_documents(),
        ],
    )
    edge_case_ids = [None, None, -9000, -9000, 9006, 9020]
    expected_ids_by_stage = [[0, 1, 2, 3, 9020], [0, 2, 3], [0, 3], [0, 3], [0, 3]]
    for (name, stage), ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, folder))
        assert_same_rows(docs, zip(ids + edge_case_ids), ["doc_id"])
        assert docs.columns == [
            *DOCUMENT_COLUMNS,
            *(["domain", "rate", "copy"] if name == "source_mixing" else []),
        ]
    (redacted,) = collect_rows(docs.where("doc_id = 3"))
    assert redacted["text"].endswith(" [EMAIL]") and redacted["n_chars"] == len(
        redacted["text"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0


def test_jobs_run_without_package_installed_on_executors(data_folder, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from rowtrail.llm import queries
from rowtrail.session import build_session
spark = build_session("local[4]", {{"spark.sql.shuffle.partitions": "2"}})
on_pages = ["warc_round_trip", "page_texts"]
for name in [*on_pages, "personal_data", "deduplicated_passages", "simhash_components", "benchmark_contamination"]:
    assert getattr(queries, name)(spark, {data_folder!r}).collect()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=600
    )
