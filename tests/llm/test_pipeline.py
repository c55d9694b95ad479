"""Tests for the corpus pipeline. All documents here, including toxic ones, are synthetic."""

import pytest

import corpus_pipeline
from spokewise.llm.runtime import materialize
from tests.llm.corpus import (
    sort_rows,
    documents,
    edited,
    edge_case_rows,
    generate_text,
    sha256,
)

BENCHMARK_ITEM = generate_text(100, 30)
# Rows that each filter stage must drop. Among the edge-case rows, duplicates and all but one
# blank document are dropped.
INJECTED_ROWS_BY_STAGE = {
    "toxicity": [(20, f"{generate_text(20, 60)} you 1d10t, you moron")],
    "exact_dedup": [(21, generate_text(6, 80).replace(" ", "  "))],
    "near_dedup": [(22, edited(generate_text(7, 80), 1, 1))],
    "decontamination": [(23, f"{generate_text(23, 100)} {BENCHMARK_ITEM}")],
}
EDGE_CASE_DROPS_BY_STAGE = {
    "exact_dedup": [(2, ""), (None, None), (5, generate_text(5, 80))],
    "near_dedup": [(3, " \t\n")],
}


@pytest.fixture
def tables(spark, tmp_path):
    items = documents(spark, [(1, BENCHMARK_ITEM)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = spark.range(30).selectExpr("id AS doc_id", "int(id = 20) AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, tables):
    rows = edge_case_rows() + [
        row
        for injected_rows in INJECTED_ROWS_BY_STAGE.values()
        for row in injected_rows
    ]
    docs = documents(spark, rows)
    input_columns = docs.columns
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, tables))
        for row in INJECTED_ROWS_BY_STAGE[name] + EDGE_CASE_DROPS_BY_STAGE.get(
            name, []
        ):
            rows.remove(row)
        assert docs.columns == input_columns
        assert sort_rows(docs.select("doc_id", "text").collect()) == sort_rows(rows)
    decoded_hashes = (
        encode(spark, docs, tables).select("doc_id", "decoded_sha256").collect()
    )
    assert sort_rows(decoded_hashes) == sort_rows(
        (doc_id, sha256(text or "")) for doc_id, text in rows
    )


def test_empty_corpus_produces_no_tokens(spark, tables):
    documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).select("token_ids").collect() == []
