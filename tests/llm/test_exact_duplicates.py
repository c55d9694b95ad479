import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokewise.llm import exact_duplicates, golomb
from spokewise.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import sort_rows, documents, edge_case_rows, generate_text, sha256


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, sha256(text))
            for doc_id in ids
        )


@settings(deadline=None, database=None, derandomize=True)
@for_all(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 5)))
def test_golomb_encoding_round_trips(values):
    sorted_values = np.array(sorted(values), np.int64)
    assert (
        golomb.decode(golomb.encode(sorted_values)).tolist() == sorted_values.tolist()
    )


def test_golomb_encoded_size_is_near_entropy_bound():
    sorted_values = np.sort(np.random.default_rng(1).integers(0, 10_000 * 1024, 10_000))
    assert len(golomb.encode(sorted_values)) * 8 / 10_000 < 11.7


@pytest.mark.parametrize("values_per_document", [1, 1024])
def test_groups_match_brute_force_despite_fingerprint_collisions(
    spark, monkeypatch, values_per_document
):
    monkeypatch.setattr(exact_duplicates, "VALUES_PER_DOCUMENT", values_per_document)
    text_variants = ["a b", "a \t\r\n b", "a\x0bb", " a b", "a b ", "a\xa0b", "A b"]
    rows = [
        (n, "hot" if n % 3 == 0 else generate_text(n % 2_500, 6))
        for n in range(100, 4_000)
    ]
    rows += [*enumerate(text_variants, start=20), *edge_case_rows()]
    actual = find_exact_duplicates(documents(spark, rows)).drop("doc")
    assert sort_rows(actual.collect()) == sort_rows(brute_force(rows))


def test_candidates_include_all_duplicates_with_few_false_positives(spark):
    docs = spark.range(20_000).selectExpr(
        "struct(id, id AS version) AS doc", "id % 19900 AS n"
    )
    digests = docs.select(
        "doc", F.unhex(F.sha2(F.col("n").cast("string"), 256)).alias("digest")
    )
    candidates = exact_duplicates._flag_candidate_duplicates(digests, 20_000).where(
        "suspect"
    )
    candidate_ids = {row.doc.id for row in candidates.collect()}
    assert candidate_ids >= {*range(100), *range(19_900, 20_000)}
    assert len(candidate_ids) < 260


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(
        spark, [*edge_case_rows(), (30, "a  b"), (30, "a\tb"), (31, "a b")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id in [1, 3, 4, 5, 6, 6, None, None, -7, 30]
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
