import random
import re
from collections import defaultdict

from spokewise.llm import queries
from spokewise.llm.decontamination import drop_contaminated, find_contamination
from spokewise.operators import bloom
from tests.llm.corpus import (
    sort_rows,
    documents,
    given,
    edge_case_rows,
    generate_text,
    sha256,
)


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]] |= (
                set() if item_id is None else {str(item_id)}
            )
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_matches_brute_force(spark, rows, items):
    actual = find_contamination(documents(spark, rows), benchmark(spark, items))
    actual = actual.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert sort_rows(actual.collect()) == sort_rows(brute_force(rows, items))


def test_small_vocabulary_texts_match_brute_force(spark):
    rng = random.Random(1)

    def generate_random_text(n_words):
        return " ".join(rng.choices(["a", "B,", "É"], [6, 3, 1], k=n_words))

    items = list(
        enumerate(
            generate_random_text(n) for n in [3, 4, 5, 6, 9, 12, 13, 14, 30, 60, 60, 60]
        )
    )
    assert_matches_brute_force(
        spark, [(n, generate_random_text(n * 3)) for n in range(60)], items
    )


def test_edge_cases_match_brute_force_without_bloom_filtering(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    items = [
        (1, None),
        (2, "?!"),
        (10, generate_text(5, 40)),
        (9, generate_text(5, 20)),
        (9, generate_text(5, 20)),
    ]
    items += [
        (None, generate_text(8, 15)),
        (3, "ß"),
        (4, generate_text(7, 13).upper()),
        (5, generate_text(4, 30)),
    ]
    assert_matches_brute_force(spark, edge_case_rows(), items)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, edge_case_rows()[:3] + [(9, "a b")], [])
    assert_matches_brute_force(spark, [], [(1, "a")])


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text(1, 13)
    clean_rows = [
        (2, f"{generate_text(3, 248)} {item}"),
        (3, generate_text(1, 12)),
        (1, "same id"),
        *edge_case_rows(),
    ]
    docs = documents(
        spark, [(1, f"{generate_text(2, 247)} {item}"), (None, item), *clean_rows]
    )
    decontaminated = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert decontaminated.columns == docs.columns
    assert sort_rows(decontaminated.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force(
        given(data_dir, "documents", "doc_id", "text"),
        given(data_dir, "benchmark", "item_id", "text"),
    )
    expected = [
        (*counts, len(ids), sha256(",".join(ids)), contaminated)
        for *counts, ids, contaminated in expected
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(
        queries.benchmark_contamination(spark, data_dir).collect()
    ) == sort_rows(expected)
