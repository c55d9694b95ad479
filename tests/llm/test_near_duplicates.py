import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from spokewise.llm import components, near_duplicates, order_minhash, queries
from spokewise.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spokewise.llm.order_minhash import OrderMinHash, within_edit_distance
from spokewise.llm.runtime import materialize
from tests.llm.corpus import (
    sort_rows,
    documents,
    edited,
    given,
    edge_case_rows,
    generate_text,
)


def edit_distance(source, target):
    row = offsets = np.arange(len(target) + 1)
    target = np.array(target, np.int64)
    for i, symbol in enumerate(source, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (target != symbol)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force(rows):
    """Cluster documents by exact edit distance over pairs sharing at least 20% of shingles."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = (text or "").lower().split()
        shingles[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        ]
        for shingle in set(shingles[doc_id]):
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), count in overlap_counts.items()
        if 5 * count >= len(set(shingles[a]))
        and 5 * edit_distance(shingles[a], shingles[b])
        <= max(len(shingles[a]), len(shingles[b]))
    ]
    roots = find_component_roots(shingles, edges)
    sizes = Counter(roots.values())
    return sort_rows(
        (doc_id, root, sizes[root], doc_id == root) for doc_id, root in roots.items()
    )


def test_banded_edit_distance_matches_full_computation(monkeypatch):
    monkeypatch.setattr(order_minhash, "_COLUMNS_AT_ONCE", 5)
    rng = random.Random(3)
    for _ in range(600):
        source = rng.choices(range(4), k=rng.randrange(60))
        target = [
            s
            for n in source
            for s in rng.choices([[n], [], [n, 1], [2]], [12, 1, 1, 1])[0]
        ]
        target = target[rng.randrange(4) :] + [3] * rng.randrange(4)
        distance = int(edit_distance(source, target))
        assert within_edit_distance(source, target, distance)
        assert not within_edit_distance(source, target, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(n_hashes=400)
    passages = [generate_text(seed, 200) for seed in range(8)]

    def estimate_similarity(other_passages):
        sketch_a, sketch_b = (
            minhash.sketch(minhash.shingles(" ".join(parts)))
            for parts in (passages, other_passages)
        )
        return np.mean(sketch_a == sketch_b)

    assert estimate_similarity([*passages[:-1], edited(passages[-1], 1, 7)]) > 0.7
    assert estimate_similarity(passages[::-1]) < 0.1
    assert estimate_similarity(passages * 3) < 0.1


@pytest.mark.parametrize("block_limit", [0.001, 4, 512])
def test_edited_variants_and_shared_passages_match_brute_force(
    spark, monkeypatch, block_limit
):
    """At the lowest limit all buckets are oversized, so texts are first compared only to a hub."""
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_BLOCK", block_limit)
    texts = [edited(generate_text(1, 150), seed, seed % 10) for seed in range(60)]
    texts += [
        f"{generate_text(2, 90)} {generate_text(seed, seed - 100)}"
        for seed in range(100, 160)
    ]
    edit_chain = [generate_text(3, 200)]
    for seed in range(12):
        edit_chain.append(edited(edit_chain[-1], seed, 4))
    texts += [
        *edit_chain,
        generate_text(4, 60) + " " + generate_text(5, 60),
        generate_text(5, 60) + " " + generate_text(4, 60),
    ]
    texts += ["one two", "ONE  two", "one three", "la " * 100, "la " * 110, "la " * 300]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    assert sort_rows(
        find_near_duplicates(documents(spark, rows)).drop("doc").collect()
    ) == brute_force(rows)


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            (20, edited(generate_text(4, 60_000), 1, 300)),
            (21, generate_text(8, 79)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id in [1, 4, 5, 6, 6, None, -7, 21]
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_merge_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 20)
    nodes = random.Random(2).sample(range(300), 300)
    edges = [(nodes[i], nodes[i + 1]) for i in range(299) if i % 100 != 70]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(4)
    edges_df = edges_df.selectExpr(
        *[f"struct({name} AS id, 0L AS version) AS {name}" for name in "ab"]
    )
    actual = [
        (a.id, b.id)
        for a, b in components.connected_components(materialize(edges_df)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        pair
        for pair in find_component_roots(nodes, edges).items()
        if len(set(pair)) > 1
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force(given(data_dir, "documents", "doc_id", "text"))
    expected = sort_rows(
        (doc_id, cluster_id, is_canonical)
        for doc_id, cluster_id, _, is_canonical in expected
    )
    assert sort_rows(queries.near_duplicates(spark, data_dir).collect()) == expected
