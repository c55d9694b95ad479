import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from spokewise.llm import queries, sharding
from spokewise.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpus import sort_rows, documents, given, edge_case_rows


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [(shard, slot) for shard, size in sizes.items() for slot in range(size)]
    assert sort_rows((row.shard, row.slot) for row in rows) == sort_rows(expected)


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_rows(spark):
    weight_configs = [[1, 2, 5], [1, 2, 5, 2], [1, 0, 5]]
    rows = (
        spark.range(40_000)
        .select(*[rendezvous_shard("id", w) for w in weight_configs])
        .collect()
    )
    sizes = Counter(row[0] for row in rows)
    assert [sizes[n] for n in range(3)] == pytest.approx(
        [5_000, 10_000, 25_000], rel=0.05
    )
    assert {after_add for before, after_add, _ in rows if after_add != before} == {3}
    assert sum(after_add == 3 for _, after_add, _ in rows) == pytest.approx(
        8_000, rel=0.05
    )
    assert all(
        (before == 1) == (before != after_remove) for before, _, after_remove in rows
    )


def test_assignments_are_independent_of_partitioning_and_cell_count(spark, monkeypatch):
    baseline = assign_shards(spark.range(3_000), [1, 1, 1], "id").collect()
    monkeypatch.setattr(sharding, "MAX_CELLS", 3)
    assert sort_rows(
        assign_shards(spark.range(3_000).repartition(7), [1] * 3, "id").collect()
    ) == sort_rows(baseline)
    assert_contiguous_slots(baseline)


def test_hot_key_stays_in_one_shard(spark):
    docs = documents(
        spark, [(n, "", "hot" if n % 2 else f"site{n}") for n in range(200)]
    )
    rows = assign_shards(docs, [1] * 4, key="source", record_id="doc_id").collect()
    assert len({row.shard for row in rows if row.source == "hot"}) == 1
    assert_contiguous_slots(rows)


def test_assigns_shard_and_slot_to_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    sharded_df = assign_shards(
        docs.withColumnsRenamed({"row": "shard", "salt": "slot"}), [1, 1]
    )
    assert sort_rows(sharded_df.select("doc_id", "text").collect()) == sort_rows(
        edge_case_rows()
    )
    assert len(sharded_df.columns) == len(docs.columns)
    assert_contiguous_slots(sharded_df.collect())
    assert assign_shards(documents(spark, []), [1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(spark.range(1), weights, "id")


def test_output_files_contain_contiguous_slot_ranges(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), [1, 1], "id"), str(tmp_path / "out"), 40
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("out/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 500
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots)))
        for slots in slots_per_file
    )


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    rows = queries.document_shards(spark, data_dir).collect()
    texts = [
        (n, (text or "").encode())
        for n, text in given(data_dir, "documents", "doc_id", "text")
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(
        (n, len(t) + 8, zlib.crc32(t), "key") for n, t in texts
    )
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)
