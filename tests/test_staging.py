from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from spokewise.operators.bloom import BloomFilter
from spokewise.operators.staging import Lookup, cached, run_in_parallel, settle
from spokewise.session import CHECKPOINT_DIR_KEY, ensure_checkpoint_dir
from spokewise.sources import files, tables
from spokewise.sources.tables import KeyedTable


def capture_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("size, broadcast", [(3, True), (4, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, tiny_limits, capsys, size, broadcast
):
    join_key = F.nullifzero(F.col("id") % 5).alias("key")
    lookup = Lookup(spark.range(size).select(join_key, F.col("id").alias("found")))
    joined_df = lookup.join(
        spark.range(100, numPartitions=20).select(join_key), ["key"], "left"
    )
    assert ("Broadcast" in capture_query_plan(joined_df, capsys)) == broadcast
    assert tuple(joined_df.agg(F.count("*"), F.count("found")).first()) == (
        100,
        20 * size,
    )


def test_large_results_are_written_to_checkpoint_dir(spark, tiny_limits):
    paths = settle(spark.range(10)).inputFiles()
    assert paths and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in paths)


def test_cluster_requires_explicit_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(session)


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_parallel_jobs_finish_before_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]


def test_keyed_table_upsert_is_idempotent_and_keeps_latest_row(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "keyed"), {"id": "bigint"}, {"note": "string"}
    )
    assert table.read().isEmpty()
    table.upsert(spark.range(2).withColumn("note", F.lit("old")), 1)
    for _ in range(2):
        table.upsert(spark.range(1, 3).withColumn("note", F.lit(None)), 2)
    assert sorted(map(tuple, table.read().collect())) == [
        (0, "old"),
        (1, None),
        (2, None),
    ]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "notes" / "é.txt")
    files.write_text(spark, path, "mié")
    with pytest.raises(FileExistsError):
        files.write_text(spark, path, "other")
    assert files.read_text(spark, path) == "mié"
    assert not list(Path(path).parent.glob("*.draft"))


def test_large_result_is_computed_once(spark, tiny_limits):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    assert settle(spark.range(1000).mapInArrow(count_rows, "id long")).count() == 1000
    assert rows_computed.value == 1000


def test_lookup_checks_size_of_wide_rows_before_collecting(spark, monkeypatch):
    wide_df = spark.range(40).select(
        F.array(F.repeat(F.lit("x"), 2**20)).alias("texts")
    )
    collected, to_arrow = [], type(wide_df).toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(wide_df), "toArrow", spy_to_arrow)
    assert (
        not Lookup(wide_df).is_small
        and sum(table.nbytes for table in collected) < 10_000
    )
    assert Lookup(wide_df.limit(2)).rows["texts"].to_pylist() == [["x" * 2**20]] * 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(50_000).select(F.nullifzero("id")))
    matched_df = spark.range(250_000).where(
        bloom_filter.might_contain(F.nullifzero("id"))
    )
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 50000)", "count_if(id >= 50000)"
    ).first()
    assert true_positives == 50_000 and false_positives < 400


def test_keyed_table_skips_files_before_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FILES_BETWEEN_SNAPSHOTS", 2)
    table = KeyedTable(
        spark, str(tmp_path / "keyed"), {"id": "bigint"}, {"note": "int"}
    )
    for revision in [*range(8), 3]:
        table.upsert(
            spark.range(revision, 8, 1, 1).withColumn("note", F.lit(revision)), revision
        )
    assert sorted(map(tuple, table.read().collect())) == [(n, n) for n in range(8)]
    assert len(table.read().inputFiles()) <= 4
