"""Test that job results are unchanged when executors lose all cached blocks between steps."""

import pytest

from spokewise.operators import staging
from spokewise.queries import drift, exploration, preparation
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        drift.drift_noise_baseline,
        exploration.correlation_matrix,
        preparation.ingest_trip_files,
    ],
)
def test_results_are_unchanged_after_cache_eviction(spark, odd_dir, monkeypatch, query):
    expected = query(spark, odd_dir).toArrow()
    evaluate = staging._evaluate
    evicted_rdd_ids = []
    block_manager_master = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
    )

    def evict_caches_and_evaluate(summary):
        for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
            block_manager_master.removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return evaluate(summary)

    monkeypatch.setattr(staging, "_evaluate", evict_caches_and_evaluate)
    assert_same_rows(query(spark, odd_dir), expected)
    assert evicted_rdd_ids
