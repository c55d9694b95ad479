"""Test exact ranks, quantiles and selection against numpy, with skewed groups and values."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokewise.operators import ranks
from spokewise.operators.quantiles import quantiles
from spokewise.operators.selection import key_at_rank, deterministic_sample

QUANTILE_LEVELS = {
    "least": 0.0,
    "p30": 0.3,
    "third": 1 / 3,
    "median": 0.5,
    "p999": 0.999,
    "most": 1.0,
}


def edge_case_groups() -> dict:
    rng = np.random.default_rng(1)
    return {
        "hot value": np.concatenate([np.full(700, 6.5), rng.normal(6.5, 1e-4, 1400)]),
        "neighbouring doubles": 1 + np.arange(300) * np.finfo(float).eps,
        "both signs": np.concatenate(
            [rng.normal(0, 50, 200), [0.0, -0.0, 5e-324, -5e-324]]
        ),
        "all magnitudes": 10.0 ** rng.uniform(-300, 300, 201),
        "single": np.array([3.0]),
        None: np.array([1.0, 2.0]),
    }


def groups_to_df(spark, groups: dict):
    keys = [key for key, values in groups.items() for _ in values]
    values = [value for values in groups.values() for value in values]
    return spark.createDataFrame(
        pa.table({"key": keys, "value": pa.array(values, pa.float64())})
    )


def test_quantiles_match_numpy(spark, any_limits):
    groups = edge_case_groups()
    actual = quantiles(
        groups_to_df(spark, groups),
        ["key"],
        "value",
        QUANTILE_LEVELS,
        count="n",
        mean="mean",
    )
    rows = {row.key: row for row in actual.collect()}
    assert rows.keys() == groups.keys()
    for key, values in groups.items():
        expected = np.quantile(values, list(QUANTILE_LEVELS.values()))
        assert [rows[key][name] for name in QUANTILE_LEVELS] == pytest.approx(
            expected, rel=1e-12, abs=0
        )
        assert (rows[key].n, rows[key].mean) == (
            len(values),
            pytest.approx(values.mean()),
        )
    assert rows["neighbouring doubles"].most == groups["neighbouring doubles"].max()


def test_quantiles_skip_nulls_and_nans_but_keep_infinities(spark):
    groups = {"some": [None, np.nan, 0.0, 4.0, np.inf], "none": [None, np.nan]}
    levels = {"median": 0.5, "most": 1.0}
    actual = quantiles(
        groups_to_df(spark, groups), ["key"], "value", levels, count="n"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("none", 0, None, None),
        ("some", 3, 4.0, np.inf),
    ]


def test_sort_buckets_stay_within_row_limit(spark, tiny_limits):
    df = groups_to_df(spark, edge_case_groups()).withColumn("n", F.lit(1))
    ranked = ranks.ranked_values(df, ["key"], ["n"]).toPandas()
    bucket_cols = ["key", *[name for name in ranked if name.startswith("_cell")]]
    assert len(bucket_cols) > 2
    assert ranked.groupby(bucket_cols, dropna=False).size().max() <= ranks.MAX_CELL_ROWS


def test_skewed_value_does_not_trigger_extra_scan(spark, monkeypatch):
    monkeypatch.setattr(ranks, "MAX_CELL_ROWS", 16_000)
    df = spark.range(60_000).selectExpr("6.5D + least(id, 20) / 1e6 AS value", "1 AS n")
    assert "_cell_1" not in ranks.ranked_values(df, [], ["n"]).columns


def test_average_ranks_match_pandas(spark, any_limits):
    ranked = ranks.with_average_ranks(
        groups_to_df(spark, edge_case_groups()), ["value"]
    ).toPandas()
    assert len(ranked) == sum(map(len, edge_case_groups().values()))
    pd.testing.assert_series_equal(
        ranked["rank_value"], ranked["value"].rank(), check_names=False
    )


@pytest.mark.parametrize("rank", [0, 299, 300, 1000, 1899])
def test_key_at_rank_matches_full_sort(spark, any_limits, rank):
    keys = [(n % 3, f"é{n}") for n in range(900)] + [(1, "hot")] * 1000
    df = spark.createDataFrame(pa.table(list(zip(*keys)), names=["first", "second"]))
    key, n_preceding = key_at_rank(df, len(keys), rank)
    assert tuple(key) == sorted(keys)[rank]
    assert n_preceding == sorted(keys).index(tuple(key))


def test_sample_draws_duplicates_independently_regardless_of_partitioning(
    spark, any_limits
):
    df = spark.range(3000).select(F.greatest("id", F.lit(999)).alias("id"))
    counts = Counter(row.id for row in deterministic_sample(df, 600, seed=1).collect())
    repartitioned_counts = Counter(
        row.id for row in deterministic_sample(df.repartition(7), 600, seed=1).collect()
    )
    assert counts == repartitioned_counts and counts.total() == 600
    assert 160 < counts.pop(999) < 240
    assert set(counts.values()) == {1}
    assert deterministic_sample(df, 3000, seed=1).count() == 3000
