import json
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokewise.functions.significance import chi_square_p_value, ks_p_value
from spokewise.operators.halving import compare_halves
from spokewise.operators.ranks import ordered_blocks
from spokewise.plans import drift, drift_page, history
from spokewise.plans.drift import Status
from spokewise.plans.drift_check import (
    check_drift,
    run_drift_check,
    write_visual_report,
)
from spokewise.queries import drift as queries
from spokewise.queries.inputs import read_split
from spokewise.trips.features import prepare_modelling_trips
from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import make_delivery


@pytest.fixture
def sides_of(table):
    def build_samples(*datasets: list[dict]):
        return drift.samples_from_tables(
            *(prepare_modelling_trips(table("rides", rides)) for rides in datasets)
        )

    return build_samples


def test_chi_square_p_values(spark):
    cases = list(product((0.0, 0.3, 3.84, 4.1, 30.0, 400.0, 3000.0), (1, 2, 23, 3001)))
    df = spark.createDataFrame(cases, ["x", "dof"]).select(
        chi_square_p_value("x", "dof")
    )
    expected = [brute_force.chi_square_p_value(*case) for case in cases]
    assert [row[0] for row in df.collect()] == pytest.approx(expected, rel=1e-9, abs=0)


def test_ks_p_values(spark):
    cases = [
        (d, 86789, 21698)
        for d in (0.0, 0.0001, 0.004, 0.0075, 0.0077, 0.01107, 0.08, 0.5)
    ]
    df = spark.createDataFrame(cases, ["d", "r", "a"]).select(ks_p_value("d", "r", "a"))
    expected = [brute_force.ks_p_value(*case) for case in cases]
    assert [row[0] for row in df.collect()] == pytest.approx(expected, rel=1e-9, abs=0)


def test_cramers_v_matches_brute_force(spark, odd_dir, odd_trips):
    reference, actual = brute_force.split_train_test(odd_trips)
    rows = queries.drift_cramers_v(spark, odd_dir).collect()
    assert {row.column_name for row in rows} == set(brute_force.CATEGORICAL_FEATURES)
    for name, *metrics in rows:
        dof, statistic, v = brute_force.chi_square(reference[name], actual[name])
        p_value = brute_force.chi_square_p_value(statistic, dof)
        assert metrics == pytest.approx(
            [dof, statistic, v, p_value, v >= 0.1], rel=1e-9
        )


def test_drift_check_matches_brute_force(spark, data_dir):
    reference, actual = brute_force.split_train_test(brute_force.read_trips(data_dir))
    rows = queries.drift_check(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(drift.MONITORED_COLUMNS)
    for row in rows:
        ref_values = reference[row.column_name]
        act_values = actual[row.column_name]
        if row.tipo == "numerica":
            effect = brute_force.psi(ref_values, act_values)
            threshold = max(0.1, 5 * row.noise_p99)
            p_value = brute_force.ks_p_value(
                brute_force.ks(ref_values, act_values), len(ref_values), len(act_values)
            )
        else:
            dof, statistic, effect = brute_force.chi_square(ref_values, act_values)
            p_value = brute_force.chi_square_p_value(statistic, dof)
            threshold = 0.1
        expected = pytest.approx((effect, p_value, threshold), rel=1e-8, abs=0)
        assert (row.effect, row.p_value, row.threshold) == expected
        assert (row.drift, row.p_flags) == (effect >= threshold, p_value < 0.05)
        assert (row.n_referencia, row.n_actual) == (len(reference), len(actual))
        assert row.fraccion == sum(other.drift for other in rows) / 6
        assert row.status == (row.fraccion >= 0.3)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_drift_scores_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    reference, actual = brute_force.split_train_test(brute_force.read_trips(input_dir))
    first, second = queries.approx_drift_scores(spark, input_dir).collect()
    for row in (first, second):
        ref_values = reference[row.column_name]
        act_values = actual[row.column_name]
        assert row[1:3] == (len(ref_values), len(act_values))
        assert row.psi == pytest.approx(
            brute_force.psi(ref_values, act_values), rel=0.01, abs=0.001
        )
        assert row.ks == pytest.approx(
            brute_force.ks(ref_values, act_values), abs=0.002
        )


def test_drift_check_uses_configured_columns_and_bins(table, tmp_path):
    config = drift.DriftConfig(
        ["start_lat", "hora", "absent"], ["end_station_id"], 7, 5
    )
    reference, actual = (
        prepare_modelling_trips(table("rides", make_delivery("a", seed=seed)))
        for seed in (1, 2)
    )
    samples_df = drift.samples_from_tables(reference, actual, config)
    rows = run_drift_check(
        samples_df, str(tmp_path), watchlist=config
    ).columns.collect()
    metrics, reference, actual = (
        {row.column_name: row for row in rows},
        reference.toPandas(),
        actual.toPandas(),
    )
    for name in ("start_lat", "hora"):
        assert metrics[name].effect == pytest.approx(
            brute_force.psi(reference[name], actual[name], 7)
        )
        edges = np.histogram_bin_edges(
            np.concatenate([reference[name], actual[name]]), 5
        )
        p, q = (
            np.histogram(sample[name], edges)[0] / len(sample)
            for sample in (reference, actual)
        )
        divergence = (p @ np.log(2 * p / (p + q)) + q @ np.log(2 * q / (p + q))) / 2
        assert metrics[name].jensen_shannon == pytest.approx(divergence)
    report = json.loads((tmp_path / "checks/check=1/drift.json").read_text())
    assert list(report["columns"]) == ["start_lat", "hora", "end_station_id"]


def test_noise_baseline_matches_theory_regardless_of_partitioning(spark, data_dir):
    """Without drift, PSI * m/4 is chi-square(9) and KS * sqrt(m/4) is Kolmogorov-distributed."""
    split = read_split(spark, data_dir)
    noise_df = drift.noise_baseline(drift.samples_from_split(split))
    first, second = noise_df.collect()
    effective_n = split.n_train / 4
    for row in (first, second):
        assert row.n_referencia == split.n_train
        assert (
            5 < row.psi_p50 * effective_n < 12 and 12 < row.psi_p99 * effective_n < 40
        )
        assert (
            0.6
            < row.ks_p50 * effective_n**0.5
            < 1.05
            < row.ks_p99 * effective_n**0.5
            < 2.4
        )
        assert row.fraccion_p_menor_005 <= 0.2 and row.umbral_psi == 0.1
    assert_same_rows(
        drift.noise_baseline(drift.samples_from_split(split).repartition(5)), noise_df
    )


def test_drift_check_scans_numeric_column_once_for_all_metrics(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_reads(value):
        read_count.add(1)
        return value

    minutes = F.expr("if(id % 50 = 0, NULL, sqrt(id % 97))").alias("duracion_min")
    samples_df = drift.with_sample_flags(
        spark.range(600).select("id", minutes), F.col("id") >= 400
    )
    instrumented_df = samples_df.withColumn("duracion_min", count_reads("duracion_min"))
    (metrics,) = check_drift(instrumented_df, min_trips=1).columns.collect()
    assert read_count.value == 600
    expected = drift.compare(samples_df, ks=True).numeric.first()
    assert (metrics.effect, metrics.ks) == (expected.psi, expected.ks)
    assert (
        metrics.jensen_shannon
        == drift.jensen_shannon(samples_df).first().jensen_shannon
    )
    assert metrics.noise_p99 == drift.noise_baseline(samples_df).first().psi_p99


def test_split_half_metrics_match_brute_force(spark, any_limits):
    """Reproduce the operator's per-block random splits and compare the full halves by brute force."""
    rng = np.random.default_rng(4)
    values = np.concatenate(
        [rng.normal(size=300), rng.integers(0, 9, 200), np.full(250, 0.5)]
    )
    values_df = spark.createDataFrame(
        pd.DataFrame({"key": "k", "value": values, "ref": 1})
    )
    blocks = ordered_blocks(values_df, ["key"], "ref").orderBy("value").toPandas()
    assert blocks.block.is_monotonic_increasing and blocks.block.nunique() > 5

    def sample_split_counts(block: int, counts: pd.Series) -> np.ndarray:
        block_rng = np.random.default_rng(
            [42, block, zlib.crc32(f"k/{block}".encode())]
        )
        return block_rng.binomial(counts, 0.5, (6, len(counts)))

    split_counts = np.hstack(
        [sample_split_counts(*group) for group in blocks.groupby("block").ref]
    )
    rows = (
        compare_halves(values_df, ["key"], 6, seed=42).orderBy("repetition").collect()
    )
    for row, ref_counts in zip(rows, split_counts, strict=True):
        halves = np.repeat(blocks.value, ref_counts), np.repeat(
            blocks.value, blocks.ref - ref_counts
        )
        assert (row.n_ref, row.n_act) == tuple(map(len, halves))
        assert row.psi == pytest.approx(brute_force.psi(*halves))
        assert row.ks == pytest.approx(brute_force.ks(*halves))


@pytest.mark.parametrize("size, rows", [(1, 0), (2, 2)])
def test_noise_baseline_requires_at_least_two_trips(sides_of, size, rows):
    assert drift.noise_baseline(sides_of(make_delivery("a", size), [])).count() == rows


def test_samples_from_same_distribution_do_not_alert(sides_of):
    check = check_drift(
        sides_of(make_delivery("a", 4000), make_delivery("b", 4000, seed=2))
    )
    assert check.status == Status.STEADY and check.verdict.where("drift").isEmpty()


@pytest.mark.parametrize("shared", ["duracion_min", "member_casual"])
def test_skips_columns_missing_from_one_sample(table, shared):
    drifted_rides = make_delivery("b", slowdown=3, member_casual="casual")
    reference, actual = (
        prepare_modelling_trips(table("rides", rows))
        for rows in (make_delivery("a"), drifted_rides)
    )
    (row,) = check_drift(
        drift.samples_from_tables(reference, actual.select(shared))
    ).verdict.collect()
    assert (row.column_name, row.fraccion, row.status) == (shared, 1.0, Status.ALERT)


def test_noise_baseline_raises_threshold_on_small_samples(sides_of):
    check = check_drift(
        sides_of(make_delivery("a", 200), make_delivery("b", 200, seed=2)), min_trips=1
    )
    duration = check.verdict.where("column_name = 'duracion_min'").first()
    assert duration.threshold == 5 * duration.noise_p99 > 0.5


def test_drift_alert_is_recorded_even_if_html_rendering_fails(
    spark, sides_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(drift_page, "render_page", lambda *_: 1 / 0)
    drifted_rides = make_delivery("b", seed=2, slowdown=3, member_casual="casual")
    assert (
        run_drift_check(
            sides_of(make_delivery("a"), drifted_rides), str(tmp_path)
        ).status
        == Status.ALERT
    )

    report = json.loads((tmp_path / "checks/check=1/drift.json").read_text())
    duration = report["columns"]["duracion_min"]
    assert report["alert"] and report["drifted_columns"][:2] == [
        "duracion_min",
        "member_casual",
    ]
    assert duration["ks"] > 0.5 and 0 < duration["jensen_shannon"] < np.log(2)
    assert duration["mediana_actual"] > 2 * duration["mediana_referencia"]
    trend = history.drift_trend(spark.read.parquet(str(tmp_path / "history")))
    readings = {row.metric: row.last_reading for row in trend.collect()}
    assert len(readings) == 8 and readings["psi_duracion_min"] == duration["effect"]


def test_too_few_trips_are_not_evaluable_and_write_no_files(sides_of, tmp_path):
    check = run_drift_check(
        sides_of(make_delivery("a"), make_delivery("b", 999)), str(tmp_path)
    )
    assert check.status == Status.NOT_EVALUABLE and not list(tmp_path.iterdir())
    assert {row[2:] for row in check.verdict.collect()} == {
        (*[None] * 6, 1200, 999, None, 2)
    }


def test_html_report_escapes_labels_and_groups_rare_categories(sides_of, tmp_path):
    # The HTML markup and high-cardinality bike types are synthetic test data.
    actual = make_delivery("b", member_casual="<script>")
    actual[:90] = [row | {"rideable_type": row["ride_id"]} for row in actual[:90]]
    distributions = write_visual_report(
        sides_of(make_delivery("a"), actual), str(tmp_path)
    ).toPandas()
    page = (tmp_path / "drift.html").read_text()
    assert all(f"<h2>{name}</h2>" in page for name in drift.MONITORED_COLUMNS)
    assert (
        "<script>" not in page
        and "&lt;script&gt;" in page
        and page.count("all others") == 1
    )
    totals = distributions.groupby("column_name")[
        ["share_referencia", "share_actual"]
    ].sum()
    assert totals.values == pytest.approx(np.ones((6, 2)))
