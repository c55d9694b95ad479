"""Test models against brute-force reference implementations and through registry round trips."""

import json
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.models import boosting, ridge
from spokewise.models.boosting import histogram_of
from spokewise.models.metrics import evaluate_models
from spokewise.models.registry import CANDIDATE, CHAMPION, DEFAULT_MODEL, Registry
from spokewise.models.store import load_model
from spokewise.operators import staging
from spokewise.plans import modelling, search
from spokewise.plans.search import Search, Trial
from spokewise.queries import scoring, training
from spokewise.queries.inputs import read_trips
from spokewise.queries.scoring_sql import REQUESTED
from spokewise.queries.training_sql import CHAMPION_BACKTEST
from spokewise.trips.features import prepare_modelling_trips
from spokewise.trips.split import split_in_time
from tests import brute_force, samples
from tests.compare import assert_same_rows, run_sql

# All 20 trials, with tree counts scaled down by a factor of 20.
SHORT_TRIALS = [
    replace(t, max_iter=t.max_iter and t.max_iter // 20) for t in search.TRIALS
]


@pytest.fixture
def trips(table):
    unseen = samples.make_ride(
        "new", start=datetime(2025, 4, 1), rideable_type="cargo_bike"
    )
    return prepare_modelling_trips(
        table("rides", [*samples.make_delivery("a.csv", 2500), unseen])
    )


def assert_metrics(row, actual_minutes, predicted_log):
    for name, value in brute_force.compute_metrics(
        actual_minutes, predicted_log
    ).items():
        assert row[name] == (
            None if value is None else pytest.approx(value, rel=1e-8)
        ), name


def test_ridge_weights_match_brute_force(spark, odd_dir, odd_trips):
    actual = {
        row[:2]: row.weight
        for row in training.ridge_coefficients(spark, odd_dir).collect()
    }
    train, _ = brute_force.split_train_test(odd_trips)
    assert actual == pytest.approx(brute_force.Ridge(train).weights, abs=1e-9)


def test_ridge_is_numerically_stable_on_a_trillion_trips(trips):
    moments = ridge.compute_moments(trips)
    model = ridge.solve(
        replace(moments, rows=moments.rows.eval("trips = trips * 4e8")), alpha=0.01
    )
    expected = brute_force.Ridge(trips.toPandas(), alpha=1e-7).weights
    actual = {
        (row["feature"], row["category"]): row["weight"] for row in model.coefficients()
    }
    assert actual == pytest.approx(expected, abs=1e-4)


def test_ridge_matches_brute_force_when_moments_exceed_memory_limit(trips, monkeypatch):
    reduced_df = trips.withColumns({"hora": F.col("hora") % 2, "dia_semana": F.lit(0)})
    monkeypatch.setattr(staging, "MAX_SMALL_ROWS", 3)
    coefficients = ridge.fit_ridge(reduced_df).coefficients()
    actual = {(row["feature"], row["category"]): row["weight"] for row in coefficients}
    assert actual == pytest.approx(
        brute_force.Ridge(reduced_df.toPandas()).weights, abs=1e-9
    )


def test_models_handle_high_cardinality_bike_types(spark, tmp_path):
    rides = samples.make_delivery("a.csv", 3500) + samples.make_delivery(
        "b.csv", 3500, 2, datetime(2025, 4, 1)
    )
    rides = [
        r | {"rideable_type": r["ride_id"]} if n % 5 else r for n, r in enumerate(rides)
    ]
    input_dir = samples.write_tables(
        tmp_path, rides=rides, predict_calls=samples.edge_case_calls()[:3]
    )
    train, test = brute_force.split_train_test(brute_force.read_trips(input_dir))
    expected = brute_force.Ridge(train)

    actual = {
        row[:2]: row.weight
        for row in training.ridge_coefficients(spark, input_dir).collect()
    }
    assert actual == pytest.approx(expected.weights, abs=1e-9)
    overall = training.subgroup_errors(spark, input_dir).where("scope = 'all'").first()
    for row in (
        overall,
        training.ridge_alpha_search(spark, input_dir).where("alpha = 1").first(),
    ):
        assert_metrics(row, test.duracion_min, expected.predict(test))
    encoded = training.one_hot_features(spark, input_dir).toPandas()
    assert (
        len(encoded) == 7000
        and encoded.bike_slot.nunique() == train.rideable_type.nunique()
    )
    assert training.monthly_retrain_backtest(spark, input_dir).first()[1:3] == (
        3500,
        3500,
    )
    assert scoring.train_save_and_score(spark, input_dir).count() == 3

    boosting_trial = Trial("hist_gradient_boosting", max_iter=5, learning_rate=0.5)
    boosting_search = Search(
        Registry(spark, str(tmp_path / "registry")), trials=[boosting_trial]
    )
    boosted_run = search.train_and_register(
        read_trips(spark, input_dir), boosting_search
    ).first()
    assert boosted_run.n_test == 1400 and boosted_run.r2_log > overall.r2_log


def test_ridge_alpha_search_matches_brute_force(spark, odd_dir, odd_trips):
    train, test = brute_force.split_train_test(odd_trips)
    rows = training.ridge_alpha_search(spark, odd_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (a, len(train), len(test)) for a in search.ALPHAS
    ]
    for row in rows:
        assert_metrics(
            row, test.duracion_min, brute_force.Ridge(train, row.alpha).predict(test)
        )


def test_subgroup_errors_match_brute_force(spark, odd_dir, odd_trips):
    train, test = brute_force.split_train_test(odd_trips)
    test = test.assign(predicted=brute_force.Ridge(train).predict(test))
    rows = {row[:3]: row for row in training.subgroup_errors(spark, odd_dir).collect()}
    rider, bike = "member_casual", "rideable_type"
    scopes = {"both": [], "rider": [bike], "bike": [rider], "all": [rider, bike]}
    for scope, rollup_cols in scopes.items():
        for key, group in test.assign(**dict.fromkeys(rollup_cols, "*")).groupby(
            [rider, bike]
        ):
            assert rows[scope, *key].n_test == len(group)
            assert_metrics(rows.pop((scope, *key)), group.duracion_min, group.predicted)
    assert not rows


def test_monthly_backtest_matches_brute_force(spark, odd_dir, odd_trips):
    months = odd_trips.groupby(odd_trips.started_at.dt.to_period("M"))
    *_, march, april, may = (group for _, group in months)

    def mae(train, test):
        predicted = brute_force.Ridge(train).predict(test)
        return pytest.approx(
            brute_force.compute_metrics(test.duracion_min, predicted)["mae_min"]
        )

    rows = (
        training.monthly_retrain_backtest(spark, odd_dir)
        .orderBy("start_month")
        .collect()
    )
    assert [(str(row.start_month), *row[1:]) for row in rows] == [
        ("2025-04-01", len(march), len(april), mae(march, april), mae(march, april)),
        ("2025-05-01", len(april), len(may), mae(april, may), mae(march, may)),
    ]


def test_boosting_outperforms_ridge_without_test_label_leakage(trips):
    split = split_in_time(trips)
    predicted = modelling.boosted_predictions(split).orderBy("ride_id").toPandas()
    boosted = brute_force.compute_metrics(
        predicted.duracion_min, np.log1p(predicted.predicted_min)
    )
    linear = modelling.ridge_search(split, [1.0]).first()
    assert len(predicted) == split.n_test and np.isfinite(predicted.predicted_min).all()
    assert boosted["mae_min"] < linear.mae_min and boosted["r2_log"] > linear.r2_log

    masked = F.when(split.is_test, 99.0).otherwise(F.col("duracion_min"))
    rerun = modelling.boosted_predictions(
        split_in_time(trips.withColumn("duracion_min", masked))
    )
    rerun = rerun.orderBy("ride_id").toPandas()
    assert list(rerun.predicted_min) == pytest.approx(list(predicted.predicted_min))


def test_truncated_ensemble_matches_model_fit_with_fewer_trees(trips):
    with histogram_of(trips) as histogram:
        truncated = histogram.fit(4, 0.5).first_trees(2)
        refitted = histogram.fit(2, 0.5)
    scored = refitted.predict(truncated.predict(trips, "cut"), "grown").toPandas()
    assert list(scored.cut) == pytest.approx(list(scored.grown))


def test_job_count_does_not_increase_with_tree_count(spark, trips):
    def count_jobs(histogram, n_trees):
        sc = spark.sparkContext
        job_group = f"{n_trees} trees"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert histogram.fit(n_trees, 0.1).trees.getNumTrees == n_trees
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    with histogram_of(trips) as histogram:
        assert count_jobs(histogram, 2) >= count_jobs(histogram, 30)


def test_boosted_models_share_evaluation_scans(trips, monkeypatch):
    split = split_in_time(trips)
    with histogram_of(split.train) as histogram:
        low_lr = histogram.fit(6, 0.1)
        high_lr = histogram.fit(6, 0.5)
    models = [low_lr.first_trees(2), low_lr, high_lr, high_lr.first_trees(3)]
    evaluate_spy = Mock(wraps=staging._evaluate)
    monkeypatch.setattr(staging, "_evaluate", evaluate_spy)

    evaluate_models(models[:1], split.test)
    single_model_calls = evaluate_spy.call_count
    rows = sorted(evaluate_models(models, split.test).collect())
    assert evaluate_spy.call_count - single_model_calls == single_model_calls
    for row, model in zip(rows, models, strict=True):
        scored = model.predict(split.test, "p").toPandas()
        assert_metrics(row, scored.duracion_min, scored.p)


def test_learning_rate_search_batches_evaluation_and_isolates_failures(
    spark, trips, tmp_path, monkeypatch
):
    def fit_or_fail(histogram, n_trees, learning_rate, fit=boosting.Histogram.fit):
        if learning_rate == 0.5:
            raise InterruptedError
        return fit(histogram, n_trees, learning_rate)

    trials = [
        Trial("hist_gradient_boosting", max_iter=2, learning_rate=r)
        for r in (0.1, 0.5, 0.3)
    ]
    lr_search = Search(Registry(spark, str(tmp_path)), trials=trials)
    monkeypatch.setattr(search, "evaluate_models", Mock(wraps=evaluate_models))
    monkeypatch.setattr(boosting.Histogram, "fit", fit_or_fail)
    with pytest.raises(InterruptedError):
        search.train_and_register(trips, lr_search)
    assert lr_search.unfinished() == [1]
    assert search.evaluate_models.call_count == 1


def test_distributed_boosting_matches_single_task_boosting(trips, monkeypatch):
    with histogram_of(trips) as histogram:
        single_task = histogram.fit(8, 0.3)
        monkeypatch.setattr(boosting, "MAX_CELLS_IN_ONE_TASK", 10)
        distributed = histogram.fit(8, 0.3)
    scored = distributed.predict(
        single_task.predict(trips, "within"), "across"
    ).toPandas()
    assert len(scored) == trips.count() and list(scored.within) == pytest.approx(
        list(scored.across)
    )


def test_full_search_registers_models_with_reproducible_metrics(spark, trips, tmp_path):
    registry = Registry(spark, str(tmp_path))
    runs = sorted(
        search.train_and_register(
            trips, Search(registry, trials=SHORT_TRIALS)
        ).collect()
    )
    assert [run.model_version for run in runs] == list(range(1, 21))
    assert [run.alpha for run in runs[1:8]] == [0.01, 0.1, 0.3, 1, 3, 10, 30]
    assert [run[3:5] for run in runs[11:13]] == [(5, 0.5), (15, 0.03)]
    assert [trial.max_iter for trial in search.TRIALS[8::4]] == [100, 300, 500]
    assert max(run.r2_log for run in runs[8:]) > max(run.r2_log for run in runs[:8])

    assert len({run.mae_min for run in runs}) == 20
    best_run = min(runs, key=lambda run: (run.mae_min, run.trial))
    assert [run for run in runs if run.is_candidate] == [best_run]
    assert registry.resolve(DEFAULT_MODEL, CANDIDATE) == best_run.model_version
    assert registry.resolve(DEFAULT_MODEL, CHAMPION) is None

    test = split_in_time(trips).test
    for run in (runs[0], runs[4], best_run):
        scored = load_model(spark, registry.model_dir(run.model_version)).predict(
            test, "p"
        )
        scored = scored.toPandas()
        assert_metrics(run, scored.duracion_min, scored.p)
    metadata = json.loads((tmp_path / "models/version=20/model.json").read_text())
    assert [list(example) for example in metadata["input_examples"]] == [
        metadata["inputs"]
    ] * 5


def test_each_trial_fits_its_configured_tree_count(spark, trips, tmp_path):
    registry = Registry(spark, str(tmp_path))
    trials = [
        Trial("hist_gradient_boosting", max_iter=n, learning_rate=0.1) for n in (1, 2)
    ]
    search.train_and_register(trips, Search(registry, trials=trials))
    tree_counts = [
        load_model(spark, registry.model_dir(n)).trees.getNumTrees for n in (1, 2)
    ]
    assert tree_counts == [1, 2]


def test_champion_backtest_matches_sql_above_broadcast_threshold(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_SMALL_BYTES", 10)
    expected = run_sql(CHAMPION_BACKTEST, odd_dir)
    assert_same_rows(training.champion_backtest(spark, odd_dir), expected)


def test_released_model_predictions_match_brute_force(spark, odd_dir, odd_trips):
    requested_sql = (
        f"WITH {REQUESTED} SELECT * FROM requested ORDER BY call_id, trip_index"
    )
    requested = run_sql(requested_sql, odd_dir).to_pandas()
    model = brute_force.Ridge(brute_force.split_train_test(odd_trips)[0])
    actual = (
        scoring.train_save_and_score(spark, odd_dir)
        .orderBy("call_id", "trip_index")
        .toPandas()
    )
    assert list(actual.duracion_min) == list(
        np.expm1(model.predict(requested)).round(2)
    )
    assert list(actual.distancia_km) == list(requested.distancia_km.round(3))
    assert set(actual.version) == {"1"}


@pytest.mark.parametrize(
    "query",
    [
        training.baseline_median_model,
        training.ridge_coefficients,
        training.ridge_alpha_search,
        training.boosted_duration_model,
        training.subgroup_errors,
        training.monthly_retrain_backtest,
        training.train_and_register,
        training.training_flow,
        scoring.train_save_and_score,
    ],
)
def test_empty_training_set_returns_no_rows(spark, tmp_path, query):
    tables = {
        "rides": [samples.make_ride()],
        "predict_calls": samples.edge_case_calls(),
    }
    assert query(spark, samples.write_tables(tmp_path, **tables)).isEmpty()


def test_training_handles_identical_trips(spark, tmp_path):
    input_dir = samples.write_tables(tmp_path, **samples.constant_tables())
    short_search = Search(
        Registry(spark, str(tmp_path / "registry")), trials=SHORT_TRIALS
    )
    runs = search.train_and_register(
        read_trips(spark, input_dir), short_search
    ).collect()
    assert [(run.mae_min, run.r2_log) for run in runs] == [
        (pytest.approx(0), None)
    ] * 20
