from datetime import timedelta
from unittest.mock import Mock, create_autospec

import pytest

from spokewise.models.registry import Registry
from spokewise.models.store import load_model
from spokewise.plans import flow, search
from spokewise.plans.search import Trial
from spokewise.sources import inventory
from spokewise.sources.published import PublishedTable
from spokewise.trips.cleaning import CLEANING_RULES, build_cleaning_rules
from tests import brute_force, samples

TRIALS = [
    Trial("baseline_mediana"),
    Trial("ridge", alpha=1.0),
    Trial("ridge", alpha=1e9),
]
GOOD = samples.make_delivery("a.csv")
REJECTED_DELIVERY = samples.make_delivery("short.csv", 30)


def fail(*_, **__):
    raise InterruptedError


def test_flow_resumes_idempotently_and_detects_input_changes(
    spark, table, tmp_path, monkeypatch
):
    def run(rides):
        return flow.run_flow(
            table("rides", rides), str(tmp_path / "flow"), trials=TRIALS
        ).first()

    registry = Registry(spark, str(tmp_path / "flow/registry"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(search.ridge, "solve", fail)
        run(GOOD + REJECTED_DELIVERY)
    assert [row.trial for row in registry.runs().collect()] == [0]
    assert registry.moves().isEmpty()

    with monkeypatch.context() as patch:
        patch.setattr(flow, "run_drift_check", fail)
        patch.setattr(search, "fit_median", fail)
        summary = run(GOOD + REJECTED_DELIVERY)
        patch.setattr(flow, "split_in_time", fail)
        assert run(REJECTED_DELIVERY + GOOD) == summary

    trips = brute_force.read_trips(samples.write_tables(tmp_path, rides=GOOD))
    train, test = brute_force.split_train_test(trips)
    metrics = brute_force.compute_metrics(
        test.duracion_min, brute_force.Ridge(train).predict(test)
    )
    assert (summary.n_filas, summary.n_train) == (1200, 960)
    assert summary.corte_temporal == test.started_at.min()
    assert summary.distancia_mediana_km == pytest.approx(trips.distancia_km.median())
    assert summary[-5:] == (3, 1, "ridge", pytest.approx(metrics["mae_min"]), 3)
    assert [row.alias_name for row in registry.moves().collect()] == ["candidate"]
    assert registry.runs().where("flow_run_id = search_group").count() == 3

    assert run(GOOD[100:]).n_filas == 1100
    assert registry.runs().select("model_version").distinct().count() == 6
    assert len(list((tmp_path / "flow/drift/checks").iterdir())) == 2


def test_full_grid_search_runs_fewer_jobs_than_trees(spark, table, tmp_path):
    def get_latest_job_id():
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=0)

    start_job_id = get_latest_job_id()
    summary = flow.run_flow(table("rides", GOOD), str(tmp_path)).first()
    assert get_latest_job_id() - start_job_id < max(search.MAX_TREES) * len(
        search.LEARNING_RATES
    )
    assert (summary.n_configuraciones, summary.runs_logged) == (20, 20)
    registry = Registry(spark, str(tmp_path / "registry"))
    tree_counts = [
        load_model(spark, registry.model_dir(n)).trees.getNumTrees for n in range(9, 21)
    ]
    assert tree_counts == [100] * 4 + [300] * 4 + [500] * 4


@pytest.mark.parametrize(
    "change, alert", [({}, False), ({"minutes": 5, "member_casual": "casual"}, True)]
)
def test_drift_is_reported_and_does_not_stop_training(table, tmp_path, change, alert):
    rides = [
        samples.make_ride(f"R{n:04}", **(change if n >= 800 else {}))
        for n in range(1000)
    ]
    summary = flow.run_flow(
        table("rides", rides), str(tmp_path), trials=TRIALS[:1]
    ).first()
    assert (summary.drift_alerta, summary.runs_logged) == (alert, 1)


def test_rule_or_code_changes_republish_and_retrain(
    spark, table, tmp_path, monkeypatch
):
    # With a 20-minute duration limit, the second file falls below the minimum row count.
    rides = samples.make_delivery("a.csv", 1500) + samples.make_delivery("b.csv", 1005)
    trials = TRIALS[1:2]
    strict_rules = build_cleaning_rules(max_minutes=20)
    states = flow.run_flow_per_rule_set(
        table("rides", rides),
        str(tmp_path),
        [CLEANING_RULES, strict_rules, strict_rules],
        trials,
    )
    baseline, changed, rerun = states.collect()

    valid_rides = [
        r
        for r in rides[:1500]
        if r["ended_at"] - r["started_at"] <= timedelta(minutes=20)
    ]
    trips = brute_force.read_trips(
        samples.write_tables(tmp_path / "in", rides=valid_rides)
    )
    train, test = brute_force.split_train_test(trips)
    mae = brute_force.compute_metrics(
        test.duracion_min, brute_force.Ridge(train).predict(test)
    )["mae_min"]
    expected = pytest.approx((1, len(trips), trips.duracion_min.sum(), len(train), mae))
    assert (baseline.live_deliveries, baseline.n_filas) == (2, 2505)
    assert changed[1:6] == expected and rerun[1:6] == expected
    assert [state[-2:] for state in (baseline, changed, rerun)] == [
        (True, 1),
        (True, 2),
        (False, 2),
    ]

    monkeypatch.setattr(flow, "code_of", lambda *_: "edited")
    edited = flow.run_flow_per_rule_set(
        table("rides", rides), str(tmp_path), [strict_rules], trials
    ).first()
    assert edited[-2:] == (True, 3)
    empty_states = flow.run_flow_per_rule_set(
        table("rides", []), str(tmp_path), [CLEANING_RULES, CLEANING_RULES], trials
    ).collect()
    assert [state[1:] for state in empty_states] == [
        (0, 0, 0, 0, None, rebuilt, 3) for rebuilt in (True, False)
    ]


def test_rerun_reads_neither_rides_nor_published_trips(spark, tmp_path, monkeypatch):
    # Synthetic bad data: one file with null ride IDs and one with every row duplicated.
    null_id_rows = [row | {"source_file": "b.csv", "ride_id": None} for row in GOOD]
    duplicate_rows = 2 * samples.make_delivery("c.csv")
    samples.write_rows(
        tmp_path / "in/1.parquet", "rides", GOOD + null_id_rows + duplicate_rows
    )
    rides = inventory.with_input_file(spark.read.parquet(str(tmp_path / "in")))
    read_spy = create_autospec(PublishedTable.read, side_effect=PublishedTable.read)
    monkeypatch.setattr(PublishedTable, "read", read_spy)
    monkeypatch.setattr(inventory, "_entries_of", Mock(wraps=inventory._entries_of))
    monkeypatch.setattr(flow, "_check_drift", lambda *_: {})

    states = flow.run_flow_per_rule_set(
        rides, str(tmp_path / "flow"), [CLEANING_RULES, CLEANING_RULES], []
    ).collect()
    minutes = sum(
        (row["ended_at"] - row["started_at"]) / timedelta(minutes=1) for row in GOOD
    )
    assert [state[1:4] for state in states] == [
        (1, len(GOOD), pytest.approx(minutes))
    ] * 2
    assert [state.rebuilt for state in states] == [True, False]
    assert (inventory._entries_of.call_count, read_spy.call_count) == (1, 1)


def test_empty_input_files_produce_empty_state(spark, tmp_path):
    samples.write_rows(tmp_path / "in/1.parquet", "rides", [])
    rides = inventory.with_input_file(spark.read.parquet(str(tmp_path / "in")))
    states = flow.run_flow_per_rule_set(
        rides, str(tmp_path / "flow"), [CLEANING_RULES, CLEANING_RULES], TRIALS
    ).collect()
    assert [state[1:] for state in states] == [
        (0, 0, 0, 0, None, rebuilt, 0) for rebuilt in (True, False)
    ]
