"""Tests that streaming jobs match batch results regardless of arrival order, batching or restarts."""

import os
import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from spokewise.models.registry import Registry
from spokewise.models.serving import RegistryChampions, StoredChampions
from spokewise.plans.promotion import promote
from spokewise.plans.search import Search, Trial, train_and_register
from spokewise.queries import streaming_sql
from spokewise.queries.inputs import read_champions, read_split
from spokewise.schema import TABLE_SCHEMAS
from spokewise.streaming import cleaning, drift, scoring, service
from spokewise.streaming.runtime import read_stream
from spokewise.trips.features import prepare_modelling_trips
from tests import brute_force, samples
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Provide a runner that feeds a job three files of shuffled rows and returns its output path.

    After the second file, it simulates a crash between the sink write and the checkpoint commit.
    """

    def run(table: str, start, restart=None) -> str:
        rows = samples.edge_case_tables()[table]
        input_dir = tmp_path / "in"
        out_dir = str(tmp_path / "out")
        random.Random(1).shuffle(rows)
        for part in range(2):
            samples.write_rows(input_dir / f"{part}.parquet", table, rows[part::3])
        stream = read_stream(
            spark, str(input_dir), TABLE_SCHEMAS[table], files_per_batch=1
        )
        start(stream, out_dir=out_dir).awaitTermination()

        commit_files = list(Path(out_dir, "checkpoint/commits").glob("*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        samples.write_rows(input_dir / "2.parquet", table, rows[2::3])
        (restart or start)(stream, out_dir=out_dir).awaitTermination()
        return out_dir

    return run


def test_cleaning_matches_batch(spark, odd_dir, run_with_a_crash):
    out_dir = run_with_a_crash("rides", cleaning.start_cleaning)
    expected = run_sql(streaming_sql.STREAM_CLEAN_TRIPS, odd_dir)
    assert_same_rows(cleaning.summarize_outcomes(spark, out_dir), expected)
    assert cleaning.read_clean(spark, out_dir).where("outcome != 'kept'").isEmpty()


def test_scoring_matches_batch(spark, odd_dir, run_with_a_crash):
    champions = StoredChampions(read_champions(spark, odd_dir))
    start = partial(scoring.start_scoring, champions=champions)
    outcomes = scoring.read_call_outcomes(
        spark, run_with_a_crash("predict_calls", start)
    )
    assert_same_rows(outcomes, run_sql(streaming_sql.STREAM_SCORE_REQUESTS, odd_dir))


def test_boosted_champion_tolerates_malformed_requests(
    spark, table, tmp_path, run_with_a_crash
):
    registry = Registry(spark, str(tmp_path / "registry"))
    boosting_trial = Trial("hist_gradient_boosting", max_iter=2, learning_rate=0.5)
    trips = prepare_modelling_trips(table("rides", samples.make_delivery("a.csv", 300)))
    train_and_register(trips, Search(registry, "main", trials=[boosting_trial]))
    promote(registry)
    start = partial(scoring.start_scoring, champions=RegistryChampions(registry))
    outcomes = scoring.read_call_outcomes(
        spark, run_with_a_crash("predict_calls", start)
    ).collect()
    assert len(outcomes) == len(samples.edge_case_calls())
    responses = {(row.http_status, row.total_minutes > 0) for row in outcomes}
    assert responses == {(200, True), (422, False), (503, False)}


def test_service_health_matches_batch(spark, odd_dir, run_with_a_crash):
    health_table = service.get_health_table(
        spark, run_with_a_crash("serving_log", service.start_health)
    )
    assert_same_rows(
        health_table.read(), run_sql(streaming_sql.STREAM_SERVICE_HEALTH, odd_dir)
    )


def test_arbitrarily_late_events_are_counted(spark, tmp_path):
    for day in range(5):
        entry = samples.make_log_entry(
            day, samples.MARCH - timedelta(days=100 * day), [5.0]
        )
        samples.write_rows(
            tmp_path / "in" / f"{day}.parquet", "serving_log", [entry, entry]
        )
        os.utime(tmp_path / "in" / f"{day}.parquet", (day, day))
    stream = read_stream(
        spark, str(tmp_path / "in"), TABLE_SCHEMAS["serving_log"], files_per_batch=1
    )
    service.start_health(stream, str(tmp_path)).awaitTermination()
    windows = service.get_health_table(spark, str(tmp_path)).read().collect()
    assert [row.calls for row in windows] == [1] * 25


def test_serving_percentiles_are_within_rank_error(spark, run_with_a_crash):
    out_dir = run_with_a_crash("serving_log", service.start_percentiles)
    rows = {
        row[:2]: row
        for row in service.get_percentile_table(spark, out_dir).read().collect()
    }
    log = pd.DataFrame(samples.edge_case_serving_log()).drop_duplicates("log_id")
    log = log.query("resultado == 'ok'").set_index("served_at")
    measures = {
        "latencia_s": (log.latencia_s, 0.95),
        "duracion_min": (log.predicted_minutes.explode().astype(float), 0.9),
    }
    for measure, (values, upper_quantile) in measures.items():
        for hour, group in values[np.isfinite(values)].groupby(
            lambda ts: ts.floor("h")
        ):
            row = rows.pop((measure, hour.to_pydatetime()))
            assert row.n == len(group)
            assert brute_force.within_rank_error(row.p50, group, 0.5, 0.01)
            assert brute_force.within_rank_error(
                row.p_high, group, upper_quantile, 0.01
            )
    assert not rows


def test_drift_monitor_keeps_initial_reference_after_restart(
    spark, odd_dir, run_with_a_crash
):
    split = read_split(spark, odd_dir)
    start_fns = (
        partial(drift.start_drift_monitor, reference=df)
        for df in (split.train, split.test)
    )
    weekly_table = drift.get_weekly_table(spark, run_with_a_crash("rides", *start_fns))
    assert_same_rows(
        weekly_table.read(), run_sql(streaming_sql.STREAM_DRIFT_MONITOR, odd_dir)
    )
