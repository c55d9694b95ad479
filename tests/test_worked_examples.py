"""Small test cases with hand-computed expected results, independent of the reference SQL."""

import math
from datetime import date, datetime, timedelta

import pytest

from spokewise.queries import drift, quality, registry, scoring, service
from tests import samples
from tests.samples import (
    DELIVERED_AT,
    MARCH,
    NAN,
    calls,
    make_log_entry,
    make_alias_move,
    make_trip_request,
    make_ride,
    run,
)


def at(minutes: float) -> datetime:
    return MARCH + timedelta(minutes=minutes)


def day(offset: int) -> datetime:
    return MARCH + timedelta(days=offset)


def constant_model(version: int, minutes: float) -> dict:
    return {
        "model_version": version,
        "term_no": 0,
        "weight": math.log1p(minutes),
        "per_km": 0.0,
    }


def make_metric_series(metric: str, label: str, readings: dict[int, int]) -> list[dict]:
    series_key = {"instance_name": "one", "metric": metric, "label": label}
    return [
        series_key | {"scraped_at": at(minute), "reading": n}
        for minute, n in readings.items()
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected: list[tuple], **tables):
        actual = query(spark, samples.write_tables(tmp_path, **tables)).collect()
        approx_expected = [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in expected
        ]
        assert (
            sorted(map(tuple, actual), key=lambda row: list(map(str, row)))
            == approx_expected
        )

    return assert_query_result


def test_dashboard_handles_counter_reset(check):
    ok = make_metric_series(
        "predicciones_total", "ok", {0: 100, 30: 130, 70: 20, 80: 50}
    )
    errors = make_metric_series("predicciones_total", "error", {0: 4, 30: 10, 70: 0})
    expected = [
        (at(0), 36, 6, 36 / 3600, 6 / 3600, 1 / 6, 140, 0),
        (at(60), 50, 0, 50 / 3600, 0.0, 0.0, 50, 1),
    ]
    check(service.service_dashboard, expected, metric_samples=ok * 2 + errors)


def test_histogram_quantiles_are_interpolated_within_bucket(check):
    counts = {"2": 20, "10.0": 92, "+Inf": 100}
    metric_samples = [
        s
        for le, n in counts.items()
        for s in make_metric_series("duracion_min_bucket", le, {0: 0, 9: n})
    ]
    expected = [
        ("duracion_min_bucket", at(0), 100, 2 + 8 * 30 / 72, 2 + 8 * 70 / 72, 10.0)
    ]
    check(service.scraped_histogram_quantiles, expected, metric_samples=metric_samples)


def test_throughput_counts_trips_and_deduplicates_log_entries(check):
    log = [make_log_entry(1, at(0), [5.0] * 3)] * 2 + [
        make_log_entry(3, at(5), [5.0] * 6)
    ]
    log.append(make_log_entry(2, at(4.99), None, resultado="error"))
    expected = [
        (at(0), 2, 4, 1, 4 / 300, 1 / 300, 0.01, 0.25, 4),
        (at(5), 1, 6, 0, 0.02, 0.0, 0.02, 0.0, 10),
    ]
    check(service.throughput_windows, expected, serving_log=log)


def test_incidents_end_at_healthy_or_empty_window(check):
    def make_entries(minute, errors, latency):
        ok = make_log_entry(
            minute, at(minute), [], n_viajes=100 - errors, latencia_s=latency
        )
        return [
            ok,
            ok,
            make_log_entry(
                -minute, at(minute), None, resultado="error", n_viajes=errors
            ),
        ]

    windows = [
        (1435, 1, 0.1),
        (1440, 5, 0.5),
        (1445, 0, 2.0),
        (1450, 2, NAN),
        (1460, 3, 0.49),
    ]
    expected = [
        ("error_ratio", at(1435), at(1445), 2, 1, 0.05, 4),
        ("error_ratio", at(1450), at(1455), 1, 0, 0.02, 2),
        ("error_ratio", at(1460), at(1465), 1, 0, 0.03, 2),
        ("latency_p95", at(1440), at(1450), 2, 1, 2.0, 4),
    ]
    check(
        service.service_incidents,
        expected,
        serving_log=[e for w in windows for e in make_entries(*w)],
    )


def test_served_version_becomes_stale_on_promotion(check):
    log = [
        make_log_entry(3 * minute, at(minute), [5.0, 6.0])
        for minute in (0, 10, 19, 20, 30)
    ]
    moves = [
        make_alias_move(1, "main", "champion", 2, at(10)),
        make_alias_move(2, "main", "champion", 5, at(20)),
    ]
    expected = [
        (0, "main", 2, "current", 2, 4, at(10), at(19), 2),
        (0, "main", 2, "no_champion", 1, 2, at(0), at(0), None),
        (0, "main", 2, "stale", 2, 4, at(20), at(30), 5),
    ]
    check(
        service.served_version_audit, expected, serving_log=log * 2, alias_moves=moves
    )


def test_promotion_replay_compares_candidates_to_point_in_time_champion(check):
    runs = [run(1, "m", 10.0, "a"), run(2, "m", 9.9, "b"), run(3, "m", NAN, "c")]
    runs += [run(4, "m", 9.75, "d", trial=1), run(5, "m", 9.75, "d")]
    expected = [
        ("m", 1, "a", 1, 10.0, None, None, True, 1),
        ("m", 2, "b", 2, 9.9, 1, 0.01, False, 1),
        ("m", 3, "d", 5, 9.75, 1, 0.025, True, 5),
    ]
    check(registry.promotion_replay, expected, model_runs=runs)


def test_leaderboard_breaks_ties_by_trial_and_skips_invalid_runs(check):
    runs = [run(1, "m", 4.0, trial=None), run(2, "m", 4.0, trial=7, rmse_min=NAN)]
    runs += [run(3, "m", -1.0), run(4, "m", 1.0, group=None)]
    expected = [
        (1, "m", "first", 2, None, "ridge", 1.0, None, None, 4.0, 9.0, 0.3),
        (2, "m", "first", 1, 7, "ridge", 1.0, None, None, 4.0, None, 0.3),
    ]
    check(registry.search_leaderboard, expected, model_runs=runs)


def test_only_drift_or_new_file_since_last_run_triggers_retraining(check):
    alert = {"check_id": 1, "metric": "fraccion_columnas_con_drift", "reading": 0.3}
    drift_log = [
        alert | {"model_name": name, "checked_at": day(6)} for name in ("b", "c")
    ]
    expected = [
        ("a", day(1), None, None, False, 1, True),
        ("b", day(5), day(6), 0.3, True, 0, True),
        ("c", day(7), day(6), 0.3, False, 0, False),
    ]
    runs = [run(1, "a", 4.0), run(5, "b", 4.0), run(7, "c", 4.0)]
    rides = [make_ride(delivered_at=day(3)), make_ride(delivered_at=day(9))]
    check(
        registry.retraining_triggers,
        expected,
        model_runs=runs,
        drift_log=drift_log,
        rides=rides,
    )


# PSI for two samples that fall entirely in different bins, with zero proportions floored at 1e-6.
DISJOINT_PSI = 2 * (1 - 1e-6) * math.log(1e6)


def test_monthly_drift_detects_rider_type_and_duration_changes(check):
    april_ride = make_ride(
        minutes=5, start=datetime(2025, 4, 7, 8), member_casual="casual"
    )
    rides = [make_ride(), april_ride] * 1000 + [
        make_ride(start=datetime(2025, month, 5)) for month in (5, 7)
    ]
    expected = [
        (
            date(2025, 4, 1),
            1000,
            1000,
            0.0,
            DISJOINT_PSI,
            0.999,
            None,
            None,
            None,
            2,
            1,
        ),
        (date(2025, 5, 1), 1000, 1, *[None] * 7, 2),
    ]
    check(drift.drift_between_months, expected, rides=rides)


def test_station_drift_uses_per_station_baseline(check):
    trips = [*[("A", 10)] * 4, *[("B", 20)] * 3, ("C", 10), ("A", 10), ("B", 10)]
    rides = [
        make_ride(f"R{n}", m, at(n), start_station_id=s)
        for n, (s, m) in enumerate(trips)
    ]
    expected = [("A", 4, 1, 0.0, 0.0, 2), ("B", 3, 1, DISJOINT_PSI, 1.0, 2)]
    check(drift.drift_by_station, expected, rides=rides)


def test_request_drift_flags_only_weekday(check):
    # Four Mondays vs. four Thursdays: |observed - expected| is 2 per cell, 1.5 with Yates' correction.
    effects = {"dia_semana": 0.75, "distancia_km": 0.0, "hora": None}
    effects |= {"member_casual": None, "rideable_type": None}
    expected = [
        (name, effect, effect == 0.75, 4, 4, 2) for name, effect in effects.items()
    ]
    rides = [make_ride(f"R{n}") for n in range(5)]
    predict_calls = calls([make_trip_request()] * 4 + ["{"])
    check(drift.request_drift, expected, rides=rides, predict_calls=predict_calls)


def test_drift_watchlist_checks_incoming_files_on_shared_columns(check):
    reference = [make_ride(f"R{n}") for n in range(4)]
    lines = samples.csv_lines(
        new=samples.format_csv_rows([make_ride(minutes=5, start_station_id="NA")] * 4)
    )
    expected = [
        ("distancia_km", 0.0, 0.0, False),
        ("duracion_min", DISJOINT_PSI, math.log(2), True),
    ]
    expected += [
        (name, None, None, False)
        for name in ("es_finde", "member_casual", "rideable_type")
    ]
    expected.append(("start_station_id", 0.75, None, True))
    check(
        drift.drift_watchlist,
        [(*row, 4, 4, 2) for row in expected],
        rides=reference,
        csv_lines=lines,
    )


def test_distinguishes_exact_duplicates_redeliveries_and_conflicts(check):
    rides = [
        make_ride("copy", end_lat=None),
        make_ride("copy", end_lat=NAN),
        make_ride("Copy"),
    ]
    rides += [
        make_ride("again"),
        make_ride("again", delivered_at=MARCH),
        make_ride(None),
        make_ride(None),
    ]
    rides += [make_ride("clash"), make_ride("clash", minutes=11, source_file="b.csv")]
    expected = [
        ("again", 2, 2, 1, 1, False),
        ("clash", 2, 2, 2, 2, False),
        ("copy", 2, 1, 1, 1, True),
    ]
    check(quality.repeated_ride_ids, expected, rides=rides)


def test_peak_hour_tie_resolves_to_earliest_hour(check):
    rides = [make_ride(start=at(60 * hour)) for hour in (6, 6, 17, 17, 18)]
    rides += [
        make_ride(start=at(60 * 19), source_file="p.csv"),
        make_ride(started_at=None, source_file="q.csv"),
    ]
    expected = [
        ("odd.csv", DELIVERED_AT, 5, 6, 0.4, False),
        ("p.csv", DELIVERED_AT, 1, 19, 1.0, True),
        ("q.csv", DELIVERED_AT, 0, None, None, None),
    ]
    check(quality.delivery_clock_check, expected, rides=rides)


def test_main_month_tie_resolves_to_latest_month(check):
    rides = [make_ride(start=start) for start in (at(-2), at(-1), day(0), day(9))] + [
        make_ride(started_at=None)
    ]
    expected = [
        ("odd.csv", DELIVERED_AT, date(2025, 2, 1), 2, 0.5, at(-2), at(-1), 1, False),
        ("odd.csv", DELIVERED_AT, date(2025, 3, 1), 2, 0.5, day(0), day(9), 2, True),
    ]
    check(quality.delivery_month_coverage, expected, rides=rides)


def test_trips_outside_request_area_are_counted_by_start_station(check):
    rides = [
        make_ride(),
        make_ride(start_lat=40.65),
        make_ride(start_lat=40.64),
        make_ride(end_lng=-73.94),
    ]
    check(scoring.request_area_coverage, [("007", 4, 1, 1, 0.5)], rides=rides)


SERVICE_TABLES = {
    "predict_calls": [
        *calls([make_trip_request(), "{", {}]),
        *calls(
            [{"viajes": [make_trip_request()] * 3}, {"viajes": []}],
            "/predict/batch",
            first_id=10,
        ),
        *calls([make_trip_request()], model="lost", first_id=20),
        calls([make_trip_request()], first_id=30)[0] | {"received_at": MARCH},
    ],
    "alias_moves": [
        make_alias_move(1, "main", "champion", 1),
        make_alias_move(2, "lost", "champion", 2),
    ],
    "model_terms": [constant_model(1, 7.25)],
}


def test_serving_status_reports_why_model_is_unavailable(check):
    expected = [
        ("idle", None, None, None, 0, 0, None, "no_champion"),
        ("lost", 2, None, None, 0, 1, DELIVERED_AT, "not_stored"),
        ("main", 1, "ridge", 4.0, 1, 6, DELIVERED_AT, "ready"),
    ]
    runs = [run(1, "main", 4.0), run(3, "idle", 5.0)]
    check(scoring.model_serving_status, expected, model_runs=runs, **SERVICE_TABLES)


def test_rejected_requests_are_counted_by_reason(check):
    expected = [
        ("lost", DELIVERED_AT, 1, 0, 0, 0, 0, 1, 1.0),
        ("main", MARCH, 1, 0, 0, 0, 0, 0, 0.0),
        ("main", DELIVERED_AT, 5, 1, 0, 1, 1, 0, 0.6),
    ]
    check(scoring.request_refusal_rates, expected, **SERVICE_TABLES)


def test_monitoring_includes_only_served_calls(check):
    expected = [
        ("main", MARCH, 1, 1, 1, *[7.25] * 3, 1),
        ("main", DELIVERED_AT, 1, 2, 4, *[7.25] * 3, 5),
    ]
    check(scoring.score_and_monitor, expected, **SERVICE_TABLES)
