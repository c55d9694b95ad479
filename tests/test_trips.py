"""Unit tests for trip cleaning rules, data contracts and features."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spokewise.operators import validation
from spokewise.operators.validation import Contract, MedianCheck, evaluate, violations
from spokewise.plans import quality
from spokewise.queries import preparation
from spokewise.schema import DESTINATION_COLUMNS, SchemaError
from spokewise.trips import cleaning
from spokewise.trips.contracts import CLEAN_CONTRACT, RAW_CONTRACT
from spokewise.trips.features import with_features
from tests.brute_force import read_trips
from tests.compare import assert_same_rows
from tests.samples import MARCH, NAN, make_delivery, edge_case_rides, make_ride


def test_rows_are_tagged_with_first_failed_rule(table):
    rides = [
        make_ride("kept", 7.5),
        make_ride("kept", 1440),
        make_ride("kept", 0.5),
        make_ride("kept", 25, end_station_name="Alder Quay"),
        make_ride("no_destination", 1500, **dict.fromkeys(DESTINATION_COLUMNS)),
        make_ride("no_destination", end_lng=NAN),
        make_ride("too_long", 1500),
        make_ride("too_long", ended_at=None),
        make_ride("false_trip", 1.5, end_station_name="Alder Quay"),
        make_ride("false_trip", 1.5, start_station_name=None),
    ]
    tagged = cleaning.with_outcome(table("rides", rides)).collect()
    assert [row.outcome for row in tagged] == [row["ride_id"] for row in rides]
    assert tagged[0].duracion_min == 7.5


def test_cleaning_thresholds_are_configurable(table):
    rides = table("rides", [make_ride("short", 20), make_ride("long", 40)])
    cleaned_df = cleaning.clean(rides, cleaning.build_cleaning_rules(max_minutes=30))
    assert [row.ride_id for row in cleaned_df.collect()] == ["short"]


def test_cleaning_is_idempotent(table):
    cleaned_df = cleaning.clean(table("rides", edge_case_rides()))
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)


def failed_checks(df, contract) -> set:
    failures_df = evaluate(df, [contract]).where("NOT passed")
    return {(row.check_name, row.column_name) for row in failures_df.collect()}


def test_valid_delivery_passes_raw_and_clean_contracts(table):
    rides = table("rides", make_delivery("a.csv")).withColumn(
        "extra column", F.lit(NAN)
    )
    assert (
        failed_checks(rides, RAW_CONTRACT)
        == failed_checks(cleaning.clean(rides), CLEAN_CONTRACT)
        == set()
    )


@pytest.mark.parametrize(
    "damaged, changes, expected",
    [
        (21, {"start_lat": 6.24}, {("in_range", "start_lat")}),
        (1, {"ended_at": MARCH - timedelta(days=1)}, {("time_order", "ended_at")}),
        (59, {"end_station_id": None}, set()),
        (60, {"end_station_id": None}, {("missing_share", "end_station_id")}),
        (11, {"rideable_type": "cargo_bike"}, {("in_set", "rideable_type")}),
        (
            6,
            {"started_at": None},
            {("not_null", "started_at"), ("time_order", "ended_at")},
        ),
        (2, {"ride_id": "twice"}, {("unique", "ride_id")}),
    ],
)
def test_raw_contract_reports_each_violation_type(table, damaged, changes, expected):
    rides = make_delivery("a.csv")
    rides[:damaged] = [row | changes for row in rides[:damaged]]
    assert failed_checks(table("rides", rides), RAW_CONTRACT) == expected


def test_truncated_file_fails_min_rows_check(table):
    assert failed_checks(table("rides", make_delivery("a.csv", 999)), RAW_CONTRACT) == {
        ("min_rows", "*")
    }


def test_clean_contract_detects_inconsistent_and_shifted_durations(table):
    trips = cleaning.clean(table("rides", make_delivery("a.csv")))
    bad_duration = F.when(F.col("ride_id") == "a.csv-1-5", 999.0).otherwise(
        F.col("duracion_min")
    )
    assert failed_checks(
        trips.withColumn("duracion_min", bad_duration), CLEAN_CONTRACT
    ) == {("matches_times", "duracion_min")}
    slow_trips = cleaning.clean(table("rides", make_delivery("a.csv", slowdown=4)))
    assert failed_checks(slow_trips, CLEAN_CONTRACT) == {("median", "duracion_min")}


def test_median_prefilter_does_not_change_violations(spark, any_limits):
    groups = {
        "in": [1, 4, 5],
        "half in": [2, 4],
        "half out": [1, 4],
        "apart": [1, 20],
        "out": [16],
    }
    rows = [(key, float(x)) for key, values in groups.items() for x in values] + [
        (None, NAN)
    ]
    df = spark.createDataFrame(rows, "key string, x double")
    contracts = [Contract("shape", {"x": "double"}, [MedianCheck("x", 3, 15)])]
    actual = violations(df, contracts, ["key"]).collect()
    assert {row.key: row.observed for row in actual} == {
        "half out": 2.5,
        "out": 16,
        None: None,
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_duplicates_are_counted_only_in_groups_with_duplicate_hashes(
    spark, monkeypatch, keys
):
    def spy_evaluate(df, contracts, *args, evaluate=validation.evaluate):
        if contracts[0].checks == [unique_check]:
            row_counts.append(df.count())
        return evaluate(df, contracts, *args)

    groups = {
        "fine": ["a", "b", None, None],
        "twice": ["a", "c", "c"],
        None: ["d", "d", "d"],
    }
    rows = [(key, x) for key, values in groups.items() for x in values]
    df = spark.createDataFrame(rows, "key string, x string")
    unique_check = validation.UniqueCheck("x")
    row_counts = []
    monkeypatch.setattr(validation, "evaluate", spy_evaluate)
    actual = violations(df, [Contract("ids", {"x": "string"}, [unique_check])], keys)
    expected = ({("twice", 2), (None, 3)}, [6]) if keys else ({(7,)}, [10])
    assert (
        set(map(tuple, actual.select(*keys, "observed").collect())),
        row_counts,
    ) == expected


def test_schema_error_reports_missing_and_mistyped_columns(table):
    rides = table("rides", [make_ride()])
    with pytest.raises(SchemaError, match="missing columns: ride_id, end_lat;"):
        quality.fact_sheet(rides.drop("ride_id", "end_lat"))
    with pytest.raises(SchemaError, match="start_lat is string, not double"):
        quality.raw_contract_report(rides.withColumn("start_lat", F.lit("40.7")))


def test_with_features_adds_time_and_distance_columns(table):
    rides = [
        make_ride("out", start=datetime(2026, 7, 4, 23, 59)),
        make_ride("back", start=datetime(2026, 7, 5), start_lat=40.73, start_lng=-74.03)
        | {"end_lat": 40.72, "end_lng": -74.04},
        make_ride("loop", start=datetime(2026, 7, 6, 9), end_lat=40.72, end_lng=-74.04),
    ]
    features_df = with_features(table("rides", rides))
    outbound, inbound, loop = features_df.collect()
    assert features_df.columns == [
        *rides[0],
        "hora",
        "dia_semana",
        "es_finde",
        "distancia_km",
    ]
    assert (
        outbound.distancia_km == inbound.distancia_km == pytest.approx(1.395, abs=0.001)
    )
    assert loop.distancia_km == 0
    assert [row[-4:-1] for row in (outbound, inbound, loop)] == [
        (23, 5, True),
        (0, 6, True),
        (9, 0, False),
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_temporal_cutoff_is_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    split = preparation.approx_temporal_cut(spark, input_dir).first()
    start_times = read_trips(input_dir).started_at
    n = len(start_times)
    assert (split.viajes, split.n_train) == (
        n,
        (start_times < split.corte_temporal).sum(),
    )
    assert (
        split.n_train <= 0.801 * n + 1
        and (start_times <= split.corte_temporal).sum() >= 0.799 * n - 1
    )
    assert split.n_test == n - split.n_train
