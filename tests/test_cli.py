from spokewise.cli import CRASH_EXIT_CODE, main
from spokewise.models.registry import DEFAULT_MODEL, Registry
from spokewise.plans.search import Search, Trial, train_and_register
from spokewise.streaming.scoring import read_predictions
from spokewise.trips.features import prepare_modelling_trips
from tests import samples


def test_drift_returns_status_as_exit_code(spark, tmp_path):
    def write_rides(name, rows):
        return samples.write_rows(tmp_path / f"{name}.parquet", "rides", rows)

    published_dir = str(tmp_path / "published")
    output_dir = str(tmp_path / "drift")
    drifted_path = write_rides(
        "changed", samples.make_delivery("b.csv", slowdown=3, member_casual="casual")
    )
    assert (
        main(
            [
                "publish",
                write_rides("usual", samples.make_delivery("a.csv")),
                published_dir,
            ]
        )
        == 0
    )
    assert main(["export", published_dir, str(tmp_path / "plain")]) == 0
    assert spark.read.parquet(str(tmp_path / "plain/*")).count() == 1200
    assert main(["drift", published_dir, output_dir]) == 2
    assert main(["drift", published_dir, output_dir, "--actual", drifted_path]) == 1
    stable_column_args = [
        "--numeric",
        "distancia_km",
        "absent",
        "--categorical",
        "--psi-bins",
        "4",
    ]
    assert (
        main(["screen", published_dir, drifted_path, output_dir, *stable_column_args])
        == 0
    )
    assert main(["drift", str(tmp_path / "nowhere"), output_dir]) == CRASH_EXIT_CODE


def test_model_promotion_cards_and_scoring_end_to_end(spark, table, tmp_path):
    registry_dir = str(tmp_path / "registry")
    output_dir = str(tmp_path / "out")
    assert main(["promote", registry_dir]) == 2
    assert main(["cards", registry_dir, output_dir]) == 1

    trips = prepare_modelling_trips(table("rides", samples.make_delivery("a.csv", 100)))
    train_and_register(
        trips, Search(Registry(spark, registry_dir), trials=[Trial("ridge", alpha=1.0)])
    )
    assert [main(["promote", registry_dir]) for _ in range(2)] == [0, 1]
    assert main(["cards", registry_dir, output_dir]) == 0

    call_rows = samples.calls([samples.make_trip_request()], model=DEFAULT_MODEL)
    calls_path = f"{samples.write_tables(tmp_path, predict_calls=call_rows)}/predict_calls.parquet"
    assert main(["score", calls_path, registry_dir, output_dir]) == 0
    assert main(["stream-score", calls_path, registry_dir, output_dir]) == 0
    (prediction,) = spark.read.parquet(f"{output_dir}/*/predictions").collect()
    assert prediction.version == "1" and read_predictions(
        spark, output_dir
    ).collect() == [prediction]


def test_streaming_commands_process_available_data_and_exit(spark, odd_dir, tmp_path):
    rides_path = f"{odd_dir}/rides.parquet"
    log_path = f"{odd_dir}/serving_log.parquet"
    assert main(["stream-clean", rides_path, str(tmp_path / "clean")]) == 0
    assert main(["stream-drift", rides_path, rides_path, str(tmp_path / "drift")]) == 0
    assert main(["stream-service", log_path, str(tmp_path)]) == 0
    for sink_dir in (
        "clean/tables",
        "drift/weeks",
        "health/windows",
        "percentiles/hours",
    ):
        assert not spark.read.parquet(str(tmp_path / sink_dir)).isEmpty()


def test_runs_query_by_name(spark, odd_dir, capsys):
    assert main(["query", "suspicious_durations", odd_dir]) == 0
    assert "over_24_hours" in capsys.readouterr().out
