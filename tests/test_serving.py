"""Tests for model serving: routing, champion failures and the serving log used for monitoring."""

import math

import pytest

from spokewise.models.baseline import MedianModel
from spokewise.models.registry import CHAMPION, Registry
from spokewise.models.serving import RegistryChampions
from spokewise.models.store import save_model
from spokewise.plans import scoring
from spokewise.queries.service import predictions_by_result
from spokewise.schema import PREDICT_CALLS_SCHEMA, SERVING_LOG_SCHEMA
from spokewise.streaming.runtime import read_stream
from spokewise.streaming.scoring import read_call_outcomes, serve
from tests.samples import calls, make_trip_request, write_rows

TRIP_REQUEST = make_trip_request()
CALLS = [
    *calls([TRIP_REQUEST, "{"], model="quick"),
    *calls(
        [{"viajes": [TRIP_REQUEST] * 3}], "/predict/batch", model="slow", first_id=10
    ),
    *calls([TRIP_REQUEST], model="blank", first_id=20),
    *calls([TRIP_REQUEST], model="unsaved", first_id=30),
    *calls([TRIP_REQUEST], model="unknown", first_id=40),
]
EXPECTED_RESULTS = [
    ("blank", 3, "error", 1, 1),
    ("quick", 1, "ok", 1, 1),
    ("slow", 2, "ok", 1, 3),
]


@pytest.fixture(scope="module")
def champions(spark, tmp_path_factory):
    registry = Registry(spark, str(tmp_path_factory.mktemp("registry")))
    for version, log_minutes in enumerate(
        [math.log1p(5), math.log1p(50), None], start=1
    ):
        save_model(spark, registry.model_dir(version), MedianModel(log_minutes), [])
    models = enumerate(["quick", "slow", "blank", "unsaved"], start=1)
    schema = "model_version long, model_name string, alias_name string"
    registry.move_aliases(
        spark.createDataFrame([(*model, CHAMPION) for model in models], schema)
    )
    return RegistryChampions(registry)


def results(spark, service_dir) -> list[tuple]:
    return sorted(
        row[:5] for row in predictions_by_result(spark, str(service_dir)).collect()
    )


def test_calls_are_routed_or_rejected_and_logged_once(
    spark, table, champions, tmp_path
):
    for batch in (CALLS[:1], CALLS):
        scoring.serve_and_monitor(
            table("predict_calls", batch), champions, str(tmp_path)
        )
    assert results(spark, tmp_path) == EXPECTED_RESULTS
    log = scoring.serving_log(spark, str(tmp_path)).read().orderBy("log_id")
    assert log.columns == list(SERVING_LOG_SCHEMA)
    assert [row[-2:] for row in log.collect()] == [
        (None, [5.0]),
        (None, [50.0] * 3),
        (None, None),
    ]

    def read_output(name, *columns):
        df = spark.read.parquet(str(max(tmp_path.glob("run-*")) / name)).select(
            *columns
        )
        return sorted(map(tuple, df.collect()))

    assert read_output("rejected", "call_id", "http_status", "verdict") == [
        (1, 422, "bad_json")
    ]
    assert read_output("unserved", "call_id", "http_status") == [(30, 503), (40, 503)]
    assert read_output("throughput", "predictions", "errors") == [(5, 1)]


def test_streaming_and_batch_share_serving_log(spark, table, champions, tmp_path):
    input_dir = tmp_path / "inbox"
    service_dir = str(tmp_path / "service")
    scoring.serve_and_monitor(table("predict_calls", CALLS[:1]), champions, service_dir)
    for index, batch in enumerate([CALLS[-2:], CALLS[:-2]]):
        write_rows(input_dir / f"{index}.parquet", "predict_calls", batch)
        serve(
            read_stream(spark, str(input_dir), PREDICT_CALLS_SCHEMA),
            champions,
            service_dir,
        )
    assert results(spark, service_dir) == EXPECTED_RESULTS
    statuses = dict(
        read_call_outcomes(spark, service_dir)
        .select("call_id", "http_status")
        .collect()
    )
    assert statuses == {0: 200, 1: 422, 10: 200, 20: 500, 30: 503, 40: 503}
