"""Batch scoring of prediction requests. Each request body is parsed once per job."""

from collections.abc import Mapping
from functools import partial
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.models.metrics import PREDICTION
from spokewise.models.serving import Champions
from spokewise.operators.staging import cached, run_in_parallel, ensure_parallelism
from spokewise.plans import service
from spokewise.sources import files, requests
from spokewise.sources.serving_log import ServingLog
from spokewise.sources.tables import write_table
from spokewise.trips.features import DISTANCE_COLUMN, TARGET_COLUMN, with_features

PREDICTION_SCHEMA = {
    "call_id": "bigint",
    "trip_index": "int",
    "duracion_min": "double",
    "distancia_km": "double",
    "modelo": "string",
    "version": "string",
    "received_at": "timestamp_ntz",
}
REJECTED = HTTPStatus.UNPROCESSABLE_ENTITY.value
UNSERVED = HTTPStatus.SERVICE_UNAVAILABLE.value


def with_predictions(trips: DataFrame, champions: Champions) -> DataFrame:
    """Add the response columns for each trip. The distance is rounded only after scoring."""
    scored = champions.predict(with_features(trips), PREDICTION)
    minutes = F.bround(F.expm1(PREDICTION), 2)
    return scored.withColumns(
        {TARGET_COLUMN: minutes, DISTANCE_COLUMN: F.bround(DISTANCE_COLUMN, 3)}
    )


def requested_trips(calls: DataFrame) -> DataFrame:
    """Return the trips from all accepted calls, with feature columns added."""
    return with_features(
        requests.get_accepted_trips(requests.validate_calls(ensure_parallelism(calls)))
    )


def _write_tables(out_dir: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write the first table to populate the cache, then the rest in parallel. Return the first."""
    write_first, *remaining_writes = (
        partial(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()
    )
    first_table = write_first()
    run_in_parallel(first_table.sparkSession, remaining_writes)
    return first_table


def validate_requests(calls: DataFrame, out_dir: str) -> DataFrame:
    """Write the tables ``verdicts``, ``trips`` (accepted and typed) and ``rejected``."""
    with cached(requests.validate_calls(ensure_parallelism(calls))) as validated_calls:
        trips = requests.get_accepted_trips(validated_calls)
        tables = {
            "verdicts": validated_calls.select(
                "call_id", "verdict", "n_trips", "bad_trips"
            ),
            "trips": trips.select(
                "call_id", "model_name", "trip_index", *requests.REQUEST_FIELDS
            ),
            "rejected": requests.get_rejected_calls(validated_calls),
        }
        return _write_tables(out_dir, tables)


def score_calls(calls: DataFrame, champions: Champions, out_dir: str) -> DataFrame:
    """Write the tables ``predictions``, ``rejected`` and ``unserved`` (valid, but no model)."""
    with cached(requests.validate_calls(ensure_parallelism(calls))) as validated_calls:
        accepted_calls = champions.assign(
            validated_calls.where(F.col("verdict") == requests.ACCEPTED)
        )
        trips = requests.get_accepted_trips(accepted_calls.where("version IS NOT NULL"))
        unserved_calls = accepted_calls.where("version IS NULL").select(
            "call_id", "received_at", "model_name", "trips"
        )
        tables = {
            "predictions": with_predictions(trips, champions).select(
                *PREDICTION_SCHEMA
            ),
            "rejected": requests.get_rejected_calls(validated_calls).withColumn(
                "http_status", F.lit(REJECTED)
            ),
            "unserved": unserved_calls.withColumn("http_status", F.lit(UNSERVED)),
        }
        return _write_tables(out_dir, tables)


def serving_log(spark: SparkSession, service_dir: str) -> ServingLog:
    return ServingLog(spark, f"{service_dir}/serving_log.parquet")


def serve_and_monitor(
    calls: DataFrame, champions: Champions, service_dir: str
) -> DataFrame:
    """Score the calls, append the served ones to the serving log, and report on the full log.

    Each run writes to a new directory: the ``score_calls`` tables and the ``hours``, ``results``,
    ``throughput`` and ``histogram`` reports. Returns the ``hours`` report.
    """
    run_dir = files.new_run_path(service_dir)
    log = serving_log(calls.sparkSession, service_dir)
    log.record(score_calls(calls, champions, run_dir))
    reports = {
        "hours": service.model_hours,
        "results": service.by_result,
        "throughput": service.throughput,
        "histogram": service.predicted_histogram,
    }

    def write_report(name: str) -> DataFrame:
        return write_table(reports[name](log.read()), f"{run_dir}/{name}")

    return run_in_parallel(
        calls.sparkSession, [partial(write_report, name) for name in reports]
    )[0]
