"""Score a stream of prediction requests, producing exactly one outcome per call."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.models.serving import Champions
from spokewise.plans.scoring import (
    PREDICTION_SCHEMA,
    REJECTED,
    UNSERVED,
    serving_log,
    with_predictions,
)
from spokewise.sources.requests import ACCEPTED, validate_calls, explode_trips
from spokewise.streaming import runtime

_REJECTIONS_SCHEMA = {
    "call_id": "bigint",
    "modelo": "string",
    "http_status": "int",
    "reason": "string",
    "body": "string",
}


def start_scoring(
    calls: DataFrame, champions: Champions, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Write one prediction per trip for served calls, and one rejection with a reason otherwise.

    Champion models are fixed while the query runs; restart it after a promotion.
    """
    is_invalid = F.col("verdict") != ACCEPTED
    has_no_model = F.col("version").isNull()
    assigned_calls = champions.assign(validate_calls(calls))
    rows = explode_trips(
        assigned_calls.withColumn("trips", F.when(~has_no_model, F.col("trips")))
    )
    status = F.when(is_invalid, REJECTED).when(has_no_model, UNSERVED)
    outcomes = with_predictions(rows, champions).select(
        *PREDICTION_SCHEMA,
        status.alias("http_status"),
        F.when(is_invalid, F.col("verdict"))
        .when(has_no_model, "no_model")
        .alias("reason"),
        "body",
        F.when(is_invalid | has_no_model, "refusals")
        .otherwise("predictions")
        .alias("table"),
    )
    return runtime.append_to_tables(outcomes, out_dir, interval)


def start_logging(
    spark: SparkSession, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Stream the predictions from ``start_scoring`` and record each call in the serving log."""

    def log_batch(predictions: DataFrame, _: int) -> None:
        serving_log(predictions.sparkSession, out_dir).record(predictions)

    predictions = runtime.stream_sink_table(
        spark, out_dir, "predictions", PREDICTION_SCHEMA
    )
    return runtime.start(
        predictions.writeStream.foreachBatch(log_batch), f"{out_dir}/logging", interval
    )


def serve(
    calls: DataFrame, champions: Champions, out_dir: str, interval: str | None = None
) -> None:
    """Score and log all available calls, or run until stopped if ``interval`` is set."""
    scoring_query = start_scoring(calls, champions, out_dir, interval)
    if interval is None:
        scoring_query.awaitTermination()
    runtime.await_all(
        [scoring_query, start_logging(calls.sparkSession, out_dir, interval)]
    )


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return runtime.read_sink_table(spark, out_dir, "predictions", PREDICTION_SCHEMA)


def read_rejections(spark: SparkSession, out_dir: str) -> DataFrame:
    return runtime.read_sink_table(spark, out_dir, "refusals", _REJECTIONS_SCHEMA)


def read_call_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per call processed so far."""
    failed = F.bool_or(F.isnull("duracion_min"))
    status = F.when(failed, HTTPStatus.INTERNAL_SERVER_ERROR.value).otherwise(
        HTTPStatus.OK.value
    )
    served_calls = (
        read_predictions(spark, out_dir)
        .groupBy("call_id", "modelo", "version")
        .agg(
            status.alias("http_status"),
            F.count("*").alias("predictions"),
            F.sum("duracion_min").alias("total_minutes"),
        )
        .select(
            "call_id",
            "http_status",
            "modelo",
            "version",
            "predictions",
            "total_minutes",
        )
    )
    rejected_calls = read_rejections(spark, out_dir).selectExpr(
        "call_id", "http_status", "modelo", "0L AS predictions", "0D AS total_minutes"
    )
    return served_calls.unionByName(rejected_calls, allowMissingColumns=True)
