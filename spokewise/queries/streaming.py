"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.models.serving import StoredChampions
from spokewise.plans.drift import NUMERIC_COLUMNS
from spokewise.queries.inputs import cached_split, read_champions
from spokewise.session import create_scratch_dir
from spokewise.streaming import cleaning, drift, scoring, service
from spokewise.streaming.runtime import stream_table


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream and return row counts and total minutes per file and outcome."""
    out_dir = create_scratch_dir(spark, "cleaning")
    cleaning.start_cleaning(
        stream_table(spark, data_dir, "rides"), out_dir
    ).awaitTermination()
    return cleaning.summarize_outcomes(spark, out_dir)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream and return the single outcome recorded for each call."""
    calls = stream_table(spark, data_dir, "predict_calls")
    out_dir = create_scratch_dir(spark, "scoring")
    champions = StoredChampions(read_champions(spark, data_dir))
    scoring.serve(calls, champions, out_dir)
    return scoring.read_call_outcomes(spark, out_dir)


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and error ratio in sliding five-minute windows."""
    serving_log = stream_table(spark, data_dir, "serving_log")
    out_dir = create_scratch_dir(spark, "health")
    service.start_health(serving_log, out_dir).awaitTermination()
    return service.get_health_table(spark, out_dir).read()


def stream_serving_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles of latency and predicted minutes."""
    serving_log = stream_table(spark, data_dir, "serving_log")
    out_dir = create_scratch_dir(spark, "hours")
    service.start_percentiles(serving_log, out_dir).awaitTermination()
    return service.get_percentile_table(spark, out_dir).read()


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly PSI against the training set; return no rows if that set is empty."""
    rides = stream_table(spark, data_dir, "rides")
    out_dir = create_scratch_dir(spark, "weeks")
    with cached_split(spark, data_dir, *NUMERIC_COLUMNS) as split:
        if split.n_train:
            drift.start_drift_monitor(rides, split.train, out_dir).awaitTermination()
    return drift.get_weekly_table(spark, out_dir).read()
