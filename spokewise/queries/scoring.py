"""Queries that validate and score prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.models.registry import DEFAULT_MODEL, Registry
from spokewise.models.serving import RegistryChampions, StoredChampions
from spokewise.operators.staging import ensure_parallelism
from spokewise.plans import availability, promotion, scoring, search
from spokewise.queries.inputs import read_calls, read_champions, read_trips
from spokewise.session import create_scratch_dir
from spokewise.sources.requests import get_field_errors
from spokewise.sources.tables import read_table


def request_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each call against the strict request schema; one invalid trip fails its batch."""
    return scoring.validate_requests(
        read_calls(spark, data_dir), create_scratch_dir(spark, "requests")
    )


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all field-level validation errors for the requested trips."""
    return get_field_errors(ensure_parallelism(read_calls(spark, data_dir)))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each valid requested trip with its model's current champion."""
    champions = StoredChampions(read_champions(spark, data_dir))
    calls = read_calls(spark, data_dir)
    out_dir = create_scratch_dir(spark, "scores")
    return scoring.score_calls(calls, champions, out_dir).drop("received_at")


def score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all calls, log the scored ones, and compute hourly metrics per model from the log."""
    calls = read_calls(spark, data_dir)
    champions = StoredChampions(read_champions(spark, data_dir))
    return scoring.serve_and_monitor(
        calls, champions, create_scratch_dir(spark, "service")
    )


def train_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and promote a ridge model, then load it by alias and score the requests."""
    out_dir = create_scratch_dir(spark, "release")
    registry = Registry(spark, f"{out_dir}/registry")
    ridge_search = search.Search(registry, trials=[search.DEFAULT_RIDGE])
    search.train_and_register(read_trips(spark, data_dir), ridge_search)
    promotion.promote(registry)
    rerouted_calls = read_calls(spark, data_dir).withColumn(
        "model_name", F.lit(DEFAULT_MODEL)
    )
    scored = scoring.score_calls(rerouted_calls, RegistryChampions(registry), out_dir)
    return scored.drop("modelo", "received_at")


def model_serving_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's current champion, whether it can be loaded, and its request volume."""
    tables = ("predict_calls", "model_runs", "alias_moves", "model_terms")
    return availability.serving_status(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def request_refusal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls that are invalid or have no servable model, by model, hour and reason."""
    return availability.rejection_rates(
        read_calls(spark, data_dir), read_champions(spark, data_dir)
    )


def request_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of actual trips inside the request bounding box, per start station."""
    return availability.area_coverage(read_trips(spark, data_dir))
