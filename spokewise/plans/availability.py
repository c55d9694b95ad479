"""Reports on unserved requests, which never reach a model and so appear in no counter or log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import window_start
from spokewise.models.registry import CHAMPION, alias_versions, valid_mae
from spokewise.operators.reshape import join_summaries
from spokewise.operators.staging import ensure_parallelism
from spokewise.schema import COORDINATE_COLUMNS
from spokewise.sources.requests import (
    ACCEPTED,
    REJECTION_RULES,
    REQUEST_AREA,
    validate_calls,
)


def serving_status(
    calls: DataFrame,
    model_runs: DataFrame,
    alias_moves: DataFrame,
    model_terms: DataFrame,
) -> DataFrame:
    """Report each registered or requested model's champion version and whether it can be loaded."""
    term_counts = model_terms.groupBy("model_version").agg(
        F.count("*").alias("n_terms")
    )
    runs = model_runs.select(
        "model_version", "model_family", valid_mae().alias("mae_min")
    )
    champions = (
        alias_versions(alias_moves, CHAMPION)
        .join(runs, "model_version", "left")
        .join(term_counts, "model_version", "left")
    )
    call_stats = calls.groupBy("model_name").agg(
        F.count("*").alias("calls"), F.max("received_at").alias("last_called")
    )
    state_sql = (
        "CASE WHEN model_version IS NULL THEN 'no_champion'"
        " WHEN n_terms = 0 THEN 'not_stored' ELSE 'ready' END"
    )
    models = join_summaries(
        ["model_name"], champions, call_stats, model_runs.select("model_name")
    )
    return models.fillna(0, ["n_terms", "calls"]).withColumn("state", F.expr(state_sql))


def rejection_rates(calls: DataFrame, champions: DataFrame) -> DataFrame:
    """Count rejected calls by reason, and valid calls with no champion, per model and hour."""
    counts = [
        F.count_if(F.col("verdict") == v).alias(v) for v in [*REJECTION_RULES, ACCEPTED]
    ]
    hourly_counts = (
        validate_calls(ensure_parallelism(calls))
        .groupBy("model_name", window_start("received_at", 60).alias("window_start"))
        .agg(F.count("*").alias("calls"), *counts)
    )
    return (
        hourly_counts.join(
            champions.select("model_name", "model_version"), "model_name", "left"
        )
        .withColumn("no_model", F.expr(f"if(model_version IS NULL, {ACCEPTED}, 0)"))
        .withColumn("refused_share", F.expr(f"(calls - {ACCEPTED} + no_model) / calls"))
        .drop(ACCEPTED, "model_version")
    )


def area_coverage(trips: DataFrame) -> DataFrame:
    """Count trips outside the request area and compute the share covered, per start station.

    The request area is smaller than the data's, so stations near its boundary are partly covered.
    """
    in_bounds = [
        F.col(name).between(*REQUEST_AREA.bounds(name)) for name in COORDINATE_COLUMNS
    ]
    starts_inside = in_bounds[0] & in_bounds[1]
    ends_inside = in_bounds[2] & in_bounds[3]
    return trips.groupBy("start_station_id").agg(
        F.count("*").alias("viajes"),
        F.count_if(~starts_inside).alias("start_outside"),
        F.count_if(~ends_inside).alias("end_outside"),
        (F.count_if(starts_inside & ends_inside) / F.count("*")).alias("covered_share"),
    )
