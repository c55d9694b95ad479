"""Standalone experiments on the temporal split, and backtests. None of them modify the registry."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import month_start
from spokewise.functions.values import typed_literal
from spokewise.models import ridge, terms
from spokewise.models.baseline import MedianModel, fit_median
from spokewise.models.boosting import histogram_of
from spokewise.models.encoding import learn_vocabulary, with_one_hot_slots
from spokewise.models.metrics import (
    METRICS,
    PREDICTION,
    error_metrics,
    error_minutes,
    evaluate_models,
    error_aggregates,
    with_error,
)
from spokewise.models.registry import valid_mae
from spokewise.operators.staging import (
    cached,
    run_in_parallel,
    settle,
    ensure_parallelism,
)
from spokewise.sources.tables import records_to_df
from spokewise.trips.features import DISTANCE_COLUMN, MODEL_INPUTS, TARGET_COLUMN
from spokewise.trips.split import Split

MIN_TRIPS_PER_MONTH = 1000


def one_hot_features(split: Split) -> DataFrame:
    """Return each trip's linear model features, with categories as active one-hot indices."""
    return with_one_hot_slots(
        split.labelled(), learn_vocabulary(split.train)
    ).selectExpr(
        "ride_id",
        "started_at",
        "side",
        "member_casual_slot AS rider_slot",
        "rideable_type_slot AS bike_slot",
        "hora_slot AS hour_slot",
        "dia_semana_slot AS weekday_slot",
        "width",
        DISTANCE_COLUMN,
        f"log1p({TARGET_COLUMN}) AS target",
    )


def _empty_if_untrained(split: Split, results: DataFrame) -> DataFrame:
    """Return no rows if the training set is empty, since there is no model to report on."""
    return results if split.n_train else results.limit(0)


def baseline_metrics(split: Split) -> DataFrame:
    model = fit_median(split.train)
    metrics = model.predict(evaluate_models([model], split.test), "pred_log")
    metrics = metrics.withColumns({**split.facts, "pred_min": F.expm1("pred_log")})
    return _empty_if_untrained(
        split, metrics.select("n_train", "n_test", "pred_log", "pred_min", *METRICS)
    )


def ridge_coefficients(split: Split, alpha: float = ridge.DEFAULT_ALPHA) -> DataFrame:
    weights = ridge.fit_ridge(split.train, alpha).coefficients()
    schema = {"feature": "string", "category": "string", "weight": "double"}
    return _empty_if_untrained(
        split, records_to_df(split.trips.sparkSession, weights, schema)
    )


def ridge_search(split: Split, alphas: Sequence[float]) -> DataFrame:
    """Compute test metrics for each alpha, scanning the training set only once."""
    moments = ridge.compute_moments(split.train)
    metrics = evaluate_models(
        [ridge.solve(moments, alpha) for alpha in alphas], split.test
    )
    alpha = F.get(typed_literal(list(alphas), "array<double>"), "model_no").alias(
        "alpha"
    )
    metrics = metrics.withColumns(split.facts).select(
        alpha, "n_train", "n_test", *METRICS
    )
    return _empty_if_untrained(split, metrics)


def boosted_predictions(
    split: Split, n_trees: int = 100, learning_rate: float = 0.1
) -> DataFrame:
    """Predict each test trip's duration in minutes with gradient-boosted trees."""
    model = MedianModel(None)
    if split.n_train:
        with histogram_of(split.train) as histogram:
            model = histogram.fit(n_trees, learning_rate)
    predictions = _empty_if_untrained(split, model.predict(split.test, PREDICTION))
    predicted_minutes = F.expm1(PREDICTION).alias("predicted_min")
    return predictions.select("ride_id", "started_at", TARGET_COLUMN, predicted_minutes)


def subgroup_errors(split: Split, alpha: float = ridge.DEFAULT_ALPHA) -> DataFrame:
    """Compute ridge error metrics by rider and bike type; '*' marks a rollup over that column."""
    group_cols = ["member_casual", "rideable_type"]
    scopes_sql = (
        "stack(4, 'both', member_casual, rideable_type, 'rider', member_casual, '*',"
        " 'bike', '*', rideable_type, 'all', '*', '*') AS (scope, member_casual, rideable_type)"
    )
    scored = ridge.fit_ridge(split.train, alpha).predict(split.test, PREDICTION)
    with cached(
        _empty_if_untrained(split, scored).select(
            *group_cols, TARGET_COLUMN, PREDICTION
        )
    ) as scored:
        by_scope = scored.selectExpr(scopes_sql, TARGET_COLUMN, PREDICTION)
        return settle(error_metrics(by_scope, ["scope", *group_cols]))


def monthly_backtest(
    trips: DataFrame, min_trips: int = MIN_TRIPS_PER_MONTH
) -> DataFrame:
    """Compare each month's MAE under the previous month's ridge model and the earliest model.

    All monthly models are fitted in one scan and evaluated in a second.
    """
    trips = trips.withColumn("start_month", month_start("started_at"))
    monthly_moments = ridge.aggregate_moments(trips, ["start_month"])
    counts = monthly_moments.groupBy("start_month").agg(F.sum("trips").alias("trips"))
    trips_per_month = dict(sorted(counts.where(F.col("trips") >= min_trips).collect()))

    def fit_month(month: date) -> ridge.RidgeModel:
        return ridge.solve(
            ridge.collect_moments(monthly_moments.where(F.col("start_month") == month))
        )

    models = run_in_parallel(
        trips.sparkSession, [partial(fit_month, month) for month in trips_per_month]
    )
    months = typed_literal(
        [month.isoformat() for month in trips_per_month], "array<date>"
    )
    previous_month_index = (
        F.array_position(months, F.add_months("start_month", -1)) - 1
    ).cast("int")
    test_trips = trips.withColumn("model_no", previous_month_index).where(
        "model_no >= 0"
    )
    test_trips = ridge.with_prediction(test_trips, models, F.col("model_no"), "fresh")
    return (
        ridge.with_prediction(test_trips, models[:1], F.lit(0), "stale")
        .groupBy("start_month")
        .agg(
            F.get(
                typed_literal([*trips_per_month.values()], "array<bigint>"),
                F.max("model_no"),
            ).alias("n_train"),
            F.count("*").alias("n_test"),
            F.avg(F.abs(error_minutes("fresh"))).alias("fresh_mae"),
            F.avg(F.abs(error_minutes("stale"))).alias("stale_mae"),
        )
    )


def champion_backtest(
    test_trips: DataFrame, champions: DataFrame, model_runs: DataFrame
) -> DataFrame:
    """Evaluate each stored champion on the test set and add the MAE logged at training time."""
    trips = ensure_parallelism(test_trips.select(*MODEL_INPUTS, TARGET_COLUMN))
    metrics = (
        with_error(terms.predict_with_each_model(trips, champions, PREDICTION))
        .groupBy("model_name", "model_version")
        .agg(*error_aggregates(), F.avg("error").alias("bias_min"))
    )
    logged_metrics = model_runs.select("model_version", valid_mae().alias("logged_mae"))
    return metrics.join(logged_metrics, "model_version", "left").select(
        *metrics.columns, "logged_mae"
    )
