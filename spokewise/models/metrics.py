"""Test set metrics. Models predict log duration, but errors are in minutes for interpretability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.models.boosting import BoostedModel, predict_with_shared_effects
from spokewise.models.store import Model
from spokewise.operators.correlation import is_non_constant
from spokewise.operators.quantiles import quantiles
from spokewise.operators.reshape import join_summaries
from spokewise.operators.staging import cached, settle
from spokewise.trips.features import TARGET_COLUMN

PREDICTION = "predicted_log"
METRICS = ["mae_min", "rmse_min", "mediana_error_min", "r2_log"]


def error_minutes(prediction: Column | str = PREDICTION) -> Column:
    """Return predicted minus actual duration, in minutes."""
    return F.expm1(prediction) - F.col(TARGET_COLUMN)


def with_error(scored: DataFrame) -> DataFrame:
    return scored.withColumn("error", error_minutes())


def error_aggregates() -> list[Column]:
    """Return count, MAE and RMSE aggregate expressions for the output of ``with_error``."""
    return [
        F.count("*").alias("n_test"),
        F.avg(F.abs("error")).alias("mae_min"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse_min"),
    ]


def error_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_test`` and ``METRICS`` for scored trips, grouped by ``keys``."""
    scored = with_error(scored).withColumn("true_log", F.log1p(TARGET_COLUMN))
    unexplained_ratio = F.avg((F.col("true_log") - F.col(PREDICTION)) ** 2) / F.var_pop(
        "true_log"
    )
    r2 = F.when(is_non_constant("true_log"), 1 - unexplained_ratio).alias("r2_log")
    means = scored.groupBy(*keys).agg(*error_aggregates(), r2)
    medians = quantiles(scored, keys, F.abs("error"), {"mediana_error_min": 0.5})
    return join_summaries(keys, means, medians).select(*keys, "n_test", *METRICS)


def _with_predictions(
    models: Sequence[Model], trips: DataFrame, output_cols: list[str]
) -> DataFrame:
    if models and all(
        isinstance(m, BoostedModel) and m.effects == models[0].effects for m in models
    ):
        return predict_with_shared_effects(models, trips, output_cols)
    for model, output_col in zip(models, output_cols):
        trips = model.predict(trips, output_col)
    return trips


def evaluate_models(models: Sequence[Model], test: DataFrame) -> DataFrame:
    """Compute each model's metrics, keyed by its index (``model_no``). Each trip is scored once."""
    output_cols = [f"_predicted_{index}" for index in range(len(models))]
    with cached(
        _with_predictions(models, test, output_cols).select(TARGET_COLUMN, *output_cols)
    ) as scored:
        exploded_predictions = F.posexplode(F.array(*output_cols)).alias(
            "model_no", PREDICTION
        )
        return settle(
            error_metrics(
                scored.select(TARGET_COLUMN, exploded_predictions), ["model_no"]
            )
        )
