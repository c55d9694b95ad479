"""Health metrics for the prediction service, computed from the serving log.

The log may contain duplicate entries. Duplicates match in every column, so they are removed by
a distinct over only the required columns, which collapses them before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import window_start
from spokewise.functions.values import array_sum, finite_or_null, is_finite
from spokewise.models.registry import CHAMPION
from spokewise.operators.quantiles import quantiles
from spokewise.operators.reshape import join_summaries, with_running_total
from spokewise.operators.staging import Lookup, cached, settle

THROUGHPUT_MINUTES = 5
# Keeps the error ratio of an idle service at 0 instead of undefined.
MIN_RATE = 0.0001
# Bucket upper bounds for the histogram of predicted minutes.
MINUTE_BUCKETS = [
    "1",
    "2",
    "5",
    "10",
    "15",
    "20",
    "30",
    "45",
    "60",
    "90",
    "120",
    "+Inf",
]

_MODEL_HOUR_KEYS = ["model_name", "window_start"]
_ROUTE_KEYS = ["process_id", "model_name", "model_version"]


def entries(serving_log: DataFrame, *columns: str) -> DataFrame:
    return serving_log.select("log_id", *columns).distinct()


def successful_calls(serving_log: DataFrame) -> DataFrame:
    return serving_log.where("resultado = 'ok'")


def finite_minutes() -> Column:
    return F.filter("predicted_minutes", is_finite)


def call_totals() -> list[Column]:
    """Count calls and predictions. A batch of 100 trips is one call and 100 predictions."""
    return [F.count("*").alias("calls"), F.sum("n_viajes").alias("predictions")]


def count_predictions(result: str) -> Column:
    return F.sum(F.when(F.col("resultado") == result, F.col("n_viajes")).otherwise(0))


def per_second_rates(window_seconds: int) -> dict[str, Column]:
    """Return per-second rates and the error ratio from a window's ``predictions`` and ``errors``."""
    total_rate = F.col("predictions") / window_seconds
    error_rate = F.col("errors") / window_seconds
    error_ratio = error_rate / F.greatest(total_rate, F.lit(MIN_RATE))
    return {
        "per_second": total_rate,
        "errors_per_second": error_rate,
        "error_ratio": error_ratio,
    }


def _served_time_range() -> list[Column]:
    return [
        F.min("served_at").alias("first_served"),
        F.max("served_at").alias("last_served"),
    ]


def _with_minute_sums(serving_log: DataFrame) -> DataFrame:
    return serving_log.withColumn("minutes", finite_minutes()).withColumns(
        {
            "minutes_sum": array_sum(F.col("minutes")),
            "minutes_count": F.array_size("minutes"),
        }
    )


def _mean_minutes() -> Column:
    return F.try_divide(F.sum("minutes_sum"), F.sum("minutes_count")).alias(
        "mean_predicted_min"
    )


def by_result(serving_log: DataFrame) -> DataFrame:
    """Aggregate volume, time range, mean latency and mean prediction by model version and result."""
    keys = ["model_name", "model_version", "resultado"]
    measures = ["served_at", "n_viajes", "latencia_s", "minutes_sum", "minutes_count"]
    return (
        entries(_with_minute_sums(serving_log), *keys, *measures)
        .groupBy(*keys)
        .agg(
            *call_totals(),
            *_served_time_range(),
            F.avg(finite_or_null("latencia_s")).alias("mean_latency_s"),
            _mean_minutes(),
        )
    )


def throughput(serving_log: DataFrame, minutes: int = THROUGHPUT_MINUTES) -> DataFrame:
    """Compute throughput, error ratio and a running total over clock-aligned tumbling windows."""
    window_totals = (
        entries(serving_log, "served_at", "resultado", "n_viajes")
        .groupBy(window_start("served_at", minutes).alias("window_start"))
        .agg(
            *call_totals(),
            count_predictions("error").alias("errors"),
            (count_predictions("ok") / (60 * minutes)).alias("ok_per_second"),
        )
    )
    running_totals = with_running_total(
        settle(window_totals), "window_start", "predictions", "cumulative"
    )
    return running_totals.withColumns(per_second_rates(60 * minutes)).select(
        "window_start",
        "calls",
        "predictions",
        "errors",
        "per_second",
        "errors_per_second",
        "ok_per_second",
        "error_ratio",
        "cumulative",
    )


def _successful_calls_with_hour(serving_log: DataFrame) -> DataFrame:
    return successful_calls(serving_log).withColumn(
        "window_start", window_start("served_at", 60)
    )


def latency_percentiles(serving_log: DataFrame) -> DataFrame:
    """Compute exact hourly latency percentiles. Each call counts once, regardless of batch size."""
    calls_with_latency = _successful_calls_with_hour(serving_log).where(
        is_finite("latencia_s")
    )
    probabilities = {"p50_s": 0.5, "p95_s": 0.95}
    with cached(
        entries(calls_with_latency, "window_start", "latencia_s").drop("log_id")
    ) as calls:
        return settle(
            quantiles(
                calls, ["window_start"], "latencia_s", probabilities, count="calls"
            )
        )


def predicted_values(serving_log: DataFrame) -> DataFrame:
    """Return one row per finite prediction (``minutes``), with its model and hour."""
    calls = entries(
        _successful_calls_with_hour(serving_log), *_MODEL_HOUR_KEYS, "predicted_minutes"
    )
    predictions = calls.select(
        *_MODEL_HOUR_KEYS, F.explode("predicted_minutes").alias("minutes")
    )
    return predictions.where(is_finite("minutes"))


def predicted_percentiles(serving_log: DataFrame) -> DataFrame:
    """Compute exact hourly percentiles of predicted minutes for each model."""
    probabilities = {"p50_min": 0.5, "p90_min": 0.9}
    with cached(predicted_values(serving_log)) as predictions:
        return settle(
            quantiles(
                predictions,
                _MODEL_HOUR_KEYS,
                "minutes",
                probabilities,
                count="predictions",
            )
        )


def model_hours(serving_log: DataFrame) -> DataFrame:
    """Return the latest version, volume, prediction stats and running total per model and hour."""
    log_with_hour = _with_minute_sums(serving_log).withColumn(
        "window_start", window_start("served_at", 60)
    )
    volumes = (
        entries(
            log_with_hour,
            *_MODEL_HOUR_KEYS,
            "model_version",
            "n_viajes",
            "minutes_sum",
            "minutes_count",
        )
        .groupBy(*_MODEL_HOUR_KEYS)
        .agg(
            F.max("model_version").alias("model_version"),
            *call_totals(),
            _mean_minutes(),
        )
    )
    hourly_stats = join_summaries(
        _MODEL_HOUR_KEYS,
        volumes,
        predicted_percentiles(serving_log).drop("predictions"),
    )
    cumulative_window = Window.partitionBy("model_name").orderBy("window_start")
    return hourly_stats.withColumn(
        "cumulative", F.sum("predictions").over(cumulative_window)
    )


def predicted_histogram(serving_log: DataFrame) -> DataFrame:
    """Build a cumulative histogram per model, counting predictions at or below each bound."""
    successful_predictions = F.expr("if(resultado = 'ok', predicted_minutes, NULL)")
    predictions = entries(
        serving_log.withColumn("answers", successful_predictions),
        "model_name",
        "answers",
    ).select("model_name", F.explode_outer("answers").alias("minutes"))
    buckets = ", ".join(
        f"struct('{bound}' AS le, count_if(minutes <= double('{bound}')) AS predictions)"
        for bound in MINUTE_BUCKETS
    )
    return (
        predictions.withColumn("minutes", finite_or_null("minutes"))
        .groupBy("model_name")
        .agg(F.expr(f"array({buckets}) AS buckets"))
        .select("model_name", F.inline("buckets"))
    )


def version_audit(serving_log: DataFrame, alias_history: DataFrame) -> DataFrame:
    """Check whether each process served the version that was champion at the time of the call.

    A process keeps the version it loaded at startup, so 'stale' means it missed a restart.
    """
    history_window = Window.partitionBy("model_name").orderBy("moved_at", "move_id")
    champion_intervals = alias_history.where(F.col("alias_name") == CHAMPION).select(
        "model_name",
        F.col("model_version").alias("champion"),
        F.col("moved_at").alias("reign_start"),
        F.lead("moved_at").over(history_window).alias("reign_end"),
    )
    in_interval = F.expr(
        "served_at >= reign_start AND coalesce(served_at < reign_end, true)"
    )
    calls = entries(serving_log, *_ROUTE_KEYS, "served_at", "n_viajes")
    state = F.expr(
        "CASE WHEN champion IS NULL THEN 'no_champion'"
        " WHEN champion = model_version THEN 'current' ELSE 'stale' END"
    )
    return (
        Lookup(champion_intervals.where("NOT reign_start <=> reign_end"))
        .join(calls, ["model_name"], "left", where=in_interval)
        .groupBy(*_ROUTE_KEYS, state.alias("state"))
        .agg(
            *call_totals(),
            *_served_time_range(),
            F.max_by("champion", "served_at").alias("last_champion"),
        )
    )
