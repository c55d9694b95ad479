"""Hourly service dashboard metrics, computed from counters scraped from all instances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import window_start
from spokewise.operators.counters import with_increases
from spokewise.plans.service import per_second_rates

PREDICTION_COUNTER = "predicciones_total"
HISTOGRAMS = ["latencia_segundos_bucket", "duracion_min_bucket"]
PERCENTILES = [50, 90, 95]

_SERIES_KEYS = ["instance_name", "metric", "label"]
_BUCKET_BOUND_PATTERN = r"\A(?:\+Inf|\d+(?:\.\d+)?)\z"


def _compute_counter_increases(samples: DataFrame) -> DataFrame:
    """Compute counter increases, assigning each to its sample's hour regardless of scrape gaps."""
    increases = with_increases(samples, _SERIES_KEYS, "scraped_at", "reading")
    return increases.withColumn("window_start", window_start("scraped_at", 60))


def hourly_throughput(metric_samples: DataFrame) -> DataFrame:
    """Compute hourly predictions, errors, their rates, end-of-hour counter totals and restarts."""
    samples = _compute_counter_increases(
        metric_samples.where(F.col("metric") == PREDICTION_COUNTER)
    )
    is_last_in_hour = ~window_start("next_time", 60).eqNullSafe(F.col("window_start"))
    restart_key = F.when(F.col("dropped"), F.struct("instance_name", "scraped_at"))
    hourly_counts = samples.groupBy("window_start").agg(
        F.sum("increase").alias("predictions"),
        F.expr("sum(if(label = 'error', increase, 0)) AS errors"),
        F.sum(F.when(is_last_in_hour, F.col("reading"))).alias("since_restart"),
        F.count_distinct(restart_key).alias("restarts"),
    )
    rate_cols = per_second_rates(3600)
    return hourly_counts.withColumns(rate_cols).select(
        "window_start", "predictions", "errors", *rate_cols, "since_restart", "restarts"
    )


def hourly_quantiles(metric_samples: DataFrame) -> DataFrame:
    """Estimate hourly percentiles by interpolating within the scraped histogram buckets.

    Missed scrapes can make cumulative counts non-monotonic, so a running maximum is applied first.
    """
    buckets = metric_samples.where(
        F.col("metric").isin(HISTOGRAMS) & F.col("label").rlike(_BUCKET_BOUND_PATTERN)
    )
    group_keys = ["metric", "window_start"]
    bucket_window = Window.partitionBy(*group_keys).orderBy("bound")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_inf = "bound = double('+Inf')"
    histogram = (
        _compute_counter_increases(buckets)
        .groupBy(*group_keys, F.col("label").try_cast("double").alias("bound"))
        .agg(F.sum("increase").alias("n"))
        .withColumn("n", F.max("n").over(bucket_window))
        .withColumns(
            {
                "lower_bound": F.lag("bound").over(bucket_window),
                "lower_n": F.lag("n", default=0).over(bucket_window),
                "observations": F.max(F.expr(f"if({is_inf}, n, NULL)")).over(
                    full_window
                ),
            }
        )
        .where("observations > 0")
    )

    def percentile_sql(percent: int) -> str:
        target = f"observations * {percent}"
        start = "coalesce(lower_bound, 0)"
        estimate = f"{start} + (bound - {start}) * try_divide({target} / 100 - lower_n, n - lower_n)"
        in_bucket = f"100 * lower_n < {target} AND 100 * n >= {target}"
        return f"max(if({in_bucket}, if({is_inf}, lower_bound, {estimate}), NULL)) AS p{percent}"

    return histogram.groupBy(*group_keys).agg(
        F.max("observations").alias("observations"),
        *[F.expr(percentile_sql(p)) for p in PERCENTILES],
    )
