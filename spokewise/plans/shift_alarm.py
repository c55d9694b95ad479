"""Early alerting on prediction shift, without ground-truth durations or a drift check.

Two metrics are monitored per model: the median and 90th percentile of predicted minutes.

- Both are computed per *pool*. A high-traffic hour forms its own pool, while low-traffic hours are
  merged with later hours until they contain about ten predictions, so no prediction is dropped.
- A metric's *level* is its rolling median over the last five pools, so it only moves when a shift
  affects most of them.
- Its *baseline range* comes from the preceding week, excluding the last twelve hours so that a
  shift does not contaminate its own baseline. The range widens with the metric's interquartile
  range, because low-traffic models have noisier hourly values than high-traffic ones.

An hour's state is 'alarm' when both levels are out of range in the same direction, and 'warning'
for any other out-of-range level. An hour whose pool is incomplete keeps the previous state.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.quantiles import quantiles
from spokewise.operators.staging import Lookup, cached, settle
from spokewise.plans.service import predicted_values

POOL_PREDICTIONS = 10
LEVEL_POOLS = 5
HISTORY_HOURS = 168
HISTORY_GAP_HOURS = 12
MIN_HISTORY_POOLS = 12
# Three standard errors of the rolling median, in interquartile ranges of the per-pool values.
BASELINE_IQR_MULTIPLIER = 2.8 / math.sqrt(LEVEL_POOLS)
# Smaller shifts are not worth an alarm, even when statistically significant.
MIN_RELATIVE_SHIFT = 0.10

_PERCENTILE_NAMES = ["p50", "p90"]
_QUANTILES = {"p50_min": 0.5, "p90_min": 0.9}


def shift_alarm(serving_log: DataFrame) -> DataFrame:
    """Return both metrics, their levels and baseline ranges, and ``state`` per model and hour."""
    hour_keys = ["model_name", "window_start"]
    cumulative_window = Window.partitionBy("model_name").orderBy("window_start")
    running_total = F.sum("predictions").over(cumulative_window)
    pool_id = F.floor((running_total - F.col("predictions")) / POOL_PREDICTIONS)
    with cached(predicted_values(serving_log)) as predictions:
        hourly_stats = quantiles(
            predictions, hour_keys, "minutes", _QUANTILES, count="predictions"
        )
        closes_pool = F.floor(running_total / POOL_PREDICTIONS) > pool_id
        hourly_stats = settle(
            hourly_stats.withColumns({"pool": pool_id, "closes_pool": closes_pool})
        )
        pooled_predictions = Lookup(hourly_stats.select(*hour_keys, "pool")).join(
            predictions, hour_keys
        )
        pool_stats = settle(
            quantiles(pooled_predictions, ["model_name", "pool"], "minutes", _QUANTILES)
        )

    pool_end_hours = hourly_stats.where("closes_pool").select(*hour_keys, "pool")
    evaluations = _evaluate_pools(
        pool_end_hours.join(pool_stats, ["model_name", "pool"])
    )
    latest_evaluation = F.last("judgement", ignorenulls=True).over(cumulative_window)
    return (
        hourly_stats.join(evaluations, hour_keys, "left")
        .withColumn("judgement", latest_evaluation)
        .select(*hour_keys, "predictions", *_QUANTILES, "judgement.*")
        .fillna("no_history", ["state"])
        .withColumn("alarm", F.col("state") == "alarm")
    )


def _evaluate_pools(pools: DataFrame) -> DataFrame:
    """Return a ``judgement`` struct for each complete pool, keyed by its model and last hour."""
    epoch_hour = F.expr("unix_date(date(window_start)) * 24 + hour(window_start)")
    model_window = Window.partitionBy("model_name").orderBy(epoch_hour)
    baseline_window = model_window.rangeBetween(
        -HISTORY_GAP_HOURS - HISTORY_HOURS, -HISTORY_GAP_HOURS
    )
    rolling_window = model_window.rowsBetween(1 - LEVEL_POOLS, Window.currentRow)
    has_history = F.count("*").over(baseline_window) >= MIN_HISTORY_POOLS
    stat_names = []
    for metric in _PERCENTILE_NAMES:
        quartiles = F.percentile(f"{metric}_min", [0.25, 0.5, 0.75]).over(
            baseline_window
        )
        q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
        tolerance = F.greatest(
            (q3 - q1) * BASELINE_IQR_MULTIPLIER, F.abs(median) * MIN_RELATIVE_SHIFT
        )
        stat_columns = {
            f"{metric}_level": F.percentile(f"{metric}_min", 0.5).over(rolling_window),
            f"{metric}_low": median - tolerance,
            f"{metric}_high": median + tolerance,
        }
        pools = pools.withColumn(
            "quartiles", F.when(has_history, quartiles)
        ).withColumns(stat_columns)
        stat_names += stat_columns

    direction_template = "int({0}_level > {0}_high) - int({0}_level < {0}_low)"
    p50_direction, p90_direction = (
        F.expr(direction_template.format(metric)) for metric in _PERCENTILE_NAMES
    )
    state = (
        F.when(p50_direction.isNull(), "no_history")
        .when((p50_direction == 0) & (p90_direction == 0), "usual")
        .when(p50_direction == p90_direction, "alarm")
        .otherwise("warning")
    )
    evaluation = F.struct(*stat_names, state.alias("state")).alias("judgement")
    return pools.select("model_name", "window_start", evaluation)
