"""Detect incidents: periods when a service signal was at the dashboard's orange or red level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import window_start
from spokewise.functions.values import is_finite, typed_literal
from spokewise.operators.quantiles import quantiles
from spokewise.operators.reshape import join_summaries
from spokewise.operators.staging import cached, settle
from spokewise.plans.service import (
    THROUGHPUT_MINUTES,
    entries,
    count_predictions,
    successful_calls,
)

# Inclusive (orange, red) thresholds. The error ratio is a fraction; latency is in seconds.
SEVERITY_THRESHOLDS = {"error_ratio": (0.01, 0.05), "latency_p95": (0.5, 2.0)}


def window_signals(
    serving_log: DataFrame, window_minutes: int = THROUGHPUT_MINUTES
) -> DataFrame:
    """Compute call count, error ratio and p95 latency per window. Signals without data are null."""
    windowed = serving_log.withColumn(
        "window_start", window_start("served_at", window_minutes)
    )
    with cached(
        entries(windowed, "window_start", "resultado", "n_viajes", "latencia_s")
    ) as calls:
        error_ratio = F.when(
            F.sum("n_viajes") > 0, count_predictions("error") / F.sum("n_viajes")
        )
        call_stats = calls.groupBy("window_start").agg(
            F.count("*").alias("calls"), error_ratio.alias("error_ratio")
        )
        timed_calls = successful_calls(calls).where(is_finite("latencia_s"))
        latencies = quantiles(
            timed_calls, ["window_start"], "latencia_s", {"latency_p95": 0.95}
        )
        return settle(join_summaries(["window_start"], call_stats, latencies))


def detect_incidents(
    serving_log: DataFrame, window_minutes: int = THROUGHPUT_MINUTES
) -> DataFrame:
    """Merge consecutive windows in which a signal is at least orange into one row per incident."""
    orange_threshold, red_threshold = (
        typed_literal(SEVERITY_THRESHOLDS, "map<string,array<double>>")[
            F.col("signal")
        ][i]
        for i in (0, 1)
    )
    window_duration = F.expr(f"INTERVAL {window_minutes} MINUTES")
    # Gaps and islands: window_start - duration * row number is constant across consecutive windows.
    row_num = F.row_number().over(Window.partitionBy("signal").orderBy("window_start"))
    return (
        window_signals(serving_log, window_minutes)
        .unpivot(
            ["window_start", "calls"], list(SEVERITY_THRESHOLDS), "signal", "value"
        )
        .where(F.col("value") >= orange_threshold)
        .withColumn("run", F.col("window_start") - window_duration * row_num)
        .groupBy("signal", "run")
        .agg(
            F.min("window_start").alias("incident_start"),
            (F.max("window_start") + window_duration).alias("incident_end"),
            F.count("*").alias("n_windows"),
            F.count_if(F.col("value") >= red_threshold).alias("red_windows"),
            F.max("value").alias("peak"),
            F.sum("calls").alias("calls"),
        )
        .drop("run")
    )
