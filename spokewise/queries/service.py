"""Health monitoring queries for the prediction service."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import dashboard, service
from spokewise.plans.incidents import detect_incidents
from spokewise.plans.shift_alarm import shift_alarm
from spokewise.sources.tables import read_table


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly throughput, error ratio and totals from counters that reset on restart."""
    return dashboard.hourly_throughput(read_table(spark, data_dir, "metric_samples"))


def scraped_histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of latency and predicted minutes from scraped histograms."""
    return dashboard.hourly_quantiles(read_table(spark, data_dir, "metric_samples"))


def predictions_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prediction counts, latency and predicted minutes by served version and result."""
    return service.by_result(read_table(spark, data_dir, "serving_log"))


def throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, error ratio and the running total in five-minute windows."""
    return service.throughput(read_table(spark, data_dir, "serving_log"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact hourly p50 and p95 latency of successful calls."""
    return service.latency_percentiles(read_table(spark, data_dir, "serving_log"))


def predicted_minutes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact hourly p50 and p90 of predicted minutes for each model."""
    return service.predicted_percentiles(read_table(spark, data_dir, "serving_log"))


def predicted_minutes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of predicted minutes for each model."""
    return service.predicted_histogram(read_table(spark, data_dir, "serving_log"))


def served_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served model version with the champion as of serving time."""
    alias_moves = read_table(spark, data_dir, "alias_moves")
    return service.version_audit(
        read_table(spark, data_dir, "serving_log"), alias_moves
    )


def prediction_shift_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sustained shifts of predicted minutes outside their usual range, per model and hour."""
    return shift_alarm(read_table(spark, data_dir, "serving_log"))


def service_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when error ratio or p95 latency reached warning (orange) or critical (red)."""
    return detect_incidents(read_table(spark, data_dir, "serving_log"))
