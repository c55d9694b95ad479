"""Exploratory analysis of valid trips. Percentiles are exact except in ``approx_*`` queries."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import exploration
from spokewise.queries.inputs import read_trips, summarise_trips
from spokewise.session import create_scratch_dir
from spokewise.trips.features import DISTANCE_COLUMN, TARGET_COLUMN

_GROUPS = ["member_casual", "rideable_type"]
_NUMBERS = [TARGET_COLUMN, DISTANCE_COLUMN, "hora", "dia_semana"]


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the target, the features and the diagnostic speed."""
    return summarise_trips(spark, data_dir, exploration.feature_summary, *_NUMBERS)


def duration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and duration statistics by rider type and by bike type."""
    return summarise_trips(
        spark, data_dir, exploration.duration_by_category, *_GROUPS, TARGET_COLUMN
    )


def duration_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and duration statistics by start station."""
    summary_fn = exploration.duration_by_station
    return summarise_trips(
        spark, data_dir, summary_fn, "start_station_id", TARGET_COLUMN
    )


def rider_bike_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median duration and distance by rider type, pivoted on bike type."""
    summary_fn = exploration.rider_bike_pivots
    return summarise_trips(
        spark, data_dir, summary_fn, *_GROUPS, TARGET_COLUMN, DISTANCE_COLUMN
    )


def duration_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled box plot statistics for duration by rider and bike type."""
    return summarise_trips(
        spark, data_dir, exploration.box_stats, *_GROUPS, TARGET_COLUMN
    )


def speed_by_bike_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median implied speed by bike type."""
    summary_fn = exploration.speed_by_bike_type
    return summarise_trips(
        spark, data_dir, summary_fn, "rideable_type", TARGET_COLUMN, DISTANCE_COLUMN
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and median duration by hour of day."""
    return summarise_trips(
        spark, data_dir, exploration.hourly_profile, "hora", TARGET_COLUMN
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily trip counts and median duration by day of week."""
    summary_fn = exploration.weekday_profile
    return summarise_trips(
        spark, data_dir, summary_fn, "started_at", "dia_semana", TARGET_COLUMN
    )


def weekend_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip counts and median duration between weekends and weekdays."""
    return summarise_trips(
        spark, data_dir, exploration.weekend_contrast, "es_finde", TARGET_COLUMN
    )


def distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise straight-line distance, including the share of zero-distance trips."""
    return summarise_trips(
        spark, data_dir, exploration.distance_summary, DISTANCE_COLUMN
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in one-minute duration bins up to an hour, with the share of longer trips."""
    return exploration.duration_histogram(read_trips(spark, data_dir))


def log_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of log duration with 60 equal-width bins over its observed range."""
    return summarise_trips(
        spark, data_dir, exploration.log_duration_histogram, TARGET_COLUMN
    )


def duration_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewness and kurtosis of duration and log duration."""
    return exploration.duration_shape(read_trips(spark, data_dir))


def duration_distance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson, Spearman and log-scale Pearson correlations of duration with distance."""
    summary_fn = exploration.duration_distance_correlation
    return summarise_trips(spark, data_dir, summary_fn, TARGET_COLUMN, DISTANCE_COLUMN)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson and Spearman correlations among duration, distance, hour and day of week."""
    return summarise_trips(spark, data_dir, exploration.correlation_matrix, *_NUMBERS)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 5,000 trips for the distance-duration plot."""
    return exploration.scatter_sample(read_trips(spark, data_dir))


def duration_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median duration by log-spaced distance band."""
    return summarise_trips(
        spark, data_dir, exploration.distance_bands, TARGET_COLUMN, DISTANCE_COLUMN
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration percentiles by rider and bike type in a single scan."""
    return exploration.sketched_percentiles(read_trips(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploration report and return all its metrics in long format."""
    out_dir = create_scratch_dir(spark, "exploration")
    return exploration.write_exploration_report(read_trips(spark, data_dir), out_dir)
