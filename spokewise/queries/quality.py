"""Data quality queries for the raw rides."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import quality
from spokewise.queries.inputs import read_rides
from spokewise.session import create_scratch_dir


def raw_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw rides: row count, time range, duplicate IDs and rows, and missing values."""
    return quality.fact_sheet(read_rides(spark, data_dir))


def raw_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw contract check results for each delivery."""
    return quality.raw_contract_report(read_rides(spark, data_dir))


def clean_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean contract check results for each delivery after cleaning."""
    return quality.clean_contract_report(read_rides(spark, data_dir))


def contract_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that violates the raw contract."""
    return quality.raw_failure_cases(read_rides(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows dropped by each cleaning rule and summarise the remaining rows, per delivery."""
    return quality.cleaning_report(read_rides(spark, data_dir))


def cleaning_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each combination of cleaning rules."""
    return quality.rule_overlap(read_rides(spark, data_dir))


def repeated_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ride IDs, distinguishing exact duplicates and redeliveries from conflicts."""
    return quality.repeated_ids(read_rides(spark, data_dir))


def delivery_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity-check timestamps by testing whether each delivery's peak hour is in the daytime."""
    return quality.clock_check(read_rides(spark, data_dir))


def delivery_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed date coverage of each delivery by month."""
    return quality.month_coverage(read_rides(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns by number of missing values."""
    return quality.null_counts(read_rides(spark, data_dir))


def coordinate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the raw coordinates to help detect invalid values."""
    return quality.coordinate_summary(read_rides(spark, data_dir))


def destination_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by null pattern across the four destination columns."""
    return quality.destination_null_patterns(read_rides(spark, data_dir))


def incomplete_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-destination rate by bike type and by rider type."""
    return quality.incomplete_rates(read_rides(spark, data_dir))


def duration_percentile_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of the raw durations, including the minimum and maximum."""
    return quality.duration_ladder(read_rides(spark, data_dir))


def suspicious_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips whose duration is negative, under a minute, over an hour or over a day."""
    return quality.suspicious_durations(read_rides(spark, data_dir))


def round_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare genuine round trips with rentals aborted at the start station."""
    return quality.round_trips(read_rides(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full data quality report and return all its metrics in long format."""
    return quality.write_quality_report(
        read_rides(spark, data_dir), create_scratch_dir(spark, "quality")
    )
