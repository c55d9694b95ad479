"""Data preparation: ingestion, cleaning, feature engineering and the temporal train/test split."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import publishing
from spokewise.queries.inputs import read_rides, read_split, read_trips
from spokewise.session import create_scratch_dir
from spokewise.sources import csv_files
from spokewise.sources.tables import read_table
from spokewise.trips.cleaning import clean
from spokewise.trips.features import TARGET_COLUMN, select_feature_columns
from spokewise.trips.split import approximate_cutoff


def file_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the columns or types of each CSV file."""
    lines = read_table(spark, data_dir, "csv_lines")
    headers = csv_files.read_headers(lines)
    return csv_files.build_schema_report(csv_files.parse_lines(lines, headers), headers)


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines into typed trip records and quarantine lines that cannot be parsed."""
    lines = read_table(spark, data_dir, "csv_lines")
    return publishing.load_lines(lines, create_scratch_dir(spark, "load"))


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV files that pass the raw and clean contracts and return each file's status."""
    lines = read_table(spark, data_dir, "csv_lines")
    return publishing.ingest_lines(lines, create_scratch_dir(spark, "ingest"))


def publish_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid delivery of each file and return each delivery's status."""
    rides = read_rides(spark, data_dir)
    table_dir = create_scratch_dir(spark, "published")
    return publishing.delivery_statuses(publishing.publish_deliveries(rides, table_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add durations and drop rides with no destination, rides over 24 hours and false starts."""
    return clean(read_rides(spark, data_dir))


def build_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and the time and distance features for each valid trip."""
    return select_feature_columns(read_trips(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid trip as train or test using an exact 80/20 temporal split."""
    split = read_split(spark, data_dir)
    return (
        split.labelled()
        .select("ride_id", "started_at", TARGET_COLUMN, "side")
        .withColumns(split.facts)
    )


def approx_temporal_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cutoff timestamp that splits the trips roughly 80/20 by time alone."""
    return approximate_cutoff(read_trips(spark, data_dir))
