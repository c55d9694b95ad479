"""Input readers and caching helpers shared by the queries."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from spokewise.models.terms import servable_champions
from spokewise.operators.staging import cached, settle
from spokewise.sources.tables import read_table
from spokewise.trips.features import prepare_modelling_trips
from spokewise.trips.split import Split, held_split, split_in_time


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_modelling_trips(read_rides(spark, data_dir))


def read_split(spark: SparkSession, data_dir: str) -> Split:
    return split_in_time(read_trips(spark, data_dir))


def summarise_trips(
    spark: SparkSession,
    data_dir: str,
    summary_fn: Callable[[DataFrame], DataFrame],
    *columns: str
) -> DataFrame:
    """Run a multi-pass summary over the trips, caching only the required columns."""
    with cached(read_trips(spark, data_dir).select(*columns)) as trips:
        return settle(summary_fn(trips))


def cached_split(
    spark: SparkSession, data_dir: str, *columns: str
) -> AbstractContextManager[Split]:
    return held_split(read_trips(spark, data_dir), columns)


def summarise_split(
    spark: SparkSession,
    data_dir: str,
    summary_fn: Callable[[Split], DataFrame],
    *columns: str
) -> DataFrame:
    with cached_split(spark, data_dir, *columns) as split:
        return settle(summary_fn(split))


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_calls")


def read_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    alias_moves, terms = (
        read_table(spark, data_dir, name) for name in ("alias_moves", "model_terms")
    )
    return servable_champions(alias_moves, terms)
