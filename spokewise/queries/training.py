"""Queries that train and evaluate duration models on the temporal split."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokewise.models.registry import Registry
from spokewise.operators.staging import settle
from spokewise.plans import flow, modelling, retraining, search
from spokewise.queries.inputs import (
    cached_split,
    read_champions,
    read_rides,
    read_trips,
    summarise_split,
)
from spokewise.session import create_scratch_dir
from spokewise.sources.inventory import with_input_file
from spokewise.sources.tables import read_table
from spokewise.trips.cleaning import CLEANING_RULES, build_cleaning_rules
from spokewise.trips.features import MODEL_INPUTS, TARGET_COLUMN

_EXAMPLES = [*MODEL_INPUTS, TARGET_COLUMN]


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode every trip using categories learned from the training set."""
    with cached_split(spark, data_dir, "ride_id", *_EXAMPLES) as split:
        return modelling.one_hot_features(split)


def baseline_median_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a baseline that always predicts the training median."""
    return summarise_split(spark, data_dir, modelling.baseline_metrics, TARGET_COLUMN)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's coefficient in the ridge model of log duration."""
    return summarise_split(spark, data_dir, modelling.ridge_coefficients, *_EXAMPLES)


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for each of the seven ridge alpha values."""
    search_alphas = partial(modelling.ridge_search, alphas=search.ALPHAS)
    return summarise_split(spark, data_dir, search_alphas, *_EXAMPLES)


def boosted_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test trip's duration in minutes with gradient-boosted trees."""
    with cached_split(spark, data_dir, "ride_id", *_EXAMPLES) as split:
        return modelling.boosted_predictions(split)


def subgroup_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's test errors by rider and bike type."""
    return summarise_split(spark, data_dir, modelling.subgroup_errors, *_EXAMPLES)


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining against keeping the initial model."""
    return modelling.monthly_backtest(read_trips(spark, data_dir))


def champion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored champion's error on the most recent trips with its logged MAE."""
    champions = read_champions(spark, data_dir)
    runs = read_table(spark, data_dir, "model_runs")
    with cached_split(spark, data_dir, *_EXAMPLES) as split:
        return settle(modelling.champion_backtest(split.test, champions, runs))


def train_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the twenty configurations, and mark the best as candidate."""
    registry = Registry(spark, create_scratch_dir(spark, "registry"))
    return search.train_and_register(
        read_trips(spark, data_dir), search.Search(registry)
    )


def training_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly flow from raw deliveries through candidate model selection."""
    return flow.run_flow(
        with_input_file(read_rides(spark, data_dir)), create_scratch_dir(spark, "flow")
    )


def rebuild_after_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow state after one run with default cleaning rules and two with new limits."""
    changed_rules = build_cleaning_rules(max_minutes=20, false_trip_minutes=1.5)
    rides = with_input_file(read_rides(spark, data_dir))
    flow_dir = create_scratch_dir(spark, "flow")
    return flow.run_flow_per_rule_set(
        rides,
        flow_dir,
        [CLEANING_RULES, changed_rules, changed_rules],
        [search.DEFAULT_RIDGE],
    )


def retraining_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, publish the new files, retrain on them and run the promotion gate."""
    return retraining.run_cycles(
        read_rides(spark, data_dir), create_scratch_dir(spark, "cycles")
    )
