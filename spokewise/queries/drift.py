"""Data drift queries. Unless noted otherwise, the latest 20% of trips are compared with the rest."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators.staging import cached
from spokewise.plans import drift
from spokewise.plans.drift_check import (
    run_drift_check,
    check_incoming_drift,
    write_visual_report,
)
from spokewise.plans.scoring import requested_trips
from spokewise.queries.inputs import (
    read_calls,
    read_split,
    read_trips,
    summarise_split,
    summarise_trips,
)
from spokewise.session import create_scratch_dir
from spokewise.sources import csv_files
from spokewise.sources.tables import read_table
from spokewise.trips.features import (
    CATEGORICAL_FEATURES,
    DISTANCE_COLUMN,
    MODEL_INPUTS,
    TARGET_COLUMN,
    prepare_modelling_trips,
)

# Columns monitored in incoming files. Only some providers report the battery level.
_INCOMING = drift.DriftConfig(
    numeric=[TARGET_COLUMN, DISTANCE_COLUMN, "battery_pct"],
    categorical=["member_casual", "rideable_type", "start_station_id", "es_finde"],
    psi_bins=16,
    jensen_shannon_bins=32,
)


def _compare_train_test(
    spark: SparkSession,
    data_dir: str,
    measure: Callable[[DataFrame], DataFrame],
    *columns: str
) -> DataFrame:
    return summarise_split(
        spark,
        data_dir,
        lambda split: measure(drift.samples_from_split(split)),
        *columns
    )


def drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per-column and overall drift by comparing effect sizes with calibrated thresholds."""
    check = partial(run_drift_check, out_dir=create_scratch_dir(spark, "drift"))
    return _compare_train_test(
        spark,
        data_dir,
        lambda samples: check(samples).verdict,
        *drift.MONITORED_COLUMNS
    )


def drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of duration and distance, with decile bins."""
    return _compare_train_test(spark, data_dir, drift.psi_bins, *drift.NUMERIC_COLUMNS)


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon divergence of duration and distance."""
    return _compare_train_test(
        spark, data_dir, drift.jensen_shannon, *drift.NUMERIC_COLUMNS
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic and both medians for duration and distance."""
    return _compare_train_test(
        spark, data_dir, drift.kolmogorov_smirnov, *drift.NUMERIC_COLUMNS
    )


def drift_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of rider type, bike type, hour and day of week."""
    return _compare_train_test(
        spark, data_dir, drift.category_mix, *CATEGORICAL_FEATURES
    )


def drift_cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V and the chi-square test for each categorical column."""
    return _compare_train_test(
        spark, data_dir, drift.category_tests, *CATEGORICAL_FEATURES
    )


def drift_noise_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI and KS for 30 random 50/50 splits of the training trips."""
    return _compare_train_test(
        spark, data_dir, drift.noise_baseline, *drift.NUMERIC_COLUMNS
    )


def drift_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the trips."""
    return summarise_trips(
        spark, data_dir, drift.between_months, "started_at", *drift.MONITORED_COLUMNS
    )


def drift_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in trip duration for each start station."""
    return _compare_train_test(
        spark, data_dir, drift.by_station, "start_station_id", TARGET_COLUMN
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trips in prediction requests with the training trips."""
    check = partial(
        drift.request_drift, requested=requested_trips(read_calls(spark, data_dir))
    )
    return summarise_split(
        spark, data_dir, lambda split: check(split.train), *MODEL_INPUTS
    )


def approx_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PSI and KS for frequent checks on tables too large to cache."""
    return drift.estimate_drift_scores(read_split(spark, data_dir))


def drift_visual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the HTML drift report and return the distributions it shows."""
    write_report = partial(
        write_visual_report, out_dir=create_scratch_dir(spark, "drift-page")
    )
    return _compare_train_test(spark, data_dir, write_report, *drift.MONITORED_COLUMNS)


def drift_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trips in incoming CSV files with all existing trips before accepting the files."""
    lines = read_table(spark, data_dir, "csv_lines")
    with cached(csv_files.parse_lines(lines, csv_files.read_headers(lines))) as parsed:
        reference = read_trips(spark, data_dir)
        incoming = prepare_modelling_trips(csv_files.get_valid_trips(parsed))
        result = check_incoming_drift(
            reference, incoming, create_scratch_dir(spark, "drift"), watchlist=_INCOMING
        )
    return result.columns.select(
        "column_name",
        "effect",
        "jensen_shannon",
        "drift",
        "n_referencia",
        "n_actual",
        "status",
    )
