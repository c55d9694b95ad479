"""Model history reports: hyperparameter searches, model cards, drift and retraining triggers."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import month_start
from spokewise.functions.values import finite_or_null, is_finite
from spokewise.models.registry import CHAMPION, alias_versions, run_sort_key, valid_mae
from spokewise.operators.reshape import union_by_name, with_running_total
from spokewise.operators.staging import settle
from spokewise.plans.drift import ALERT_SHARE
from spokewise.plans.drift_check import FRACTION_METRIC
from spokewise.plans.promotion import MARGIN, improvement, best_runs_per_search
from spokewise.sources.tables import write_table

log = logging.getLogger(__name__)

MAX_LOGGED_MODELS = 50


def leaderboard(model_runs: DataFrame) -> DataFrame:
    """Rank each search's runs by MAE. Window partition size is bounded by the search grid."""
    valid_runs = model_runs.where(
        F.col("search_group").isNotNull() & valid_mae().isNotNull()
    )
    search_window = Window.partitionBy("model_name", "search_group").orderBy(
        run_sort_key()
    )
    return valid_runs.select(
        "model_version",
        "model_name",
        "search_group",
        F.row_number().over(search_window).alias("place"),
        "trial",
        "model_family",
        "params.alpha",
        "params.max_iter",
        "params.learning_rate",
        "mae_min",
        finite_or_null("rmse_min"),
        finite_or_null("r2_log"),
    )


def model_cards(model_runs: DataFrame, alias_moves: DataFrame) -> DataFrame:
    """Return the best run per family and the champion's split for each model with a champion.

    If a model has no comparable runs, only its champion's run is returned.
    """
    metric_cols = ["mae_min", "mediana_error_min", "rmse_min", "r2_log"]
    split_cols = ["corte_temporal", "n_train", "n_test"]
    run_struct = F.struct(
        "model_version", "model_family", *map(finite_or_null, metric_cols)
    )
    champions = (
        alias_versions(alias_moves, CHAMPION)
        .join(model_runs.drop("model_name"), "model_version")
        .select("model_name", run_struct.alias("champion"), *split_cols)
    )
    is_challenger = F.expr("model_version != champion.model_version")
    best_runs = (
        model_runs.where(valid_mae().isNotNull() & (F.col("model_family") != ""))
        .join(champions.select("model_name", "champion"), "model_name")
        .groupBy("model_name", "model_family")
        .agg(
            F.min_by(
                run_struct, F.struct("mae_min", is_challenger, "model_version")
            ).alias("best")
        )
    )
    cards = champions.join(best_runs.select("model_name", "best"), "model_name", "left")
    return cards.withColumn("run", F.coalesce("best", "champion")).selectExpr(
        "model_name",
        "run.model_version",
        "run.model_family",
        f"if(run.model_version = champion.model_version, '{CHAMPION}', run.model_family) AS label",
        *[f"run.{name}" for name in metric_cols],
        "champion.model_version AS champion_version",
        *split_cols,
    )


def write_model_cards(
    model_runs: DataFrame, alias_moves: DataFrame, out_dir: str
) -> DataFrame:
    """Write the ``cards`` table and a ``skipped`` table listing models without a champion."""
    cards = write_table(model_cards(model_runs, alias_moves), f"{out_dir}/cards")
    all_models = union_by_name(
        df.select("model_name") for df in (model_runs, alias_moves)
    )
    skipped = settle(all_models.subtract(cards.select("model_name")))
    write_table(skipped, f"{out_dir}/skipped")
    skipped_names = sorted(row.model_name for row in skipped.take(MAX_LOGGED_MODELS))
    if skipped_names:
        log.warning("no card for lack of a champion: %s", ", ".join(skipped_names))
    return cards


def replay_promotions(model_runs: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Simulate the champion history by applying only the promotion gate to each search.

    Each decision depends on the previous one, so a model's searches are folded in order. Only
    candidates that set a new minimum MAE can be promoted, so the rest are excluded from the fold.
    """
    if margin <= 0:
        raise ValueError("the margin must be positive")
    model_window = Window.partitionBy("model_name").orderBy(
        "last_run.registered_at", "highest_version"
    )
    preceding_window = model_window.rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        best_runs_per_search(model_runs)
        .where("best IS NOT NULL")
        .select(
            "model_name",
            F.row_number().over(model_window).alias("step"),
            "search_group",
            F.col("best.model_version").alias("candidate_version"),
            F.col("best.mae_min").alias("candidate_mae"),
            F.min("best.mae_min").over(preceding_window).alias("lowest_before"),
        )
    )

    def append_if_promoted(acc: Column, candidate: Column) -> Column:
        gain = improvement(
            F.element_at(acc, -1)["candidate_mae"], candidate["candidate_mae"]
        )
        return F.when(gain >= margin, F.array_append(acc, candidate)).otherwise(acc)

    candidates = F.sort_array(
        F.collect_list(F.struct("step", "candidate_version", "candidate_mae"))
    )
    champion_history = (
        steps.where("step = 1 OR candidate_mae < lowest_before")
        .groupBy("model_name")
        .agg(
            F.aggregate(candidates, F.array(candidates[0]), append_if_promoted).alias(
                "reigns"
            )
        )
    )
    champion = F.expr("try_element_at(filter(reigns, reign -> reign.step < step), -1)")
    gain = improvement(F.col("champion.candidate_mae"), F.col("candidate_mae"))
    is_promoted = (F.col("step") == 1) | F.coalesce(gain >= margin, F.lit(False))
    champion_before = F.col("champion.candidate_version")
    return (
        steps.join(champion_history, "model_name")
        .withColumn("champion", champion)
        .select(
            *steps.drop("lowest_before").columns,
            champion_before.alias("champion_before"),
            gain.alias("improvement"),
            is_promoted.alias("promoted"),
            F.when(is_promoted, F.col("candidate_version"))
            .otherwise(champion_before)
            .alias("champion_after"),
        )
    )


def drift_trend(drift_log: DataFrame) -> DataFrame:
    """Aggregate each drift metric by month and add the mean of the previous month with data."""
    series_keys = ["model_name", "metric"]
    readings = drift_log.where(is_finite("reading"))
    monthly_stats = (
        readings.select(*series_keys, "check_id", "checked_at", "reading")
        .distinct()
        .groupBy(*series_keys, month_start("checked_at").alias("check_month"))
        .agg(
            F.count("*").alias("checks"),
            F.avg("reading").alias("mean_reading"),
            F.max("reading").alias("max_reading"),
            F.max_by("reading", F.struct("checked_at", "check_id")).alias(
                "last_reading"
            ),
        )
    )
    previous_mean = F.lag("mean_reading").over(
        Window.partitionBy(*series_keys).orderBy("check_month")
    )
    return monthly_stats.withColumn("previous_mean", previous_mean)


def retraining_triggers(
    model_runs: DataFrame, drift_log: DataFrame, rides: DataFrame
) -> DataFrame:
    """Flag models for retraining after a drift alert or a new file. Model age is not a trigger."""
    last_trainings = model_runs.groupBy("model_name").agg(
        F.max("registered_at").alias("time")
    )
    file_arrivals = rides.groupBy("source_file").agg(
        F.min("delivered_at").alias("time")
    )
    events = settle(
        union_by_name(
            [
                last_trainings.selectExpr("*", "0 AS files"),
                file_arrivals.selectExpr("time", "1 AS files"),
            ]
        )
    )
    total_files = events.agg(F.sum("files")).scalar()
    models = (
        with_running_total(events, "time", "files", "known_files")
        .where("model_name IS NOT NULL")
        .withColumn("new_files", total_files - F.col("known_files"))
    )
    latest_checks = (
        drift_log.where((F.col("metric") == FRACTION_METRIC) & is_finite("reading"))
        .groupBy("model_name")
        .agg(F.max(F.struct("checked_at", "check_id", "reading")).alias("last"))
    )
    drift_alert_sql = (
        f"coalesce(last.reading >= {ALERT_SHARE}D AND last.checked_at > time, false)"
    )
    return models.join(latest_checks, "model_name", "left").selectExpr(
        "model_name",
        "time AS last_trained",
        "last.checked_at AS last_checked",
        "last.reading AS last_fraction",
        f"{drift_alert_sql} AS by_drift",
        "new_files",
        f"{drift_alert_sql} OR new_files > 0 AS retrain",
    )
