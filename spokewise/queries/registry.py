"""Model registry queries. Alias updates apply to a scratch registry restored from the tables."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.models.registry import Registry
from spokewise.plans import history, promotion
from spokewise.session import create_scratch_dir
from spokewise.sources.tables import read_table


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _restore_registry(spark: SparkSession, data_dir: str) -> Registry:
    registry = Registry(spark, create_scratch_dir(spark, "registry"))
    registry.import_history(*_read_tables(spark, data_dir, "model_runs", "alias_moves"))
    return registry


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each candidate whose MAE is at least 2% lower than the current champion's."""
    return promotion.promote(_restore_registry(spark, data_dir)).drop("reason")


def mark_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each model's candidate alias to the best run of its latest hyperparameter search."""
    return promotion.mark_candidates(_restore_registry(spark, data_dir))


def rollback_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back each champion alias to the most recent previous champion that still exists."""
    return promotion.roll_back(_restore_registry(spark, data_dir))


def search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs and their hyperparameters, ranked by MAE within each search."""
    return history.leaderboard(read_table(spark, data_dir, "model_runs"))


def model_card_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write model cards and return each model's best run per family, with the champion labelled."""
    runs, alias_moves = _read_tables(spark, data_dir, "model_runs", "alias_moves")
    return history.write_model_cards(
        runs, alias_moves, create_scratch_dir(spark, "cards")
    )


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the champion after each search using only the 2% promotion threshold."""
    return history.replay_promotions(read_table(spark, data_dir, "model_runs"))


def drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each logged drift metric by month."""
    return history.drift_trend(read_table(spark, data_dir, "drift_log"))


def retraining_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag models that need retraining because of a drift alert or a new monthly file."""
    return history.retraining_triggers(
        *_read_tables(spark, data_dir, "model_runs", "drift_log", "rides")
    )
