"""Model alias updates: candidate selection, the promotion gate and rollbacks.

Functions that take DataFrames only compute decisions from the run table and the alias history.
Functions that take a registry also apply them, to all its models or to a single one.
"""

from datetime import datetime
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import moment
from spokewise.models.registry import (
    CANDIDATE,
    CHAMPION,
    Registry,
    alias_versions,
    current_aliases,
    run_sort_key,
    valid_mae,
)
from spokewise.operators.reshape import join_summaries, union_by_name
from spokewise.operators.staging import settle
from spokewise.sources.tables import append_rows

# Changing the model in production has a cost, so a candidate must be clearly better.
MARGIN = 0.02
TIE_TOLERANCE = 1e-9


class GateStatus(IntEnum):
    """Result of the promotion gate, also used as the command's exit code."""

    PROMOTED = 0
    KEPT = 1
    UNDECIDABLE = 2


def improvement(champion_mae: Column, candidate_mae: Column) -> Column:
    """Return the candidate's relative MAE reduction, or null if the champion's MAE is null or 0."""
    return F.try_divide(champion_mae - candidate_mae, champion_mae)


def _outcome(margin: float) -> Column:
    """Return a struct of outcome, status and reason for the first matching promotion rule."""
    promoted, kept, undecidable = GateStatus
    rules = [
        (
            "candidate_version IS NULL",
            "no_candidate",
            undecidable,
            "no candidate is marked",
        ),
        (
            "candidate_mae IS NULL",
            "no_metric",
            undecidable,
            "the candidate has no usable MAE",
        ),
        (
            "champion_mae IS NULL",
            "no_champion",
            promoted,
            "there is no measured champion to beat",
        ),
        ("champion_mae = 0", "unbeatable", kept, "the champion makes no error"),
        (
            f"improvement >= {margin}D",
            "improved",
            promoted,
            f"better by {margin:.1%} or more",
        ),
        (
            "improvement > 0",
            "below_margin",
            kept,
            f"better, but by less than {margin:.1%}",
        ),
        (
            f"improvement >= -{TIE_TOLERANCE}D",
            "tie",
            kept,
            "equal: likely the same model again",
        ),
        ("true", "worse", kept, "the candidate is worse than the champion"),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{outcome}' outcome, {status.value} status, '{reason}' reason)"
        for condition, outcome, status, reason in rules
    )
    return F.expr(f"CASE {when_clauses} END")


def decide_promotions(
    model_runs: DataFrame, alias_moves: DataFrame, margin: float = MARGIN
) -> DataFrame:
    """Decide whether each known model's candidate should replace its champion, with the reason."""
    run_metrics = model_runs.select("model_version", valid_mae().alias("mae"))
    aliases = current_aliases(alias_moves).join(run_metrics, "model_version", "left")
    pivot_exprs = [
        F.max(F.when(F.col("alias_name") == alias, F.col(column))).alias(
            f"{alias}_{suffix}"
        )
        for suffix, column in (("version", "model_version"), ("mae", "mae"))
        for alias in (CANDIDATE, CHAMPION)
    ]
    models = (
        union_by_name([aliases, model_runs.select("model_name")])
        .groupBy("model_name")
        .agg(*pivot_exprs)
    )
    gain = improvement(F.col("champion_mae"), F.col("candidate_mae"))
    comparisons = models.withColumn("improvement", gain)
    return comparisons.withColumn("decision", _outcome(margin)).select(
        *comparisons.columns, "decision.*"
    )


def _filter_by_model(df: DataFrame, model_name: str | None) -> DataFrame:
    return df if model_name is None else df.where(F.col("model_name") == model_name)


def _set_alias(registry: Registry, alias: str, df: DataFrame, version: str) -> None:
    targets = df.selectExpr(
        "model_name", f"'{alias}' AS alias_name", f"{version} model_version"
    )
    registry.move_aliases(targets)


def _with_updated_champion(registry: Registry, decisions: DataFrame) -> DataFrame:
    champions = registry.aliases().where(F.col("alias_name") == CHAMPION)
    updated_champions = champions.selectExpr(
        "model_name", "model_version AS champion_after"
    )
    return decisions.join(updated_champions, "model_name", "left")


def promote(
    registry: Registry,
    model_name: str | None = None,
    margin: float = MARGIN,
    dry_run: bool = False,
    trigger: str = "manual",
) -> DataFrame:
    """Run the promotion gate, record decisions and update champions. A dry run writes nothing."""
    decisions = settle(
        _filter_by_model(
            decide_promotions(registry.runs(), registry.moves(), margin), model_name
        )
    )
    if dry_run:
        return decisions.withColumn("champion_after", F.col("champion_version"))
    audit_records = decisions.withColumns(
        {"trigger": F.lit(trigger), "decided_at": moment(datetime.now())}
    )
    append_rows(audit_records, f"{registry.root}/decisions", dict(audit_records.dtypes))
    promoted = decisions.where(F.col("status") == GateStatus.PROMOTED.value)
    _set_alias(registry, CHAMPION, promoted, "candidate_version")
    return _with_updated_champion(registry, decisions)


def best_runs_per_search(model_runs: DataFrame) -> DataFrame:
    """Return each search's ``best`` run (see ``run_sort_key``) and its chronological sort keys."""
    return (
        model_runs.where("search_group IS NOT NULL")
        .groupBy("model_name", "search_group")
        .agg(
            F.min(run_sort_key()).alias("best"),
            F.max(F.struct("registered_at", "model_version")).alias("last_run"),
            F.max("model_version").alias("highest_version"),
        )
    )


def mark_candidates(registry: Registry, model_name: str | None = None) -> DataFrame:
    """Set each model's candidate alias to the best run of its latest search, if there is one.

    Returns all aliases, each with its previous version.
    """
    previous_aliases = current_aliases(registry.moves())
    previous_aliases = settle(
        previous_aliases.withColumnRenamed("model_version", "previous_version")
    )
    candidates = (
        best_runs_per_search(_filter_by_model(registry.runs(), model_name))
        .groupBy("model_name")
        .agg(F.max_by("best.model_version", "last_run").alias("winner"))
    )
    _set_alias(registry, CANDIDATE, candidates.where("winner IS NOT NULL"), "winner")
    aliases = join_summaries(
        ["model_name", "alias_name"], registry.aliases(), previous_aliases
    )
    return aliases.withColumn(
        "changed", F.expr("NOT model_version <=> previous_version")
    )


def previous_champions(model_runs: DataFrame, alias_moves: DataFrame) -> DataFrame:
    """Return each champion and the latest other version that held the alias and still exists."""
    champions = alias_versions(alias_moves, CHAMPION)
    champions = champions.withColumnRenamed("model_version", "current_version")
    earlier_moves = (
        alias_moves.where(F.col("alias_name") == CHAMPION)
        .join(model_runs, "model_version", "left_semi")
        .join(champions, "model_name")
        .where("model_version != current_version")
    )
    previous_versions = current_aliases(earlier_moves).selectExpr(
        "model_name", "model_version previous_version"
    )
    return join_summaries(["model_name"], champions, previous_versions)


def roll_back(
    registry: Registry, model_name: str | None = None, version: int | None = None
) -> DataFrame:
    """Roll back champions to their previous versions, or one model's champion to ``version``."""
    plan = _filter_by_model(
        previous_champions(registry.runs(), registry.moves()), model_name
    )
    if version is not None:
        if model_name is None:
            raise ValueError("a version needs the name of its model")
        target_run = _filter_by_model(registry.runs(), model_name).where(
            F.col("model_version") == version
        )
        if target_run.isEmpty():
            raise ValueError(f"model {model_name} has no version {version}")
        target_run = target_run.selectExpr(
            "model_name", "model_version AS previous_version"
        )
        plan = join_summaries(["model_name"], plan.drop("previous_version"), target_run)
    plan = settle(plan.withColumn("rolled_back", F.col("previous_version").isNotNull()))
    _set_alias(registry, CHAMPION, plan.where("rolled_back"), "previous_version")
    return _with_updated_champion(registry, plan)
