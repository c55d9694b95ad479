"""The nightly flow: publish deliveries, summarise features, check drift, train, mark a candidate.

    <flow>/published        the cleaned table
    <flow>/drift            drift reports and their history
    <flow>/registry         models, runs and aliases
    <flow>/runs/<run id>    checkpoints of completed stages

The run id is a fingerprint of the published batches, the rules and contracts used to validate them,
the trials and the stage source code. A rerun with all of these unchanged resumes from the
checkpoints under that id and skips completed stages; any change produces a new id with no
checkpoints.

The flow never promotes its candidate model, so bad data cannot reach production without review.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.fingerprints import code_of, fingerprint
from spokewise.models.registry import DEFAULT_MODEL, Registry
from spokewise.operators.quantiles import quantiles
from spokewise.operators.staging import run_in_parallel
from spokewise.plans import drift
from spokewise.plans.drift_check import run_drift_check
from spokewise.plans.publishing import (
    validation_fingerprint,
    publish_deliveries,
    build_inventory,
)
from spokewise.plans.search import TRIALS, Search, Trial
from spokewise.plans.stages import StageCheckpoints
from spokewise.sources.published import PublishedTable
from spokewise.sources.tables import records_to_df
from spokewise.trips.cleaning import CLEANING_RULES
from spokewise.trips.features import (
    DISTANCE_COLUMN,
    MODEL_INPUTS,
    TARGET_COLUMN,
    with_features,
)
from spokewise.trips.split import Split, split_in_time

log = logging.getLogger(__name__)

SUMMARY = {
    "n_filas": "bigint",
    "distancia_mediana_km": "double",
    "n_train": "bigint",
    "corte_temporal": "timestamp_ntz",
    "drift_alerta": "boolean",
    "n_configuraciones": "int",
    "candidate_trial": "int",
    "candidate_family": "string",
    "candidate_mae_min": "double",
    "runs_logged": "bigint",
}
STATE = {
    "run_no": "int",
    "live_deliveries": "bigint",
    "n_filas": "bigint",
    "live_minutes": "double",
    "n_train": "bigint",
    "mae_min": "double",
    "rebuilt": "boolean",
    "runs_logged": "bigint",
}

# Source paths that the stages downstream of publishing depend on.
_STAGE_CODE = ["functions", "models", "operators", "trips"]
_STAGE_CODE += [
    "plans/drift.py",
    "plans/drift_check.py",
    "plans/flow.py",
    "plans/search.py",
]


@dataclass(frozen=True)
class _FlowRun:
    live_deliveries: int
    stages: StageCheckpoints
    search: Search
    rebuilt: bool


def _run_id(table: PublishedTable, *settings: object) -> tuple[str, int]:
    """Return the run id and the number of live batches it covers."""
    batches = table.live_batches()
    batch_signature = tuple(
        batches.agg(F.count("*"), F.bit_xor(F.xxhash64(*batches.columns))).first()
    )
    return (
        f"flow-{fingerprint(batch_signature, settings, code_of(*_STAGE_CODE))}",
        batch_signature[0],
    )


def _compute_totals(trips: DataFrame) -> dict:
    row_count, total_minutes = trips.agg(F.count("*"), F.sum(TARGET_COLUMN)).first()
    return {"n_filas": row_count, "live_minutes": total_minutes or 0.0}


def _summarise_features(trips: DataFrame) -> dict:
    summary = quantiles(
        trips, [], DISTANCE_COLUMN, {"distancia_mediana_km": 0.5}, count="n_filas"
    )
    return summary.first().asDict()


def _check_drift(split: Split, out_dir: str, model_name: str) -> dict:
    check = run_drift_check(
        drift.samples_from_split(split), out_dir, model_name, min_trips=1
    )
    return {"drift_alerta": check.status == drift.Status.ALERT}


def _rank_trials(search: Search) -> list[dict]:
    return [
        run.asDict()
        for run in search.mark_candidate().orderBy("mae_min", "trial").collect()
    ]


def _run_stages(
    rides: DataFrame,
    flow_dir: str,
    model_name: str,
    trials: Sequence[Trial],
    rules: Mapping,
    inventory: DataFrame | None = None,
) -> _FlowRun:
    spark = rides.sparkSession
    table_dir = f"{flow_dir}/published"
    table = publish_deliveries(
        rides, table_dir, recheck=True, rules=rules, inventory=inventory
    )
    run_id, live_deliveries = _run_id(
        table, model_name, tuple(trials), validation_fingerprint(rules)
    )
    stages = StageCheckpoints(spark, f"{flow_dir}/runs/{run_id}")
    search = Search(
        Registry(spark, f"{flow_dir}/registry"), model_name, trials, run_id, run_id
    )

    def check_and_train() -> list[dict]:
        uncached_split = split_in_time(with_features(table.read()))
        if not uncached_split.n_train:
            log.warning(
                "no delivery has passed both contracts: there is nothing to train on"
            )
            stages.run("totals", partial(_compute_totals, uncached_split.trips))
            return []
        with uncached_split.holding([*MODEL_INPUTS, TARGET_COLUMN]) as split:
            checks = {
                "totals": partial(_compute_totals, split.trips),
                "features": partial(_summarise_features, split.trips),
                "drift": partial(_check_drift, split, f"{flow_dir}/drift", model_name),
            }
            run_in_parallel(
                spark, [partial(stages.run, *stage) for stage in checks.items()]
            )
            search.train(split, search.unfinished())
        return _rank_trials(search)

    rebuilt = not stages.is_finished("results")
    stages.run("results", check_and_train)
    return _FlowRun(live_deliveries, stages, search, rebuilt)


def run_flow(
    rides: DataFrame,
    flow_dir: str,
    model_name: str = DEFAULT_MODEL,
    trials: Sequence[Trial] = TRIALS,
    rules: Mapping[str, str] = CLEANING_RULES,
) -> DataFrame:
    """Run or resume the flow. Return a one-row summary, or no rows if nothing is published yet.

    If ``rides`` was read using ``with_input_file``, change detection reads only new or changed files.
    """
    run = _run_stages(rides, flow_dir, model_name, trials, rules)
    results = run.stages.result("results")
    if not results:
        return records_to_df(rides.sparkSession, [], SUMMARY)
    best_trial = results[0]
    summary = {
        **run.stages.result("features"),
        **run.stages.result("drift"),
        "n_train": best_trial["n_train"],
        "corte_temporal": best_trial["corte_temporal"],
        "n_configuraciones": len(results),
        "candidate_trial": best_trial["trial"],
        "candidate_family": best_trial["model_family"],
        "candidate_mae_min": best_trial["mae_min"],
    }
    summary_columns = {
        name: F.lit(value).cast(SUMMARY[name]) for name, value in summary.items()
    }
    run_count_df = run.search.runs().agg(F.count("*").alias("runs_logged"))
    return run_count_df.withColumns(summary_columns).select(*SUMMARY)


def run_flow_per_rule_set(
    rides: DataFrame,
    flow_dir: str,
    rule_sets: Sequence[Mapping[str, str]],
    trials: Sequence[Trial],
) -> DataFrame:
    """Run the flow for each set of cleaning rules in order and return the state after each run."""
    states = []
    inventory = build_inventory(rides, f"{flow_dir}/published")
    for run_no, rules in enumerate(rule_sets, start=1):
        run = _run_stages(rides, flow_dir, DEFAULT_MODEL, trials, rules, inventory)
        best_trial = next(
            iter(run.stages.result("results")), {"n_train": 0, "mae_min": None}
        )
        state = {
            "run_no": run_no,
            "live_deliveries": run.live_deliveries,
            **run.stages.result("totals"),
            "rebuilt": run.rebuilt,
            "runs_logged": run.search.registry.runs().count(),
        }
        states.append(best_trial | state)
    return records_to_df(rides.sparkSession, states, STATE)
