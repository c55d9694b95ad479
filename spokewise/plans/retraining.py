"""End-to-end retraining: new files trigger training, and the promotion gate picks the champion.

    <base_dir>/published   the validated table
    <base_dir>/registry    models, runs, aliases and promotion decisions
    <base_dir>/cycles      the retraining outcome for each delivery month

A month is processed if any of its deliveries were validated since its last cycle. A rerun
without new deliveries is therefore a no-op, and an interrupted run resumes where it stopped.

Deliveries are validated independently of each other, so all new ones share the same scans. They
are still published one month at a time.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import month_start
from spokewise.models.metrics import PREDICTION, error_minutes
from spokewise.models.registry import CHAMPION, DEFAULT_MODEL, Registry
from spokewise.models.store import load_model
from spokewise.operators.staging import cached
from spokewise.plans import promotion
from spokewise.plans.publishing import validate_deliveries, publish_deliveries
from spokewise.plans.search import DEFAULT_RIDGE, Search, Trial
from spokewise.plans.stages import StageCheckpoints
from spokewise.schema import DELIVERY_SCHEMA
from spokewise.sources.published import PublishedTable
from spokewise.sources.tables import KeyedTable, records_to_df
from spokewise.trips.features import select_feature_columns, with_features
from spokewise.trips.split import Split, split_in_time

_MONTH = {"cycle_month": "date"}
_CYCLE = {
    "n_train": "bigint",
    "n_test": "bigint",
    "candidate_version": "bigint",
    "candidate_mae": "double",
    "champion_mae": "double",
    "served_mae": "double",
    "outcome": "string",
    "champion_after": "bigint",
    "load_no": "int",
}


def run_cycles(
    rides: DataFrame,
    base_dir: str,
    model_name: str = DEFAULT_MODEL,
    trial: Trial = DEFAULT_RIDGE,
) -> DataFrame:
    """Publish, retrain and run the promotion gate for each calendar month of deliveries, in order.

    Returns one row per month. Each model is trained and tested only on its month's live rows. The
    gate compares logged errors; ``served_mae``, the current champion's error on the new test set,
    is informational only. A month with no published rows has the outcome 'no_new_data'.
    """
    spark = rides.sparkSession
    registry = Registry(spark, f"{base_dir}/registry")
    cycles = KeyedTable(spark, f"{base_dir}/cycles", _MONTH, _CYCLE)
    processed_loads = dict(cycles.read().select(*_MONTH, "load_no").collect())
    table = PublishedTable(spark, f"{base_dir}/published", DELIVERY_SCHEMA)
    latest_loads = dict(
        table.attempts().groupBy(month_start("delivered_at")).max("load_no").collect()
    )
    validation = validate_deliveries(rides, table)
    new_delivery_months = _delivery_months(validation.verdicts) if validation else set()
    for month in sorted(new_delivery_months.union(latest_loads)):
        in_month = _delivered_in_month(month)
        if month in new_delivery_months:
            latest_loads[month] = table.next_load()
            publish_deliveries(
                rides.where(in_month), table.root, judged=validation.where(in_month)
            )
        elif (
            processed_loads.get(month) == latest_loads[month]
            or rides.where(in_month).isEmpty()
        ):
            continue
        load_no = latest_loads[month]
        search = Search(
            registry, model_name, [trial], f"cycle-{month:%Y-%m}-load-{load_no}"
        )
        cycle = _run_cycle(
            table,
            month,
            search,
            StageCheckpoints(spark, f"{base_dir}/runs/{search.group}"),
        )
        row = {"cycle_month": month, "load_no": load_no, **cycle}
        cycles.upsert(records_to_df(spark, [row], _MONTH | _CYCLE), load_no)
    return cycles.read().drop("load_no")


def _delivery_months(deliveries: DataFrame) -> set[date]:
    return {
        row[0]
        for row in deliveries.select(month_start("delivered_at")).distinct().collect()
    }


def _delivered_in_month(month: date) -> Column:
    start, end = (F.add_months(F.lit(month), n).cast("timestamp_ntz") for n in (0, 1))
    return (F.col("delivered_at") >= start) & (F.col("delivered_at") < end)


def _run_cycle(
    table: PublishedTable, month: date, search: Search, checkpoints: StageCheckpoints
) -> dict:
    registry = search.registry
    model_name = search.model_name

    def train_and_evaluate() -> dict:
        """Train and evaluate a candidate. Checkpointed before the gate can replace the champion."""
        with cached(
            select_feature_columns(
                with_features(table.read(_delivered_in_month(month)))
            )
        ) as trips:
            split = split_in_time(trips)
            split_sizes = {"n_train": split.n_train, "n_test": split.n_test}
            if not split.n_train:
                return split_sizes | {"outcome": "no_new_data"}
            search.train(split, search.unfinished())
            search.mark_candidate()
            decision = (
                promotion.promote(registry, model_name, dry_run=True).first().asDict()
            )
            return (
                split_sizes
                | decision
                | {"served_mae": _champion_mae(registry, model_name, split)}
            )

    checkpoints.run("contest", train_and_evaluate)
    cycle = checkpoints.result("contest")
    if cycle["n_train"]:
        checkpoints.run(
            "gate",
            lambda: promotion.promote(registry, model_name, trigger="new_file").count(),
        )
    return cycle | {"champion_after": registry.resolve(model_name, CHAMPION)}


def _champion_mae(registry: Registry, model_name: str, split: Split) -> float | None:
    version = registry.resolve(model_name, CHAMPION)
    if version is None:
        return None
    scored = load_model(registry.spark, registry.model_dir(version)).predict(
        split.test, PREDICTION
    )
    return scored.agg(F.avg(F.abs(error_minutes()))).first()[0]
