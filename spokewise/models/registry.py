"""Model registry with immutable versions, their training runs and mutable aliases.

    <root>/models/version=N   a saved model
    <root>/runs               parameters, metrics and split of every version
    <root>/alias_moves        alias change history; the source of truth for alias targets
    <root>/aliases            current aliases, derived from the history
    <root>/decisions          promotion gate decisions and their reasons

Training updates ``candidate``. Only the promotion gate and rollbacks update ``champion``, the alias
used for serving. Only one application may write at a time.
"""

import threading
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import moment
from spokewise.functions.values import is_finite
from spokewise.operators.staging import run_in_parallel, settle
from spokewise.schema import ALIAS_MOVES_SCHEMA, MODEL_RUNS_SCHEMA, Columns
from spokewise.sources import files
from spokewise.sources.tables import (
    KeyedTable,
    append_rows,
    read_or_empty,
    records_to_df,
)

CANDIDATE = "candidate"
CHAMPION = "champion"
DEFAULT_MODEL = "trip-minutes"

_RUNS_SCHEMA = MODEL_RUNS_SCHEMA | {"flow_run_id": "string"}
_ALIAS_SCHEMA = {"model_name": "string", "alias_name": "string"}
_VERSION_SCHEMA = {"model_version": "bigint"}
_ALIAS_VERSION_COLUMNS = [*_ALIAS_SCHEMA, *_VERSION_SCHEMA]


def current_aliases(alias_moves: DataFrame) -> DataFrame:
    """Return each alias's version from its latest move, breaking ties by highest ``move_id``."""
    version = F.max_by("model_version", F.struct("moved_at", "move_id")).alias(
        "model_version"
    )
    return alias_moves.groupBy(*_ALIAS_SCHEMA).agg(version)


def alias_versions(alias_moves: DataFrame, alias: str) -> DataFrame:
    """Return ``model_name`` and ``model_version`` for each model with the given alias."""
    return current_aliases(alias_moves.where(F.col("alias_name") == alias)).drop(
        "alias_name"
    )


def valid_mae() -> Column:
    """Return a run's MAE, or null if it is missing, negative or not finite."""
    return F.when(is_finite("mae_min") & (F.col("mae_min") >= 0), F.col("mae_min"))


def run_sort_key() -> Column:
    """Return a key that sorts a search's runs best first, or null for runs without a valid MAE."""
    sort_key = F.struct(
        "mae_min", F.isnull("trial").alias("untagged"), "trial", "model_version"
    )
    return F.when(valid_mae().isNotNull(), sort_key)


class Registry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._aliases = KeyedTable(
            spark, f"{root}/aliases", _ALIAS_SCHEMA, _VERSION_SCHEMA
        )
        self._appending = threading.Lock()

    def runs(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/runs", _RUNS_SCHEMA)

    def moves(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/alias_moves", ALIAS_MOVES_SCHEMA)

    def aliases(self) -> DataFrame:
        return self._aliases.read()

    def model_dir(self, version: int) -> str:
        return f"{self.root}/models/version={version}"

    def next_version(self) -> int:
        """Return the version after the highest one in use, including those of unfinished runs."""
        max_logged_version = self.runs().agg(F.max("model_version")).first()[0] or 0
        return max(
            max_logged_version + 1,
            files.next_partition_number(self.spark, f"{self.root}/models", "version"),
        )

    def resolve(self, model_name: str, alias: str) -> int | None:
        model_moves = self.moves().where(F.col("model_name") == model_name)
        alias_row = alias_versions(model_moves, alias).first()
        return alias_row.model_version if alias_row else None

    def log_runs(self, runs: Sequence[Mapping]) -> None:
        """Register finished runs. Thread-safe, so concurrent trials can call it."""
        with self._appending:
            records = [{**run, "registered_at": datetime.now()} for run in runs]
            append_rows(
                records_to_df(self.spark, records, _RUNS_SCHEMA),
                f"{self.root}/runs",
                _RUNS_SCHEMA,
            )

    def import_history(self, model_runs: DataFrame, alias_moves: DataFrame) -> None:
        """Import externally recorded runs and alias moves, skipping those already registered."""

        def append_new_rows(
            table_name: str, df: DataFrame, schema: Columns, key_col: str
        ) -> None:
            path = f"{self.root}/{table_name}"
            existing_df = read_or_empty(self.spark, path, schema)
            append_rows(df.join(existing_df, key_col, "left_anti"), path, schema)

        import_runs = partial(
            append_new_rows, "runs", model_runs, MODEL_RUNS_SCHEMA, "model_version"
        )
        import_moves = partial(
            append_new_rows, "alias_moves", alias_moves, ALIAS_MOVES_SCHEMA, "move_id"
        )
        run_in_parallel(self.spark, [import_runs, import_moves])
        self._refresh_aliases()

    def move_aliases(self, targets: DataFrame) -> None:
        """Point each alias in ``targets`` at its given version, skipping unchanged aliases."""
        changes = settle(
            targets.join(
                current_aliases(self.moves()), _ALIAS_VERSION_COLUMNS, "left_anti"
            )
        )
        if not changes.isEmpty():
            last_move_id, last_moved_at = (
                self.moves().agg(F.max("move_id"), F.max("moved_at")).first()
            )
            # A single partition gives sequential ids and one output file, so the moves apply atomically.
            moves = changes.coalesce(1).sortWithinPartitions(*_ALIAS_SCHEMA)
            moves = moves.withColumns(
                {
                    "move_id": F.monotonically_increasing_id()
                    + (last_move_id or 0)
                    + 1,
                    "moved_at": F.greatest(
                        moment(datetime.now()), moment(last_moved_at)
                    ),
                }
            )
            append_rows(moves, f"{self.root}/alias_moves", ALIAS_MOVES_SCHEMA)
        self._refresh_aliases()

    def _refresh_aliases(self) -> None:
        """Sync the alias table with the history. This also recovers from an interrupted update."""
        history = self.moves()
        updates = settle(
            current_aliases(history).join(
                self.aliases(), _ALIAS_VERSION_COLUMNS, "left_anti"
            )
        )
        if not updates.isEmpty():
            self._aliases.upsert(updates, revision=history.count())

    def set_alias(self, model_name: str, alias: str, version: int) -> None:
        target = {
            "model_name": model_name,
            "alias_name": alias,
            "model_version": version,
        }
        self.move_aliases(
            records_to_df(self.spark, [target], _ALIAS_SCHEMA | _VERSION_SCHEMA)
        )
