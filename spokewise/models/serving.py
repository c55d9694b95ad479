"""Predictors that serve champion models. Aliases are resolved once, at construction."""

import logging
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.values import map_labels
from spokewise.models.registry import CHAMPION, Registry, alias_versions
from spokewise.models.store import load_model
from spokewise.models.terms import sum_of_terms
from spokewise.operators.reshape import union_by_name
from spokewise.operators.staging import Lookup

log = logging.getLogger(__name__)


class Champions(Protocol):
    def assign(self, calls: DataFrame) -> DataFrame:
        """Add each request's ``modelo`` and champion ``version`` (null if none is available)."""

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add predicted ln(1 + minutes). ``trips`` must have the feature and request columns."""


class StoredChampions:
    """Serves each request with its model's champion from ``terms.servable_champions``."""

    def __init__(self, champions: DataFrame):
        version = F.col("model_version").cast("string").alias("version")
        self._models = Lookup(champions.select("model_name", version, "terms"))

    def assign(self, calls: DataFrame) -> DataFrame:
        assigned = self._models.join(calls, ["model_name"], "left")
        return assigned.withColumn("modelo", F.col("model_name"))

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        return trips.withColumn(output_col, sum_of_terms())


class RegistryChampions:
    """Serves each request with its model's champion, loaded from the registry.

    A champion that fails to load is skipped, so its requests are rejected while the others are
    still served.
    """

    def __init__(self, registry: Registry):
        self._models, self._versions = {}, {}
        for name, version in alias_versions(registry.moves(), CHAMPION).collect():
            try:
                self._models[name] = load_model(
                    registry.spark, registry.model_dir(version)
                )
                self._versions[name] = str(version)
            except Exception:
                log.exception(
                    "version %d, the champion of %s, could not be loaded", version, name
                )

    def assign(self, calls: DataFrame) -> DataFrame:
        version = map_labels("model_name", self._versions)
        return calls.withColumns({"modelo": F.col("model_name"), "version": version})

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        unscored = trips.where("version IS NULL").withColumn(
            output_col, F.lit(None).cast("double")
        )
        scored = (
            model.predict(trips.where(F.col("modelo") == name), output_col)
            for name, model in self._models.items()
        )
        return union_by_name([unscored, *scored])
