"""Save and load models together with their preprocessing.

Every model implements ``predict``, which adds predicted ln(1 + minutes) to a DataFrame of trips
with the shared feature columns.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from spokewise.models.baseline import MedianModel
from spokewise.models.boosting import BoostedModel
from spokewise.models.ridge import RidgeModel
from spokewise.models.trees import Ensemble, Tree
from spokewise.sources import files
from spokewise.trips.features import MODEL_INPUTS, TARGET_COLUMN

Model = MedianModel | RidgeModel | BoostedModel

_MODEL_CLASSES = {cls.family: cls for cls in (MedianModel, RidgeModel, BoostedModel)}


def save_model(
    spark: SparkSession, folder: str, model: Model, examples: Sequence[Mapping]
) -> None:
    """Write the model to a new folder. ``model.json`` is written last, as the completion marker."""
    fitted_params = dict(vars(model))
    if isinstance(model, BoostedModel):
        files.write_text(
            spark,
            f"{folder}/trees.json",
            json.dumps(fitted_params.pop("trees").members),
        )
    metadata = {
        "family": model.family,
        "inputs": MODEL_INPUTS,
        "target": f"log1p({TARGET_COLUMN})",
        "input_examples": list(examples),
        "fitted": fitted_params,
    }
    files.write_text(spark, f"{folder}/model.json", json.dumps(metadata, indent=2))


def load_model(spark: SparkSession, folder: str) -> Model:
    metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
    model_class = _MODEL_CLASSES[metadata["family"]]
    fitted_params = metadata["fitted"]
    if model_class is BoostedModel:
        fitted_params["trees"] = _load_trees(spark, folder)
    return model_class(**fitted_params)


def _load_trees(spark: SparkSession, folder: str) -> Ensemble:
    """Load an ensemble from JSON, or from the MLlib format used by older model versions."""
    if files.exists(spark, f"{folder}/trees"):
        return Ensemble.from_mllib(
            GBTRegressionModel.read().session(spark).load(f"{folder}/trees")
        )
    saved_trees = json.loads(files.read_text(spark, f"{folder}/trees.json"))
    return Ensemble([Tree(*tree) for tree in saved_trees])
