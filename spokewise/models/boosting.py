"""Histogram-based gradient-boosted trees that predict ln(1 + minutes).

Once distance is binned, trips with identical features follow the same path through every tree, and
squared error loss needs only their count and mean target. Trips are therefore aggregated once into
weighted histogram cells. Boosting on the cells produces the same trees as on individual trips, but
its thousands of passes scan a table that does not grow with the data.

Cleaned trips produce fewer than 100,000 cells, so a pass costs far less than launching a Spark job.
Each model is therefore trained in a single task, falling back to distributed MLlib training when
there are too many cells. Predictions are also computed once per cell rather than per trip.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import islice
from typing import ClassVar

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.models.encoding import unpivot_categories, with_lookup_value
from spokewise.models.trees import (
    DEPTH,
    MAX_BINS,
    TREE_SCHEMA,
    Ensemble,
    Tree,
    boost,
    predict_ensembles,
)
from spokewise.operators.staging import Lookup, stage
from spokewise.session import distribute_package
from spokewise.trips.features import (
    CATEGORICAL_FEATURES,
    TIME_FEATURE_CARDINALITIES,
    DISTANCE_COLUMN,
    TARGET_COLUMN,
)

SEED = 42
MIN_TRIPS_PER_LEAF = 20
MAX_CELLS_IN_ONE_TASK = 1_000_000
CELLS_PER_TASK = 25_000

# Distance bins are about 6% wide, starting at 50 m; 128 bins span the service area.
SHORTEST_KM = 0.05
BINS_PER_DOUBLING = 12

# Categorical features with unbounded cardinality.
_OPEN_CATEGORIES = [
    name for name in CATEGORICAL_FEATURES if name not in TIME_FEATURE_CARDINALITIES
]
_INPUTS = [*(f"_{name}" for name in CATEGORICAL_FEATURES), "_distance_bin"]

# Target encoding: feature -> value -> deviation of its mean target from the global mean.
Effects = dict[str, dict[str, float]]


def _distance_bin() -> Column:
    return F.floor(F.log2(1 + F.col(DISTANCE_COLUMN) / SHORTEST_KM) * BINS_PER_DOUBLING)


def _with_inputs(binned_df: DataFrame, effects: Effects) -> DataFrame:
    """Add the feature columns used by the trees.

    Unbounded categorical features are target-encoded, which orders their values as a regression
    tree would before splitting, regardless of cardinality. Unseen values are encoded as 0.
    """
    for name, encoding in effects.items():
        binned_df = with_lookup_value(
            binned_df, name, encoding, "double", f"_{name}"
        ).fillna(0.0, [f"_{name}"])
    time_features = [
        F.col(name)
        .cast("double")
        .alias(
            f"_{name}",
            metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}},
        )
        for name, cardinality in TIME_FEATURE_CARDINALITIES.items()
    ]
    return binned_df.select("*", *time_features)


@dataclass(frozen=True)
class BoostedModel:
    family: ClassVar[str] = "hist_gradient_boosting"

    effects: Effects
    trees: Ensemble

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        return predict_with_shared_effects([self], trips, [output_col])

    def first_trees(self, count: int) -> "BoostedModel":
        """Return a copy of the model truncated to its first ``count`` trees."""
        return replace(self, trees=Ensemble(self.trees.members[:count]))


def predict_with_shared_effects(
    models: Sequence[BoostedModel], trips: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Add predictions for models that share a target encoding, e.g. those fit on one histogram.

    Batch input is scanned eagerly for distinct feature combinations, and only those are scored.
    """
    spark = trips.sparkSession
    ensembles = [model.trees for model in models]
    distribute_package(spark)

    @F.pandas_udf("array<double>")
    def predict_udf(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(
            list(
                np.column_stack(
                    list(predict_ensembles(ensembles, cells.to_numpy(float)))
                )
            )
        )

    def with_predictions(df: DataFrame) -> DataFrame:
        prediction_cols = {
            name: F.col("_totals")[index] for index, name in enumerate(output_cols)
        }
        df = df.withColumn("_totals", predict_udf(F.struct(*_INPUTS)))
        return df.withColumns(prediction_cols).drop("_totals")

    features_df = _with_inputs(
        trips.withColumn("_distance_bin", _distance_bin()), models[0].effects
    )
    if trips.isStreaming:
        return with_predictions(features_df).drop(*_INPUTS)
    cells = features_df.select(*_INPUTS).distinct()
    prediction_lookup = Lookup(
        with_predictions(cells.repartition(spark.sparkContext.defaultParallelism))
    )
    return prediction_lookup.join(features_df, _INPUTS, "left").drop(*_INPUTS)


@dataclass(frozen=True)
class Histogram:
    """Training trips aggregated into weighted cells, reusable across model fits."""

    cells: DataFrame
    effects: Effects
    n_cells: int
    n_trips: int

    def fit(self, n_trees: int, learning_rate: float) -> BoostedModel:
        fit_trees = (
            self._in_a_task
            if self.n_cells <= MAX_CELLS_IN_ONE_TASK
            else self._across_tasks
        )
        min_leaf_weight = min(MIN_TRIPS_PER_LEAF, self.n_trips / 4)
        return BoostedModel(
            self.effects, fit_trees(n_trees, learning_rate, min_leaf_weight)
        )

    def _in_a_task(
        self, n_trees: int, learning_rate: float, min_leaf_weight: float
    ) -> Ensemble:
        cardinalities = [
            TIME_FEATURE_CARDINALITIES.get(name.removeprefix("_"), 0)
            for name in _INPUTS
        ]

        def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            cells = pd.concat(batches).sort_values([*_INPUTS, "trips", "target"])
            columns = (
                cells[name].to_numpy(float) for name in (_INPUTS, "trips", "target")
            )
            trees = boost(*columns, cardinalities, learning_rate, min_leaf_weight)
            yield pd.DataFrame(list(islice(trees, n_trees)))

        distribute_package(self.cells.sparkSession)
        training_df = self.cells.select(*_INPUTS, "trips", "target")
        tree_rows = (
            training_df.coalesce(1).mapInPandas(fit_partition, TREE_SCHEMA).collect()
        )
        return Ensemble([Tree(*row) for row in tree_rows])

    def _across_tasks(
        self, n_trees: int, learning_rate: float, min_leaf_weight: float
    ) -> Ensemble:
        booster = GBTRegressor(
            featuresCol="_inputs",
            labelCol="target",
            weightCol="trips",
            maxIter=n_trees,
            # MLlib fits trees to twice the residual.
            stepSize=learning_rate / 2,
            maxDepth=DEPTH,
            maxBins=MAX_BINS,
            minWeightFractionPerNode=min_leaf_weight / self.n_trips,
            seed=SEED,
        )
        assembler = VectorAssembler(
            inputCols=_INPUTS, outputCol="_inputs", handleInvalid="keep"
        )
        partitioned_df = self.cells.repartition(
            math.ceil(self.n_cells / CELLS_PER_TASK), *CATEGORICAL_FEATURES
        )
        return Ensemble.from_mllib(booster.fit(assembler.transform(partitioned_df)))


def _fit_target_encoding(cells: DataFrame, mean_target: float) -> Effects:
    """Fit a smoothed target encoding for the unbounded categorical features.

    Each effect is shrunk towards 0 by ``MIN_TRIPS_PER_LEAF`` pseudo-observations at the global mean.
    Values with too few trips to fill a leaf are omitted: no tree could split on their one-hot
    indicator, and encoding them would only leak the targets of their own trips.
    """
    n_trips = F.sum("trips")
    residual_sum = F.sum(F.col("trips") * (F.col("target") - mean_target))
    effect_rows = (
        unpivot_categories(cells, "trips", "target")
        .groupBy("feature", "value")
        .agg(
            (residual_sum / (n_trips + MIN_TRIPS_PER_LEAF)).alias("effect"),
            n_trips.alias("n_trips"),
        )
        .where(F.col("n_trips") >= MIN_TRIPS_PER_LEAF)
        .collect()
    )
    return {
        name: {row.value: row.effect for row in effect_rows if row.feature == name}
        for name in _OPEN_CATEGORIES
    }


@contextmanager
def histogram_of(train: DataFrame) -> Iterator[Histogram]:
    """Yield a staged histogram of ``train`` for use in a ``with`` block. Input must be non-empty."""
    cells = stage(
        train.groupBy(
            *CATEGORICAL_FEATURES, _distance_bin().alias("_distance_bin")
        ).agg(
            F.count("*").alias("trips"), F.avg(F.log1p(TARGET_COLUMN)).alias("target")
        )
    )
    totals = cells.selectExpr("count(*)", "sum(trips)", "sum(trips * target)")
    n_cells, n_trips, target_sum = totals.first()
    effects = _fit_target_encoding(cells, target_sum / n_trips)
    yield Histogram(_with_inputs(cells, effects), effects, n_cells, n_trips)
