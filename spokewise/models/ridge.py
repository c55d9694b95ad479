"""Ridge regression of ln(1 + minutes) on one-hot encoded categories and unscaled distance.

The sufficient statistics are a few moments per combination of categories. They are computed in one
aggregation and reused for every penalty by a matrix-free conjugate gradient solver, whose memory
is linear in the number of category values. ``LinearRegression`` would rescan the trips for each
penalty.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.values import typed_literal
from spokewise.models.encoding import (
    Vocabulary,
    learn_vocabulary,
    with_lookup_value,
    with_one_hot_slots,
)
from spokewise.operators.staging import Lookup, settle
from spokewise.session import distribute_package
from spokewise.trips.features import (
    CATEGORICAL_FEATURES,
    DISTANCE_COLUMN,
    TARGET_COLUMN,
)

DEFAULT_ALPHA = 1.0
# Relative residual tolerance of the solver, set at the limit of double precision.
PRECISION = 1e-15

_SLOTS = [f"{name}_slot" for name in CATEGORICAL_FEATURES]


@dataclass(frozen=True)
class RidgeModel:
    family: ClassVar[str] = "ridge"

    intercept: float
    per_km: float
    weights: dict[str, dict[str, float]]

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        return with_prediction(trips, [self], F.lit(0), output_col)

    def coefficients(self) -> list[dict]:
        rows = [("intercept", "", self.intercept), (DISTANCE_COLUMN, "", self.per_km)]
        rows += [
            (name, *item)
            for name, block in self.weights.items()
            for item in block.items()
        ]
        return [dict(zip(("feature", "category", "weight"), row)) for row in rows]


def with_prediction(
    trips: DataFrame, models: Sequence[RidgeModel], model_index: Column, output_col: str
) -> DataFrame:
    """Add the prediction of the model at ``model_index``. Unseen categories contribute zero."""
    coefs = typed_literal(
        [[model.intercept, model.per_km] for model in models], "array<array<double>>"
    )
    prediction = F.get(coefs, model_index)[0] + F.get(coefs, model_index)[1] * F.col(
        DISTANCE_COLUMN
    )
    for name in CATEGORICAL_FEATURES:
        blocks = [model.weights[name] for model in models]
        weights = {
            value: [block.get(value) for block in blocks]
            for value in set().union(*blocks)
        }
        trips = with_lookup_value(trips, name, weights, "array<double>", f"_{name}")
        prediction += F.zeroifnull(F.get(f"_{name}", model_index))
    return trips.withColumn(output_col, prediction).drop(
        *[f"_{name}" for name in CATEGORICAL_FEATURES]
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for ``solve``, with one row per combination of categories.

    Clean trips have a few hundred combinations, which are collected to the driver. If they are too
    large to collect, they remain a Spark DataFrame and every sum over them runs a Spark job.
    """

    vocabulary: Vocabulary
    rows: pd.DataFrame | DataFrame

    def total(self, batch_fn: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
        """Apply ``batch_fn`` to each batch of rows and sum the resulting vectors."""
        if isinstance(self.rows, pd.DataFrame):
            return batch_fn(self.rows)

        def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            vector = np.atleast_1d(sum(map(batch_fn, batches), 0.0))
            yield pd.DataFrame({"slot": range(len(vector)), "part": vector})

        distribute_package(self.rows.sparkSession)
        partial_sums = self.rows.mapInPandas(sum_partition, "slot long, part double")
        sums = partial_sums.groupBy("slot").agg(F.sum("part").alias("total")).toArrow()
        return sums.sort_by("slot")["total"].to_numpy()


def aggregate_moments(trips: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Materialise the moments per group and combination of categories in a single scan."""
    target = F.log1p(TARGET_COLUMN)
    return settle(
        trips.groupBy(*keys, *CATEGORICAL_FEATURES).agg(
            F.count("*").alias("trips"),
            F.avg(DISTANCE_COLUMN).alias("km"),
            F.avg(target).alias("target"),
            F.var_pop(DISTANCE_COLUMN).alias("km_variance"),
            F.covar_pop(DISTANCE_COLUMN, target).alias("covariance"),
        )
    )


def collect_moments(combinations: DataFrame) -> Moments:
    vocabulary = learn_vocabulary(combinations)
    encoded = Lookup(
        with_one_hot_slots(combinations, vocabulary).drop(*CATEGORICAL_FEATURES)
    )
    rows = (
        encoded.rows.to_pandas().sort_values(_SLOTS)
        if encoded.is_small
        else encoded.table
    )
    return Moments(vocabulary, rows)


def compute_moments(trips: DataFrame) -> Moments:
    return collect_moments(aggregate_moments(trips))


def solve(moments: Moments, alpha: float = DEFAULT_ALPHA) -> RidgeModel:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights.

    Features and target are centred, so the intercept is not penalised.
    """
    vocabulary = moments.vocabulary
    block_ends = np.cumsum([len(values) for values in vocabulary.values()])
    if not block_ends[-1]:
        return RidgeModel(0.0, 0.0, {name: {} for name in CATEGORICAL_FEATURES})

    def transpose_matvec(
        batch: pd.DataFrame, vector: pd.Series | float, within_cov: pd.Series | float
    ):
        """Compute ``X.T @ vector`` over the trips, with distance as the last feature.
        ``within_cov`` is the covariance of distance and ``vector`` within each combination.
        """
        weighted = batch.trips * vector
        slot_sums = sum(
            np.bincount(batch[slot], weighted, block_ends[-1]) for slot in _SLOTS
        )
        return np.append(
            slot_sums, (weighted * batch.km + batch.trips * within_cov).sum()
        )

    n, target_sum = moments.total(
        lambda b: np.array([b.trips.sum(), b.trips @ b.target], float)
    )
    mean_target = target_sum / n
    means = moments.total(lambda b: transpose_matvec(b, 1.0, 0.0)) / n
    km_sum_squares = moments.total(
        lambda b: b.trips @ (b.km_variance + (b.km - means[-1]) ** 2)
    )
    diagonal = np.append(n * means[:-1], km_sum_squares) + alpha

    def gram_matvec(weights: np.ndarray) -> np.ndarray:
        def batch_matvec(batch: pd.DataFrame) -> np.ndarray:
            fitted = (
                sum(weights[batch[slot]] for slot in _SLOTS) + weights[-1] * batch.km
            )
            return transpose_matvec(
                batch, fitted - means @ weights, weights[-1] * batch.km_variance
            )

        return moments.total(batch_matvec) + alpha * weights

    def centre_blocks(vector: np.ndarray) -> np.ndarray:
        """Make each one-hot block sum to 0, as it does at the optimum.

        On very large tables the penalty is too weak to enforce this numerically.
        """
        *blocks, km = np.split(vector, block_ends)
        return np.concatenate([*(block - block.mean() for block in blocks), km])

    solution = _conjugate_gradients(
        lambda weights: centre_blocks(gram_matvec(weights)),
        centre_blocks(
            moments.total(
                lambda b: transpose_matvec(b, b.target - mean_target, b.covariance)
            )
        ),
        lambda residual: centre_blocks(residual / diagonal),
    )
    blocks = zip(vocabulary.items(), np.split(solution, block_ends))
    return RidgeModel(
        intercept=float(mean_target - means @ solution),
        per_km=float(solution[-1]),
        weights={
            name: dict(zip(values, block.tolist())) for (name, values), block in blocks
        },
    )


def _conjugate_gradients(matvec: Callable, rhs: np.ndarray, precondition: Callable):
    solution, residual = np.zeros_like(rhs), rhs
    direction = precondition(residual)
    error = initial_error = residual @ direction
    while error > PRECISION**2 * initial_error:
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        preconditioned = precondition(residual)
        previous_error = error
        error = residual @ preconditioned
        direction = preconditioned + error / previous_error * direction
    return solution


def fit_ridge(train: DataFrame, alpha: float = DEFAULT_ALPHA) -> RidgeModel:
    return solve(compute_moments(train), alpha)
