"""In-memory reference implementations of the statistics and models, from textbook definitions."""

import math

import numpy as np
import pandas as pd

from spokewise.queries.inputs_sql import SPLIT
from tests.compare import run_sql

CATEGORICAL_FEATURES = ["member_casual", "rideable_type", "hora", "dia_semana"]


def read_trips(data_dir: str) -> pd.DataFrame:
    return run_sql(f"WITH {SPLIT} SELECT * FROM split", data_dir).to_pandas()


def split_train_test(trips: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return trips[~trips.is_test], trips[trips.is_test]


def psi(reference, actual, n_bins=10) -> float:
    sorted_ref = np.sort(reference)
    edges = np.interp(
        np.arange(1, n_bins) * (len(sorted_ref) - 1) / n_bins,
        np.arange(len(sorted_ref)),
        sorted_ref,
    )
    bins = [np.searchsorted(edges, sample, "right") for sample in (reference, actual)]
    expected, observed = (
        np.maximum(np.bincount(b, minlength=n_bins) / len(b), 1e-6) for b in bins
    )
    return float((observed - expected) @ np.log(observed / expected))


def ks(reference, actual) -> float:
    points = np.concatenate([reference, actual])
    reference_cdf, actual_cdf = (
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (reference, actual)
    )
    return float(np.abs(reference_cdf - actual_cdf).max())


def ks_p_value(statistic: float, n_reference: int, n_actual: int) -> float:
    sqrt_effective_n = math.sqrt(n_reference * n_actual / (n_reference + n_actual))
    z = (sqrt_effective_n + 0.12 + 0.11 / sqrt_effective_n) * statistic
    p_value = math.fsum(
        2 * (-1) ** (k - 1) * math.exp(-2 * (k * z) ** 2) for k in range(1, 20_000)
    )
    return 1.0 if statistic == 0 else p_value * (p_value >= 1e-100)


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Compute the p-value by Simpson's rule over the density of the statistic's square root."""
    start = math.sqrt(statistic)
    grid, step = np.linspace(
        start, max(start, math.sqrt(dof)) + 12, 200_001, retstep=True
    )
    log_norm = (dof / 2 - 1) * math.log(2) + math.lgamma(dof / 2)
    density = np.exp(
        (dof - 1) * np.log(np.maximum(grid, 1e-300)) - grid**2 / 2 - log_norm
    )
    p_value = float(
        (density[:-1:2] + 4 * density[1::2] + density[2::2]).sum() * step / 3
    )
    return p_value * (p_value >= 1e-100)


def chi_square(reference: pd.Series, actual: pd.Series) -> tuple[int, float, float]:
    """Return the degrees of freedom, the chi-square statistic and Cramer's V."""
    observed = (
        pd.concat([reference.value_counts(), actual.value_counts()], axis=1)
        .fillna(0)
        .values
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    deviations = np.abs(observed - expected)
    if len(observed) == 2:
        deviations = np.maximum(deviations - 0.5, 0)
    statistic = (deviations**2 / expected).sum()
    return len(observed) - 1, statistic, math.sqrt(statistic / observed.sum())


class Ridge:
    """Ridge regression on the full design matrix, augmented with a row per penalised weight."""

    def __init__(self, train: pd.DataFrame, alpha: float = 1.0):
        self.indicators = [
            (name, value)
            for name in CATEGORICAL_FEATURES
            for value in train[name].unique()
        ]
        design = self._design(train)
        penalty = np.diag([0.0] + [alpha] * (design.shape[1] - 1))
        targets = np.log1p(train.duracion_min)
        if design.shape[1] < 1000:
            augmented = np.vstack([design, np.sqrt(penalty)]), np.pad(
                targets, (0, len(penalty))
            )
            self.solution = np.linalg.lstsq(*augmented)[0]
        else:
            # With thousands of columns, lstsq takes minutes but the normal equations take seconds.
            self.solution = np.linalg.solve(
                design.T @ design + penalty, design.T @ targets
            )
        terms = [("intercept", ""), ("distancia_km", ""), *self.indicators]
        self.weights = {
            (name, str(value)): w for (name, value), w in zip(terms, self.solution)
        }

    def _design(self, trips: pd.DataFrame) -> np.ndarray:
        indicators = [trips[name] == value for name, value in self.indicators]
        return np.column_stack([np.ones(len(trips)), trips.distancia_km, *indicators])

    def predict(self, trips: pd.DataFrame) -> np.ndarray:
        return self._design(trips) @ self.solution


def compute_metrics(actual_minutes, predicted_log) -> dict:
    abs_errors = np.abs(np.expm1(predicted_log) - actual_minutes)
    actual_log = np.log1p(actual_minutes)
    has_variance = actual_log.min() < actual_log.max()
    return {
        "mae_min": abs_errors.mean(),
        "rmse_min": math.sqrt((abs_errors**2).mean()),
        "mediana_error_min": np.median(abs_errors),
        "r2_log": (
            1 - ((actual_log - predicted_log) ** 2).mean() / np.var(actual_log)
            if has_variance
            else None
        ),
    }


def within_rank_error(
    estimate: float, values, quantile: float, rank_error: float
) -> bool:
    sorted_values, n = np.sort(values), len(values)
    ranks = np.clip(
        [
            math.floor((quantile - rank_error) * n),
            math.ceil((quantile + rank_error) * n) + 1,
        ],
        1,
        n,
    )
    return sorted_values[ranks[0] - 1] <= estimate <= sorted_values[ranks[1] - 1]
