"""Aggregate expressions for correlation, skewness and kurtosis."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_constant(column: str) -> Column:
    """Check for more than one distinct value. Rounding makes a zero-variance check unreliable."""
    return F.min(column) < F.max(column)


def pearson(first: str, second: str) -> Column:
    """Compute Pearson's r. Returns null for a constant column, where ``corr`` would fail."""
    r = F.try_divide(
        F.covar_pop(first, second), F.stddev_pop(first) * F.stddev_pop(second)
    )
    return F.when(is_non_constant(first) & is_non_constant(second), r)


def spearman(first: str, second: str) -> Column:
    """Compute Spearman's rho over the output of ``ranks.with_average_ranks``."""
    return pearson(f"rank_{first}", f"rank_{second}")


def sample_skewness(column: str) -> Column:
    """Compute bias-corrected sample skewness. Spark's built-in returns population skewness."""
    n = F.count(column).cast("double")
    return F.when(
        is_non_constant(column) & (n > 2),
        F.skewness(column) * F.sqrt(n * (n - 1)) / (n - 2),
    )


def excess_kurtosis(column: str) -> Column:
    """Compute population kurtosis minus 3, which is 0 for a normal distribution."""
    return F.when(is_non_constant(column), F.kurtosis(column))
