"""Exact quantiles with linear interpolation at position q(n - 1), for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.values import finite_or_null
from spokewise.operators.ranks import ranked_values
from spokewise.operators.reshape import join_summaries

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _quantile_position(weight: str, level: float) -> tuple[str, str, str]:
    """Return SQL for a quantile's zero-based lower and upper ranks and interpolation fraction.

    Integer arithmetic prevents a position such as 0.3 * 10 from rounding to just below 3.
    """
    ratio = Fraction(level).limit_denominator(100_000)
    numerator = f"((total_{weight} - 1) * {ratio.numerator})"
    denominator = ratio.denominator
    return (
        f"{numerator} div {denominator}",
        f"({numerator} + {denominator - 1}) div {denominator}",
        f"({numerator} % {denominator} / {denominator})",
    )


def near_quantiles(weight: str, levels: Iterable[float]) -> Column:
    """Build a predicate for the cells spanning each quantile's lower and upper ranks."""
    bounds = (_quantile_position(weight, level) for level in levels)
    overlaps = [
        f"(through_{weight} > {lo} AND before_{weight} <= {hi})" for lo, hi, _ in bounds
    ]
    return F.expr(" OR ".join(overlaps))


def quantile_from_ranked(weight: str, level: float) -> Column:
    """Aggregate ``ranked_values`` output into a quantile. Its cells must have been selected."""
    lower, upper, fraction = _quantile_position(weight, level)
    low, high = (
        f"min(if(through_{weight} > {rank}, value, NULL))" for rank in (lower, upper)
    )
    return F.expr(
        f"if({low} = {high}, {low}, {low} + ({high} - {low}) * max({fraction}))"
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    levels: Mapping[str, float],
    *,
    count: str | None = None,
    mean: str | None = None,
) -> DataFrame:
    """Compute exact quantiles per group, with one column for each entry of ``levels``.

    Nulls and NaN are ignored. ``count`` and ``mean`` name optional output columns, which are
    computed without an extra scan.
    """
    values = df.withColumn("value", F.col(value) if isinstance(value, str) else value)
    values = values.selectExpr(*keys, "value", "1 AS n", "double(value) AS amount")
    weights = ["n", "amount"] if mean else ["n"]
    cell_filter = near_quantiles("n", levels.values()) | (F.col("total_n") == 0)
    ranked = ranked_values(values, keys, weights, lambda _: cell_filter)
    agg_exprs = {
        name: quantile_from_ranked("n", level) for name, level in levels.items()
    }
    if count:
        agg_exprs = {count: F.expr("coalesce(max(total_n), 0)"), **agg_exprs}
    if mean:
        agg_exprs[mean] = F.expr("try_divide(max(total_amount), max(total_n))")
    return ranked.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of each column's finite values."""
    finite_df = df.select(
        *[finite_or_null(name).cast("double").alias(name) for name in columns]
    )
    stats_sql = ", ".join(
        f"struct('{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std,"
        f" min({c}) AS minimum, max({c}) AS maximum)"
        for c in columns
    )
    moments = finite_df.selectExpr(f"array({stats_sql}) AS moments").select(
        F.inline("moments")
    )
    values = finite_df.unpivot([], list(columns), "column_name", "value")
    quartiles = quantiles(values, ["column_name"], "value", QUARTILES)
    return join_summaries(["column_name"], moments, quartiles).select(
        "column_name", "n", "mean", "std", "minimum", *QUARTILES, "maximum"
    )
