"""Tail probabilities of the Kolmogorov and chi-square distributions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

P_VALUE_EPSILON = 1e-100


def _clamp_probability(probability_expr: str) -> Column:
    value = F.expr(probability_expr)
    return F.when(value < P_VALUE_EPSILON, 0.0).when(value > 1, 1.0).otherwise(value)


def ks_p_value(statistic: str, first_size: str, second_size: str) -> Column:
    """Return the two-sample Kolmogorov-Smirnov p-value, with Stephens' sample size correction.

    The standard alternating series converges slowly for small arguments, where the equivalent
    theta-function series converges quickly. Six terms of the chosen series reach double precision.
    """
    sqrt_n = (
        f"sqrt(double({first_size}) * {second_size} / ({first_size} + {second_size}))"
    )
    z = f"(({sqrt_n} + 0.12D + 0.11D / {sqrt_n}) * {statistic})"
    sum_template = "aggregate(sequence(1, 6), 0D, (total, k) -> total + {})"
    alternating_series = sum_template.format(
        f"2 * pow(-1, k - 1) * exp(-2 * pow(k * {z}, 2))"
    )
    theta_series = sum_template.format(f"exp(-pow((2 * k - 1) * pi() / {z}, 2) / 8)")
    return _clamp_probability(
        f"CASE WHEN {statistic} = 0 THEN 1D"
        f" WHEN {z} < 1 THEN 1 - sqrt(2 * pi()) / {z} * {theta_series}"
        f" ELSE {alternating_series} END"
    )


def _erfc_sqrt(x: str) -> str:
    """Build SQL for erfc(sqrt(x)): a power series near zero, a continued fraction in the tail."""
    series = f"aggregate(sequence(40, 1), 1D, (rest, k) -> 1 + rest * {x} / (k + 0.5D))"
    fraction = (
        f"aggregate(sequence(120, 1), sqrt({x}), (rest, k) -> sqrt({x}) + k / 2 / rest)"
    )
    return (
        f"CASE WHEN {x} < 2 THEN 1 - 2 * sqrt({x} / pi()) * exp(-{x}) * {series}"
        f" ELSE exp(-{x}) / sqrt(pi()) / {fraction} END"
    )


def chi_square_p_value(statistic: str, dof: str) -> Column:
    """Return the chi-square upper-tail probability for integer degrees of freedom.

    Every two degrees of freedom add a term x^a e^-x / Gamma(a + 1), where x is half the statistic.
    Terms are computed in log space to avoid overflow and underflow with many categories.
    """
    x = f"({statistic} / 2)"
    is_odd = f"{dof} % 2 = 1"
    initial_state = (
        f"named_struct('tail', if({is_odd}, {_erfc_sqrt(x)}, 0D),"
        f" 'log_term', if({is_odd}, ln(2 * sqrt({x} / pi())), 0D) - {x})"
    )
    next_state = (
        "named_struct('tail', so_far.tail + exp(so_far.log_term),"
        f" 'log_term', so_far.log_term + ln({x} / (pair + {dof} % 2 / 2)))"
    )
    term_indices = f"array_remove(sequence(0, {dof} div 2), 0)"
    tail = f"aggregate({term_indices}, {initial_state}, (so_far, pair) -> {next_state}).tail"
    return _clamp_probability(
        f"CASE WHEN {statistic} = 0 THEN 1D WHEN {statistic} > 0 THEN {tail} END"
    )
