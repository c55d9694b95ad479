"""How far two samples lie apart: PSI, Kolmogorov-Smirnov, Jensen-Shannon and Cramer's V.

The two samples are called reference and actual. They arrive in one table, in which the columns
``ref`` and ``act`` say how often a row counts on each side, and any number of groups are compared
in the same jobs. Numeric measures read the column ``value`` and skip a group with an empty side.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from spokewise.functions.significance import chi_square_p_value, ks_p_value
from spokewise.functions.values import array_sum, equal_width_bin, finite_or_null
from spokewise.operators.quantiles import near_quantiles, quantile_from_ranked
from spokewise.operators.ranks import ranked_values
from spokewise.operators.reshape import with_totals
from spokewise.operators.staging import Lookup, cached, settle

SIDES = ["ref", "act"]
PSI_BINS = 10
JENSEN_SHANNON_BINS = 20

# Estimates rest on sketches with a rank error of one in this many, read at so many even steps.
SKETCH_ACCURACY = 10_000
SKETCH_STEPS = 1000

# The least share that a bin is given, so that an empty one has a logarithm.
PSI_FLOOR = 1e-6
JENSEN_SHANNON_FLOOR = 1e-12

_BOTH_SIDES_NONEMPTY = "total_ref > 0 AND total_act > 0"
_SAMPLE_SIZE_EXPRS = ["max(total_ref) AS n_ref", "max(total_act) AS n_act"]
_CDF_GAP_EXPR = (
    "abs(try_divide(through_ref, total_ref) - try_divide(through_act, total_act))"
)


def side_totals() -> list[Column]:
    return [F.sum(side).alias(side) for side in SIDES]


def psi_quantile_levels(bins: int) -> list[float]:
    """The quantiles of the reference at which PSI cuts its bins."""
    return [k / bins for k in range(1, bins)]


def psi_from_bins(
    ref_bins: Column, act_bins: Column, n_ref: Column, n_act: Column
) -> Column:
    """The population stability index of two arrays of counts over the same bins."""

    def term(ref: Column, act: Column) -> Column:
        expected = F.greatest(ref / n_ref, F.lit(PSI_FLOOR))
        found = F.greatest(act / n_act, F.lit(PSI_FLOOR))
        return (found - expected) * F.log(found / expected)

    return array_sum(F.zip_with(ref_bins, act_bins, term))


def _may_contain_max_gap(siblings: WindowSpec) -> Column:
    """Picks the cell that ends on the widest gap, and those whose inside could beat it."""
    widest = F.max(F.expr(_CDF_GAP_EXPR)).over(siblings)
    ceiling = F.expr(
        "greatest(try_divide(through_ref, total_ref) - try_divide(before_act, total_act),"
        " try_divide(through_act, total_act) - try_divide(before_ref, total_ref))"
    )
    return (F.expr(_CDF_GAP_EXPR) == widest) | (ceiling > widest)


def kolmogorov_smirnov(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The exact distance ``ks`` with its ``p_value``, and each side's size and median."""

    def wanted(siblings: WindowSpec) -> Column:
        medians = near_quantiles("ref", [0.5]) | near_quantiles("act", [0.5])
        return F.expr(_BOTH_SIDES_NONEMPTY) & (medians | _may_contain_max_gap(siblings))

    medians = [
        quantile_from_ranked(side, 0.5).alias(f"median_{side}") for side in SIDES
    ]
    return (
        ranked_values(values, keys, SIDES, wanted)
        .groupBy(*keys)
        .agg(
            *map(F.expr, _SAMPLE_SIZE_EXPRS),
            F.max(F.expr(_CDF_GAP_EXPR)).alias("ks"),
            *medians,
        )
        .withColumn("p_value", ks_p_value("ks", "n_ref", "n_act"))
    )


def population_stability(
    values: DataFrame, keys: Sequence[str], with_ks: bool = False, bins: int = PSI_BINS
) -> DataFrame:
    """The exact ``psi`` on the reference's quantiles, with the ``edges`` and both sides' bins.

    On request the same scans also yield the columns of ``kolmogorov_smirnov``.
    """

    def wanted(siblings: WindowSpec) -> Column:
        cells = near_quantiles("ref", psi_quantile_levels(bins))
        if with_ks:
            cells |= near_quantiles("act", [0.5]) | _may_contain_max_gap(siblings)
        return F.expr(_BOTH_SIDES_NONEMPTY) & cells

    return psi_from_ranked(
        ranked_values(values, keys, SIDES, wanted), keys, with_ks, bins
    )


def psi_from_ranked(
    ranked: DataFrame, keys: Sequence[str], with_ks: bool, bins: int
) -> DataFrame:
    """``population_stability`` from ranked values that include all those that it depends on."""
    measures = [F.expr(size) for size in _SAMPLE_SIZE_EXPRS] + [
        F.first("edges").alias("edges")
    ]
    for side in SIDES:
        below = [
            f"min(if(value >= edges[{k}], before_{side}, NULL))"
            for k in range(bins - 1)
        ]
        steps = zip(["0", *below], [*below, f"max(total_{side})"])
        counts = ", ".join(f"{end} - {start}" for start, end in steps)
        measures.append(F.expr(f"array({counts}) AS {side}_bins"))
    if with_ks:
        measures.append(F.max(F.expr(_CDF_GAP_EXPR)).alias("ks"))
        measures += [
            quantile_from_ranked(side, 0.5).alias(f"median_{side}") for side in SIDES
        ]

    with cached(ranked):
        cuts = F.array(
            *[quantile_from_ranked("ref", level) for level in psi_quantile_levels(bins)]
        )
        edges = Lookup(ranked.groupBy(*keys).agg(cuts.alias("edges")))
        result = settle(edges.join(ranked, keys).groupBy(*keys).agg(*measures))
    counts = map(F.col, ["ref_bins", "act_bins", "n_ref", "n_act"])
    result = result.withColumn("psi", psi_from_bins(*counts))
    return (
        result.withColumn("p_value", ks_p_value("ks", "n_ref", "n_act"))
        if with_ks
        else result
    )


def estimate_divergences(
    rows: DataFrame, columns: Sequence[str], n_ref: int, n_act: int
) -> DataFrame:
    """``psi`` and ``ks`` per ``column_name`` of samples of known sizes, neither of them empty.

    One scan sketches both sides, which gives KS to within 0.002 and the edges of the bins; a second
    counts the bins. Nothing but sketches and counts is shuffled, and nothing needs a cache.
    """
    steps = [(step + 0.5) / SKETCH_STEPS for step in range(SKETCH_STEPS)]
    # The value just above an interpolated edge cuts the reference in the same place.
    cuts = [
        (math.ceil(level * (n_ref - 1)) + 0.5) / n_ref
        for level in psi_quantile_levels(PSI_BINS)
    ]
    levels = ", ".join(f"{level!r}D" for level in cuts + steps)
    sketches = rows.selectExpr(
        *[
            f"percentile_approx(if({side} > 0, {name}, NULL), array({levels}), {SKETCH_ACCURACY})"
            for name in columns
            for side in SIDES
        ]
    ).first()

    def measured(name: str, ref: list[float], act: list[float]) -> Column:
        edges, ref, act = ref[: len(cuts)], ref[len(cuts) :], act[len(cuts) :]
        ks = (
            max(abs(bisect_right(ref, x) - bisect_right(act, x)) for x in ref + act)
            / SKETCH_STEPS
        )
        bounds = [-math.inf, *edges, math.inf]
        inside = [
            (F.col(name) >= low) & (F.col(name) < high)
            for low, high in pairwise(bounds)
        ]
        bins = (
            F.array(*[F.count_if(b & (F.col(side) > 0)) for b in inside])
            for side in SIDES
        )
        psi = psi_from_bins(*bins, F.lit(n_ref), F.lit(n_act))
        return F.struct(
            F.lit(name).alias("column_name"), psi.alias("psi"), F.lit(ks).alias("ks")
        )

    results = F.array(*map(measured, columns, sketches[::2], sketches[1::2]))
    return rows.agg(results.alias("results")).select(F.inline("results"))


def jensen_shannon(
    values: DataFrame, keys: Sequence[str], bins: int = JENSEN_SHANNON_BINS
) -> DataFrame:
    """The divergence, between 0 and ln 2, over equal bins of the joint range [``lo``, ``hi``]."""
    values = values.withColumn("value", finite_or_null("value"))
    ranges = values.groupBy(*keys).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    position = equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins)
    filled = (
        Lookup(ranges)
        .join(values, keys)
        .groupBy(*keys, "lo", "hi", position.alias("bin"))
        .agg(*side_totals())
        .groupBy(*keys, "lo", "hi")
        .agg(
            F.expr("collect_list(if(bin IS NULL, NULL, struct(bin, ref, act))) AS bins")
        )
        .withColumn("bins", F.sort_array("bins"))
        .withColumns({f"n_{side}": array_sum(F.col(f"bins.{side}")) for side in SIDES})
        .where("n_ref > 0 AND n_act > 0")
    )

    def shares(side: str) -> Column:
        counts = f"concat(bins.{side}, array_repeat(0L, {bins} - size(bins)))"
        return F.expr(
            f"transform({counts}, n -> greatest(n / n_{side}, {JENSEN_SHANNON_FLOOR}))"
        )

    def from_mixture(side: str) -> Column:
        own = array_sum(F.col(side))
        mixed = array_sum(F.col("mixture"))
        terms = F.zip_with(
            side, "mixture", lambda p, m: p / own * F.log((p / own) / (m / mixed))
        )
        return array_sum(terms)

    divergence = F.greatest((from_mixture("ref") + from_mixture("act")) / 2, F.lit(0.0))
    return (
        filled.withColumns({side: shares(side) for side in SIDES})
        .withColumn("mixture", F.zip_with("ref", "act", lambda p, q: (p + q) / 2))
        .select(*keys, "lo", "hi", divergence.alias("jensen_shannon"))
    )


def contingency(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Each side's count per ``column_name`` and ``category``, and the sides' sizes.

    Combinations of all the columns are counted first, so each input row is touched once.
    """
    combinations = rows.groupBy(*keys, *columns).agg(*side_totals())
    as_text = combinations.withColumns(
        {name: F.col(name).cast("string") for name in columns}
    )
    counts = (
        as_text.unpivot([*keys, *SIDES], list(columns), "column_name", "category")
        .groupBy(*keys, "column_name", "category")
        .agg(*side_totals())
    )
    sizes = {f"n_{side}": F.sum(side) for side in SIDES}
    return with_totals(settle(counts), [*keys, "column_name"], sizes)


def cramers_v(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Chi-square test and Cramer's V for each column of a ``contingency`` table.

    Two categories get Yates' correction. A single category has nothing to compare and gives nulls.
    """
    cells = table.where("n_ref > 0 AND n_act > 0").selectExpr(
        *keys,
        "column_name",
        "n_ref + n_act AS n",
        "abs(double(ref) * n_act - double(act) * n_ref) / (n_ref + n_act) AS deviation",
        "pow(n_ref + n_act, 2) / (ref + act) / n_ref / n_act AS inverse_expected",
    )
    plain = "sum(pow(deviation, 2) * inverse_expected)"
    corrected = "sum(pow(greatest(deviation - 0.5D, 0D), 2) * inverse_expected)"
    return (
        cells.groupBy(*keys, "column_name")
        .agg(
            F.max("n").alias("n"),
            F.expr("int(count(*) - 1) AS dof"),
            F.expr(
                f"CASE count(*) WHEN 1 THEN NULL WHEN 2 THEN {corrected} ELSE {plain} END chi2"
            ),
        )
        .withColumn("cramers_v", F.expr("sqrt(chi2 / n)"))
        .withColumn("p_value", chi_square_p_value("chi2", "dof"))
        .drop("n")
    )
