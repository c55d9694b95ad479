"""Do recent trips still resemble those that the model learned from?

On large tables every difference is statistically significant, so verdicts rest on effect sizes;
p-values are only reported next to them. Most functions take *sides*: trips with features whose
columns ``ref`` and ``act`` mark them as reference or actual. Exact measures scan the sides at
least twice, so cache the columns that they need.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import month_start
from spokewise.operators import divergence
from spokewise.operators.divergence import SIDES
from spokewise.operators.halving import compare_halves
from spokewise.operators.reshape import join_summaries, union_by_name
from spokewise.operators.staging import cached, run_in_parallel, settle
from spokewise.sources.tables import records_to_df
from spokewise.trips.features import (
    CATEGORICAL_FEATURES,
    DISTANCE_COLUMN,
    TARGET_COLUMN,
)
from spokewise.trips.split import Split

NUMERIC_COLUMNS = [DISTANCE_COLUMN, TARGET_COLUMN]
MONITORED_COLUMNS = [*NUMERIC_COLUMNS, *CATEGORICAL_FEATURES]
NUMERIC_KIND = "numerica"
CATEGORICAL_KIND = "categorica"

# The conventional line for a moderate PSI, which is also that for a small Cramer's V.
EFFECT_THRESHOLD = 0.10
# A PSI must also be this many times what chance alone produces.
NOISE_MULTIPLE = 5
NOISE_REPETITIONS = 30
NOISE_SEED = 42
SIGNIFICANCE = 0.05
# One column that moved is noise; this share of the columns is a different world.
ALERT_SHARE = 0.30
# With fewer trips on a side nothing is concluded, which is not the same as finding no drift.
MIN_TRIPS = 1000


@dataclass(frozen=True)
class DriftConfig:
    """The columns that a check watches, and how finely it bins the numeric ones."""

    numeric: Sequence[str] = tuple(NUMERIC_COLUMNS)
    categorical: Sequence[str] = tuple(CATEGORICAL_FEATURES)
    psi_bins: int = divergence.PSI_BINS
    jensen_shannon_bins: int = divergence.JENSEN_SHANNON_BINS

    def __post_init__(self) -> None:
        if min(self.psi_bins, self.jensen_shannon_bins) < 2:
            raise ValueError("a distribution needs at least two bins")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError("a column can be watched only once")

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]


DEFAULT_DRIFT_CONFIG = DriftConfig()


class Status(IntEnum):
    """The outcome of a check, which is also the exit code of the command."""

    STEADY = 0
    ALERT = 1
    NOT_EVALUABLE = 2


def status_column(alert: Column, min_trips: int = MIN_TRIPS) -> Column:
    """The status for rows that carry the sizes ``n_ref`` and ``n_act``."""
    return (
        F.when(F.least("n_ref", "n_act") < min_trips, Status.NOT_EVALUABLE.value)
        .when(alert, Status.ALERT.value)
        .otherwise(Status.STEADY.value)
        .alias("status")
    )


def _sample_size_columns() -> list[Column]:
    return [F.col("n_ref").alias("n_referencia"), F.col("n_act").alias("n_actual")]


def with_sample_flags(trips: DataFrame, is_actual: Column) -> DataFrame:
    return trips.withColumn("act", is_actual.cast("int")).withColumn(
        "ref", 1 - F.col("act")
    )


def samples_from_split(split: Split) -> DataFrame:
    """The training trips as reference and the test trips as actual."""
    return with_sample_flags(split.trips, split.is_test)


def samples_from_tables(
    reference: DataFrame,
    actual: DataFrame,
    watchlist: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Two tables as sides. A watched column that either of them lacks is skipped."""
    shared = _existing_columns(reference, _existing_columns(actual, watchlist.columns))
    return with_sample_flags(reference.select(*shared), F.lit(False)).unionByName(
        with_sample_flags(actual.select(*shared), F.lit(True))
    )


def _existing_columns(sides: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in sides.columns]


def _resolve_columns(
    sides: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """The sides and those of the columns that they have; with none, an empty stand-in."""
    if present := _existing_columns(sides, columns):
        return sides, present
    return sides.limit(0).withColumn("nothing", F.lit(0.0)), ["nothing"]


def unpivot_numeric_columns(
    sides: DataFrame,
    keys: Sequence[str] = (),
    columns: Sequence[str] = tuple(NUMERIC_COLUMNS),
) -> DataFrame:
    """One row per trip and numeric column, as ``column_name`` and ``value``."""
    sides, columns = _resolve_columns(sides, columns)
    numbers = [F.col(name).cast("double").alias(name) for name in columns]
    return sides.unpivot([*keys, *SIDES], numbers, "column_name", "value")


def value_counts(
    sides: DataFrame, watchlist: DriftConfig = DEFAULT_DRIFT_CONFIG
) -> DataFrame:
    """``numeric_values`` with one row per distinct value, weighted by its trips on each side.

    Measures that are given these ``counts`` read them in place of the sides' numeric columns.
    """
    sides, columns = _resolve_columns(sides, watchlist.numeric)
    return union_by_name(
        sides.groupBy(F.col(name).cast("double").alias("value"))
        .agg(*divergence.side_totals())
        .withColumn("column_name", F.lit(name))
        for name in columns
    )


def _quantile_bins(stability: DataFrame) -> DataFrame:
    bins = stability.select("*", F.posexplode("ref_bins").alias("bin", "ref"))
    return bins.withColumns(
        {
            "act": F.expr("act_bins[bin]"),
            "lower_edge": F.expr("get(edges, bin - 1)"),
            "upper_edge": F.expr("get(edges, bin)"),
        }
    )


def psi_bins(sides: DataFrame) -> DataFrame:
    """The PSI of each numeric column, with the decile bins that explain it."""
    stability = divergence.population_stability(
        unpivot_numeric_columns(sides), ["column_name"]
    )
    return _quantile_bins(stability).selectExpr(
        "column_name",
        "bin",
        "lower_edge",
        "ref AS n_referencia",
        "act AS n_actual",
        "psi",
    )


def jensen_shannon(
    sides: DataFrame,
    watchlist: DriftConfig = DEFAULT_DRIFT_CONFIG,
    counts: DataFrame | None = None,
) -> DataFrame:
    values = (
        unpivot_numeric_columns(sides, columns=watchlist.numeric)
        if counts is None
        else counts
    )
    return divergence.jensen_shannon(
        values, ["column_name"], watchlist.jensen_shannon_bins
    )


def kolmogorov_smirnov(sides: DataFrame) -> DataFrame:
    return divergence.kolmogorov_smirnov(
        unpivot_numeric_columns(sides), ["column_name"]
    ).selectExpr(
        "column_name",
        "ks",
        "p_value",
        "median_ref AS mediana_referencia",
        "median_act AS mediana_actual",
    )


def estimate_drift_scores(split: Split) -> DataFrame:
    """Estimates of PSI and KS between the sides of a split; no rows if a side is empty."""
    if split.n_train and split.n_test:
        sides = samples_from_split(split)
        scores = divergence.estimate_divergences(
            sides, NUMERIC_COLUMNS, split.n_train, split.n_test
        )
    else:
        columns = {"column_name": "string", "psi": "double", "ks": "double"}
        scores = records_to_df(split.trips.sparkSession, [], columns)
    sizes = {"n_ref": split.facts["n_train"], "n_act": split.facts["n_test"]}
    return scores.withColumns(sizes).select(
        "column_name", *_sample_size_columns(), "psi", "ks"
    )


def _counts_and_shares() -> list[str]:
    return [
        "ref AS n_referencia",
        "act AS n_actual",
        "try_divide(ref, n_ref) AS share_referencia",
        "try_divide(act, n_act) AS share_actual",
    ]


def category_mix(sides: DataFrame) -> DataFrame:
    table = divergence.contingency(sides, [], CATEGORICAL_FEATURES)
    return table.selectExpr("column_name", "category", *_counts_and_shares())


def category_tests(sides: DataFrame) -> DataFrame:
    tests = divergence.cramers_v(
        divergence.contingency(sides, [], CATEGORICAL_FEATURES), []
    )
    return tests.withColumn("drift", _meets_threshold("cramers_v", EFFECT_THRESHOLD))


def _meets_threshold(effect: str, threshold: Column | float) -> Column:
    return F.coalesce(F.col(effect) >= threshold, F.lit(False))


def noise_baseline(
    sides: DataFrame,
    repetitions: int = NOISE_REPETITIONS,
    seed: int = NOISE_SEED,
    watchlist: DriftConfig = DEFAULT_DRIFT_CONFIG,
    counts: DataFrame | None = None,
) -> DataFrame:
    """PSI and KS between random halves of the reference, where there is no drift to find.

    ``umbral_psi`` is the PSI threshold that this noise calls for.
    """
    values = (
        unpivot_numeric_columns(sides, columns=watchlist.numeric)
        if counts is None
        else counts
    )
    reference = values.where("ref > 0")
    halvings = compare_halves(
        reference, ["column_name"], repetitions, seed, watchlist.psi_bins
    )
    noise = halvings.groupBy("column_name").agg(
        F.expr("max(n_ref + n_act) AS n_referencia"),
        *[
            F.percentile(measure, percent / 100).alias(f"{measure}_p{percent}")
            for measure in ("psi", "ks")
            for percent in (50, 99)
        ],
        (F.count_if(F.col("p_value") < SIGNIFICANCE) / repetitions).alias(
            "fraccion_p_menor_005"
        ),
    )
    threshold = F.greatest(F.lit(EFFECT_THRESHOLD), NOISE_MULTIPLE * F.col("psi_p99"))
    return noise.withColumn("umbral_psi", threshold)


@dataclass(frozen=True)
class Comparison:
    """Both sides' binned distributions of the watched columns, already evaluated."""

    keys: Sequence[str]
    numeric: DataFrame
    categories: DataFrame

    def effects(self) -> DataFrame:
        """One row per group and column, whose ``effect`` is its PSI or its Cramer's V."""
        numeric = self.numeric.drop("edges", "ref_bins", "act_bins")
        tests = divergence.cramers_v(self.categories, self.keys).drop("dof", "chi2")
        names = {"psi": "effect", "cramers_v": "effect"}
        return union_by_name(
            [numeric.withColumnsRenamed(names), tests.withColumnsRenamed(names)]
        )

    def distributions(self) -> DataFrame:
        """Counts and shares per ``bin`` of each column. ``position`` orders numbered bins."""
        span = (
            "CASE WHEN lower_edge IS NULL THEN format_string('under %.2f', upper_edge)"
            " WHEN upper_edge IS NULL THEN format_string('%.2f and over', lower_edge)"
            " ELSE format_string('%.2f to %.2f', lower_edge, upper_edge) END"
        )
        shared = [*self.keys, "column_name"]
        numeric = _quantile_bins(self.numeric).selectExpr(
            *shared, "bin AS position", f"{span} AS bin", *_counts_and_shares()
        )
        categories = self.categories.selectExpr(
            *shared,
            "try_cast(category AS int) position",
            "category AS bin",
            *_counts_and_shares(),
        )
        return numeric.unionByName(categories)


def compare(
    sides: DataFrame,
    keys: Sequence[str] = (),
    ks: bool = False,
    watchlist: DriftConfig = DEFAULT_DRIFT_CONFIG,
    counts: DataFrame | None = None,
) -> Comparison:
    """Compare, for each group, the watched columns that the sides have."""
    labelled, categories = _resolve_columns(sides, watchlist.categorical)
    values = (
        unpivot_numeric_columns(sides, keys, watchlist.numeric)
        if counts is None
        else counts
    )
    groups = [*keys, "column_name"]
    jobs = [
        partial(
            divergence.population_stability, values, groups, ks, watchlist.psi_bins
        ),
        partial(divergence.contingency, labelled, keys, categories),
    ]
    return Comparison(keys, *run_in_parallel(sides.sparkSession, jobs))


def count_sample_sizes(sides: DataFrame) -> tuple[int, int]:
    n_ref, n_act = sides.agg(*divergence.side_totals()).first()
    return n_ref or 0, n_act or 0


def describe_monitored_columns(
    sides: DataFrame, n_ref: int, n_act: int, watchlist: DriftConfig
) -> DataFrame:
    """One row for each watched column of the sides: its place, its kind and the sides' sizes."""
    rows = [
        {
            "column_name": name,
            "place": place,
            "tipo": NUMERIC_KIND if name in watchlist.numeric else CATEGORICAL_KIND,
            "n_ref": n_ref,
            "n_act": n_act,
        }
        for place, name in enumerate(_existing_columns(sides, watchlist.columns))
    ]
    if not rows:
        raise ValueError(
            f"the samples share none of the columns {', '.join(watchlist.columns)}"
        )
    columns = {"column_name": "string", "place": "int", "tipo": "string"}
    return records_to_df(
        sides.sparkSession, rows, columns | {"n_ref": "bigint", "n_act": "bigint"}
    )


def with_drift_status(columns: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Add ``drift``, ``p_flags``, ``fraccion`` and ``status`` to each column's measures."""
    judged = (
        columns.withColumn("drift", _meets_threshold("effect", F.col("threshold")))
        .withColumn(
            "p_flags", F.coalesce(F.col("p_value") < SIGNIFICANCE, F.lit(False))
        )
        .selectExpr("collect_list(struct(*)) AS columns", "avg(int(drift)) AS fraccion")
        .selectExpr("inline(columns)", "fraccion")
    )
    status = status_column(F.col("fraccion") >= ALERT_SHARE, min_trips)
    return settle(judged.select("*", *_sample_size_columns(), status))


def run_uncalibrated_check(
    sides: DataFrame, watchlist: DriftConfig = DEFAULT_DRIFT_CONFIG
) -> tuple[DataFrame, Comparison]:
    """The verdict at the conventional thresholds, and the comparison behind it."""
    columns = describe_monitored_columns(sides, *count_sample_sizes(sides), watchlist)
    comparison = compare(sides, watchlist=watchlist)
    columns = join_summaries(["column_name"], columns, comparison.effects())
    columns = columns.withColumn("threshold", F.lit(EFFECT_THRESHOLD))
    return with_drift_status(columns), comparison


def request_drift(train: DataFrame, requested: DataFrame) -> DataFrame:
    """Whether the trips that callers ask about resemble the training trips."""
    with cached(
        requested.select(*_existing_columns(requested, MONITORED_COLUMNS))
    ) as parsed:
        verdict, _ = run_uncalibrated_check(samples_from_tables(train, parsed))
    return verdict.select(
        "column_name", "effect", "drift", "n_referencia", "n_actual", "status"
    )


def between_months(trips: DataFrame) -> DataFrame:
    """Each month against the one before it. All months are compared in the same jobs."""
    month = month_start("started_at")
    roles = F.posexplode(F.array(F.add_months(month, 1), month)).alias(
        "act", "start_month"
    )
    sides = trips.select(*MONITORED_COLUMNS, roles).withColumn("ref", 1 - F.col("act"))
    effects = compare(sides, ["start_month"]).effects()

    names = {
        name: f"psi_{name}" if name in NUMERIC_COLUMNS else f"v_{name}"
        for name in MONITORED_COLUMNS
    }
    months = effects.groupBy("start_month").agg(
        F.max("n_ref").alias("n_ref"),
        F.max("n_act").alias("n_act"),
        *[
            F.expr(f"max(if(column_name = '{c}', effect, NULL)) AS {n}")
            for c, n in names.items()
        ],
        F.count_if(_meets_threshold("effect", EFFECT_THRESHOLD))
        .cast("int")
        .alias("drifted"),
    )
    months = months.select(
        "*", status_column(F.col("drifted") / len(MONITORED_COLUMNS) >= ALERT_SHARE)
    )
    evaluable = F.col("status") != Status.NOT_EVALUABLE.value
    measures = [
        F.when(evaluable, F.col(n)).alias(n) for n in [*names.values(), "drifted"]
    ]
    return months.select("start_month", *_sample_size_columns(), *measures, "status")


def by_station(sides: DataFrame) -> DataFrame:
    """Drift of the duration at each start station, on that station's own deciles."""
    values = sides.where("start_station_id IS NOT NULL").withColumn(
        "value", F.col(TARGET_COLUMN)
    )
    stations = divergence.population_stability(
        values, ["start_station_id"], with_ks=True
    )
    status = status_column(F.col("psi") >= EFFECT_THRESHOLD)
    return stations.select(
        "start_station_id", *_sample_size_columns(), "psi", "ks", status
    )
