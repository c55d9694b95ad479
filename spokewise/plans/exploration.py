"""Summary statistics for the exploratory data analysis report.

Every function takes cleaned trips with features. Exact percentiles and ranks scan the input at
least twice, so cache the few columns that a function reads.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.values import (
    count_edges_below,
    equal_width_bin,
    equal_width_edge,
    map_labels,
)
from spokewise.operators import correlation
from spokewise.operators.quantiles import describe, quantiles
from spokewise.operators.ranks import with_average_ranks
from spokewise.operators.reshape import join_summaries, union_by_name, with_totals
from spokewise.operators.selection import deterministic_sample
from spokewise.operators.staging import cached, settle
from spokewise.plans.reports import Section, write_report
from spokewise.schema import BIKE_TYPES, RIDER_TYPES
from spokewise.sources.tables import records_to_df
from spokewise.trips.features import (
    DISTANCE_COLUMN,
    TARGET_COLUMN,
    select_feature_columns,
)

# Display labels used in the report.
RIDER_LABELS = {"member": "miembro", "casual": "casual"}
BIKE_LABELS = {"classic_bike": "clásica", "electric_bike": "eléctrica"}
WEEKDAY_LABELS = ["lun", "mar", "mié", "jue", "vie", "sáb", "dom"]

HISTOGRAM_BINS = 60
SAMPLE_SIZE = 5000
SAMPLE_SEED = 42
DISTANCE_BANDS = 24
FIRST_BAND_KM = 0.05
MIN_TRIPS_PER_BAND = 30
SKETCH_ACCURACY = 4000
SKETCH_PER_MILLE = [10, 50, 250, 500, 750, 950, 990]
CORRELATION_COLUMNS = [TARGET_COLUMN, DISTANCE_COLUMN, "hora", "dia_semana"]

_GROUP_KEYS = ["member_casual", "rideable_type"]


def _speed() -> Column:
    """Return the implied speed in km/h. For diagnostics only, as it is derived from the target."""
    return F.col(DISTANCE_COLUMN) / (F.col(TARGET_COLUMN) / 60)


def _exclude_round_trips(trips: DataFrame) -> DataFrame:
    """Filter out round trips, whose zero start-to-end distance does not reflect the ride."""
    return trips.where(F.col(DISTANCE_COLUMN) > 0)


def _filter_known_groups(trips: DataFrame) -> DataFrame:
    rider_type, bike_type = map(F.col, _GROUP_KEYS)
    return trips.where(rider_type.isin(*RIDER_TYPES) & bike_type.isin(*BIKE_TYPES))


def _median_minutes(trips: DataFrame, key: str) -> DataFrame:
    return quantiles(trips, [key], TARGET_COLUMN, {"mediana": 0.5}, count="viajes")


def feature_summary(trips: DataFrame) -> DataFrame:
    columns = [TARGET_COLUMN, DISTANCE_COLUMN, "velocidad_kmh", "hora", "dia_semana"]
    return describe(trips.withColumn("velocidad_kmh", _speed()), columns)


def duration_profile(
    trips: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the trip count and percentage, and median, mean and p95 duration, per ``key``."""
    keys = [*within, key]
    levels = {"mediana": 0.5, "p95": 0.95}
    group_stats = settle(
        quantiles(trips, keys, TARGET_COLUMN, levels, count="viajes", mean="media")
    )
    return with_totals(group_stats, within, {"n_trips": F.sum("viajes")}).selectExpr(
        *keys,
        "viajes",
        "mediana",
        "media",
        "p95",
        "100 * viajes / n_trips AS pct_viajes",
    )


def duration_by_category(trips: DataFrame) -> DataFrame:
    by_dimension = trips.unpivot(TARGET_COLUMN, _GROUP_KEYS, "dimension", "category")
    return duration_profile(by_dimension, "category", within=["dimension"])


def duration_by_station(trips: DataFrame) -> DataFrame:
    """Profile duration per start station. Null stations are omitted but count toward the total."""
    return duration_profile(trips, "start_station_id").where(
        "start_station_id IS NOT NULL"
    )


def rider_bike_pivots(trips: DataFrame) -> DataFrame:
    """Return median duration and median non-zero distance per rider type, pivoted by bike type."""
    measures = [TARGET_COLUMN, DISTANCE_COLUMN]
    key_schema = {"measure": "string", "member_casual": "string"}
    values = (
        _filter_known_groups(trips)
        .unpivot(_GROUP_KEYS, measures, "measure", "value")
        .where("value > 0")
    )
    medians = quantiles(values, ["measure", *_GROUP_KEYS], "value", {"median": 0.5})
    rows = [
        {"measure": m, "member_casual": rider_type}
        for m in measures
        for rider_type in RIDER_TYPES
    ]
    pivot_columns = [
        F.max(F.when(F.col("rideable_type") == bike_type, F.col("median"))).alias(
            bike_type
        )
        for bike_type in BIKE_TYPES
    ]
    return (
        union_by_name([medians, records_to_df(trips.sparkSession, rows, key_schema)])
        .groupBy(*key_schema)
        .agg(*pivot_columns)
    )


def box_stats(trips: DataFrame) -> DataFrame:
    levels = {f"p{percent}": percent / 100 for percent in (5, 25, 50, 75, 95)}
    return quantiles(
        _filter_known_groups(trips), _GROUP_KEYS, TARGET_COLUMN, levels, count="viajes"
    ).select(
        map_labels("member_casual", RIDER_LABELS).alias("usuario"),
        map_labels("rideable_type", BIKE_LABELS).alias("bici"),
        "viajes",
        *levels,
    )


def speed_by_bike_type(trips: DataFrame) -> DataFrame:
    levels = {"velocidad_kmh": 0.5}
    return quantiles(
        _exclude_round_trips(trips), ["rideable_type"], _speed(), levels, count="viajes"
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    return _median_minutes(trips, "hora")


def weekday_profile(trips: DataFrame) -> DataFrame:
    """Profile trips by weekday, with daily averages as some weekdays occur more often in a period."""
    n_days = F.count_distinct(F.col("started_at").cast("date")).alias("n_days")
    day_counts = trips.groupBy("dia_semana").agg(n_days)
    return join_summaries(
        ["dia_semana"], _median_minutes(trips, "dia_semana"), day_counts
    ).select(
        "dia_semana",
        F.get(F.lit(WEEKDAY_LABELS), "dia_semana").alias("dia"),
        "viajes",
        "n_days",
        F.expr("viajes / n_days AS viajes_por_dia"),
        "mediana",
    )


def weekend_contrast(trips: DataFrame) -> DataFrame:
    return _median_minutes(trips, "es_finde")


def distance_summary(trips: DataFrame) -> DataFrame:
    distance_stats = quantiles(
        trips, [], DISTANCE_COLUMN, {"mediana_km": 0.5, "p95_km": 0.95}, count="viajes"
    )
    zero_counts = trips.agg(F.count_if(F.col(DISTANCE_COLUMN) == 0).alias("zero_trips"))
    summary = join_summaries([], distance_stats, zero_counts)
    return summary.withColumn("zero_share", F.try_divide("zero_trips", "viajes"))


def _build_histogram(trips: DataFrame, bin_index: Column) -> DataFrame:
    """Return trip counts per ``bin``, including empty bins, and the share beyond the last bin."""
    counts = trips.groupBy(bin_index.cast("int").alias("position")).count()
    totals = counts.selectExpr(
        "map_from_entries(collect_list(struct(position, count))) AS counts",
        "sum(count) AS total",
    )
    bins = totals.withColumn(
        "bin", F.expr(f"explode(sequence(0, {HISTOGRAM_BINS - 1}))")
    )
    return bins.selectExpr(
        "bin",
        "coalesce(counts[bin], 0) AS viajes",
        f"coalesce(counts[{HISTOGRAM_BINS}], 0) / total AS share_beyond",
    )


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Bin durations by minute up to an hour. Longer trips are excluded rather than clipped."""
    minute_bin = F.least(F.floor(TARGET_COLUMN), F.lit(HISTOGRAM_BINS - 1))
    is_overflow = F.col(TARGET_COLUMN) > HISTOGRAM_BINS
    return _build_histogram(
        trips, F.when(is_overflow, HISTOGRAM_BINS).otherwise(minute_bin)
    )


def log_duration_histogram(trips: DataFrame) -> DataFrame:
    log_durations = trips.select(F.log1p(TARGET_COLUMN).alias("value"))
    low, high = log_durations.agg(F.min("value"), F.max("value")).first()
    margin = 0.5 if low == high else 0.0
    low = F.lit(low).cast("double") - margin
    high = F.lit(high).cast("double") + margin
    bins = _build_histogram(
        log_durations, equal_width_bin(F.col("value"), low, high, HISTOGRAM_BINS)
    )
    return bins.where(low.isNotNull()).select(
        "bin",
        equal_width_edge(F.col("bin"), low, high, HISTOGRAM_BINS).alias("lower_edge"),
        equal_width_edge(F.col("bin") + 1, low, high, HISTOGRAM_BINS).alias(
            "upper_edge"
        ),
        "viajes",
    )


def duration_shape(trips: DataFrame) -> DataFrame:
    """Compute skewness and kurtosis of raw and log duration, which motivate the log-scale target."""
    durations = trips.select(
        F.col(TARGET_COLUMN).alias("minutes"), F.log1p(TARGET_COLUMN).alias("log1p")
    )
    shape_stats = [
        F.struct(
            F.lit(scale).alias("scale"),
            F.count(scale).alias("n"),
            correlation.sample_skewness(scale).alias("skewness"),
            (correlation.excess_kurtosis(scale) + 3).alias("kurtosis"),
            correlation.excess_kurtosis(scale).alias("excess_kurtosis"),
        )
        for scale in durations.columns
    ]
    return durations.agg(F.array(*shape_stats).alias("shapes")).select(
        F.inline("shapes")
    )


def duration_distance_correlation(trips: DataFrame) -> DataFrame:
    """Compute Pearson, Spearman and log-scale Pearson, as long-tailed durations weaken raw Pearson."""
    ranked = with_average_ranks(
        _exclude_round_trips(trips).select(TARGET_COLUMN, DISTANCE_COLUMN),
        [TARGET_COLUMN, DISTANCE_COLUMN],
    )
    log_transformed = ranked.withColumns(
        {"log_minutes": F.log1p(TARGET_COLUMN), "log_km": F.log1p(DISTANCE_COLUMN)}
    )
    return log_transformed.agg(
        F.count("*").alias("viajes"),
        correlation.pearson(TARGET_COLUMN, DISTANCE_COLUMN).alias("pearson"),
        correlation.spearman(TARGET_COLUMN, DISTANCE_COLUMN).alias("spearman"),
        correlation.pearson("log_minutes", "log_km").alias("pearson_log"),
    )


def correlation_matrix(trips: DataFrame) -> DataFrame:
    """Return the lower triangles of the Pearson and Spearman correlation matrices."""
    ranked = with_average_ranks(
        _exclude_round_trips(trips).select(*CORRELATION_COLUMNS), CORRELATION_COLUMNS
    )
    cells = [
        F.struct(
            F.lit(method.__name__).alias("method"),
            F.lit(column_a).alias("column_a"),
            F.lit(column_b).alias("column_b"),
            method(column_a, column_b).alias("r"),
        )
        for method in (correlation.pearson, correlation.spearman)
        for column_b, column_a in combinations(CORRELATION_COLUMNS, 2)
    ]
    return ranked.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def scatter_sample(trips: DataFrame) -> DataFrame:
    points = _exclude_round_trips(trips).select(
        "ride_id", "started_at", TARGET_COLUMN, DISTANCE_COLUMN
    )
    return deterministic_sample(points, SAMPLE_SIZE, SAMPLE_SEED)


def distance_bands(trips: DataFrame) -> DataFrame:
    """Return median duration per log-spaced distance band, dropping bands with too few trips."""
    max_km = max(trips.agg(F.max(DISTANCE_COLUMN)).first()[0] or 0.0, FIRST_BAND_KM)
    ratio = max_km / FIRST_BAND_KM
    lower_edges = [
        FIRST_BAND_KM * ratio ** (band / DISTANCE_BANDS)
        for band in range(DISTANCE_BANDS)
    ]
    banded = trips.withColumn(
        "band", count_edges_below(DISTANCE_COLUMN, lower_edges, inclusive=False) - 1
    )
    edges = F.lit([*lower_edges, max_km])
    lower_km = F.get(edges, "band")
    upper_km = F.get(edges, F.col("band") + 1)
    # Materialize before filtering: predicate pushdown would recompute the distance for every edge.
    bands = settle(_median_minutes(banded, "band"))
    return bands.where(f"band >= 0 AND viajes >= {MIN_TRIPS_PER_BAND}").select(
        "band",
        lower_km.alias("lower_km"),
        upper_km.alias("upper_km"),
        ((lower_km + upper_km) / 2).alias("mid_km"),
        "viajes",
        "mediana",
    )


def sketched_percentiles(trips: DataFrame) -> DataFrame:
    """Approximate duration percentiles per rider and bike type in one scan (rank error <= 0.025%)."""
    levels = [per_mille / 1000 for per_mille in SKETCH_PER_MILLE]
    group_stats = trips.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("viajes"),
        F.percentile_approx(TARGET_COLUMN, levels, SKETCH_ACCURACY).alias("estimates"),
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(SKETCH_PER_MILLE), "estimates")
    )
    percentiles = group_stats.select(
        *_GROUP_KEYS, "viajes", exploded_estimates.alias("per_mille", TARGET_COLUMN)
    )
    return percentiles.select(*_GROUP_KEYS, "per_mille", "viajes", TARGET_COLUMN)


REPORT = [
    Section(correlation_matrix, ["method", "column_a", "column_b"]),
    Section(duration_distance_correlation),
    Section(feature_summary, ["column_name"]),
    Section(distance_bands, ["band"]),
    Section(scatter_sample, ["ride_id", "started_at"]),
    Section(duration_by_category, ["dimension", "category"]),
    Section(rider_bike_pivots, ["measure", "member_casual"]),
    Section(box_stats, ["usuario", "bici"]),
    Section(speed_by_bike_type, ["rideable_type"]),
    Section(hourly_profile, ["hora"]),
    Section(weekday_profile, ["dia_semana"]),
    Section(weekend_contrast, ["es_finde"]),
    Section(distance_summary),
    Section(duration_histogram, ["bin"]),
    Section(log_duration_histogram, ["bin"]),
    Section(duration_shape, ["scale"]),
]


def write_exploration_report(trips: DataFrame, out_dir: str) -> DataFrame:
    """Write all tables of the exploratory report and return their metrics.

    The input is cached so that cleaning and feature computation run once for all sections.
    """
    with cached(select_feature_columns(trips)) as features:
        features.count()
        return write_report(features, REPORT, out_dir)
