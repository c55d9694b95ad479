"""Data quality reports for raw rides: profiling, anomalies and rows removed by cleaning.

Every function takes the uncleaned rides. NaN counts as missing; empty strings do not.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import month_start
from spokewise.operators import validation
from spokewise.operators.bloom import BloomFilter
from spokewise.operators.quantiles import describe, quantiles
from spokewise.operators.reshape import join_summaries, with_totals
from spokewise.operators.staging import stage
from spokewise.operators.validation import nan_as_null
from spokewise.plans.reports import Section, write_report
from spokewise.schema import (
    COORDINATE_COLUMNS,
    DELIVERY_SCHEMA,
    DESTINATION_COLUMNS,
    TRIP_SCHEMA,
    require_columns,
)
from spokewise.trips import cleaning
from spokewise.trips.contracts import KEPT_ROWS_CONTRACT, RAW_CONTRACT

QUANTILES_PER_MILLE = [0, 10, 50, 250, 500, 750, 950, 990, 999, 1000]
DAYTIME_HOURS = (7, 19)
SUSPICIOUS_MINUTES = {
    "negative": "< 0",
    "under_1_min": "< 1",
    "over_1_hour": "> 60",
    "over_24_hours": "> 1440",
}

_MISSING_FLAGS = {name: name.replace("end_", "no_") for name in DESTINATION_COLUMNS}


def _null_cell_count() -> Column:
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in TRIP_SCHEMA))


def _filter_duplicate_candidates(rides: DataFrame) -> DataFrame:
    """Return rows with a duplicate ID, plus a few false positives. Nulls count as a single ID.

    Only the IDs are shuffled to find duplicates; a Bloom filter then selects rows during the scan.
    """
    duplicate_ids = stage(
        rides.groupBy("ride_id").count().where("count > 1").select("ride_id")
    )
    return nan_as_null(rides).where(BloomFilter(duplicate_ids).might_contain("ride_id"))


def fact_sheet(rides: DataFrame) -> DataFrame:
    """Return the time range and exact counts of rows, duplicate IDs, duplicate rows and nulls."""
    require_columns(rides, TRIP_SCHEMA)
    totals = nan_as_null(rides).agg(
        F.count("*").alias("n_rows"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.sum(_null_cell_count()).alias("missing_cells"),
    )
    duplicate_counts = (
        _filter_duplicate_candidates(rides)
        .groupBy(*TRIP_SCHEMA)
        .agg(F.count("*").alias("copies"))
        .groupBy("ride_id")
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("variants"))
        .selectExpr(
            "sum(copies - 1) AS repeated_ids", "sum(copies - variants) AS repeated_rows"
        )
    )
    count_cols = [*duplicate_counts.columns, "missing_cells"]
    summary = join_summaries([], totals, duplicate_counts).fillna(0, count_cols)
    return summary.select("n_rows", "first_start", "last_start", *count_cols)


def repeated_ids(rides: DataFrame) -> DataFrame:
    """Return duplicate ride IDs; ``variants`` is 1 when the rows are exact duplicates."""
    candidates = _filter_duplicate_candidates(rides.where("ride_id IS NOT NULL"))
    payload = F.struct(*[name for name in TRIP_SCHEMA if name != "ride_id"])
    return (
        candidates.groupBy("ride_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(*DELIVERY_SCHEMA).alias("deliveries"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct(payload).alias("variants"),
        )
        .where("n_rows > 1")
        .withColumn("within_delivery", F.expr("n_rows > deliveries"))
    )


def null_counts(rides: DataFrame) -> DataFrame:
    """Rank the trip columns that have missing values by null count."""
    counts_sql = ", ".join(
        f"struct(count({c}) AS filled, '{c}' AS column_name)" for c in TRIP_SCHEMA
    )
    return (
        nan_as_null(rides)
        .selectExpr("count(*) AS n_rows", f"sort_array(array({counts_sql})) AS tallies")
        .select("n_rows", F.posexplode("tallies").alias("position", "tally"))
        .selectExpr(
            "tally.column_name",
            "n_rows - tally.filled AS n_missing",
            "try_divide(n_rows - tally.filled, n_rows) AS share",
            "position + 1 AS place",
        )
        .where("n_missing > 0")
    )


def coordinate_summary(rides: DataFrame) -> DataFrame:
    return describe(rides, COORDINATE_COLUMNS)


def destination_null_patterns(rides: DataFrame) -> DataFrame:
    flags = [
        F.isnull(name).cast("int").alias(flag) for name, flag in _MISSING_FLAGS.items()
    ]
    return nan_as_null(rides).groupBy(*flags).agg(F.count("*").alias("viajes"))


def incomplete_rates(rides: DataFrame) -> DataFrame:
    """Compute missing-destination rates by bike and rider type to show the bias from cleaning."""
    dimensions = ["rideable_type", "member_casual"]
    incomplete_count = F.count_if(F.expr(cleaning.CLEANING_RULES["no_destination"]))
    counts = rides.groupBy(*dimensions).agg(
        incomplete_count.alias("lost"), F.count("*").alias("rows")
    )
    return (
        counts.unpivot(["lost", "rows"], dimensions, "dimension", "category")
        .where("category IS NOT NULL")
        .groupBy("dimension", "category")
        .agg(F.sum("lost").alias("incompletos"), F.sum("rows").alias("total"))
        .withColumn("pct", F.expr("100 * incompletos / total"))
    )


def duration_ladder(rides: DataFrame) -> DataFrame:
    """Compute exact percentiles of the raw durations, from the minimum to the maximum."""
    probabilities = {
        f"at_{per_mille}": per_mille / 1000 for per_mille in QUANTILES_PER_MILLE
    }
    stack_args = ", ".join(
        f"{per_mille}, at_{per_mille}" for per_mille in QUANTILES_PER_MILLE
    )
    percentiles = quantiles(
        cleaning.with_duration(rides), [], "duracion_min", probabilities
    )
    return percentiles.selectExpr(
        f"stack({len(probabilities)}, {stack_args}) AS (per_mille, duracion_min)"
    )


def suspicious_durations(rides: DataFrame) -> DataFrame:
    counts_sql = ", ".join(
        f"struct('{label}' AS label, count_if(duracion_min {condition}) AS viajes)"
        for label, condition in SUSPICIOUS_MINUTES.items()
    )
    return (
        cleaning.with_duration(rides)
        .selectExpr("count(*) AS n_rows", f"array({counts_sql}) AS tallies")
        .selectExpr("n_rows", "inline(tallies)")
        .selectExpr("label", "viajes", "try_divide(viajes, n_rows) AS share")
    )


def round_trips(rides: DataFrame) -> DataFrame:
    """Count total and aborted round trips, and compute the median duration of those not aborted."""
    same_station_trips = cleaning.with_duration(
        rides.where("start_station_name = end_station_name")
    )
    is_aborted = F.col("duracion_min") < cleaning.FALSE_TRIP_MINUTES
    counts = same_station_trips.agg(
        F.count("*").alias("round_trips"), F.count_if(is_aborted).alias("short_trips")
    )
    median = quantiles(
        same_station_trips.where(~is_aborted),
        [],
        "duracion_min",
        {"median_rest_min": 0.5},
    )
    return join_summaries([], counts, median)


def cleaning_report(rides: DataFrame) -> DataFrame:
    """For each delivery, count the rows removed by each rule in order and summarize the rest."""
    tagged = cleaning.with_outcome(nan_as_null(rides))
    is_valid = F.col("outcome") == cleaning.KEPT
    counts = tagged.groupBy(*DELIVERY_SCHEMA).agg(
        F.count("*").alias("rows_in"),
        F.expr("count_if(outcome = 'no_destination') AS no_destination"),
        F.expr("count_if(outcome = 'too_long') AS too_long"),
        F.expr("count_if(outcome = 'false_trip') AS false_trips"),
        F.count_if(is_valid).alias("rows_out"),
        (F.count_if(is_valid) / F.count("*")).alias("kept_share"),
        F.sum(F.when(is_valid, _null_cell_count()).otherwise(0)).alias(
            "remaining_nulls"
        ),
    )
    probabilities = {"median_min": 0.5, "p95_min": 0.95, "max_min": 1.0}
    durations = quantiles(
        cleaning.clean(rides), list(DELIVERY_SCHEMA), "duracion_min", probabilities
    )
    return join_summaries(list(DELIVERY_SCHEMA), counts, durations)


def rule_overlap(rides: DataFrame) -> DataFrame:
    """Count the rows that violate each combination of cleaning rules, ignoring rule order."""
    flags = [
        F.expr(condition).alias(name)
        for name, condition in cleaning.CLEANING_RULES.items()
    ]
    counts = (
        cleaning.with_duration(rides).groupBy(*flags).agg(F.count("*").alias("viajes"))
    )
    counts_with_total = with_totals(counts, [], {"n_rows": F.sum("viajes")})
    return counts_with_total.selectExpr(*counts.columns, "viajes / n_rows AS share")


def clock_check(rides: DataFrame) -> DataFrame:
    """Find each delivery's peak hour. A night peak suggests a clock offset that row checks miss."""
    hourly_counts = rides.groupBy(
        *DELIVERY_SCHEMA, F.hour("started_at").alias("hour")
    ).agg(F.count("started_at").alias("trips"))
    return (
        hourly_counts.groupBy(*DELIVERY_SCHEMA)
        .agg(
            F.sum("trips").alias("viajes"),
            F.expr("max_by(hour, struct(trips, -hour)) AS peak_hour"),
            F.expr("try_divide(max(trips), sum(trips)) AS peak_share"),
        )
        .withColumn("plausible", F.col("peak_hour").between(*DAYTIME_HOURS))
    )


def month_coverage(rides: DataFrame) -> DataFrame:
    """Summarize each delivery's trips by the calendar month in which they actually start."""
    day_bitmask = F.expr("bit_or(shiftleft(1L, day(started_at)))")
    monthly_stats = (
        rides.where("started_at IS NOT NULL")
        .groupBy(*DELIVERY_SCHEMA, month_start("started_at").alias("start_month"))
        .agg(
            F.count("*").alias("viajes"),
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
            F.bit_count(day_bitmask).cast("long").alias("n_days"),
        )
    )
    delivery_window = Window.partitionBy(*DELIVERY_SCHEMA)
    main_month = F.max_by("start_month", F.struct("viajes", "start_month")).over(
        delivery_window
    )
    return monthly_stats.select(
        *DELIVERY_SCHEMA,
        "start_month",
        "viajes",
        (F.col("viajes") / F.sum("viajes").over(delivery_window)).alias("share"),
        "first_start",
        "last_start",
        "n_days",
        (F.col("start_month") == main_month).alias("is_main"),
    )


def raw_contract_report(rides: DataFrame) -> DataFrame:
    return validation.evaluate(rides, [RAW_CONTRACT], list(DELIVERY_SCHEMA)).drop(
        "contract"
    )


def clean_contract_report(rides: DataFrame) -> DataFrame:
    tagged = cleaning.with_outcome(rides)
    return validation.evaluate(
        tagged, [KEPT_ROWS_CONTRACT], list(DELIVERY_SCHEMA)
    ).drop("contract")


def raw_failure_cases(rides: DataFrame) -> DataFrame:
    return validation.failure_cases(
        rides, RAW_CONTRACT, list(DELIVERY_SCHEMA), "ride_id"
    )


REPORT = [
    Section(fact_sheet),
    Section(cleaning_report, list(DELIVERY_SCHEMA)),
    Section(coordinate_summary, ["column_name"]),
    Section(duration_ladder, ["per_mille"]),
    Section(round_trips),
    Section(null_counts, ["column_name"]),
    Section(destination_null_patterns, list(_MISSING_FLAGS.values())),
    Section(incomplete_rates, ["dimension", "category"]),
    Section(suspicious_durations, ["label"]),
    Section(rule_overlap, list(cleaning.CLEANING_RULES)),
]


def write_quality_report(rides: DataFrame, out_dir: str) -> DataFrame:
    """Write all tables of the data quality report and return their metrics.

    The rides are not cached: each section scans only the few columns that it needs.
    """
    return write_report(rides, REPORT, out_dir)
