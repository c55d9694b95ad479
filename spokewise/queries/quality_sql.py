"""The data quality queries in DuckDB SQL."""

from spokewise.queries.inputs_sql import SUMMARY_STATS, RAW, TRIP_COLUMNS
from spokewise.schema import COORDINATE_COLUMNS, DESTINATION_COLUMNS, TRIP_SCHEMA

_UNION = "\n    UNION ALL ".join
_DELIVERY_KEYS = "source_file, delivered_at"
_NULL_CELL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in TRIP_SCHEMA)

_NOT_NULL_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "member_casual",
]

# Row-level failure conditions by (check, column). ``copies`` counts rows per delivery and ride ID.
_COMMON_FAILURE_CONDITIONS = {
    **{("not_null", name): f"{name} IS NULL" for name in _NOT_NULL_COLUMNS},
    (
        "in_set",
        "rideable_type",
    ): "rideable_type NOT IN ('classic_bike', 'electric_bike')",
    ("in_set", "member_casual"): "member_casual NOT IN ('member', 'casual')",
    ("in_range", "end_lat"): "end_lat NOT BETWEEN 40.60 AND 40.85",
    ("in_range", "end_lng"): "end_lng NOT BETWEEN -74.20 AND -73.90",
    ("unique", "ride_id"): "copies > 1",
}
_RAW_FAILURE_CONDITIONS = {
    **_COMMON_FAILURE_CONDITIONS,
    ("not_null", "start_lat"): "start_lat IS NULL",
    ("not_null", "start_lng"): "start_lng IS NULL",
    ("in_range", "start_lat"): "start_lat NOT BETWEEN 40.60 AND 40.85",
    ("in_range", "start_lng"): "start_lng NOT BETWEEN -74.20 AND -73.90",
    ("time_order", "ended_at"): "(ended_at > started_at) IS NOT TRUE",
}
_CLEAN_FAILURE_CONDITIONS = {
    **_COMMON_FAILURE_CONDITIONS,
    **{("not_null", name): f"{name} IS NULL" for name in DESTINATION_COLUMNS},
    ("not_null", "duracion_min"): "minutes IS NULL",
    ("in_range", "duracion_min"): "minutes NOT BETWEEN 1 AND 1440",
    (
        "matches_times",
        "duracion_min",
    ): "abs(minutes - epoch(ended_at - started_at) / 60) >= 0.01",
}


def _scoped_cte(scope_filter: str) -> str:
    return f"""{RAW},
scoped AS (
    SELECT *, {scope_filter} AS in_scope,
        count(ride_id) FILTER ({scope_filter}) OVER (PARTITION BY {_DELIVERY_KEYS}, ride_id) AS copies
    FROM raw
)"""


def _check_sql(
    check_name: str, column: str, observed_expr: str, pass_condition: str
) -> str:
    return (
        f"SELECT {_DELIVERY_KEYS}, '{check_name}' AS check_name, '{column}' AS column_name,"
        f" ({observed_expr})::DOUBLE AS observed, coalesce(observed {pass_condition}, false) AS passed"
        f" FROM scoped GROUP BY {_DELIVERY_KEYS}"
    )


def _contract_report_sql(
    scope_filter: str, failure_conditions: dict, extra_check: str
) -> str:
    checks = [
        _check_sql(
            check_name, column, f"count(*) FILTER (in_scope AND {condition})", "= 0"
        )
        for (check_name, column), condition in failure_conditions.items()
    ]
    checks += [
        _check_sql("min_rows", "*", "count(*) FILTER (in_scope)", ">= 1000"),
        extra_check,
    ]
    return f"WITH {_scoped_cte(scope_filter)} {_UNION(checks)}"


def _failure_cases_sql(check_name: str, column: str, condition: str) -> str:
    text_expr = column if check_name in ("in_set", "unique") else "NULL"
    number_expr = {"in_range": column, "time_order": "minutes"}.get(check_name, "NULL")
    return (
        f"SELECT {_DELIVERY_KEYS}, ride_id, '{check_name}' AS check_name, '{column}' AS column_name,"
        f" {text_expr}::VARCHAR AS bad_text, {number_expr}::DOUBLE AS bad_number FROM scoped WHERE {condition}"
    )


RAW_CONTRACT_REPORT = _contract_report_sql(
    "true",
    _RAW_FAILURE_CONDITIONS,
    _check_sql(
        "missing_share",
        "end_station_id",
        "avg((end_station_id IS NULL)::INT)",
        "< 0.05",
    ),
)

CLEAN_CONTRACT_REPORT = _contract_report_sql(
    "outcome = 'kept'",
    _CLEAN_FAILURE_CONDITIONS,
    _check_sql(
        "median",
        "duracion_min",
        "median(minutes) FILTER (in_scope)",
        "BETWEEN 3 AND 15",
    ),
)

CONTRACT_FAILURE_CASES = f"WITH {_scoped_cte('true')} " + _UNION(
    _failure_cases_sql(name, column, condition)
    for (name, column), condition in _RAW_FAILURE_CONDITIONS.items()
)

RAW_FACT_SHEET = f"""
WITH {RAW}
SELECT count(*) AS n_rows, min(started_at) AS first_start, max(started_at) AS last_start,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT ride_id FROM raw)) AS repeated_ids,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT {TRIP_COLUMNS} FROM raw)) AS repeated_rows,
    coalesce(sum({_NULL_CELL_COUNT}), 0)::BIGINT AS missing_cells
FROM raw"""

REPEATED_RIDE_IDS = f"""
WITH {_scoped_cte("true")}
SELECT ride_id, count(*) AS n_rows, count(DISTINCT ({_DELIVERY_KEYS})) AS deliveries,
    count(DISTINCT source_file) AS files, count(DISTINCT ({TRIP_COLUMNS})) AS variants,
    max(copies) > 1 AS within_delivery
FROM scoped WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING n_rows > 1"""

CLEANING_REPORT = f"""
WITH {RAW}
SELECT {_DELIVERY_KEYS}, count(*) AS rows_in,
    count(*) FILTER (outcome = 'no_destination') AS no_destination,
    count(*) FILTER (outcome = 'too_long') AS too_long,
    count(*) FILTER (outcome = 'false_trip') AS false_trips,
    count(*) FILTER (outcome = 'kept') AS rows_out, rows_out / rows_in AS kept_share,
    coalesce(sum({_NULL_CELL_COUNT}) FILTER (outcome = 'kept'), 0)::BIGINT AS remaining_nulls,
    quantile_cont(minutes, 0.5) FILTER (outcome = 'kept') AS median_min,
    quantile_cont(minutes, 0.95) FILTER (outcome = 'kept') AS p95_min,
    max(minutes) FILTER (outcome = 'kept') AS max_min
FROM raw GROUP BY {_DELIVERY_KEYS}"""

CLEANING_RULE_OVERLAP = f"""
WITH {RAW}
SELECT outcome = 'no_destination' AS no_destination, (minutes <= 1440) IS NOT TRUE AS too_long,
    (minutes < 2) IS TRUE AND (start_station_name <> end_station_name) IS NOT TRUE AS false_trip,
    count(*) AS viajes, count(*) / (SELECT count(*) FROM raw) AS share
FROM raw GROUP BY 1, 2, 3"""

DELIVERY_CLOCK_CHECK = f"""
SELECT {_DELIVERY_KEYS}, (sum(n) OVER delivery)::BIGINT AS viajes, start_hour::INT AS peak_hour,
    n / nullif(sum(n) OVER delivery, 0) AS peak_share, start_hour BETWEEN 7 AND 19 AS plausible
FROM (
    SELECT {_DELIVERY_KEYS}, hour(started_at) AS start_hour, count(started_at) AS n
    FROM rides GROUP BY ALL
)
WINDOW delivery AS (PARTITION BY {_DELIVERY_KEYS})
QUALIFY row_number() OVER (delivery ORDER BY n DESC, start_hour) = 1"""

DELIVERY_MONTH_COVERAGE = f"""
SELECT {_DELIVERY_KEYS}, start_month, viajes, viajes / sum(viajes) OVER delivery AS share,
    first_start, last_start, n_days,
    row_number() OVER (delivery ORDER BY viajes DESC, start_month DESC) = 1 AS is_main
FROM (
    SELECT {_DELIVERY_KEYS}, date_trunc('month', started_at)::DATE AS start_month, count(*) AS viajes,
        min(started_at) AS first_start, max(started_at) AS last_start,
        count(DISTINCT started_at::DATE) AS n_days
    FROM rides WHERE started_at IS NOT NULL GROUP BY ALL
)
WINDOW delivery AS (PARTITION BY {_DELIVERY_KEYS})"""

_MISSING_COUNTS = _UNION(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_missing, count(*) AS n FROM raw"
    for c in TRIP_SCHEMA
)

NULL_COUNTS = f"""
WITH {RAW}
SELECT column_name, n_missing, n_missing / n AS share,
    (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS place
FROM ({_MISSING_COUNTS}) WHERE n_missing > 0"""

COORDINATE_SUMMARY = _UNION(
    f"SELECT '{name}' AS column_name, {SUMMARY_STATS}"
    f" FROM (SELECT {name} AS value FROM rides WHERE isfinite({name}))"
    for name in COORDINATE_COLUMNS
)

DESTINATION_NULL_PATTERNS = f"""
WITH {RAW}
SELECT (end_station_id IS NULL)::INT AS no_station_id,
    (end_station_name IS NULL)::INT AS no_station_name,
    (end_lat IS NULL)::INT AS no_lat, (end_lng IS NULL)::INT AS no_lng, count(*) AS viajes
FROM raw GROUP BY ALL"""

INCOMPLETE_RATE_BY_CATEGORY = f"""
WITH {RAW}
SELECT dimension, category, count(*) FILTER (outcome = 'no_destination') AS incompletos,
    count(*) AS total, 100 * incompletos / total AS pct
FROM raw UNPIVOT (category FOR dimension IN (rideable_type, member_casual))
GROUP BY dimension, category"""

DURATION_PERCENTILE_LADDER = f"WITH {RAW} " + _UNION(
    f"SELECT {per_mille} AS per_mille, quantile_cont(minutes, {per_mille / 1000}) AS duracion_min FROM raw"
    for per_mille in (0, 10, 50, 250, 500, 750, 950, 990, 999, 1000)
)

SUSPICIOUS_DURATIONS = f"""
WITH {RAW}
SELECT label, viajes, viajes / nullif(n, 0) AS share
FROM (
    SELECT count(*) AS n, count(*) FILTER (minutes < 0) AS negative,
        count(*) FILTER (minutes < 1) AS under_1_min, count(*) FILTER (minutes > 60) AS over_1_hour,
        count(*) FILTER (minutes > 1440) AS over_24_hours
    FROM raw
) UNPIVOT (viajes FOR label IN (negative, under_1_min, over_1_hour, over_24_hours))"""

ROUND_TRIP_SUMMARY = f"""
WITH {RAW}
SELECT count(*) AS round_trips, count(*) FILTER (minutes < 2) AS short_trips,
    median(minutes) FILTER (minutes >= 2) AS median_rest_min
FROM raw WHERE start_station_name = end_station_name"""
