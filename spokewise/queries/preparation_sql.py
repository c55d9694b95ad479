"""The preparation queries in DuckDB SQL."""

from spokewise.queries.inputs_sql import (
    MINUTES,
    RAW,
    SPLIT,
    TIME_PATTERN,
    TRIP_COLUMNS,
    TRIPS,
)
from spokewise.schema import COORDINATE_COLUMNS, TIMESTAMP_COLUMNS, TRIP_SCHEMA

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# CTEs: ``files``, ``lines`` (data lines) and ``cells`` (trip column values of well-formed lines).
_CSV = rf"""
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(raw_line || ',', '(?:{_CSV_FIELD_PATTERN},)+') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM csv_lines
),
headers AS (SELECT file_name, coalesce(fields, []) AS titles FROM split_lines WHERE is_header),
lines AS (
    SELECT *, fields IS NULL OR len(fields) <> len(titles) AS malformed
    FROM split_lines JOIN headers USING (file_name) WHERE NOT is_header AND raw_line <> ''
),
cells AS (
    SELECT *,
        title IN {TIMESTAMP_COLUMNS} AND (NOT regexp_full_match(cell, '{TIME_PATTERN}')
            OR try_cast(cell AS TIMESTAMP) IS NULL) AS bad_time,
        title IN {COORDINATE_COLUMNS}
            AND NOT regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS bad_number
    FROM (
        SELECT file_name, line_no, title, fields[list_position(titles, title)] AS written,
            if(written IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, written) AS cell
        FROM (SELECT *, unnest({list(TRIP_SCHEMA)}) AS title FROM lines WHERE NOT malformed)
    )
),
files AS (
    SELECT file_name,
        array_to_string([t FOR t IN {list(TRIP_SCHEMA)} IF t NOT IN titles], ',') AS missing_columns,
        array_to_string([t FOR t IN titles IF t NOT IN {list(TRIP_SCHEMA)}], ',') AS extra_columns,
        (SELECT count(*) FROM lines WHERE file_name = h.file_name) AS data_lines,
        (SELECT count(*) FROM lines WHERE file_name = h.file_name AND malformed) AS malformed_lines,
        (SELECT count(cell) FROM cells WHERE file_name = h.file_name AND bad_time) AS bad_times,
        (SELECT count(cell) FROM cells WHERE file_name = h.file_name AND bad_number)
            AS bad_coordinates
    FROM headers h
)"""

_TYPED_CELLS = ", ".join(
    f"try_cast(max(cell) FILTER (title = '{name}') AS {dtype.removesuffix('_ntz')}) AS {name}"
    for name, dtype in TRIP_SCHEMA.items()
)

_TYPED = f"""{_CSV},
typed AS (
    SELECT file_name, {_TYPED_CELLS}
    FROM cells JOIN files USING (file_name) WHERE missing_columns = ''
    GROUP BY file_name, line_no HAVING count(cell) FILTER (bad_time OR bad_number) = 0
)"""

# ``judged``: raw and clean contract validation results for each delivery in ``raw``.
_VALIDATED = """
judged AS (
    SELECT source_file, delivered_at, count(*) AS raw_rows,
        count(*) FILTER (outcome = 'kept') AS kept_rows,
        sum(minutes) FILTER (outcome = 'kept') AS kept_minutes,
        raw_rows >= 1000 AND count(DISTINCT ride_id) = raw_rows
            AND avg((end_station_id IS NULL)::INT) < 0.05
            AND bool_and(coalesce(
                ended_at > started_at
                AND rideable_type IN ('classic_bike', 'electric_bike')
                AND member_casual IN ('member', 'casual')
                AND start_lat BETWEEN 40.60 AND 40.85 AND start_lng BETWEEN -74.20 AND -73.90
                AND (end_lat IS NULL OR end_lat BETWEEN 40.60 AND 40.85)
                AND (end_lng IS NULL OR end_lng BETWEEN -74.20 AND -73.90), false)) AS raw_ok,
        kept_rows >= 1000 AND min(minutes) FILTER (outcome = 'kept') >= 1
            AND median(minutes) FILTER (outcome = 'kept') BETWEEN 3 AND 15 AS clean_ok
    FROM raw GROUP BY source_file, delivered_at
)"""

FILE_SCHEMA_REPORT = f"""
WITH {_CSV}
SELECT *, missing_columns = '' AND malformed_lines + bad_times + bad_coordinates = 0 AS loadable
FROM files"""

LOAD_TRIP_FILES = f"WITH {_TYPED} SELECT * FROM typed"

INGEST_TRIP_FILES = f"""
WITH {_TYPED},
rides AS (SELECT *, file_name AS source_file, 0 AS delivered_at FROM typed), {RAW}, {_VALIDATED}
SELECT file_name,
    CASE WHEN missing_columns <> '' THEN 'missing_columns'
        WHEN malformed_lines + bad_times + bad_coordinates > 0 THEN 'unreadable'
        WHEN raw_ok IS NOT TRUE THEN 'raw_failed'
        WHEN NOT clean_ok THEN 'clean_failed' ELSE 'published' END AS status,
    data_lines,
    if(status = 'published', kept_rows, 0) AS published_rows,
    if(status = 'published', kept_minutes, 0) AS published_minutes
FROM files LEFT JOIN judged ON file_name = source_file"""

PUBLISH_DELIVERIES = f"""
WITH {RAW}, {_VALIDATED}
SELECT source_file, delivered_at, status, raw_rows,
    if(status = 'live', kept_rows, 0) AS live_rows,
    if(status = 'live', kept_minutes, 0) AS live_minutes
FROM (
    SELECT *, CASE WHEN NOT raw_ok THEN 'raw_failed' WHEN NOT clean_ok THEN 'clean_failed'
        WHEN delivered_at < max(delivered_at) FILTER (raw_ok AND clean_ok)
            OVER (PARTITION BY source_file) THEN 'replaced'
        ELSE 'live' END AS status
    FROM judged
)"""

CLEAN_TRIPS = f"""
SELECT {TRIP_COLUMNS}, source_file, delivered_at, {MINUTES} AS duracion_min
FROM rides
WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL
    AND NOT isnan(end_lat) AND NOT isnan(end_lng) AND duracion_min <= 1440
    AND (duracion_min >= 2 OR start_station_name <> end_station_name)"""

BUILD_TRIP_FEATURES = f"""
WITH {TRIPS}
SELECT ride_id, started_at, member_casual, rideable_type, duracion_min,
    hora, dia_semana, es_finde, distancia_km
FROM trips"""

TEMPORAL_SPLIT = f"""
WITH {SPLIT}
SELECT ride_id, started_at, duracion_min, if(is_test, 'test', 'train') AS side,
    min(started_at) FILTER (is_test) OVER () AS corte_temporal,
    count(*) FILTER (NOT is_test) OVER () AS n_train, count(*) FILTER (is_test) OVER () AS n_test
FROM split"""
