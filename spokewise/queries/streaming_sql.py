"""DuckDB SQL equivalents of the streaming queries' output after all input is processed."""

from spokewise.queries.drift_sql import PSI
from spokewise.queries.inputs_sql import RAW, SPLIT
from spokewise.queries.scoring_sql import SCORED_TRIPS
from spokewise.queries.service_sql import CALL_TOTALS, DEDUPLICATED_LOG, ERRORS

STREAM_CLEAN_TRIPS = f"""
WITH {RAW}
SELECT source_file, outcome, count(*) AS viajes, coalesce(sum(minutes), 0) AS total_minutes
FROM raw GROUP BY ALL"""

STREAM_SCORE_REQUESTS = f"""
WITH {SCORED_TRIPS}
SELECT call_id,
    CASE WHEN verdict <> 'accepted' THEN 422 WHEN version IS NULL THEN 503 ELSE 200 END http_status,
    model_name AS modelo, version, count(trip_index) AS predictions,
    coalesce(sum(duracion_min), 0) AS total_minutes
FROM verdicts LEFT JOIN answers USING (call_id) GROUP BY ALL"""

STREAM_SERVICE_HEALTH = f"""
WITH {DEDUPLICATED_LOG}
SELECT date_trunc('minute', served_at) - to_minutes(back) AS window_start, {CALL_TOTALS}, {ERRORS},
    predictions / 300 AS per_second, errors / 300 / greatest(per_second, 0.0001) AS error_ratio
FROM (SELECT *, unnest(range(5)) AS back FROM entries) GROUP BY window_start"""

STREAM_DRIFT_MONITOR = f"""
WITH {SPLIT},
measured AS (
    SELECT date_trunc('week', started_at)::DATE AS own_week, column_name, x, is_test
    FROM split UNPIVOT (x FOR column_name IN (distancia_km, duracion_min))
),
numbers AS (
    SELECT struct_pack(week_start, column_name) AS grp, x, is_test FROM (
        SELECT own_week AS week_start, column_name, x, true AS is_test FROM measured
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT own_week) FROM measured)), column_name, x, false
        FROM measured WHERE NOT is_test
    )
), {PSI}
SELECT grp.week_start, grp.column_name, n_a AS n_actual, effect AS psi,
    if(least(n_r, n_a) < 1000, 2, (effect >= 0.10)::INT) AS status
FROM psi"""
