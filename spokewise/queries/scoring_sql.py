"""The request queries in DuckDB SQL.

DuckDB's JSON parser is slightly more lenient than the standard: it accepts NaN and trailing commas.
"""

from spokewise.queries.inputs_sql import (
    ALIASES,
    FEATURES,
    PREDICTED_MINUTES,
    SERVABLE,
    TIME_PATTERN,
    TRIPS,
    USABLE_MAE,
)
from spokewise.schema import TRIP_SCHEMA
from spokewise.sources.requests import REQUEST_FIELDS

# CTEs ``verdicts`` (per call) and ``fields`` (each supplied or expected trip field, with its error).
VERDICTS = rf"""
bodies AS (
    SELECT call_id, model_name, doc, CASE WHEN doc IS NULL THEN NULL
        WHEN endpoint <> '/predict/batch' THEN [doc]
        WHEN list_distinct(json_keys(doc)) = ['viajes'] AND json_type(doc, '$.viajes') = 'ARRAY'
        THEN json_extract(doc, '$.viajes[*]') END AS items
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM predict_calls)
),
items AS (
    SELECT call_id, unnest(range(len(items)))::INT AS trip_index, unnest(items) AS trip FROM bodies
),
given AS (
    SELECT *, json_extract_string(trip, '/' || field_name) AS content FROM (
        SELECT *, json_type(trip) = 'OBJECT' AS is_object,
            unnest(if(is_object, list_distinct(json_keys(trip) || {REQUEST_FIELDS}), [''])) AS field_name
        FROM items
    )
),
fields AS (
    SELECT *, CASE WHEN is_object IS NOT TRUE THEN 'not_object'
        WHEN field_name NOT IN {REQUEST_FIELDS} THEN 'unknown_field'
        WHEN content IS NULL THEN 'missing'
        WHEN field_name = 'started_at' THEN CASE
            WHEN try_cast(content[:10] AS DATE) IS NULL THEN 'bad_time'
            WHEN regexp_full_match(content, '{TIME_PATTERN}(Z|[+-]\d\d:\d\d)') THEN 'zoned'
            WHEN NOT regexp_full_match(content, '{TIME_PATTERN}') THEN 'bad_time' END
        WHEN field_name = 'member_casual'
            THEN if(content IN ('member', 'casual'), NULL, 'not_allowed')
        WHEN field_name = 'rideable_type'
            THEN if(content IN ('classic_bike', 'electric_bike'), NULL, 'not_allowed')
        WHEN NOT regexp_full_match(content, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN 'not_number'
        WHEN NOT if(field_name LIKE '%lat', try_cast(content AS DOUBLE) BETWEEN 40.65 AND 40.80,
            try_cast(content AS DOUBLE) BETWEEN -74.12 AND -73.95) THEN 'out_of_range' END AS error
    FROM given
),
verdicts AS (
    SELECT call_id, model_name, len(items)::INT AS n_trips,
        if(items IS NULL, NULL, coalesce(n_bad, 0))::INT AS bad_trips,
        CASE WHEN doc IS NULL THEN 'bad_json' WHEN items IS NULL THEN 'bad_shape'
            WHEN n_trips NOT BETWEEN 1 AND 1000 THEN 'bad_size'
            WHEN bad_trips > 0 THEN 'bad_trip' ELSE 'accepted' END AS verdict
    FROM bodies LEFT JOIN (
        SELECT call_id, count(DISTINCT trip_index) AS n_bad
        FROM fields WHERE error IS NOT NULL GROUP BY call_id
    ) USING (call_id)
)"""

_TYPED_FIELDS = ", ".join(
    f"(max(content) FILTER (field_name = '{name}'))::{TRIP_SCHEMA[name].removesuffix('_ntz')} AS {name}"
    for name in REQUEST_FIELDS
)

# CTE ``requested``: the trips from accepted calls, with their features.
REQUESTED = f"""{VERDICTS},
requested AS (
    SELECT *, {FEATURES} FROM (
        SELECT call_id, model_name, trip_index, {_TYPED_FIELDS}
        FROM fields JOIN verdicts USING (call_id) WHERE verdict = 'accepted' GROUP BY ALL
    )
)"""

SCORED_TRIPS = f"""{REQUESTED}, {SERVABLE},
answers AS (
    SELECT call_id, trip_index, round_even({PREDICTED_MINUTES}, 2) AS duracion_min,
        round_even(t.distancia_km, 3) AS distancia_km, model_name AS modelo,
        model_version::VARCHAR AS version
    FROM requested t JOIN servable USING (model_name) JOIN model_terms m USING (model_version)
    GROUP BY call_id, trip_index, t.distancia_km, model_name, model_version
)"""

REQUEST_VERDICTS = (
    f"WITH {VERDICTS} SELECT call_id, verdict, n_trips, bad_trips FROM verdicts"
)

REQUEST_FIELD_ERRORS = f"""
WITH {VERDICTS}
SELECT call_id, trip_index, field_name, error FROM fields JOIN verdicts USING (call_id)
WHERE verdict = 'bad_trip' AND error IS NOT NULL"""

SCORE_REQUESTS = f"WITH {SCORED_TRIPS} SELECT * FROM answers"

SCORE_AND_MONITOR = f"""
WITH {SCORED_TRIPS}
SELECT *, (sum(predictions) OVER (PARTITION BY model_name ORDER BY window_start))::BIGINT cumulative
FROM (
    SELECT model_name, date_trunc('hour', received_at) AS window_start,
        version::BIGINT AS model_version, count(DISTINCT call_id) AS calls, count(*) AS predictions,
        avg(minutes) AS mean_predicted_min, quantile_cont(minutes, 0.5) AS p50_min,
        quantile_cont(minutes, 0.9) AS p90_min
    FROM (SELECT *, if(isfinite(duracion_min), duracion_min, NULL) AS minutes FROM answers)
    JOIN predict_calls USING (call_id)
    GROUP BY ALL
)"""

MODEL_SERVING_STATUS = f"""
WITH {ALIASES}
SELECT *, CASE WHEN model_version IS NULL THEN 'no_champion'
    WHEN n_terms = 0 THEN 'not_stored' ELSE 'ready' END AS state
FROM (
    SELECT m.model_name, a.model_version, model_family, if({USABLE_MAE}, mae_min, NULL) AS mae_min,
        (SELECT count(*) FROM model_terms WHERE model_version = a.model_version) AS n_terms,
        (SELECT count(*) FROM predict_calls WHERE model_name = m.model_name) AS calls,
        (SELECT max(received_at) FROM predict_calls WHERE model_name = m.model_name) AS last_called
    FROM (SELECT model_name FROM model_runs UNION SELECT model_name FROM predict_calls
        UNION SELECT model_name FROM aliases WHERE alias_name = 'champion') m
    LEFT JOIN aliases a ON a.model_name = m.model_name AND alias_name = 'champion'
    LEFT JOIN model_runs r ON r.model_version = a.model_version
)"""

REQUEST_REFUSAL_RATES = f"""
WITH {VERDICTS}, {SERVABLE}
SELECT model_name, date_trunc('hour', received_at) AS window_start, count(*) AS calls,
    count(*) FILTER (verdict = 'bad_json') AS bad_json,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
    count(*) FILTER (verdict = 'bad_size') AS bad_size,
    count(*) FILTER (verdict = 'bad_trip') AS bad_trip,
    count(*) FILTER (verdict = 'accepted' AND model_version IS NULL) AS no_model,
    avg((verdict <> 'accepted' OR model_version IS NULL)::INT) AS refused_share
FROM verdicts JOIN predict_calls USING (call_id, model_name) LEFT JOIN servable USING (model_name)
GROUP BY ALL"""

REQUEST_AREA_COVERAGE = f"""
WITH {TRIPS}
SELECT start_station_id, count(*) AS viajes, count(*) FILTER (NOT start_in) AS start_outside,
    count(*) FILTER (NOT end_in) AS end_outside, avg((start_in AND end_in)::INT) AS covered_share
FROM (
    SELECT start_station_id,
        start_lat BETWEEN 40.65 AND 40.80 AND start_lng BETWEEN -74.12 AND -73.95 AS start_in,
        end_lat BETWEEN 40.65 AND 40.80 AND end_lng BETWEEN -74.12 AND -73.95 AS end_in
    FROM trips
)
GROUP BY ALL"""
