"""The service queries in DuckDB SQL."""

DEDUPLICATED_LOG = "entries AS (SELECT DISTINCT ON (log_id) * FROM serving_log)"

CALL_TOTALS = "count(*) AS calls, sum(n_viajes)::BIGINT AS predictions"

ERRORS = "sum(if(resultado = 'error', n_viajes, 0))::BIGINT AS errors"

_PREDICTED = f"""{DEDUPLICATED_LOG},
predicted AS (
    SELECT * FROM (
        SELECT model_name, served_at, unnest(predicted_minutes) AS minutes
        FROM entries WHERE resultado = 'ok'
    ) WHERE isfinite(minutes)
)"""

_INCREASES = """
increases AS (
    SELECT *, date_trunc('hour', scraped_at) AS window_start,
        coalesce(if(step < 0, reading, step), 0) AS increase
    FROM (
        SELECT *, reading - lag(reading) OVER (
            PARTITION BY instance_name, metric, label ORDER BY scraped_at) AS step
        FROM (SELECT DISTINCT * FROM metric_samples)
    )
)"""

SERVICE_DASHBOARD = f"""
WITH {_INCREASES}
SELECT window_start, sum(increase)::BIGINT AS predictions,
    sum(if(label = 'error', increase, 0))::BIGINT AS errors,
    predictions / 3600 AS per_second, errors / 3600 AS errors_per_second,
    errors_per_second / greatest(per_second, 0.0001) AS error_ratio,
    (sum(reading) FILTER (is_last))::BIGINT AS since_restart,
    count(DISTINCT (instance_name, scraped_at)) FILTER (step < 0) AS restarts
FROM (
    SELECT *, scraped_at = max(scraped_at) OVER (PARTITION BY instance_name, label, window_start)
        AS is_last
    FROM increases WHERE metric = 'predicciones_total'
)
GROUP BY window_start"""


def _bucket_percentile_sql(percentile: int) -> str:
    target_rank = f"0.{percentile} * observations"
    return f"""first(if(isinf(bound), highest, lower + (bound - lower) * ({target_rank} - below)
        / (n - below)) ORDER BY bound) FILTER (n >= {target_rank}) AS p{percentile}"""


SCRAPED_HISTOGRAM_QUANTILES = rf"""
WITH {_INCREASES},
buckets AS (
    SELECT metric, window_start, try_cast(label AS DOUBLE) AS bound,
        (max(sum(increase)) OVER (PARTITION BY metric, window_start ORDER BY bound))::BIGINT AS n
    FROM increases
    WHERE metric IN ('latencia_segundos_bucket', 'duracion_min_bucket')
        AND regexp_full_match(label, '\+Inf|\d+(\.\d+)?')
    GROUP BY metric, window_start, bound
)
SELECT metric, window_start, observations,
    {_bucket_percentile_sql(50)}, {_bucket_percentile_sql(90)}, {_bucket_percentile_sql(95)}
FROM (
    SELECT *, max(n) FILTER (isinf(bound)) OVER whole AS observations,
        max(bound) FILTER (isfinite(bound)) OVER whole AS highest,
        lag(bound, 1, 0) OVER (whole ORDER BY bound) AS lower,
        lag(n, 1, 0) OVER (whole ORDER BY bound) AS below
    FROM buckets WINDOW whole AS (PARTITION BY metric, window_start)
)
WHERE observations > 0 GROUP BY metric, window_start, observations"""

PREDICTIONS_BY_RESULT = f"""
WITH {DEDUPLICATED_LOG}
SELECT model_name, model_version, resultado, {CALL_TOTALS},
    min(served_at) AS first_served, max(served_at) AS last_served,
    avg(latencia_s) FILTER (isfinite(latencia_s)) AS mean_latency_s,
    list_avg([m FOR m IN flatten(list(predicted_minutes)) IF isfinite(m)]) AS mean_predicted_min
FROM entries GROUP BY model_name, model_version, resultado"""

THROUGHPUT_WINDOWS = f"""
WITH {DEDUPLICATED_LOG}
SELECT *, (sum(predictions) OVER (ORDER BY window_start))::BIGINT AS cumulative
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTES, served_at) AS window_start, {CALL_TOTALS}, {ERRORS},
        predictions / 300 AS per_second, errors / 300 AS errors_per_second,
        sum(if(resultado = 'ok', n_viajes, 0)) / 300 AS ok_per_second,
        errors_per_second / greatest(per_second, 0.0001) AS error_ratio
    FROM entries GROUP BY window_start
)"""

LATENCY_PERCENTILES = f"""
WITH {DEDUPLICATED_LOG}
SELECT date_trunc('hour', served_at) AS window_start, count(*) AS calls,
    median(latencia_s) AS p50_s, quantile_cont(latencia_s, 0.95) AS p95_s
FROM entries WHERE resultado = 'ok' AND isfinite(latencia_s) GROUP BY ALL"""

PREDICTED_MINUTES_PERCENTILES = f"""
WITH {_PREDICTED}
SELECT model_name, date_trunc('hour', served_at) AS window_start, count(*) AS predictions,
    median(minutes) AS p50_min, quantile_cont(minutes, 0.9) AS p90_min
FROM predicted GROUP BY ALL"""

PREDICTED_MINUTES_HISTOGRAM = f"""
WITH {_PREDICTED}
SELECT *, (SELECT count(*) FROM predicted p
    WHERE p.model_name = buckets.model_name AND minutes <= le::DOUBLE) AS predictions
FROM (
    SELECT model_name,
        unnest(['1', '2', '5', '10', '15', '20', '30', '45', '60', '90', '120', '+Inf']) AS le
    FROM (SELECT DISTINCT model_name FROM serving_log)
) buckets"""

SERVED_VERSION_AUDIT = f"""
WITH {DEDUPLICATED_LOG}
SELECT process_id, model_name, model_version,
    CASE WHEN champion IS NULL THEN 'no_champion'
        WHEN champion = model_version THEN 'current' ELSE 'stale' END AS state,
    {CALL_TOTALS}, min(served_at) AS first_served, max(served_at) AS last_served,
    last(champion ORDER BY served_at) AS last_champion
FROM (
    SELECT *, (
        SELECT m.model_version FROM alias_moves m
        WHERE m.model_name = e.model_name AND alias_name = 'champion' AND moved_at <= served_at
        ORDER BY moved_at DESC, move_id DESC LIMIT 1) AS champion
    FROM entries e
)
GROUP BY ALL"""

SERVICE_INCIDENTS = f"""
WITH {DEDUPLICATED_LOG},
windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, served_at) AS start, {CALL_TOTALS}, {ERRORS},
        quantile_cont(latencia_s, 0.95) FILTER (resultado = 'ok' AND isfinite(latencia_s)) AS p95
    FROM entries GROUP BY ALL
),
bad AS (
    SELECT 'error_ratio' AS signal, start, calls, errors / predictions AS level,
        level >= 0.05 AS red
    FROM windows WHERE predictions > 0 AND level >= 0.01
    UNION ALL SELECT 'latency_p95', start, calls, p95, p95 >= 2 FROM windows WHERE p95 >= 0.5
),
opening AS (
    SELECT *, lag(start) OVER (PARTITION BY signal ORDER BY start)
        IS DISTINCT FROM start - INTERVAL 5 MINUTE AS opens
    FROM bad
)
SELECT signal, min(start) AS incident_start, max(start) + INTERVAL 5 MINUTE AS incident_end,
    count(*) AS n_windows, count(*) FILTER (red) AS red_windows, max(level) AS peak,
    sum(calls)::BIGINT AS calls
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY signal ORDER BY start) AS incident FROM opening)
GROUP BY signal, incident"""
