"""The training queries that need no fitted weights, in DuckDB SQL."""

from spokewise.queries.inputs_sql import PREDICTED_MINUTES, SERVABLE, SPLIT, USABLE_MAE

ONE_HOT_FEATURES = f"""
WITH {SPLIT},
seen AS (
    SELECT coalesce(list_sort(list(DISTINCT member_casual)), []) AS riders,
        coalesce(list_sort(list(DISTINCT rideable_type)), []) AS bikes,
        coalesce(list_sort(list(DISTINCT hora)), []) AS day_hours,
        coalesce(list_sort(list(DISTINCT dia_semana)), []) AS weekdays
    FROM split WHERE NOT is_test
)
SELECT ride_id, started_at, if(is_test, 'test', 'train') AS side,
    (list_position(riders, member_casual) - 1)::INT AS rider_slot,
    (list_position(bikes, rideable_type) - 1 + len(riders))::INT AS bike_slot,
    (list_position(day_hours, hora) - 1 + len(riders) + len(bikes))::INT AS hour_slot,
    (list_position(weekdays, dia_semana) - 1 + len(riders) + len(bikes) + len(day_hours))::INT
        AS weekday_slot,
    (len(riders) + len(bikes) + len(day_hours) + len(weekdays) + 1)::INT AS width,
    distancia_km, ln(1 + duracion_min) AS target
FROM (SELECT *, known.* FROM (SELECT *, (SELECT seen FROM seen) AS known FROM split))"""

BASELINE_MEDIAN_MODEL = f"""
WITH {SPLIT},
scored AS (
    SELECT *, ln(1 + duracion_min) AS y, count(*) FILTER (NOT is_test) OVER () AS n_train,
        (SELECT median(ln(1 + duracion_min)) FROM split WHERE NOT is_test) AS pred_log
    FROM split
)
SELECT n_train, count(*) AS n_test, pred_log, exp(pred_log) - 1 AS pred_min,
    avg(miss) AS mae_min, sqrt(avg(miss ** 2)) AS rmse_min, median(miss) AS mediana_error_min,
    if(min(y) < max(y), 1 - avg((y - pred_log) ** 2) / var_pop(y), NULL) AS r2_log
FROM (SELECT *, abs(exp(pred_log) - 1 - duracion_min) AS miss FROM scored)
WHERE is_test AND n_train > 0 GROUP BY n_train, pred_log"""

CHAMPION_BACKTEST = f"""
WITH {SPLIT}, {SERVABLE},
tests AS (
    SELECT *, row_number() OVER () AS trip_no FROM (
        SELECT *, unnest((SELECT list(DISTINCT model_version) FROM servable)) AS model_version
        FROM split WHERE is_test
    )
),
misses AS (
    SELECT model_version, {PREDICTED_MINUTES} - t.duracion_min AS miss
    FROM tests t JOIN model_terms m USING (model_version)
    GROUP BY trip_no, model_version, t.duracion_min
)
SELECT servable.model_name, model_version, count(*) AS n_test, avg(abs(miss)) AS mae_min,
    sqrt(avg(miss ** 2)) AS rmse_min, avg(miss) AS bias_min,
    (SELECT r.mae_min FROM model_runs r
        WHERE r.model_version = servable.model_version AND {USABLE_MAE}) AS logged_mae
FROM servable JOIN misses USING (model_version) GROUP BY servable.model_name, model_version"""
