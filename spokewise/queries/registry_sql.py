"""The model registry queries in DuckDB SQL."""

from spokewise.queries.inputs_sql import ALIASES, USABLE_MAE

_RANKED_RUNS = f"""
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY model_name, search_group
        ORDER BY mae_min, trial NULLS LAST, model_version))::INT AS place
    FROM model_runs WHERE search_group IS NOT NULL AND {USABLE_MAE}
)"""


def _finite_or_null_sql(*columns: str) -> str:
    return ", ".join(
        f"if(isfinite(r.{name}), r.{name}, NULL) AS {name}" for name in columns
    )


SEARCH_LEADERBOARD = f"""
WITH {_RANKED_RUNS}
SELECT model_version, model_name, search_group, place, trial, model_family,
    params.alpha, params.max_iter, params.learning_rate, mae_min, {_finite_or_null_sql("rmse_min", "r2_log")}
FROM placed r"""

PROMOTION_GATE = f"""
WITH {ALIASES},
measured AS (
    SELECT aliases.*, if({USABLE_MAE}, mae_min, NULL) AS mae
    FROM aliases LEFT JOIN model_runs USING (model_version)
)
SELECT models.model_name, n.model_version AS candidate_version, c.model_version AS champion_version,
    n.mae AS candidate_mae, c.mae AS champion_mae, (c.mae - n.mae) / nullif(c.mae, 0) improvement,
    CASE WHEN candidate_version IS NULL THEN 'no_candidate' WHEN n.mae IS NULL THEN 'no_metric'
        WHEN c.mae IS NULL THEN 'no_champion' WHEN c.mae = 0 THEN 'unbeatable'
        WHEN improvement >= 0.02 THEN 'improved' WHEN improvement > 0 THEN 'below_margin'
        WHEN improvement >= -1e-9 THEN 'tie' ELSE 'worse' END AS outcome,
    CASE WHEN outcome IN ('no_candidate', 'no_metric') THEN 2
        WHEN outcome IN ('no_champion', 'improved') THEN 0 ELSE 1 END AS status,
    if(status = 0, candidate_version, champion_version) AS champion_after
FROM (SELECT model_name FROM model_runs UNION SELECT model_name FROM alias_moves) models
LEFT JOIN measured n ON n.model_name = models.model_name AND n.alias_name = 'candidate'
LEFT JOIN measured c ON c.model_name = models.model_name AND c.alias_name = 'champion'"""

MARK_CANDIDATES = f"""
WITH {ALIASES}, {_RANKED_RUNS},
newest AS (
    SELECT model_name, search_group FROM model_runs WHERE search_group IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY registered_at DESC, model_version DESC) = 1
),
winners AS (
    SELECT model_name, 'candidate' AS alias_name, model_version AS winner
    FROM placed JOIN newest USING (model_name, search_group) WHERE place = 1
)
SELECT model_name, alias_name, coalesce(winner, a.model_version) AS model_version,
    a.model_version AS previous_version,
    winner IS NOT NULL AND winner IS DISTINCT FROM a.model_version AS changed
FROM aliases a FULL JOIN winners USING (model_name, alias_name)"""

ROLLBACK_CHAMPION = f"""
WITH {ALIASES}
SELECT *, previous_version IS NOT NULL AS rolled_back,
    coalesce(previous_version, current_version) AS champion_after
FROM (
    SELECT model_name, model_version AS current_version, (
        SELECT m.model_version FROM alias_moves m
        WHERE m.model_name = a.model_name AND m.alias_name = 'champion'
            AND m.model_version <> a.model_version
            AND m.model_version IN (SELECT model_version FROM model_runs)
        ORDER BY moved_at DESC, move_id DESC LIMIT 1) AS previous_version
    FROM aliases a WHERE alias_name = 'champion'
)"""

MODEL_CARD_TABLE = f"""
WITH {ALIASES},
champions AS (
    SELECT a.model_name, model_version AS champion_version, corte_temporal, n_train, n_test
    FROM aliases a JOIN model_runs USING (model_version) WHERE alias_name = 'champion'
),
best AS (
    SELECT model_name, model_version FROM model_runs JOIN champions USING (model_name)
    WHERE model_family <> '' AND {USABLE_MAE}
    QUALIFY row_number() OVER (PARTITION BY model_name, model_family
        ORDER BY mae_min, model_version <> champion_version, model_version) = 1
)
SELECT c.model_name, r.model_version, r.model_family,
    if(r.model_version = champion_version, 'champion', r.model_family) AS label,
    {_finite_or_null_sql("mae_min", "mediana_error_min", "rmse_min", "r2_log")},
    champion_version, c.corte_temporal, c.n_train, c.n_test
FROM champions c LEFT JOIN best USING (model_name)
JOIN model_runs r ON r.model_version = coalesce(best.model_version, champion_version)"""

PROMOTION_REPLAY = f"""
WITH RECURSIVE {_RANKED_RUNS},
steps AS (
    SELECT model_name, search_group, model_version AS candidate_version, mae_min AS candidate_mae,
        (row_number() OVER (PARTITION BY model_name ORDER BY ended, highest))::INT AS step
    FROM placed JOIN (
        SELECT model_name, search_group, max(registered_at) AS ended, max(model_version) AS highest
        FROM model_runs GROUP BY ALL
    ) USING (model_name, search_group)
    WHERE place = 1
),
replay AS (
    SELECT *, NULL::BIGINT AS champion_before, NULL::DOUBLE AS improvement, true AS promoted
    FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, held.candidate_version,
        (held.candidate_mae - s.candidate_mae) / nullif(held.candidate_mae, 0) AS gain,
        coalesce(gain >= 0.02, false)
    FROM replay r JOIN steps s ON s.model_name = r.model_name AND s.step = r.step + 1
    JOIN steps held ON held.candidate_version = if(r.promoted, r.candidate_version, champion_before)
)
SELECT model_name, step, search_group, candidate_version, candidate_mae, champion_before,
    improvement, promoted, if(promoted, candidate_version, champion_before) AS champion_after
FROM replay"""

DRIFT_TREND = """
SELECT *, lag(mean_reading) OVER (PARTITION BY model_name, metric ORDER BY check_month)
    AS previous_mean
FROM (
    SELECT model_name, metric, date_trunc('month', checked_at)::DATE AS check_month,
        count(*) AS checks, avg(reading) AS mean_reading, max(reading) AS max_reading,
        last(reading ORDER BY checked_at, check_id) AS last_reading
    FROM (SELECT DISTINCT * FROM drift_log WHERE isfinite(reading)) GROUP BY ALL
)"""

RETRAINING_TRIGGERS = """
WITH checks AS (
    SELECT model_name, checked_at AS last_checked, reading AS last_fraction FROM drift_log
    WHERE metric = 'fraccion_columnas_con_drift' AND isfinite(reading)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY checked_at DESC, check_id DESC) = 1
),
arrivals AS (SELECT min(delivered_at) AS arrived FROM rides GROUP BY source_file)
SELECT *, by_drift OR new_files > 0 AS retrain
FROM (
    SELECT *, coalesce(last_fraction >= 0.30 AND last_checked > last_trained, false) AS by_drift,
        (SELECT count(*) FROM arrivals WHERE arrived > last_trained) AS new_files
    FROM (SELECT model_name, max(registered_at) AS last_trained FROM model_runs GROUP BY ALL)
    LEFT JOIN checks USING (model_name)
)"""
