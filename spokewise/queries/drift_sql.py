"""DuckDB SQL equivalents of the drift queries.

The metric CTEs read ``numbers(grp, x, is_test)`` or ``labels(grp, category, is_test)``. Test rows
form the current sample, the rest form the reference sample, and ``grp`` identifies a comparison.
"""

from spokewise.queries.inputs_sql import SPLIT, TRIPS
from spokewise.queries.scoring_sql import REQUESTED

_UNPIVOT_NUMERIC = "UNPIVOT (x FOR column_name IN (distancia_km, duracion_min))"
_AS_TEXT = "* REPLACE (hora::VARCHAR AS hora, dia_semana::VARCHAR AS dia_semana)"
_UNPIVOT_CATEGORICAL = "UNPIVOT (category FOR column_name IN (member_casual, rideable_type, hora, dia_semana))"
_SAMPLE_COUNTS = "count(*) FILTER (NOT is_test) AS r, count(*) FILTER (is_test) AS a"

_NUMERIC_VALUES = f"{SPLIT}, numbers AS (SELECT column_name AS grp, x, is_test FROM split {_UNPIVOT_NUMERIC})"

_CATEGORICAL_VALUES = f"""{SPLIT},
labels AS (SELECT column_name AS grp, * FROM (SELECT {_AS_TEXT} FROM split) {_UNPIVOT_CATEGORICAL})"""

# Defines the ``psi_bins`` and ``psi`` CTEs; ``psi`` has one row per comparison.
PSI = """
deciles AS (
    SELECT grp, list_sort(list(x) FILTER (NOT is_test)) AS sorted,
        count(*) FILTER (NOT is_test) AS n_r, count(*) FILTER (is_test) AS n_a
    FROM numbers GROUP BY grp HAVING n_r > 0 AND n_a > 0
),
openings AS (
    SELECT grp, bin, n_r, n_a, bin * (n_r - 1) AS tenths, sorted[tenths // 10 + 1] AS below,
        if(bin = 0, NULL,
            below + (sorted[(tenths + 9) // 10 + 1] - below) * (tenths % 10 / 10)) AS lower_edge
    FROM (SELECT *, unnest(range(10)) AS bin FROM deciles)
),
placed AS (
    SELECT grp, is_test, len([edge FOR edge IN edges IF edge <= x]) AS bin
    FROM numbers JOIN (SELECT grp, list(lower_edge) AS edges FROM openings GROUP BY grp) USING (grp)
),
psi_bins AS (
    SELECT grp, bin, lower_edge, n_r, n_a,
        count(*) FILTER (NOT is_test) AS r, count(*) FILTER (is_test) AS a,
        greatest(r / n_r, 1e-6) AS share_r, greatest(a / n_a, 1e-6) AS share_a
    FROM openings LEFT JOIN placed USING (grp, bin) GROUP BY grp, bin, lower_edge, n_r, n_a
),
psi AS (
    SELECT grp, n_r, n_a, sum((share_a - share_r) * ln(share_a / share_r)) AS effect
    FROM psi_bins GROUP BY ALL
)"""

_KS = f"""
ks AS (
    SELECT grp, n_r, n_a, max(abs(r_so_far / n_r - a_so_far / n_a)) AS distance
    FROM (
        SELECT grp, sum(r) OVER whole AS n_r, sum(a) OVER whole AS n_a,
            sum(r) OVER (whole ORDER BY x) AS r_so_far, sum(a) OVER (whole ORDER BY x) AS a_so_far
        FROM (SELECT grp, x, {_SAMPLE_COUNTS} FROM numbers GROUP BY ALL)
        WINDOW whole AS (PARTITION BY grp)
    )
    WHERE n_r > 0 AND n_a > 0 GROUP BY ALL
)"""

_CONTINGENCY = f"""
crossed AS (
    SELECT *, sum(r) OVER (PARTITION BY grp) AS n_r, sum(a) OVER (PARTITION BY grp) AS n_a,
        count(*) OVER (PARTITION BY grp) - 1 AS dof
    FROM (SELECT grp, category, {_SAMPLE_COUNTS} FROM labels GROUP BY ALL)
)"""

# Defines the ``effects`` CTE: the union of ``psi`` and Cramer's V for each categorical comparison.
_EFFECT_SIZES = f"""{PSI}, {_CONTINGENCY},
expected AS (
    SELECT *, (r + a) * n_r / (n_r + n_a) AS e_r, (r + a) * n_a / (n_r + n_a) AS e_a,
        if(dof = 1, 0.5, 0) AS shrink
    FROM crossed WHERE n_r > 0 AND n_a > 0
),
effects AS (
    SELECT * FROM psi
    UNION ALL
    SELECT grp, n_r::BIGINT, n_a::BIGINT, sqrt(sum(
        greatest(abs(r - e_r) - shrink, 0) ** 2 / e_r
        + greatest(abs(a - e_a) - shrink, 0) ** 2 / e_a
    ) FILTER (dof > 0) / (n_r + n_a))
    FROM expected GROUP BY grp, n_r, n_a
)"""

DRIFT_PSI = f"""
WITH {_NUMERIC_VALUES}, {PSI}
SELECT grp AS column_name, bin::INT AS bin, lower_edge, r AS n_referencia, a AS n_actual,
    effect AS psi
FROM psi_bins JOIN psi USING (grp)"""

DRIFT_KS = f"""
WITH {_NUMERIC_VALUES}, {_KS},
tails AS (
    SELECT *, list_sum([2 * (-1) ** (k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 5000)]) AS p
    FROM (
        SELECT *, sqrt(n_r * n_a / (n_r + n_a)) AS root, (root + 0.12 + 0.11 / root) * distance AS z
        FROM ks
    )
)
SELECT grp AS column_name, distance AS ks,
    CASE WHEN distance = 0 THEN 1 WHEN p < 1e-100 THEN 0 ELSE p END AS p_value,
    median(x) FILTER (NOT is_test) AS mediana_referencia,
    median(x) FILTER (is_test) AS mediana_actual
FROM tails JOIN numbers USING (grp) GROUP BY ALL"""

DRIFT_JENSEN_SHANNON = f"""
WITH {_NUMERIC_VALUES},
bins AS (
    SELECT grp, min(x) AS lo, max(x) AS hi, unnest(range(20)) AS bin
    FROM numbers GROUP BY grp HAVING count(DISTINCT is_test) = 2
),
counts AS (
    SELECT bins.grp, lo, hi, bin, {_SAMPLE_COUNTS}
    FROM bins LEFT JOIN numbers ON bins.grp = numbers.grp AND x >= lo + bin * ((hi - lo) / 20)
        AND (bin = 19 OR x < lo + (bin + 1) * ((hi - lo) / 20))
    GROUP BY ALL
),
floored AS (
    SELECT *, greatest(r / sum(r) OVER whole, 1e-12) AS p, greatest(a / sum(a) OVER whole, 1e-12) q
    FROM counts WINDOW whole AS (PARTITION BY grp)
),
scaled AS (
    SELECT grp, lo, hi, p / sum(p) OVER whole AS p, q / sum(q) OVER whole AS q,
        (p + q) / sum(p + q) OVER whole AS m
    FROM floored WINDOW whole AS (PARTITION BY grp)
)
SELECT grp AS column_name, lo, hi, sum(p * ln(p / m) + q * ln(q / m)) / 2 AS jensen_shannon
FROM scaled GROUP BY ALL"""

DRIFT_CONTINGENCY = f"""
WITH {_CATEGORICAL_VALUES}, {_CONTINGENCY}
SELECT grp AS column_name, category, r AS n_referencia, a AS n_actual,
    r / nullif(n_r, 0) AS share_referencia, a / nullif(n_a, 0) AS share_actual
FROM crossed"""

DRIFT_BY_STATION = f"""
WITH {SPLIT},
numbers AS (SELECT start_station_id AS grp, duracion_min AS x, is_test FROM split), {PSI}, {_KS}
SELECT grp AS start_station_id, psi.n_r AS n_referencia, psi.n_a AS n_actual, effect AS psi,
    distance AS ks, if(least(psi.n_r, psi.n_a) < 1000, 2, (effect >= 0.10)::INT) AS status
FROM psi JOIN ks USING (grp)"""

DRIFT_BETWEEN_MONTHS = f"""
WITH {TRIPS},
sides AS (
    SELECT *, (date_trunc('month', started_at) + to_months(if(is_test, 0, 1)))::DATE AS start_month
    FROM (SELECT {_AS_TEXT}, unnest([false, true]) AS is_test FROM trips)
),
numbers AS (SELECT struct_pack(start_month, column_name) AS grp, x, is_test FROM sides {_UNPIVOT_NUMERIC}),
labels AS (SELECT struct_pack(start_month, column_name) AS grp, * FROM sides {_UNPIVOT_CATEGORICAL}),
{_EFFECT_SIZES}
SELECT grp.start_month, n_r AS n_referencia, n_a AS n_actual,
    max(known) FILTER (grp.column_name = 'distancia_km') AS psi_distancia_km,
    max(known) FILTER (grp.column_name = 'duracion_min') AS psi_duracion_min,
    max(known) FILTER (grp.column_name = 'member_casual') AS v_member_casual,
    max(known) FILTER (grp.column_name = 'rideable_type') AS v_rideable_type,
    max(known) FILTER (grp.column_name = 'hora') AS v_hora,
    max(known) FILTER (grp.column_name = 'dia_semana') AS v_dia_semana,
    sum((known >= 0.10)::INT)::INT AS drifted, coalesce((drifted / 6 >= 0.30)::INT, 2) AS status
FROM (SELECT *, if(least(n_r, n_a) < 1000, NULL, effect) AS known FROM effects)
GROUP BY 1, 2, 3"""

REQUEST_DRIFT = f"""
WITH {SPLIT}, {REQUESTED},
sides AS (
    SELECT {_AS_TEXT} FROM (
        SELECT * FROM split WHERE NOT is_test
        UNION ALL BY NAME SELECT *, true AS is_test FROM requested
    )
),
numbers AS (SELECT 'distancia_km' AS grp, distancia_km AS x, is_test FROM sides),
labels AS (SELECT column_name AS grp, * FROM sides {_UNPIVOT_CATEGORICAL}),
{_EFFECT_SIZES},
watched AS (
    SELECT {_SAMPLE_COUNTS},
        unnest(['distancia_km', 'member_casual', 'rideable_type', 'hora', 'dia_semana']) AS grp
    FROM sides
)
SELECT grp AS column_name, effect, coalesce(effect >= 0.10, false) AS drift,
    r AS n_referencia, a AS n_actual,
    if(least(r, a) < 1000, 2, (avg(drift::INT) OVER () >= 0.30)::INT) AS status
FROM watched LEFT JOIN effects USING (grp)"""
