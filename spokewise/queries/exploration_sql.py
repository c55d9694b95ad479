"""The exploration queries in DuckDB SQL."""

from itertools import combinations

from spokewise.queries.inputs_sql import SUMMARY_STATS, TRIPS

_UNION = "\n    UNION ALL ".join
_VARIABLES = ["duracion_min", "distancia_km", "hora", "dia_semana"]

_PROFILE = """count(*) AS viajes, median(duracion_min) AS mediana, avg(duracion_min) AS media,
    quantile_cont(duracion_min, 0.95) AS p95,
    100 * count(*) / (SELECT count(*) FROM trips) AS pct_viajes"""

_AVERAGE_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2 AS rank_{c}"
    for c in _VARIABLES
)
_RANKED = (
    f"{TRIPS}, ranked AS (SELECT *, {_AVERAGE_RANKS} FROM trips WHERE distancia_km > 0)"
)

_SUMMARY_EXPRESSIONS = {c: c for c in _VARIABLES} | {
    "velocidad_kmh": "60 * distancia_km / duracion_min"
}

FEATURE_SUMMARY = f"WITH {TRIPS} " + _UNION(
    f"SELECT '{name}' AS column_name, {SUMMARY_STATS}"
    f" FROM (SELECT ({expr})::DOUBLE AS value FROM trips)"
    for name, expr in _SUMMARY_EXPRESSIONS.items()
)

DURATION_BY_CATEGORY = f"""
WITH {TRIPS}
SELECT dimension, category, {_PROFILE}
FROM trips UNPIVOT (category FOR dimension IN (member_casual, rideable_type))
GROUP BY dimension, category"""

DURATION_BY_STATION = f"""
WITH {TRIPS}
SELECT start_station_id, {_PROFILE}
FROM trips WHERE start_station_id IS NOT NULL GROUP BY start_station_id"""

RIDER_BIKE_PIVOTS = f"WITH {TRIPS} " + _UNION(
    f"SELECT '{measure}' AS measure, '{rider_type}' AS member_casual,"
    f" median({measure}) FILTER (rideable_type = 'classic_bike') AS classic_bike,"
    f" median({measure}) FILTER (rideable_type = 'electric_bike') AS electric_bike"
    f" FROM trips WHERE trips.member_casual = '{rider_type}' AND {measure} > 0"
    for measure in ("duracion_min", "distancia_km")
    for rider_type in ("member", "casual")
)

DURATION_BOX_STATS = f"""
WITH {TRIPS}
SELECT if(member_casual = 'member', 'miembro', 'casual') AS usuario,
    if(rideable_type = 'classic_bike', 'clásica', 'eléctrica') AS bici, count(*) AS viajes,
    quantile_cont(duracion_min, 0.05) AS p5, quantile_cont(duracion_min, 0.25) AS p25,
    quantile_cont(duracion_min, 0.5) AS p50, quantile_cont(duracion_min, 0.75) AS p75,
    quantile_cont(duracion_min, 0.95) AS p95
FROM trips
WHERE member_casual IN ('member', 'casual') AND rideable_type IN ('classic_bike', 'electric_bike')
GROUP BY ALL"""

SPEED_BY_BIKE_TYPE = f"""
WITH {TRIPS}
SELECT rideable_type, count(*) AS viajes, median(60 * distancia_km / duracion_min) AS velocidad_kmh
FROM trips WHERE distancia_km > 0 GROUP BY ALL"""

HOURLY_PROFILE = f"""
WITH {TRIPS}
SELECT hora, count(*) AS viajes, median(duracion_min) AS mediana FROM trips GROUP BY ALL"""

WEEKDAY_PROFILE = f"""
WITH {TRIPS}
SELECT dia_semana, ['lun', 'mar', 'mié', 'jue', 'vie', 'sáb', 'dom'][dia_semana + 1] AS dia,
    count(*) AS viajes, count(DISTINCT started_at::DATE) AS n_days,
    viajes / n_days AS viajes_por_dia, median(duracion_min) AS mediana
FROM trips GROUP BY dia_semana"""

WEEKEND_CONTRAST = f"""
WITH {TRIPS}
SELECT es_finde, count(*) AS viajes, median(duracion_min) AS mediana FROM trips GROUP BY ALL"""

DISTANCE_SUMMARY = f"""
WITH {TRIPS}
SELECT count(*) AS viajes, median(distancia_km) AS mediana_km,
    quantile_cont(distancia_km, 0.95) AS p95_km,
    count(*) FILTER (start_lat = end_lat AND start_lng = end_lng) AS zero_trips,
    zero_trips / nullif(viajes, 0) AS zero_share
FROM trips"""

DURATION_HISTOGRAM = f"""
WITH {TRIPS}
SELECT bin::INT AS bin,
    (SELECT count(*) FROM trips WHERE if(duracion_min = 60, 59, floor(duracion_min)) = bin)
        AS viajes,
    (SELECT avg((duracion_min > 60)::INT) FROM trips) AS share_beyond
FROM range(60) bins(bin)"""

LOG_DURATION_HISTOGRAM = f"""
WITH {TRIPS},
logs AS (SELECT ln(1 + duracion_min) AS y FROM trips),
span AS (
    SELECT if(min(y) = max(y), 0.5, 0) AS margin, min(y) - margin AS lo, max(y) + margin AS hi
    FROM logs HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, lo + bin * (hi - lo) / 60 AS lower_edge,
        lo + (bin + 1) * (hi - lo) / 60 AS upper_edge, margin > 0 AS is_constant
    FROM (SELECT *, unnest(range(60)) AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge,
    (SELECT count(*) FROM logs
        WHERE if(is_constant, bin = 30, y >= lower_edge AND (y < upper_edge OR bin = 59))) AS viajes
FROM bins"""

DURATION_SHAPE = f"WITH {TRIPS} " + _UNION(
    f"""SELECT '{scale}' AS scale, count(*) AS n,
    if(min(d) < max(d) AND n > 2,
        avg(d ** 3) / avg(d ** 2) ** 1.5 * sqrt(n * (n - 1)) / (n - 2), NULL) AS skewness,
    if(min(d) < max(d), avg(d ** 4) / avg(d ** 2) ** 2, NULL) AS kurtosis,
    kurtosis - 3 AS excess_kurtosis
    FROM (SELECT {expr} - avg({expr}) OVER () AS d FROM trips)"""
    for scale, expr in (("minutes", "duracion_min"), ("log1p", "ln(1 + duracion_min)"))
)

DURATION_DISTANCE_CORRELATION = f"""
WITH {_RANKED}
SELECT count(*) AS viajes, nullif(corr(duracion_min, distancia_km), 'NaN') AS pearson,
    nullif(corr(rank_duracion_min, rank_distancia_km), 'NaN') AS spearman,
    nullif(corr(ln(1 + duracion_min), ln(1 + distancia_km)), 'NaN') AS pearson_log
FROM ranked"""

CORRELATION_MATRIX = f"WITH {_RANKED} " + _UNION(
    f"SELECT '{method}' AS method, '{a}' AS column_a, '{b}' AS column_b,"
    f" nullif(corr({prefix}{a}, {prefix}{b}), 'NaN') AS r FROM ranked"
    for method, prefix in (("pearson", ""), ("spearman", "rank_"))
    for b, a in combinations(_VARIABLES, 2)
)

DURATION_BY_DISTANCE_BAND = f"""
WITH {TRIPS},
bands AS (
    SELECT band::INT AS band, 0.05 * (longest / 0.05) ** (band / 24) AS lower_km,
        if(band = 23, longest, 0.05 * (longest / 0.05) ** ((band + 1) / 24)) AS upper_km
    FROM (SELECT max(distancia_km) AS longest, unnest(range(24)) AS band FROM trips)
    WHERE longest > 0.05
)
SELECT band, lower_km, upper_km, (lower_km + upper_km) / 2 AS mid_km,
    count(*) AS viajes, median(duracion_min) AS mediana
FROM bands JOIN trips ON distancia_km > lower_km AND distancia_km <= upper_km
GROUP BY ALL HAVING viajes >= 30"""
