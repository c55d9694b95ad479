"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries."""

from spokewise.schema import COORDINATE_COLUMNS, TRIP_SCHEMA

TRIP_COLUMNS = ", ".join(TRIP_SCHEMA)

MINUTES = "(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 / 60"

HAVERSINE = """2 * 6371 * asin(sqrt(
        pow(sin(radians(abs(end_lat - start_lat)) / 2), 2)
        + cos(radians(start_lat)) * cos(radians(end_lat))
        * pow(sin(radians(abs(end_lng - start_lng)) / 2), 2)))"""

FEATURES = f"""hour(started_at)::INT AS hora, (isodow(started_at) - 1)::INT AS dia_semana,
        isodow(started_at) >= 6 AS es_finde, {HAVERSINE} AS distancia_km"""

_NAN_AS_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in COORDINATE_COLUMNS
)

# ``raw``: rides with NaN replaced by null, plus their duration in minutes and cleaning outcome.
RAW = f"""
raw AS (
    SELECT *, CASE
        WHEN end_station_id IS NULL OR end_station_name IS NULL
            OR end_lat IS NULL OR end_lng IS NULL THEN 'no_destination'
        WHEN minutes IS NULL OR minutes > 1440 THEN 'too_long'
        WHEN minutes < 2 AND (start_station_name IS NULL OR start_station_name = end_station_name)
            THEN 'false_trip'
        ELSE 'kept' END AS outcome
    FROM (
        SELECT * REPLACE ({_NAN_AS_NULL}), {MINUTES} AS minutes FROM rides
    )
)"""

# ``trips``: valid trips with their features.
TRIPS = f"""
trips AS (
    SELECT *, {FEATURES}
    FROM (SELECT *, {MINUTES} AS duracion_min FROM rides)
    WHERE ride_id IS NOT NULL AND rideable_type IS NOT NULL AND member_casual IS NOT NULL
        AND end_station_id IS NOT NULL AND end_station_name IS NOT NULL
        AND start_lat BETWEEN 40.60 AND 40.85 AND end_lat BETWEEN 40.60 AND 40.85
        AND start_lng BETWEEN -74.20 AND -73.90 AND end_lng BETWEEN -74.20 AND -73.90
        AND duracion_min BETWEEN 1 AND 1440
        AND (duracion_min >= 2 OR start_station_name <> end_station_name)
)"""

# ``split``: trips with an ``is_test`` flag. Trips tied on the sort key share their maximum rank.
SPLIT = f"""{TRIPS},
split AS (
    SELECT *, count(*) OVER (ORDER BY started_at, ride_id) > count(*) OVER () * 4 // 5 AS is_test
    FROM trips
)"""

# ``aliases``: the current model version for each alias.
ALIASES = """
aliases AS (
    SELECT model_name, alias_name, model_version FROM alias_moves
    QUALIFY row_number() OVER (
        PARTITION BY model_name, alias_name ORDER BY moved_at DESC, move_id DESC) = 1
)"""

# ``servable``: champion versions that have stored model terms.
SERVABLE = f"""{ALIASES},
servable AS (
    SELECT model_name, model_version FROM aliases
    WHERE alias_name = 'champion' AND model_version IN (SELECT model_version FROM model_terms)
)"""

# Predicted duration in minutes for trip ``t``, computed from the joined model terms ``m``.
PREDICTED_MINUTES = """exp(coalesce(sum(m.weight + m.per_km * t.distancia_km) FILTER (
        (m.member_casual IS NULL OR m.member_casual = t.member_casual)
        AND (m.rideable_type IS NULL OR m.rideable_type = t.rideable_type)
        AND (m.hora IS NULL OR m.hora = t.hora)
        AND (m.dia_semana IS NULL OR m.dia_semana = t.dia_semana)
        AND (m.km_above IS NULL OR t.distancia_km > m.km_above)
        AND (m.km_upto IS NULL OR t.distancia_km <= m.km_upto)), 0)) - 1"""

USABLE_MAE = "isfinite(mae_min) AND mae_min >= 0"

TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

# Summary statistics for the ``value`` column.
SUMMARY_STATS = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS maximum"""
