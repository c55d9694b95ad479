"""Feature definitions shared by exploration, training, drift checks and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.geo import haversine_km
from spokewise.schema import COORDINATE_COLUMNS
from spokewise.trips.cleaning import FALSE_TRIP_MINUTES, MAX_MINUTES, with_duration
from spokewise.trips.contracts import MIN_MINUTES, SERVICE_AREA

TARGET_COLUMN = "duracion_min"
DISTANCE_COLUMN = "distancia_km"
# Hour and weekday are treated as categorical because they are cyclical: hour 23 is next to hour 0.
CATEGORICAL_FEATURES = ["member_casual", "rideable_type", "hora", "dia_semana"]
MODEL_INPUTS = [*CATEGORICAL_FEATURES, DISTANCE_COLUMN]
# Cardinality of each categorical feature that is encoded as a zero-based integer.
TIME_FEATURE_CARDINALITIES = {"hora": 24, "dia_semana": 7}

SATURDAY = 5


def with_features(trips: DataFrame) -> DataFrame:
    """Add hour, weekday (Monday is 0), weekend flag and haversine distance.

    All are known when a trip starts. Speed is excluded because it would leak the target.
    """
    return trips.withColumns(
        {
            "hora": F.hour("started_at"),
            "dia_semana": F.weekday("started_at"),
            "es_finde": F.weekday("started_at") >= SATURDAY,
            DISTANCE_COLUMN: haversine_km(*COORDINATE_COLUMNS),
        }
    )


def prepare_modelling_trips(rides: DataFrame) -> DataFrame:
    """Filter to the rides that are valid for modelling and add their duration and features.

    Valid rides pass the cleaning rules, have no nulls outside the start station columns, lie in
    the service area and last at least a minute. Duplicate rows and unknown categories are retained.
    """
    required_columns = [
        "ride_id",
        "rideable_type",
        "member_casual",
        "end_station_id",
        "end_station_name",
    ]
    conditions = [f"{name} IS NOT NULL" for name in required_columns]
    for name in COORDINATE_COLUMNS:
        low, high = SERVICE_AREA.bounds(name)
        conditions.append(f"{name} >= {low}D AND {name} <= {high}D")
    min_interval, false_trip_interval, max_interval = (
        f"INTERVAL {minutes} MINUTES"
        for minutes in (MIN_MINUTES, FALSE_TRIP_MINUTES, MAX_MINUTES)
    )
    lower_bound = f"if(start_station_name != end_station_name, {min_interval}, {false_trip_interval})"
    conditions.append(
        f"ended_at - started_at >= {lower_bound} AND ended_at - started_at <= {max_interval}"
    )
    return with_features(with_duration(rides.where(" AND ".join(conditions))))


def select_feature_columns(trips: DataFrame) -> DataFrame:
    """Select only the key, target and feature columns, so that the result is cheap to cache."""
    return trips.select(
        "ride_id",
        "started_at",
        "member_casual",
        "rideable_type",
        TARGET_COLUMN,
        "hora",
        "dia_semana",
        "es_finde",
        DISTANCE_COLUMN,
    )
