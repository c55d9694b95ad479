"""Data contracts: a permissive one for raw input and a strict one for published, cleaned data."""

from dataclasses import replace

from spokewise.functions.geo import BoundingBox
from spokewise.operators.validation import (
    Contract,
    MedianCheck,
    RowCheck,
    UniqueCheck,
    in_range,
    in_set,
    min_rows,
    missing_share,
    not_null,
)
from spokewise.schema import (
    BIKE_TYPES,
    COORDINATE_COLUMNS,
    DESTINATION_COLUMNS,
    RIDER_TYPES,
    TRIP_SCHEMA,
)
from spokewise.trips.cleaning import KEPT, MAX_MINUTES

SERVICE_AREA = BoundingBox(latitudes=(40.60, 40.85), longitudes=(-74.20, -73.90))
MIN_MINUTES = 1
# A monthly file with fewer rows than this is considered truncated.
MIN_ROWS = 1000

_NON_NULL_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "member_casual",
]
_ELAPSED_MINUTES = "double(cast(ended_at - started_at AS decimal(19, 6))) / 60"

_SHARED_CHECKS = [
    *map(not_null, _NON_NULL_COLUMNS),
    in_set("rideable_type", BIKE_TYPES),
    in_set("member_casual", RIDER_TYPES),
    UniqueCheck("ride_id"),
    min_rows(MIN_ROWS),
]

RAW_CONTRACT = Contract(
    name="raw",
    columns=TRIP_SCHEMA,
    checks=[
        *_SHARED_CHECKS,
        not_null("start_lat"),
        not_null("start_lng"),
        *[in_range(name, *SERVICE_AREA.bounds(name)) for name in COORDINATE_COLUMNS],
        RowCheck(
            "time_order",
            "ended_at",
            fails="coalesce(ended_at <= started_at, true)",
            bad_number=_ELAPSED_MINUTES,
        ),
        missing_share("end_station_id", below=0.05),
    ],
)

CLEAN_CONTRACT = Contract(
    name="clean",
    columns={
        name: TRIP_SCHEMA[name] for name in _NON_NULL_COLUMNS + DESTINATION_COLUMNS
    }
    | {"duracion_min": "double"},
    checks=[
        *_SHARED_CHECKS,
        *map(not_null, [*DESTINATION_COLUMNS, "duracion_min"]),
        in_range("end_lat", *SERVICE_AREA.latitudes),
        in_range("end_lng", *SERVICE_AREA.longitudes),
        in_range("duracion_min", MIN_MINUTES, MAX_MINUTES),
        RowCheck(
            "matches_times",
            "duracion_min",
            fails=f"abs(duracion_min - {_ELAPSED_MINUTES}) >= 0.01",
            bad_number="duracion_min",
        ),
        MedianCheck("duracion_min", 3, 15),
    ],
)

# The clean contract scoped to rows that ``cleaning.with_outcome`` tags as kept, so that both
# contracts can be validated in the same scans.
KEPT_ROWS_CONTRACT = replace(CLEAN_CONTRACT, scope=f"outcome = '{KEPT}'")
