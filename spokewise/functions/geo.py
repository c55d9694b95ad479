"""Geospatial distances and bounding boxes for coordinates in degrees."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """Latitude and longitude ranges with inclusive bounds."""

    latitudes: tuple[float, float]
    longitudes: tuple[float, float]

    def bounds(self, col_name: str) -> tuple[float, float]:
        """Return the range for a column named ``*_lat`` or ``*_lng``."""
        return self.latitudes if col_name.endswith("_lat") else self.longitudes


def haversine_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Return the great-circle distance. It is exactly symmetric, so a route and its reverse tie."""
    lat_term = f"pow(sin(radians({to_lat} - {from_lat}) / 2), 2)"
    lng_term = f"pow(sin(radians({to_lng} - {from_lng}) / 2), 2)"
    lng_scale = f"(cos(radians({from_lat})) * cos(radians({to_lat})))"
    return F.expr(f"asin(sqrt({lat_term} + {lng_scale} * {lng_term}))") * (
        2 * EARTH_RADIUS_KM
    )
