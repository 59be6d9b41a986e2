"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from salesmart.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that coordinates are in range and not (0, 0), a geocoder's "not found" sentinel."""
    lat, lng = as_column(lat), as_column(lng)
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180) & ((lat != 0) | (lng != 0))


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance between two ``lat``/``lng`` structs; null if either is null."""
    start, end = as_column(start), as_column(end)
    lat_term = sin(radians(end["lat"] - start["lat"]) / 2) ** 2
    lng_term = sin(radians(end["lng"] - start["lng"]) / 2) ** 2
    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    haversine = lat_term + cos_lat_product * lng_term
    # Clamp to 1: floating-point error can push the haversine of antipodal points just above it.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
