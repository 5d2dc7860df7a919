"""Distances between rental locations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two ``latitude``/``longitude`` structs; null if any coordinate is null."""
    from_latitude = F.radians(origin["latitude"])
    to_latitude = F.radians(destination["latitude"])
    sin_half_dlat = F.sin((to_latitude - from_latitude) / 2)
    sin_half_dlon = F.sin(F.radians(destination["longitude"] - origin["longitude"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(from_latitude) * F.cos(to_latitude) * sin_half_dlon * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
