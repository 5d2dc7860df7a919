"""Rental facts enriched with derived columns and dimension attributes for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import (
    format_day,
    duration_hours,
    duration_seconds,
    rental_day,
)
from fleetledger.kpis.vehicles import deduplicate_vehicles
from fleetledger.operators.skew import lookup


def with_date_and_duration(rentals: DataFrame) -> DataFrame:
    """Add ``rental_date``, ``duration_seconds`` and ``duration_hours``."""
    return rentals.withColumns(
        {
            "rental_date": format_day(rental_day()),
            "duration_seconds": duration_seconds(),
            "duration_hours": duration_hours(),
        }
    )


def priced_rentals(rentals: DataFrame) -> DataFrame:
    """Add ``duration_hours`` and filter to rentals with a positive amount and duration."""
    return rentals.withColumn("duration_hours", duration_hours()).filter(
        "total_amount > 0 AND duration_hours > 0"
    )


def rental_facts(
    rentals: DataFrame, users: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich each rental record with its date, duration and vehicle, location and user attributes.

    Records with a null or unmatched join key are retained with null attributes.
    """
    dimensions = {
        "vehicle_id": deduplicate_vehicles(vehicles, "brand"),
        "user_id": users.select("user_id", "signup_date"),
        "pickup_location": _city_lookup(locations, "pickup"),
        "dropoff_location": _city_lookup(locations, "dropoff"),
    }
    facts = rentals
    for join_key, dimension in dimensions.items():
        facts = lookup(facts, dimension, join_key, key_source=rentals)
    return with_date_and_duration(facts).select(
        "rental_id",
        "user_id",
        "vehicle_id",
        "pickup_location",
        "total_amount",
        "rental_date",
        "duration_seconds",
        "duration_hours",
        "vehicle_type",
        "brand",
        "pickup_city",
        "dropoff_city",
        "signup_date",
    )


def _city_lookup(locations: DataFrame, prefix: str) -> DataFrame:
    return locations.select(
        F.col("location_id").alias(f"{prefix}_location"),
        F.col("city").alias(f"{prefix}_city"),
    )
