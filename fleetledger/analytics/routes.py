"""Route analytics: vehicle flows between locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions import all_not_null
from fleetledger.functions.geo import great_circle_km
from fleetledger.functions.times import ends_after_start

ROUTE = ("pickup_location", "dropoff_location")


def desk_positions(locations: DataFrame, id_col: str, position_col: str) -> DataFrame:
    """Return the id and coordinate struct of each location with both coordinates, aliased to the given column names."""
    return locations.filter(all_not_null("latitude", "longitude")).select(
        F.col("location_id").alias(id_col),
        F.struct("latitude", "longitude").alias(position_col),
    )


def route_flows(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Return rentals, revenue, distance and reverse-direction rentals per (pickup, dropoff) location pair."""
    routes = (
        rentals.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("rentals"), F.sum("total_amount").alias("revenue"))
    )
    pair_total = F.sum("rentals").over(
        Window.partitionBy(F.least(*ROUTE), F.greatest(*ROUTE))
    )
    is_one_way = F.col("pickup_location") != F.col("dropoff_location")
    return (
        routes.withColumn(
            "reverse_rentals",
            F.when(is_one_way, pair_total - F.col("rentals")).otherwise(
                F.col("rentals")
            ),
        )
        .join(
            desk_positions(locations, "pickup_location", "origin"),
            "pickup_location",
            "left",
        )
        .join(
            desk_positions(locations, "dropoff_location", "destination"),
            "dropoff_location",
            "left",
        )
        .withColumn(
            "distance_km", great_circle_km(F.col("origin"), F.col("destination"))
        )
        .select(*ROUTE, "rentals", "revenue", "reverse_rentals", "distance_km")
    )


def vehicle_balance(rentals: DataFrame) -> DataFrame:
    """Return pickups, dropoffs and cumulative net vehicle inflow (negative for outflow) per location and day."""

    def build_event(location_col: str, time_col: str) -> Column:
        return F.struct(
            F.col(location_col).alias("location_id"),
            F.col(time_col).cast("date").alias("activity_date"),
        )

    pickup = build_event("pickup_location", "rental_start_time")
    dropoff = build_event("dropoff_location", "rental_end_time")
    daily_counts = (
        rentals.filter(all_not_null(*ROUTE) & ends_after_start())
        .select(F.posexplode(F.array(pickup, dropoff)).alias("is_dropoff", "movement"))
        .groupBy("movement.location_id", "movement.activity_date")
        .agg(
            F.sum(1 - F.col("is_dropoff")).alias("pickups"),
            F.sum("is_dropoff").alias("dropoffs"),
        )
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("activity_date")
    return daily_counts.withColumn(
        "running_balance",
        F.sum(F.col("dropoffs") - F.col("pickups")).over(cumulative_window),
    )
