"""Project how one-way rentals redistribute the fleet, and plan transfers to rebalance it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.analytics.routes import ROUTE, desk_positions
from fleetledger.functions import all_not_null
from fleetledger.functions.fields import null_if_empty
from fleetledger.functions.times import format_month, rental_day
from fleetledger.kpis.vehicles import deduplicate_vehicles
from fleetledger.operators.propagation import propagate
from fleetledger.operators.transport import solve_min_cost_transfers
from fleetledger.sources.scratch import materialize


def project_fleet_shares(
    rentals: DataFrame, vehicles: DataFrame, steps: int = 20
) -> DataFrame:
    """Return each location's share of a vehicle type, now and after ``steps`` more rentals without rebalancing.

    Each Markov chain step redistributes a location's share in proportion to the historical drop-offs of that vehicle
    type from that location. A location without pickups is an absorbing state.
    """
    trips = (
        rentals.filter(all_not_null(*ROUTE))
        .groupBy("vehicle_id", *ROUTE)
        .agg(F.count("*").alias("trips"))
        .join(deduplicate_vehicles(vehicles), "vehicle_id", "left")
        # No real type is empty, so the empty string is a safe join key for unknown types during propagation.
        .fillna("", ["vehicle_type"])
    )
    # Add zero-trip self-loops at both endpoints to keep every location in the graph.
    trip_edges = F.array(
        F.struct(
            F.col(ROUTE[0]).alias("source"), F.col(ROUTE[1]).alias("target"), "trips"
        ),
        *(
            F.struct(
                F.col(end).alias("source"),
                F.col(end).alias("target"),
                F.lit(0).alias("trips"),
            )
            for end in ROUTE
        ),
    )
    routes = materialize(
        trips.select("vehicle_type", F.inline(trip_edges))
        .groupBy("vehicle_type", "source", "target")
        .agg(F.sum("trips").alias("trips"))
        .withColumn(
            "pickups", F.sum("trips").over(Window.partitionBy("vehicle_type", "source"))
        )
    )
    edges = routes.withColumns(
        {
            "weight": F.coalesce(F.try_divide("trips", "pickups"), F.lit(1.0)),
            "inflow": F.lit(0),
        }
    )
    share = F.col("pickups") / F.sum("pickups").over(Window.partitionBy("vehicle_type"))
    initial_shares = routes.filter("source = target").select(
        "vehicle_type", F.col("source").alias("node"), share.alias("value")
    )
    projected_shares = propagate(edges, initial_shares, steps, ["vehicle_type"])
    return (
        initial_shares.withColumnRenamed("value", "start_share")
        .join(projected_shares, ["vehicle_type", "node"])
        .select(
            null_if_empty("vehicle_type").alias("vehicle_type"),
            F.col("node").alias("location_id"),
            "start_share",
            F.col("value").alias("projected_share"),
        )
    )


def plan_rebalancing(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Plan the transfers that offset each month's one-way rentals with minimum total distance.

    Only rentals between locations with known coordinates are included. They are aggregated to one surplus per location
    and month before solving, so the solver's cost is independent of the number of rentals.
    """
    is_one_way = F.col("pickup_location") != F.col("dropoff_location")
    routes = (
        rentals.filter(is_one_way & F.col("rental_start_time").isNotNull())
        .groupBy(F.trunc(rental_day(), "month").alias("month"), *ROUTE)
        .agg(F.count("*").alias("trips"))
        .join(desk_positions(locations, "pickup_location", "origin"), "pickup_location")
        .join(
            desk_positions(locations, "dropoff_location", "destination"),
            "dropoff_location",
        )
    )
    inventory_changes = F.array(
        F.struct(
            F.col("pickup_location").alias("place"),
            "origin.*",
            (-F.col("trips")).alias("change"),
        ),
        F.struct(
            F.col("dropoff_location").alias("place"),
            "destination.*",
            F.col("trips").alias("change"),
        ),
    )
    surpluses = (
        routes.select(
            format_month("month").alias("problem"), F.inline(inventory_changes)
        )
        .groupBy("problem", "place", "latitude", "longitude")
        .agg(F.sum("change").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )
    return solve_min_cost_transfers(surpluses).toDF(
        "rental_month", "from_location", "to_location", "vehicles_moved", "distance_km"
    )
