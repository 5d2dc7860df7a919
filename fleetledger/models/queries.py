"""Query entry points that run each model on a directory of stored tables.

The default cutoffs hold out the last months of 2025 so that predictions can be compared with actuals.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.models import (
    churn,
    forecast,
    fraud,
    placement,
    pricing,
    recommendations,
    segments,
)
from fleetledger.sources.tables import Source, read_rentals, read_table


def fleet_drift_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Project each vehicle type's distribution across locations after twenty more rentals with no rebalancing."""
    return placement.project_fleet_shares(
        read_rentals(spark, source), read_table(spark, source, "vehicles")
    )


def fleet_rebalancing_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Plan the monthly vehicle transfers that offset one-way rentals with the minimum total distance."""
    return placement.plan_rebalancing(
        read_rentals(spark, source), read_table(spark, source, "locations")
    )


def location_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each location's price index, both raw and adjusted for vehicle mix."""
    return pricing.location_price_index(read_rentals(spark, source))


def rental_amount_model(
    spark: SparkSession, source: Source, cutoff: str = "2025-07-01"
) -> DataFrame:
    """Predict rental amounts from the cutoff onward with a model trained on earlier rentals."""
    return pricing.predict_amounts(
        read_rentals(spark, source), read_table(spark, source, "vehicles"), cutoff
    )


def location_demand_forecast(
    spark: SparkSession, source: Source, cutoff: str = "2025-07-07"
) -> DataFrame:
    """Return forecast and actual daily pickups per location for the two weeks starting at the cutoff."""
    return forecast.forecast_pickups(read_rentals(spark, source), cutoff)


def user_churn_model(
    spark: SparkSession, source: Source, cutoff: str = "2025-10-01"
) -> DataFrame:
    """Predict each user's probability of not renting in the 90 days starting at the cutoff."""
    return churn.predict_churn(read_rentals(spark, source), cutoff)


def user_spend_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster users into five segments by rental count, average amount and average duration."""
    return segments.segment_users_by_spend(read_rentals(spark, source))


def location_recommendations(
    spark: SparkSession, source: Source, cutoff: str = "2025-07-01"
) -> DataFrame:
    """Recommend three pickup locations per user, excluding those they used before the cutoff."""
    return recommendations.recommend_locations(read_rentals(spark, source), cutoff)


def suspicious_rental_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all rental records by a combined anomaly score for price, duration, route and account."""
    users = read_table(spark, source, "users")
    vehicles = read_table(spark, source, "vehicles")
    return fraud.score_rental_anomalies(read_rentals(spark, source), users, vehicles)
