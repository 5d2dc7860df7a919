"""Query entry points that run the analytics reports on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.analytics import (
    accounts,
    approximate,
    customers,
    demand,
    fleet,
    revenue,
    routes,
)
from fleetledger.sources.formats import publish
from fleetledger.sources.scratch import scratch_dir
from fleetledger.sources.tables import Source, read_rentals, read_table


def regional_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, transactions and users per location, with city and region subtotals and a grand total."""
    return revenue.regional_rollup(
        read_rentals(spark, source), read_table(spark, source, "locations")
    )


def location_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each location's monthly revenue month over month and year over year."""
    return revenue.monthly_growth(read_rentals(spark, source))


def location_revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each location's year-over-year revenue change into volume, duration and rate effects."""
    return revenue.revenue_bridge(read_rentals(spark, source))


def location_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled daily revenue per location, with moving averages and a year-to-date total."""
    return revenue.revenue_trend(read_rentals(spark, source))


def amount_percentiles_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median and percentiles of the rental amount per location."""
    return revenue.amount_percentiles(read_rentals(spark, source))


def revenue_accrual_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return accrued revenue and rented hours per location and day, prorating each rental over the days it spans."""
    return revenue.accrual_by_day(read_rentals(spark, source))


def weekday_hour_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return each location's demand by weekday and hour."""
    return demand.weekday_hour_demand(read_rentals(spark, source))


def demand_spike_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which a location's pickups far exceeded its baseline for that weekday."""
    return demand.spike_days(read_rentals(spark, source))


def vehicle_type_mix_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each location's vehicle type mix with the network-wide mix."""
    return demand.vehicle_type_mix(
        read_rentals(spark, source), read_table(spark, source, "vehicles")
    )


def peak_concurrent_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak number of concurrent rentals per location."""
    return demand.peak_concurrent_rentals(read_rentals(spark, source))


def vehicle_monthly_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of each month that each vehicle was rented."""
    return fleet.monthly_utilization(read_rentals(spark, source))


def vehicle_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicle idle time and relocation counts per dropoff location."""
    return fleet.turnaround(read_rentals(spark, source))


def vehicle_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of distinct rentals that overlap on the same vehicle."""
    return fleet.double_bookings(read_rentals(spark, source))


def route_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return rentals, revenue, distance and reverse-direction rentals per (pickup, dropoff) location pair."""
    return routes.route_flows(
        read_rentals(spark, source), read_table(spark, source, "locations")
    )


def location_vehicle_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative net vehicle inflow per location and day."""
    return routes.vehicle_balance(read_rentals(spark, source))


def top_users_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top five users by spend per pickup location."""
    return customers.top_users_per_location(
        read_rentals(spark, source), read_table(spark, source, "users")
    )


def user_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each user from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(read_rentals(spark, source))


def spend_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank users by spend, with their cumulative share of revenue."""
    return customers.spend_concentration(read_rentals(spark, source))


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention and revenue for user cohorts defined by first rental month."""
    return customers.cohort_retention(read_rentals(spark, source))


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact counts of daily, weekly and monthly active users and new users for every day."""
    return customers.rolling_active_users(read_rentals(spark, source))


def location_customer_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count the customers shared by each pair of locations."""
    return customers.customer_overlap(read_rentals(spark, source))


def linked_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts by shared email, phone or licence number, with each group's total spend."""
    return accounts.linked_account_groups(
        read_table(spark, source, "users"), read_rentals(spark, source)
    )


def approx_unique_vehicles_per_location(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Estimate the distinct vehicle count per pickup location."""
    return approximate.approx_unique_vehicles(read_rentals(spark, source))


def approx_active_users_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct users per day, month, year and overall from persisted daily sketches."""
    sketches = approximate.daily_user_sketches(read_rentals(spark, source))
    return approximate.active_users_rollup(
        publish(sketches, scratch_dir(spark, "daily-user-sketches"))
    )


def approx_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 rental duration per vehicle type."""
    return approximate.approx_duration_quantiles(
        read_rentals(spark, source), read_table(spark, source, "vehicles")
    )


def approx_frequent_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequent users (heavy hitters) with their approximate rental counts."""
    return approximate.approx_frequent_users(read_rentals(spark, source))


def location_audit_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return a reproducible stratified sample of up to 20 rentals per location, with sampling weights."""
    return approximate.audit_sample(read_rentals(spark, source))
