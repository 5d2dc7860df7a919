"""Approximate aggregates and sampling. Fixed-size sketches are merged map-side, which avoids shuffling raw ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import all_not_null
from fleetledger.functions.times import format_day, duration_hours, format_month
from fleetledger.kpis.users import rentals_with_user_and_day
from fleetledger.kpis.vehicles import with_vehicle_type
from fleetledger.operators.ranking import top_per_group

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_DURATION_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Pre-merge global sketches across this many shards to avoid a single-task bottleneck.
_MERGE_SHARDS = 256


def approx_unique_vehicles(rentals: DataFrame) -> DataFrame:
    """Return the exact transaction count and approximate distinct vehicle count per pickup location."""
    return (
        rentals.filter(F.col("pickup_location").isNotNull())
        .groupBy("pickup_location")
        .agg(
            F.count("rental_id").alias("total_transactions"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("vehicle_id", _HLL_LG_CONFIG_K)
            ).alias("approx_vehicles"),
        )
    )


def daily_user_sketches(rentals: DataFrame) -> DataFrame:
    """Count rentals that have a user and build a persistable HLL sketch of their user ids, per start date."""
    return (
        rentals_with_user_and_day(rentals)
        .groupBy("day")
        .agg(
            F.count("*").alias("rentals"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
        )
    )


def active_users_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, month, year and overall, using only :func:`daily_user_sketches` output."""
    period_labels = {
        "day": format_day("day"),
        "month": format_month("day"),
        "year": F.date_format("day", "yyyy"),
        "all": F.lit("all"),
    }
    return (
        sketches.withColumns(period_labels)
        .unpivot(["rentals", "users"], list(period_labels), "grain", "period_label")
        .groupBy("grain", "period_label")
        .agg(
            F.sum("rentals").alias("rentals"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_duration_quantiles(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 rental duration in hours per vehicle type."""
    durations = rentals.select("vehicle_id", duration_hours().alias("hours")).filter(
        F.col("hours") > 0
    )
    quantiles = F.percentile_approx(
        "hours", list(_DURATION_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_vehicle_type(durations, vehicles)
        .groupBy("vehicle_type")
        .agg(
            F.count("*").alias("timed_rentals"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DURATION_QUANTILES)
            ),
        )
    )


def approx_frequent_users(rentals: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return heavy hitters: every user with at least ``min_share`` of all rentals, and none below half that share.

    Counts come from a frequent-items sketch, with an error below ``min_share / 4`` of the total rental count.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the input row count.
    max_items_tracked = int(16 / min_share)
    share_threshold = 0.75 * min_share
    shards = (
        rentals.filter(F.col("user_id").isNotNull())
        .select(
            "user_id",
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_SHARDS)).alias("shard"),
        )
        .groupBy("shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(user_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rentals"),
        )
    )
    top_users = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {int(2 / min_share)})"
    )
    # Group by a constant so that empty input, which has no sketch to combine, produces no rows.
    merged = shards.groupBy(F.lit("all")).agg(
        top_users.alias("users"), F.sum("rentals").alias("all_rentals")
    )
    return merged.select(
        F.inline("users").alias("user_id", "approx_rentals"), "all_rentals"
    ).filter(F.col("approx_rentals") >= share_threshold * F.col("all_rentals"))


def audit_sample(rentals: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``sample_size`` rentals uniformly per location, with inverse-probability weights.

    Rows with the lowest hashes are selected, so the sample is deterministic for a given seed and set of rentals.
    """
    key_cols = ("pickup_location", "rental_id")
    rental_keys = rentals.filter(all_not_null(*key_cols)).select(*key_cols).distinct()
    key_hash = F.xxhash64(F.lit(seed), *key_cols)
    sample = top_per_group(
        rental_keys, sample_size, ["pickup_location"], [key_hash, "rental_id"]
    ).drop("place")
    population_sizes = rental_keys.groupBy("pickup_location").agg(
        F.count("*").alias("population")
    )
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return sample.join(population_sizes, "pickup_location").withColumn("weight", weight)
