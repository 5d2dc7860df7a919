"""Customer analytics: value, retention and overlap between locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions import all_not_null
from fleetledger.functions.money import cents, sum_or_zero
from fleetledger.functions.times import format_day, format_month, month_number
from fleetledger.kpis.users import rentals_with_user_and_day
from fleetledger.operators.cooccurrence import compute_cooccurrence
from fleetledger.operators.quantiles import nearest_rank_quantiles
from fleetledger.operators.ranking import top_per_group, with_rank_stats
from fleetledger.sources.scratch import materialize

_ACTIVITY_WINDOWS = (1, 7, 30)
_QUINTILES = {"first": (1, 5), "second": (2, 5), "third": (3, 5), "fourth": (4, 5)}


def top_users_per_location(
    rentals: DataFrame, users: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` users by spend per pickup location, with their names. Break ties by smallest user id."""
    user_spend = (
        rentals.filter(all_not_null("pickup_location", "user_id", "total_amount"))
        .groupBy("pickup_location", "user_id")
        .agg(F.sum("total_amount").alias("total_spent"))
    )
    top_users = materialize(
        top_per_group(
            user_spend, k, ["pickup_location"], [cents("total_spent").desc(), "user_id"]
        )
    )
    # Semi-join against the small set of top users first to avoid shuffling the full users table.
    user_names = users.select("user_id", "full_name").join(
        top_users, "user_id", "left_semi"
    )
    enriched = top_users.join(user_names, "user_id", "left")
    return enriched.select(
        "pickup_location", "place", "user_id", "full_name", "total_spent"
    )


def rfm_scores(rentals: DataFrame) -> DataFrame:
    """Score each user's recency, frequency and monetary value from 1 (worst quintile) to 5. Ties score the same.

    A score is 1 plus the number of exact quintile boundaries the value exceeds, which avoids a global sort of users.
    """
    user_metrics = materialize(
        rentals_with_user_and_day(rentals)
        .groupBy("user_id")
        .agg(
            F.max("day").alias("last_day"),
            F.count("rental_id").alias("frequency"),
            sum_or_zero("total_amount").alias("monetary"),
        )
    )
    score_inputs = {
        "recency_score": F.unix_date("last_day").cast("double"),
        "frequency_score": F.col("frequency").cast("double"),
        "monetary_score": cents("monetary"),
    }
    metric_values = user_metrics.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "value"
    )
    quintiles = nearest_rank_quantiles(metric_values, "value", ["score"], _QUINTILES)
    quintile_map = quintiles.select(
        F.map_from_entries(F.collect_list(F.struct("score", F.struct(*_QUINTILES))))
    )

    def compute_score(name: str) -> Column:
        exceeded_count_sql = " + ".join(
            f"int({name} > quintiles['{name}'].{quintile})" for quintile in _QUINTILES
        )
        return F.expr(f"1 + {exceeded_count_sql} AS {name}")

    return user_metrics.withColumns(
        score_inputs | {"quintiles": quintile_map.scalar()}
    ).select(
        "user_id",
        F.datediff(user_metrics.select(F.max("last_day")).scalar(), "last_day").alias(
            "recency_days"
        ),
        "frequency",
        "monetary",
        *map(compute_score, score_inputs),
    )


def spend_concentration(rentals: DataFrame) -> DataFrame:
    """Rank users with positive spend and add the cumulative revenue share of all users who spent at least as much."""
    user_spend = materialize(
        rentals.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(cents(F.sum("total_amount")).alias("cents"))
        .filter("cents > 0")
    )
    return with_rank_stats(user_spend, F.col("cents")).selectExpr(
        "user_id",
        "cents / 100 AS total_spent",
        "rank AS spend_rank",
        "cumulative_share",
    )


def cohort_retention(rentals: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, where a user's cohort is the month of their first rental."""
    user_months = (
        rentals_with_user_and_day(rentals)
        .groupBy("user_id", F.trunc("day", "month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohort_months = user_months.groupBy("cohort", "month").agg(
        F.count("*").alias("active_users"), F.sum("revenue").alias("revenue")
    )
    # Every user is active in their cohort's first month, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort"))
    return cohort_months.select(
        format_month("cohort").alias("cohort_month"),
        (month_number("month") - month_number("cohort")).alias("months_since"),
        cohort_size.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
        "revenue",
    )


def rolling_active_users(rentals: DataFrame) -> DataFrame:
    """Count new users and exact distinct users over the trailing 1, 7 and 30 days for every calendar day.

    Each user is counted once per day through their latest visit, which is valid until their next one. Visits are
    aggregated by date and validity length first, so only the aggregates are exploded into calendar days.
    """
    user_rentals = rentals_with_user_and_day(rentals)
    user_window = Window.partitionBy("user_id").orderBy("day")
    validity_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"),
        F.lit(max(_ACTIVITY_WINDOWS)),
    )
    visit_counts = (
        user_rentals.select("user_id", "day")
        .distinct()
        .withColumns(
            {
                "holds": validity_days,
                "is_first": F.lag("day").over(user_window).isNull(),
            }
        )
        .groupBy("day", "holds")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("new_users"))
    )
    age_days = F.col("age")
    active_users = (
        visit_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("holds") - 1))
        )
        .groupBy(F.date_add("day", age_days).alias("rental_date"))
        .agg(
            *(
                F.sum(F.when(age_days < days, F.col("users"))).alias(f"users_{days}d")
                for days in _ACTIVITY_WINDOWS
            ),
            F.sum(F.when(age_days == 0, F.col("new_users"))).alias("new_users"),
        )
    )
    date_spine = user_rentals.select(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("rental_date")
    )
    return (
        date_spine.join(active_users, "rental_date", "left")
        .fillna(0)
        .withColumn("rental_date", format_day("rental_date"))
    )


def distinct_user_locations(rentals: DataFrame) -> DataFrame:
    """Return the distinct (user, pickup location) pairs."""
    return (
        rentals.filter(all_not_null("user_id", "pickup_location"))
        .select("user_id", "pickup_location")
        .distinct()
    )


def customer_overlap(rentals: DataFrame) -> DataFrame:
    """Return the shared customer count and Jaccard index for each location pair with a customer in common."""
    a = F.col("item_a")
    b = F.col("item_b")
    shared_users = F.col("product")
    # The diagonal of the co-occurrence matrix holds each location's customer count.
    users_a, users_b = (
        F.max(F.when(a == b, shared_users)).over(Window.partitionBy(item_col))
        for item_col in (a, b)
    )
    return (
        compute_cooccurrence(
            distinct_user_locations(rentals), "user_id", "pickup_location"
        )
        .withColumn("jaccard", shared_users / (users_a + users_b - shared_users))
        .filter(a < b)
        .select(
            a.alias("location_a"),
            b.alias("location_b"),
            shared_users.cast("long").alias("shared_users"),
            "jaccard",
        )
    )
