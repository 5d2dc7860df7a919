"""Daily pickup forecasts per location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.money import sum_or_zero
from fleetledger.functions.times import format_day
from fleetledger.kpis.locations import rentals_with_location_and_day
from fleetledger.sources.scratch import materialize

_LEVEL_WINDOW_DAYS = 28
_WEEKDAY_WINDOW_DAYS = 52 * 7
_SHARE_HALF_LIFE_DAYS = 90

# Pseudocount added to each weekday's pickups, so a short history gives flat rather than noisy weekly seasonality.
_WEEKDAY_PRIOR = 10


def forecast_pickups(
    rentals: DataFrame, start_date: str, horizon_days: int = 14
) -> DataFrame:
    """Forecast pickups for ``horizon_days`` from ``start_date`` using only earlier rentals, alongside the actuals.

    Most locations have too few daily rentals for their own model, so the forecast is the product of three factors
    that can each be estimated reliably: the network's mean daily pickups over the last four weeks, its day-of-week
    seasonality over the last year, and the location's exponentially weighted share of network pickups.
    """
    origin = F.lit(start_date).cast("date")
    daily_pickups = materialize(
        rentals_with_location_and_day(rentals)
        .groupBy("pickup_location", "day")
        .agg(F.count("*").alias("pickups"))
    )
    history = daily_pickups.filter(F.col("day") < origin).withColumn(
        "age", F.datediff(origin, "day")
    )
    age, pickups = F.col("age"), F.col("pickups")

    weight = F.sum(pickups * F.pow(0.5, age / _SHARE_HALF_LIFE_DAYS))
    level = sum_or_zero(F.when(age <= _LEVEL_WINDOW_DAYS, pickups)) / F.least(
        F.max(age), F.lit(_LEVEL_WINDOW_DAYS)
    )
    last_year_pickups = F.when(age <= _WEEKDAY_WINDOW_DAYS, pickups)
    weekday_counts = F.array(
        *(
            sum_or_zero(F.when(F.weekday("day") == dow, last_year_pickups))
            for dow in range(7)
        )
    )
    scale = F.try_divide(
        level / (sum_or_zero(last_year_pickups) / 7 + _WEEKDAY_PRIOR), weight
    )
    pickups_per_weight = history.select(
        F.transform(weekday_counts, lambda count: (count + _WEEKDAY_PRIOR) * scale)
    )

    horizon = (
        history.groupBy("pickup_location")
        .agg(weight.alias("weight"))
        .withColumn(
            "day", F.explode(F.sequence(origin, F.date_add(origin, horizon_days - 1)))
        )
    )
    forecast = F.col("weight") * F.get(pickups_per_weight.scalar(), F.weekday("day"))
    return horizon.join(daily_pickups, ["pickup_location", "day"], "left").select(
        "pickup_location",
        format_day("day").alias("rental_date"),
        F.coalesce(pickups, F.lit(0)).alias("actual_pickups"),
        F.coalesce(forecast, F.lit(0.0)).alias("forecast_pickups"),
    )
