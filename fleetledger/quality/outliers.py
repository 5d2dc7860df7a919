"""Detect price outliers that distort maximum and revenue metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import SECONDS_PER_DAY, duration_seconds
from fleetledger.kpis.vehicles import with_vehicle_type
from fleetledger.operators.quantiles import nearest_rank_quantiles
from fleetledger.operators.skew import lookup

# Rates within this tolerance of a bound are treated as in range.
_TOLERANCE = 1e-6

_QUARTILES = {"lower_quartile": (1, 4), "upper_quartile": (3, 4)}


def find_daily_rate_outliers(
    rentals: DataFrame, vehicles: DataFrame, iqr_multiplier: float = 3
) -> DataFrame:
    """Return rentals whose daily rate is more than ``iqr_multiplier`` IQRs outside their vehicle type's quartiles.

    Durations are rounded up to whole days. The quartiles are exact, so the result is deterministic.
    """
    rates = (
        rentals.withColumn("days_begun", F.ceil(duration_seconds() / SECONDS_PER_DAY))
        .filter("total_amount IS NOT NULL AND days_begun > 0")
        .selectExpr(
            "rental_id",
            "vehicle_id",
            "total_amount",
            "try_divide(total_amount, days_begun) AS daily_rate",
        )
    )
    rates_with_type = with_vehicle_type(rates, vehicles, reused=True)
    quartiles = nearest_rank_quantiles(
        rates_with_type, "daily_rate", ["vehicle_type"], _QUARTILES
    )

    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    margin = iqr_multiplier * (q3 - q1) + _TOLERANCE
    return (
        lookup(rates_with_type, quartiles, "vehicle_type")
        .filter(~F.col("daily_rate").between(q1 - margin, q3 + margin))
        .select(
            "rental_id",
            "vehicle_id",
            "vehicle_type",
            "total_amount",
            "daily_rate",
            *_QUARTILES
        )
    )
