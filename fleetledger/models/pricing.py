"""Rental price prediction and location price indexes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions import all_not_null
from fleetledger.functions.times import time_literal
from fleetledger.kpis.facts import priced_rentals
from fleetledger.kpis.vehicles import with_vehicle_type
from fleetledger.operators.cooccurrence import compute_cooccurrence
from fleetledger.operators.propagation import propagate
from fleetledger.sources.scratch import materialize

# Price model features. The three duration terms let the hourly rate drop after a few hours and after a day.
_NUMERIC_FEATURES = {
    "log_hours": "ln(duration_hours)",
    "log_hours_beyond_few": "ln(1 + duration_hours / 4)",
    "log_hours_beyond_day": "ln(1 + duration_hours / 24)",
}
_CATEGORICAL_FEATURES = {
    "type": "vehicle_type",
    "desk": "pickup_location",
    "weekday": "weekday(rental_start_time)",
}

# Bins per natural-log unit of duration. Rentals in the same bin are aggregated for training.
_DURATION_BINS_PER_LOG_UNIT = 1

# L2 regularization strength, as a number of rentals. Shrinking coefficients toward 0 stabilizes rare categories.
_PRIOR_RENTALS = 2.0


def build_price_features(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return priced rentals with the price model's features (never null) and the ``log_amount`` label."""
    return with_vehicle_type(priced_rentals(rentals), vehicles).selectExpr(
        "rental_id",
        "duration_hours",
        "total_amount",
        "ln(total_amount) AS log_amount",
        *(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()),
        *(
            f"concat_ws('=', '{name}', {expr}) AS {name}"
            for name, expr in _CATEGORICAL_FEATURES.items()
        ),
    )


def fit_price_model(training: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression of log amount on :func:`build_price_features` output. Return None if there are no rows.

    On the log scale, vehicle type, location and weekday have multiplicative effects on price, and a mistyped amount has
    little influence. Rentals with the same categories and duration bin are aggregated into one weighted mean, so the
    input is scanned once and the regression runs on a table whose size does not grow with the number of rentals.
    """
    aggregated = materialize(
        training.groupBy(
            *_CATEGORICAL_FEATURES,
            F.floor(F.col("log_hours") * _DURATION_BINS_PER_LOG_UNIT).alias(
                "length_band"
            ),
        ).agg(
            F.count("*").alias("rentals"),
            *(F.avg(name).alias(name) for name in (*_NUMERIC_FEATURES, "log_amount")),
        )
    )
    rental_count = aggregated.agg(F.sum("rentals")).first()[0]
    if not rental_count:
        return None
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
        for suffix in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, *vector_cols], outputCol="features"
        ),
        LinearRegression(
            labelCol="log_amount",
            weightCol="rentals",
            regParam=_PRIOR_RENTALS / rental_count,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(aggregated)


def predict_amounts(rentals: DataFrame, vehicles: DataFrame, cutoff: str) -> DataFrame:
    """Train on rentals starting before ``cutoff`` and predict amounts for the rest, or 0 without training data."""
    is_training = F.col("rental_start_time") < time_literal(cutoff)
    model = fit_price_model(build_price_features(rentals.filter(is_training), vehicles))
    holdout = build_price_features(rentals.filter(~is_training), vehicles)
    prediction = F.lit(0.0)
    if model:
        holdout = model.transform(holdout)
        prediction = F.exp("prediction")
    return holdout.select(
        "rental_id",
        "duration_hours",
        "total_amount",
        prediction.alias("predicted_amount"),
    )


def location_price_index(rentals: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each location's hourly price relative to the network, both raw and adjusted for vehicle fixed effects.

    Each iteration fits the vehicle effects given the location effects, then the location effects given the vehicle
    effects. Substituting the first step into the second gives a recurrence over locations only::

        effect[l] = first_effect[l] + sum over k of coupling[l, k] * effect[k] / rentals[l]
        coupling[l, k] = sum over vehicles v of rentals[v, l] * rentals[v, k] / rentals[v]

    so the iterations run on location-level data and never rescan rentals or vehicles.
    """
    vehicle_window = Window.partitionBy("vehicle_id")
    vehicle_rentals = F.sum("rentals").over(vehicle_window)
    vehicle_mean = F.sum("logs").over(vehicle_window) / vehicle_rentals
    vehicle_location_stats = materialize(
        priced_rentals(rentals.filter(all_not_null("vehicle_id", "pickup_location")))
        .groupBy("vehicle_id", "pickup_location")
        .agg(
            F.count("*").alias("rentals"),
            F.sum(F.log(F.col("total_amount") / F.col("duration_hours"))).alias("logs"),
        )
        .withColumns({"vehicle_rentals": vehicle_rentals, "vehicle_mean": vehicle_mean})
    )
    rental_count = F.sum("rentals")
    location_stats = materialize(
        vehicle_location_stats.groupBy(F.col("pickup_location").alias("node")).agg(
            rental_count.alias("rentals"),
            F.sum("logs").alias("logs"),
            (
                F.sum(F.col("logs") - F.col("rentals") * F.col("vehicle_mean"))
                / rental_count
            ).alias("first_effect"),
        )
    )
    coupling = compute_cooccurrence(
        vehicle_location_stats,
        "vehicle_id",
        "pickup_location",
        F.col("rentals") / F.sqrt("vehicle_rentals"),
    )
    edges = coupling.join(location_stats, F.col("item_b") == F.col("node")).select(
        F.col("item_a").alias("source"),
        F.col("item_b").alias("target"),
        (F.col("product") / F.col("rentals")).alias("weight"),
        F.when(F.col("item_a") == F.col("item_b"), F.col("first_effect"))
        .otherwise(0.0)
        .alias("inflow"),
    )
    effects = propagate(
        edges, location_stats.select("node", F.lit(0.0).alias("value")), iterations
    )
    network_mean = location_stats.select(F.sum("logs") / rental_count).scalar()
    return location_stats.join(effects, "node").select(
        F.col("node").alias("pickup_location"),
        "rentals",
        F.exp(F.col("logs") / F.col("rentals") - network_mean).alias("raw_index"),
        F.exp("value").alias("adjusted_index"),
    )
