"""User segmentation by rental frequency, spend and duration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.kpis.facts import priced_rentals
from fleetledger.sources.scratch import materialize

_FEATURES = ("rentals", "avg_amount", "avg_hours")

# A feature with a standard deviation below this is constant, apart from floating-point error in the means.
_MIN_STDDEV = 1e-9

# K-means stops when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def segment_users_by_spend(rentals: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's rental count, average amount, average hours and resulting k-means ``segment``.

    The three features are long-tailed and have different units, so they are log-transformed and standardised first.
    """
    users = materialize(
        priced_rentals(rentals.filter(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rentals"),
            F.avg("total_amount").alias("avg_amount"),
            F.avg("duration_hours").alias("avg_hours"),
        )
    )
    log_cols = [F.log(feature) for feature in _FEATURES]
    stats = users.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    z_scores = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_cols, stats)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not z_scores:
        return users.withColumn("segment", F.lit(0))
    features_df = users.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(
        k=k, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=100, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
