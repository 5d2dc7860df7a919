"""User churn prediction."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.kpis.users import rentals_with_user_and_day
from fleetledger.sources.scratch import materialize

_HALF_LIVES_DAYS = (30, 90, 270)
_FEATURES = (
    "log_rentals",
    "log_tenure",
    "root_days_inactive",
    "log_missed_rentals",
    *(f"log_activity_{days}" for days in _HALF_LIVES_DAYS),
)


def build_user_features(
    rentals: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build features from rentals before ``as_of``, plus the ``churned`` label, for each user with such a rental.

    ``churned`` is true if the user has no rental in the ``horizon_days`` starting at ``as_of``. No other column uses
    data from that period.
    """
    age = F.col("age")
    past_age = F.when(age > 0, age)
    user_stats = (
        rentals_with_user_and_day(rentals)
        .withColumn("age", F.datediff(F.lit(as_of), "day"))
        .groupBy("user_id")
        .agg(
            F.count(past_age).alias("past_rentals"),
            F.min(past_age).alias("days_inactive"),
            F.max(past_age).alias("tenure"),
            (~F.bool_or(age.between(1 - horizon_days, 0))).alias("churned"),
            *(
                F.log1p(F.sum(F.pow(0.5, past_age / days))).alias(
                    f"log_activity_{days}"
                )
                for days in _HALF_LIVES_DAYS
            ),
        )
        .filter(F.col("past_rentals") > 0)
    )
    # Expected number of rentals since the last one, at the user's historical rental rate.
    missed_rentals = (
        F.col("days_inactive")
        * F.col("past_rentals")
        / (F.col("tenure") - F.col("days_inactive") + horizon_days)
    )
    return user_stats.withColumns(
        {
            "log_rentals": F.log("past_rentals"),
            "log_tenure": F.log("tenure"),
            "root_days_inactive": F.sqrt("days_inactive"),
            "log_missed_rentals": F.log1p(missed_rentals),
        }
    )


def fit_churn_model(training: DataFrame) -> Column:
    """Fit a logistic regression on :func:`build_user_features` output and return a churn probability expression.

    If all labels are identical there is nothing to fit, and every user gets the Laplace-smoothed churn rate.
    """
    num_examples, num_churned = training.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if num_churned in (0, num_examples):
        return F.lit((num_churned + 1) / (num_examples + 2))
    labeled = training.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    # With so few features, Newton's method converges in a few iterations, whereas gradient descent takes dozens.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        labeled
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def predict_churn(rentals: DataFrame, cutoff: str, horizon_days: int = 90) -> DataFrame:
    """Return each user's probability of not renting in the ``horizon_days`` from ``cutoff``, and the actual outcome.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known by the cutoff.
    """
    as_of = date.fromisoformat(cutoff)
    probability = fit_churn_model(
        materialize(
            build_user_features(rentals, as_of - timedelta(horizon_days), horizon_days)
        )
    )
    return build_user_features(rentals, as_of, horizon_days).select(
        "user_id",
        "past_rentals",
        "days_inactive",
        "churned",
        probability.alias("churn_probability"),
    )
