"""Rank rentals by anomaly score to prioritize fraud review.

There are no fraud labels to train on, so scoring is unsupervised, similar to ECOD (Li et al., 2022).
Each signal measures one kind of anomaly. Its *surprisal* is the negative log of the fraction of rentals that are at
least as extreme on that signal, which puts all signals on a common scale. The score is the sum of the surprisals.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetledger.analytics.routes import ROUTE
from fleetledger.functions import all_not_null
from fleetledger.functions.numbers import signed_log
from fleetledger.functions.times import duration_hours, rental_day
from fleetledger.kpis.vehicles import with_vehicle_type
from fleetledger.operators.ranking import with_descending_rank
from fleetledger.operators.skew import lookup
from fleetledger.session import run_concurrently
from fleetledger.sources.scratch import materialize

SIGNALS = ("price", "duration", "route", "spend_jump", "account_age")

# Histogram bin width. Signals are on a log scale, so each bin is a step of about 10%.
_BIN_WIDTH = 0.1

# Bins per natural-log unit of duration. Prices are compared among rentals in the same bin.
_DURATION_BINS_PER_LOG_UNIT = 4

_PASSTHROUGH_COLUMNS = (
    "rental_id",
    "user_id",
    "vehicle_id",
    "rental_start_time",
    "total_amount",
)


def score_rental_anomalies(
    rentals: DataFrame, users: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return every rental record with its per-signal surprisals, total score, strongest signal and rank.

    - ``price``: deviation of the amount from the baseline for that vehicle type and duration, in either direction.
    - ``duration``: deviation from the baseline duration for that vehicle type; negative durations are outliers.
    - ``route``: rarity of the drop-off location given the pickup location.
    - ``spend_jump``: the amount above ``usual_spend``, the account's typical spend on earlier days. Accounts with no
      history fall back to the typical spend of all accounts up to and including that day.
    - ``account_age``: how new the account was; unknown accounts and those not yet created rank as newest.

    A signal that cannot be computed because of missing data contributes zero.
    """
    signals = materialize(_bin_signals(rentals, users, vehicles))
    surprisals = _build_surprisal_columns(signals)
    surprisal_cols = [f"{name}_surprise" for name in SIGNALS]
    signal_structs = ", ".join(
        f"struct({name}_surprise AS size, '{name}' AS name)" for name in SIGNALS
    )
    scored = signals.select(
        *_PASSTHROUGH_COLUMNS,
        "usual_spend",
        *(surprisals[name].alias(f"{name}_surprise") for name in SIGNALS),
    ).selectExpr("*", f"{' + '.join(surprisal_cols)} AS suspicion_score")
    ranked = with_descending_rank(scored, "suspicion_rank", F.col("suspicion_score"))
    return ranked.withColumn("main_signal", F.expr(f"greatest({signal_structs}).name"))


def _build_surprisal_columns(signals: DataFrame) -> dict[str, Column]:
    """Build an expression for each signal that maps its bin to a surprisal.

    Histograms are collected to the driver and inlined. Signals are logs of doubles, so each has under 30,000 bins.
    """
    histograms: dict[str, dict[int, int]] = {name: {} for name in SIGNALS}
    bins = signals.select(
        F.posexplode(F.array(*SIGNALS)).alias("signal", "bin")
    ).filter("bin IS NOT NULL")
    for signal_index, bin_index, count in (
        bins.groupBy("signal", "bin").count().collect()
    ):
        histograms[SIGNALS[signal_index]][bin_index] = count
    return {name: _surprise(name, histograms[name]) for name in SIGNALS}


def _surprise(signal: str, histogram: dict[int, int]) -> Column:
    if not histogram:
        return F.lit(0.0)
    max_bin = max(histogram)
    tail_counts = list(
        accumulate(
            histogram.get(bin_index, 0)
            for bin_index in range(max_bin, min(histogram) - 1, -1)
        )
    )
    surprisal_literals = ", ".join(
        f"{math.log(tail_counts[-1] / count)}D" for count in tail_counts
    )
    return F.expr(
        f"coalesce(get(array({surprisal_literals}), int({max_bin} - {signal})), 0)"
    )


def _bin_signals(
    rentals: DataFrame, users: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute each signal's bin for every rental record; higher bins are more anomalous."""
    log_features = rentals.select(
        *_PASSTHROUGH_COLUMNS,
        *ROUTE,
        signed_log("total_amount").alias("amount"),
        signed_log(duration_hours()).alias("length"),
    ).withColumns(
        {
            "length_band": F.floor(F.col("length") * _DURATION_BINS_PER_LOG_UNIT),
            "day": rental_day(),
        }
    )
    enriched = with_vehicle_type(log_features, vehicles, reused=True)
    baselines = {
        ("vehicle_type", "length_band"): _compute_vehicle_baselines(enriched),
        ROUTE: _compute_route_baselines(rentals),
        ("user_id", "day"): _compute_account_baselines(log_features, users),
    }
    joined = enriched
    for keys, baseline in run_concurrently(
        rentals.sparkSession, lambda keys: materialize(baselines[keys]), baselines
    ).items():
        joined = lookup(joined, baseline, *keys, key_source=enriched)

    account_missing = "(user_id IS NOT NULL AND listed IS NULL) OR account_days < 0"
    signal_exprs = {
        "price": "abs(amount - usual_price)",
        "duration": "abs(length - usual_length)",
        "route": "route_rarity",
        "spend_jump": "amount - usual_amount",
        "account_age": f"IF({account_missing}, 1, -ln(1 + account_days))",
    }
    bin_exprs = (
        f"bigint(rint(({signal_exprs[name]}) / {_BIN_WIDTH})) AS {name}"
        for name in SIGNALS
    )
    return joined.selectExpr(
        *_PASSTHROUGH_COLUMNS, "expm1(usual_amount) AS usual_spend", *bin_exprs
    )


def _compute_vehicle_baselines(enriched: DataFrame) -> DataFrame:
    """Compute the mean log price per vehicle type and duration bin, and the mean log duration per type."""
    type_window = Window.partitionBy("vehicle_type")
    mean_log_duration = F.try_divide(
        F.sum("lengths").over(type_window), F.sum("timed").over(type_window)
    )
    return (
        enriched.groupBy("vehicle_type", "length_band")
        .agg(
            F.expr(
                "avg(amount) FILTER (WHERE amount > 0 AND length > 0) AS usual_price"
            ),
            F.expr("sum(length) FILTER (WHERE length > 0) AS lengths"),
            F.expr("count_if(length > 0) AS timed"),
        )
        .select(
            "vehicle_type",
            "length_band",
            "usual_price",
            mean_log_duration.alias("usual_length"),
        )
    )


def _compute_route_baselines(rentals: DataFrame) -> DataFrame:
    route_counts = rentals.filter(all_not_null(*ROUTE)).groupBy(*ROUTE).count()
    rarity = F.log(
        F.sum("count").over(Window.partitionBy("pickup_location")) / F.col("count")
    )
    return route_counts.select(*ROUTE, rarity.alias("route_rarity"))


def _compute_account_baselines(log_features: DataFrame, users: DataFrame) -> DataFrame:
    """Compute point-in-time account age and baseline spend per user and day. Windows run over daily aggregates."""
    daily_spend = materialize(
        log_features.groupBy("user_id", "day").agg(
            F.expr(
                "sum(amount) FILTER (WHERE amount > 0 AND day IS NOT NULL) AS amounts"
            ),
            F.expr("count_if(amount > 0 AND day IS NOT NULL) AS charged"),
        )
    )

    def mean_over(window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum("amounts").over(window), F.sum("charged").over(window)
        )

    network_baseline = (
        daily_spend.groupBy("day")
        .agg(F.sum("amounts").alias("amounts"), F.sum("charged").alias("charged"))
        .select("day", mean_over(Window.orderBy("day")).alias("network_amount"))
    )
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    accounts = daily_spend.withColumn(
        "own_amount", F.when(F.isnotnull("user_id"), mean_over(history_window))
    ).join(
        users.selectExpr("user_id", "signup_date", "true AS listed"), "user_id", "left"
    )
    return lookup(accounts, network_baseline, "day", key_source=daily_spend).selectExpr(
        "user_id",
        "day",
        "listed",
        "datediff(day, signup_date) AS account_days",
        "coalesce(own_amount, network_amount) AS usual_amount",
    )
