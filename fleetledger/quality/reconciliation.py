"""Reconcile the published tables against the source rentals."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.money import sum_or_zero


class _ReconciliationCheck(NamedTuple):
    kpi_table: str
    metric: str
    published_column: str
    omits_rows_without: str | None


_CHECKS = (
    _ReconciliationCheck("location_kpis", "revenue", "total_revenue", None),
    _ReconciliationCheck(
        "location_kpis", "transactions", "total_transactions", "pickup_location"
    ),
    _ReconciliationCheck(
        "user_transaction_kpis", "revenue", "total_revenue", "rental_start_time"
    ),
    _ReconciliationCheck(
        "user_transaction_kpis",
        "transactions",
        "total_transactions",
        "rental_start_time",
    ),
    _ReconciliationCheck("user_metrics", "revenue", "total_spent", None),
)


def reconcile(rentals: DataFrame, published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the source, published and intentionally excluded totals for each published table and metric.

    ``left_out`` is computed from the source rather than as a difference, so a corrupt table shows up as a row
    where ``published_total + left_out`` does not equal ``source_total``.
    """
    expected = rentals.agg(
        F.array(*map(_source_totals, _CHECKS)).alias("checks")
    ).select(F.inline("checks"))
    actual = reduce(
        DataFrame.unionByName,
        (_published_total(published[check.kpi_table], check) for check in _CHECKS),
    )
    return expected.join(actual, ["kpi_table", "metric"]).select(
        "kpi_table", "metric", "source_total", "published_total", "left_out"
    )


def _label_columns(check: _ReconciliationCheck) -> list[Column]:
    return [
        F.lit(check.kpi_table).alias("kpi_table"),
        F.lit(check.metric).alias("metric"),
    ]


def _source_totals(check: _ReconciliationCheck) -> Column:
    value = (
        F.col("total_amount")
        if check.metric == "revenue"
        else F.col("rental_id").isNotNull().cast("double")
    )
    is_excluded = (
        F.col(check.omits_rows_without).isNull()
        if check.omits_rows_without
        else F.lit(False)
    )
    return F.struct(
        *_label_columns(check),
        sum_or_zero(value).alias("source_total"),
        sum_or_zero(F.when(is_excluded, value)).alias("left_out")
    )


def _published_total(df: DataFrame, check: _ReconciliationCheck) -> DataFrame:
    return df.select(
        *_label_columns(check),
        sum_or_zero(check.published_column).cast("double").alias("published_total")
    )
