"""Tests that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetledger.analytics import approximate, queries
from fleetledger.sources.tables import read_rentals
from tests.helpers import assert_rows_equal, collect_sorted_rows, run_sql

on_all_tables = pytest.mark.parametrize("tables", ["large", "awkward", "empty"])


@on_all_tables
def test_vehicle_estimates_are_within_five_percent(spark, folders, tables):
    exact = run_sql(
        folders[tables],
        "SELECT pickup_location, count(rental_id), count(DISTINCT vehicle_id) FROM rental_transactions "
        "WHERE pickup_location IS NOT NULL GROUP BY ALL",
    )
    approx_df = queries.approx_unique_vehicles_per_location(spark, folders[tables])
    for (*actual, estimate), (*expected, exact_count) in zip(
        collect_sorted_rows(approx_df), collect_sorted_rows(exact), strict=True
    ):
        assert actual == expected
        assert abs(estimate - exact_count) <= 0.05 * exact_count


@on_all_tables
def test_user_estimates_are_within_five_percent_at_every_grain(spark, folders, tables):
    exact = run_sql(
        folders[tables],
        """
        SELECT grain, label, count(*), count(DISTINCT user_id) FROM (
            SELECT user_id, strftime(rental_start_time, '%Y-%m-%d') AS day,
                unnest(['day', 'month', 'year', 'all']) AS grain, unnest([day, day[:7], day[:4], 'all']) AS label
            FROM rental_transactions WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL
        ) GROUP BY ALL
        """,
    )
    approx_df = queries.approx_active_users_rollup(spark, folders[tables])
    for (*actual, estimate), (*expected, exact_count) in zip(
        collect_sorted_rows(approx_df), collect_sorted_rows(exact), strict=True
    ):
        assert actual == expected
        assert abs(estimate - exact_count) <= 0.05 * exact_count


@on_all_tables
def test_duration_quantiles_are_within_rank_error_bound(spark, folders, tables):
    exact = run_sql(
        folders[tables],
        """
        SELECT nullif(lower(trim(vehicle_type)), ''), list(hours) FROM (
            SELECT *, (floor(epoch(rental_end_time)) - floor(epoch(rental_start_time))) / 3600 AS hours
            FROM rental_transactions LEFT JOIN (SELECT DISTINCT * FROM vehicles) USING (vehicle_id)
        ) WHERE hours > 0 GROUP BY ALL
        """,
    )
    approx_df = queries.approx_duration_quantiles(spark, folders[tables])
    for (vehicle_type, count, *quantiles), (expected_type, hours) in zip(
        collect_sorted_rows(approx_df), collect_sorted_rows(exact), strict=True
    ):
        assert (vehicle_type, count) == (expected_type, len(hours))
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in hours
            assert np.less(hours, estimate).sum() <= (probability + 0.002) * count + 1
            assert (
                np.less_equal(hours, estimate).sum()
                >= (probability - 0.002) * count - 1
            )


def assert_frequent_users(actual_rows, exact_counts):
    total = sum(exact_counts.values())
    assert {
        user_id for user_id, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in actual_rows}
    for user_id, estimate, reported_total in actual_rows:
        assert reported_total == total
        assert exact_counts[user_id] >= 0.001 * total
        assert abs(estimate - exact_counts[user_id]) <= 0.0005 * total


@on_all_tables
def test_finds_all_frequent_users(spark, folders, tables):
    sql = "SELECT user_id, count(*) FROM rental_transactions WHERE user_id IS NOT NULL GROUP BY ALL"
    actual_rows = collect_sorted_rows(
        queries.approx_frequent_users(spark, folders[tables])
    )
    assert_frequent_users(
        actual_rows, dict(collect_sorted_rows(run_sql(folders[tables], sql)))
    )


def test_finds_frequent_users_when_every_partial_sketch_overflows(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 3 == 1, -2 - row_id % 480)
        .otherwise(row_id)
    )
    rentals_df = spark.range(0, 600_000, numPartitions=5).select(
        user_id.alias("user_id")
    )
    actual_rows = collect_sorted_rows(approximate.approx_frequent_users(rentals_df))
    assert len(actual_rows) == 161
    assert_frequent_users(
        actual_rows, dict(collect_sorted_rows(rentals_df.groupBy("user_id").count()))
    )


@on_all_tables
def test_audit_sample_is_stratified_uniform_and_weighted(spark, folders, tables):
    population_pdf = run_sql(
        folders[tables],
        "SELECT DISTINCT pickup_location, rental_id FROM rental_transactions "
        "WHERE pickup_location IS NOT NULL AND rental_id IS NOT NULL",
    ).to_pandas()
    stratum_sizes = population_pdf.groupby("pickup_location").size()
    population_pdf["rank"] = population_pdf.groupby("pickup_location")[
        "rental_id"
    ].rank()
    sample_pdf = (
        queries.location_audit_sample(spark, folders[tables])
        .toPandas()
        .merge(population_pdf, validate="one_to_one")
    )

    by_location = sample_pdf.groupby("pickup_location")
    assert by_location.size().to_dict() == stratum_sizes.clip(upper=20).to_dict()
    assert by_location["population"].max().to_dict() == stratum_sizes.to_dict()
    assert by_location["weight"].sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    if len(sample_pdf):
        assert abs(
            ((sample_pdf["rank"] - 0.5) / sample_pdf["population"]).mean() - 0.5
        ) <= 1.5 / np.sqrt(len(sample_pdf))


def test_audit_sample_depends_on_seed_but_not_on_row_order_or_duplicates(
    spark, folders
):
    rentals_df = read_rentals(spark, folders["sample"])
    sample = collect_sorted_rows(approximate.audit_sample(rentals_df))
    assert_rows_equal(
        approximate.audit_sample(
            rentals_df.union(rentals_df.where("user_id % 2 = 0")).repartition(7)
        ),
        sample,
    )
    assert collect_sorted_rows(approximate.audit_sample(rentals_df, seed=1)) != sample
