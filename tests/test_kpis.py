"""Tests for the business rules of the published KPI tables, using examples small enough to check by hand."""

import pytest
from pyspark.sql import functions as F

from fleetledger.kpis.daily import daily_kpis, day_figures
from fleetledger.kpis.locations import location_figures, location_kpis
from fleetledger.kpis.users import (
    build_daily_and_user_tables,
    user_day_coverage,
    user_day_kpis,
    user_figures,
    user_metrics,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import assert_rows_equal, frame, rental


@pytest.fixture(scope="module")
def rentals(spark):
    return frame(
        spark,
        [
            rental(total_amount=10.0),
            rental(
                rental_id=None,
                vehicle_id=None,
                total_amount=30.0,
                rental_end_time="2024-05-01 08:30",
            ),
            rental(
                pickup_location=2, user_id=2, total_amount=None, rental_end_time=None
            ),
            rental(pickup_location=None, user_id=None, total_amount=-5.0),
            rental(pickup_location=None, total_amount=500.0, rental_start_time=None),
        ],
    )


def test_null_location_reports_only_revenue(rentals):
    assert_rows_equal(
        location_kpis(rentals),
        [
            (1, 40.0, 1, 20.0, 30.0, 10.0, 1, 40.0, 2.5),
            (2, None, 1, None, None, None, 1, None, None),
            (None, 495.0, None, None, None, None, None, None, None),
        ],
    )


def test_null_start_time_is_excluded_from_daily_totals_but_included_in_min_max(rentals):
    assert_rows_equal(daily_kpis(rentals), [("2024-05-01", 3, 35.0, 500.0, -5.0)])


def test_user_metrics_report_duration_in_seconds_and_include_null_user(rentals):
    assert_rows_equal(
        user_metrics(rentals),
        [(1, 540.0, 4500.0), (2, None, None), (None, -5.0, 7200.0)],
    )


def test_single_scan_build_matches_separate_daily_and_user_tables(rentals):
    daily, users = build_daily_and_user_tables(rentals)
    assert_rows_equal(daily, daily_kpis(rentals))
    assert_rows_equal(users, user_metrics(rentals))


def test_user_day_kpis_drop_null_keys_but_aggregate_their_rentals(rentals):
    assert_rows_equal(
        user_day_kpis(rentals),
        [
            (1, "2024-05-01", 1, 35.0, 500.0, 10.0, 180.0, 540.0, 4500.0),
            (2, "2024-05-01", 1, 35.0, None, None, None, None, None),
        ],
    )
    assert_rows_equal(user_day_coverage(rentals), [(1, 2)])


@pytest.mark.parametrize("figures", [location_figures, day_figures, user_figures])
def test_grouped_metrics_sum_to_source_totals(spark, figures):
    rows = generate_edge_case_tables(seed=1)["rental_transactions"]
    source_totals = (
        sum(row["rental_id"] is not None for row in rows),
        sum(row["total_amount"] or 0.0 for row in rows),
    )
    assert_rows_equal(
        figures(frame(spark, rows)).agg(
            F.sum("total_transactions"), F.sum("total_revenue")
        ),
        [source_totals],
    )
