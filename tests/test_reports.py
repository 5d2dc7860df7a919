"""Boundary condition tests for the reports, using examples small enough to verify by hand."""

from fleetledger.analytics import demand, fleet, revenue
from fleetledger.plans.corrections import resolve_current_rentals
from tests.helpers import assert_rows_equal, at, correction, frame, rental


def make_rentals_from_periods(spark, *periods):
    """Build one rental per (start, end) period, with IDs from 1 and the same vehicle and pickup location."""
    rows = (
        rental(rental_start_time=start, rental_end_time=end) for start, end in periods
    )
    return frame(
        spark,
        (row | {"rental_id": rental_id} for rental_id, row in enumerate(rows, start=1)),
    )


def test_peak_concurrent_rentals_detects_subsecond_peak(spark):
    rentals_df = make_rentals_from_periods(
        spark,
        ("2024-05-01 06:00", "2024-05-02"),
        ("2024-05-01 08:10", "2024-05-01 08:20:00.5"),
        ("2024-05-01 08:20:00.25", "2024-05-01 08:20:00.75"),
        ("2024-05-01 08:20:00.5", "2024-05-01 08:30"),
    )
    assert_rows_equal(
        demand.peak_concurrent_rentals(rentals_df),
        [(1, 3, at("2024-05-01 08:20:00.25"))],
    )


def test_monthly_utilization_does_not_double_count_nested_or_duplicate_rentals(spark):
    february = ("2024-02-01", "2024-03-01")
    rentals_df = make_rentals_from_periods(
        spark,
        february,
        february,
        ("2024-02-10", "2024-02-11"),
        ("2024-01-31", "2024-02-02"),
    )
    assert_rows_equal(
        fleet.monthly_utilization(rentals_df),
        [(1, "2024-01", 24.0, 1 / 31), (1, "2024-02", 696.0, 1.0)],
    )


def test_double_bookings_include_nested_but_not_adjacent_rentals(spark):
    day_ranges = [(1, 9), (2, 3), (5, 6), (9, 10)]
    rentals_df = make_rentals_from_periods(
        spark,
        *((f"2024-05-{start:02}", f"2024-05-{end:02}") for start, end in day_ranges),
    )
    assert_rows_equal(
        fleet.double_bookings(rentals_df),
        [
            (1, 1, 2, at("2024-05-02"), at("2024-05-03")),
            (1, 1, 3, at("2024-05-05"), at("2024-05-06")),
        ],
    )


def test_revenue_bridge_effects_sum_to_revenue_change(spark):
    next_year = rental(
        rental_start_time="2025-05-01 08:00",
        rental_end_time="2025-05-01 11:00",
        total_amount=18.0,
    )
    bridge_df = revenue.revenue_bridge(frame(spark, [rental(), next_year, next_year]))
    assert_rows_equal(bridge_df, [(1, 2025, 10.0, 36.0, 10.0, 10.0, 6.0)])


def test_correction_takes_precedence_over_later_rental_record(spark):
    resent_rental = rental(rental_id=3, total_amount=30.0, received_at="2024-06-01")
    rentals_df = frame(
        spark,
        [
            *(rental(rental_id=rental_id) for rental_id in (1, 2, 3, None, None)),
            resent_rental,
        ],
    )
    corrections = [
        correction(1, "2024-01-01", total_amount=5.0),
        correction(2, "2024-06-01", "delete", rental_id=2),
    ]
    current_df = resolve_current_rentals(
        rentals_df, frame(spark, corrections, "rental_corrections")
    )
    assert_rows_equal(
        current_df.select("rental_id", "total_amount"),
        [(1, 5.0), (3, 30.0), (None, 10.0), (None, 10.0)],
    )
