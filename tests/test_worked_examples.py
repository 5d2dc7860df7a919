"""Tests for null handling, ties and boundary conditions in individual queries, with hand-calculated results."""

from datetime import date, timedelta

import pytest

from fleetledger.registry import all_queries
from tests.helpers import (
    assert_rows_equal,
    at,
    correction,
    rental,
    upload,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, rentals=(), **tables):
        return all_queries()[name](
            spark, write_tables(tmp_path, rental_transactions=rentals, **tables)
        )

    return run_query


def rental_between(start: str, end: str, **fields) -> dict:
    """Build a May 2024 rental. `start` and `end` are days of the month, each with an optional time."""
    return rental(
        rental_start_time=f"2024-05-{start}", rental_end_time=f"2024-05-{end}", **fields
    )


def test_duration_by_vehicle_type(run):
    types = [
        (1, " SUV "),
        (1, " SUV "),
        (2, "suv"),
        (3, ""),
        (4, "van"),
        (5, "never rented"),
    ]
    rentals = [
        rental_between("01 08:00:00.9", "01 11:00:00.1"),
        rental_between("01 08:00", "01 07:00", vehicle_id=2, rental_id=None),
        *(rental(vehicle_id=vehicle_id) for vehicle_id in (3, 99, None)),
        rental(vehicle_id=4, rental_end_time=None),
    ]
    result_df = run(
        "duration_by_vehicle_type",
        rentals,
        vehicles=[{"vehicle_id": v, "vehicle_type": t} for v, t in types],
    )
    assert_rows_equal(
        result_df, [("suv", 1, 2.0, 1.0), (None, 3, 6.0, 2.0), ("van", 1, None, None)]
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([30.0, 0.0, -6.0, None], (3, 3, 24.0, 8.0, 30.0, -6.0)),
        ([None], (0, 0, None, None, None, None)),
    ],
)
def test_avg_transaction_value(run, amounts, expected):
    rentals = [
        rental(rental_id=1 if index else None, total_amount=amount)
        for index, amount in enumerate(amounts)
    ]
    assert_rows_equal(run("avg_transaction_value", rentals), [expected])


def test_transactions_per_user_day(run):
    rentals = [
        rental(),
        rental_between("01 23:59:59.999999", "03"),
        rental_between("02", "03", rental_id=None),
    ]
    assert_rows_equal(
        run(
            "transactions_per_user_day",
            [*rentals, rental(user_id=None), rental(rental_start_time=None)],
        ),
        [
            (1, "2024-05-01", 2),
            (1, "2024-05-02", 0),
            (None, "2024-05-01", 1),
            (1, None, 1),
        ],
    )


def test_null_report(run):
    users = [
        {"user_id": user_id, "phone": phone}
        for user_id, phone in enumerate([None, "", "  ", "\t", "n/a"])
    ]
    report_df = run(
        "null_report", [rental(), *[rental(total_amount=None)] * 3], users=users
    )
    assert_rows_equal(
        report_df.filter("column_name IN ('phone', 'total_amount', 'brand')"),
        [
            ("users", "phone", 5, 1, 2, 0.6),
            ("rental_transactions", "total_amount", 4, 3, 0, 0.75),
            ("vehicles", "brand", 0, 0, 0, None),
        ],
    )


def test_timestamp_check(run):
    # The invalid timestamps are synthetic test data.
    timestamps = [
        (" 2024-02-29T08:00:00 ", "2024-02-29 08:00:00.000000"),
        ("2024-02-29 08:00:00.000001", "2024-02-29 08:00:00"),
        (" ", "2023-02-29 08:00:00"),
        ("2024-05-01", None),
        ("2024-05-01 24:00:00", "2024-05-01 08:00:00.1234567"),
    ]
    uploads = [
        upload(n, rental_start_time=start, rental_end_time=end)
        for n, (start, end) in enumerate(timestamps)
    ]
    assert_rows_equal(
        run("timestamp_check", rental_uploads=uploads),
        [(date(2024, 5, 6), 5, 1, 2, 1, 2, 1, 4)],
    )


def test_user_rfm_scores(run):
    rentals = [
        rental_between("01", "02", total_amount=0.1),
        rental_between("09", "10", total_amount=0.2),
        rental_between("09 23:00", "10", user_id=2, total_amount=0.3),
        rental_between("04", "05", user_id=3, rental_id=None, total_amount=None),
        rental_between("30", "31", user_id=None),
        rental(user_id=4, rental_start_time=None),
    ]
    expected = [
        (1, 0, 2, 0.3, 2, 4, 2),
        (2, 0, 1, 0.3, 2, 2, 2),
        (3, 5, 0, 0.0, 1, 1, 1),
    ]
    assert_rows_equal(run("user_rfm_scores", rentals), expected)


def test_demand_spike_days(run):
    pickups_by_day = {
        0: 3,
        7: 3,
        14: 3,
        21: 3,
        28: 1,
        55: 9,
        56: 6,
        57: 2,
        58: 3,
        63: 5,
    }
    start_times = [
        at("2024-01-01") + timedelta(days)
        for days, count in pickups_by_day.items()
        for _ in range(count)
    ]
    result_df = run(
        "demand_spike_days",
        [rental(rental_id=None, rental_start_time=start) for start in start_times],
    )
    assert_rows_equal(
        result_df, [(1, "2024-02-26", 6, 2.0, 60.0), (1, "2024-02-28", 3, 0.0, 30.0)]
    )


def test_vehicle_turnaround(run):
    first_rental = rental_between("01 08:00", "01 10:00", dropoff_location=2)
    rentals = [
        first_rental,
        first_rental | {"rental_id": 2},
        rental_between("01 09:00", "01 12:00", pickup_location=2, dropoff_location=2),
        rental_between("01 13:00", "01 13:00"),
        rental_between("01 14:00", "01 15:00", dropoff_location=None),
        rental_between("01 17:00", "01 18:00", pickup_location=3),
    ]
    assert_rows_equal(run("vehicle_turnaround", rentals), [(2, 2, 2.5, 5.0, 1)])


def test_revenue_accrual_by_day(run):
    rentals = [
        rental_between("01 18:00", "03", total_amount=300.0),
        *[
            rental_between(
                "02 01:00", "02 02:00", pickup_location=None, total_amount=-5.0
            )
        ]
        * 2,
        rental_between("02", "02"),
        rental(total_amount=None),
    ]
    may_1, may_2 = date(2024, 5, 1), date(2024, 5, 2)
    expected = [
        (1, may_1, 1, 6.0, 60.0),
        (1, may_2, 1, 24.0, 240.0),
        (None, may_2, 2, 2.0, -10.0),
    ]
    assert_rows_equal(run("revenue_accrual_by_day", rentals), expected)


def test_restated_daily_revenue(run):
    rentals = [
        rental(),
        rental(),
        rental_between("03", "04", rental_id=2),
        rental_between("05", "06", rental_id=3),
    ]
    corrections = [
        correction(1, "2024-06-01", "delete"),
        *[
            correction(
                2, "2024-06-01", rental_start_time="2024-05-02", total_amount=None
            )
        ]
        * 2,
        correction(3, "2024-05-31", "delete"),
        correction(
            4,
            "2024-06-01",
            rental_id=2,
            rental_start_time="2024-05-03",
            total_amount=10.004,
        ),
        correction(
            5,
            "2024-06-01",
            rental_id=3,
            rental_start_time="2024-05-05",
            total_amount=10.01,
        ),
    ]
    assert_rows_equal(
        run("restated_daily_revenue", rentals, rental_corrections=corrections),
        [
            ("2024-05-01", 2, 0, 20.0, 0.0),
            ("2024-05-02", 0, 1, 0.0, 0.0),
            ("2024-05-05", 1, 1, 10.0, 10.01),
        ],
    )


def test_linked_account_groups(run):
    # The contact details are synthetic test data.
    contact_details = [
        {"email": " A@example.org", "phone": "n/a"},
        {"email": "a@EXAMPLE.org", "phone": "+1 (555) 0100"},
        {"phone": "15550100"},
        {"email": "", "phone": "n/a", "licence_number": "15550100"},
        {"email": " "},
    ]
    users = [
        {"user_id": user_id} | fields
        for user_id, fields in enumerate(contact_details, start=1)
    ]
    result_df = run(
        "linked_account_groups",
        [rental(), rental(), rental(user_id=3), rental(user_id=9)],
        users=users,
    )
    assert_rows_equal(
        result_df,
        [
            *((user_id, 1, 3, 30.0) for user_id in (1, 2, 3)),
            (4, 4, 1, 0.0),
            (5, 5, 1, 0.0),
        ],
    )


def test_fleet_drift_shares(run):
    """Vans leave location 1 on half their trips and stay at location 2. Unknown vehicles cycle through locations 1-3."""
    van_trips = [rental(), rental(dropoff_location=2), rental(dropoff_location=None)]
    unknown_trips = [
        rental(vehicle_id=9, pickup_location=a, dropoff_location=b)
        for a, b in [(1, 2), (1, 2), (2, 3), (3, 1)]
    ]
    result_df = run(
        "fleet_drift_shares",
        [*van_trips, *unknown_trips],
        vehicles=[{"vehicle_id": 1, "vehicle_type": "Van"}],
    )
    unknown_type_shares = [
        (None, 1, 0.5, 0.25),
        (None, 2, 0.25, 0.25),
        (None, 3, 0.25, 0.5),
    ]
    assert_rows_equal(
        result_df,
        [("van", 1, 1.0, 0.5**20), ("van", 2, 0.0, 1 - 0.5**20), *unknown_type_shares],
    )


def test_location_price_index(run):
    """Location 2 charges 4x location 1's price for the same vehicle. Location 3 just has a more expensive vehicle."""
    prices = [
        (1, 1, 1.0),
        (1, 2, 4.0),
        (2, 3, 128.0),
        (2, 3, 0.0),
        (None, 3, 9.0),
        (2, None, 9.0),
    ]
    rentals = [
        rental(vehicle_id=vehicle, pickup_location=location, total_amount=price)
        for vehicle, location, price in prices
    ]
    result_df = run(
        "location_price_index",
        [*rentals, rental_between("01 08:00:00.1", "01 08:00:00.9")],
    )
    assert_rows_equal(
        result_df, [(1, 1, 0.125, 0.5), (2, 1, 0.5, 2.0), (3, 1, 16.0, 1.0)]
    )


def test_service_yield_by_month(run):
    service_day_ranges = [
        (1, 1, 11),
        (1, 5, 8),
        (1, 20, 20),
        (1, None, 25),
        (2, 30, None),
    ]
    periods = [
        {
            "vehicle_id": v,
            "in_service_date": a and date(2024, 5, a),
            "out_of_service_date": b and date(2024, 5, b),
        }
        for v, a, b in service_day_ranges
    ]
    rentals = [
        rental_between("10 23:59", "12", total_amount=60.0),
        rental_between("11", "12"),
        rental(vehicle_id=None),
    ]
    result_df = run("service_yield_by_month", rentals, vehicle_service_periods=periods)
    assert_rows_equal(result_df, [(None, "2024-05", 12, 60.0, 10.0, 5.0)])
