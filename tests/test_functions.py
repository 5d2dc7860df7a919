"""Tests for column expressions on hand-picked values. The malformed strings are synthetic test data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from fleetledger.functions import times
from fleetledger.functions.csv_lines import parse_header, split_fields, unquote
from fleetledger.functions.fields import is_missing, parse_field
from fleetledger.functions.geo import great_circle_km
from fleetledger.functions.money import cents
from fleetledger.session import sql_settings
from tests.helpers import at, frame, rental


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate the expression on each value of column ``x`` and return a value-to-result mapping."""
    rows = (
        spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        .select(expression)
        .collect()
    )
    return {value: row[0] for value, row in zip(values, rows)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_duration_truncates_timestamps_to_seconds_in_any_time_zone(spark, zone):
    cases = {
        ("2024-05-01 08:00:00.9", "2024-05-01 08:00:01.1"): 1,
        ("2024-05-01 08:00:00.1", "2024-05-01 08:00:00.9"): 0,
        ("2024-05-01 09:00", "2024-05-01 08:00"): -3600,
        ("2024-03-10 00:00", "2024-03-10 02:30"): 9000,
        ("1969-12-31 23:59:58.5", "1970-01-01 00:00:00.5"): 2,
        ("2024-05-01 08:00", None): None,
    }
    rentals_df = frame(
        spark,
        [rental(rental_start_time=start, rental_end_time=end) for start, end in cases],
    )
    with sql_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert [
            row[0] for row in rentals_df.select(times.duration_seconds()).collect()
        ] == list(cases.values())


def test_epoch_micros_is_exact_across_full_timestamp_range(spark):
    timestamps = list(
        map(
            at,
            [
                "0001-01-02 00:00:00.000001",
                "1969-12-31 23:59:59.5",
                "9999-12-30 23:59:59.999999",
            ],
        )
    )
    rentals_df = frame(spark, [rental(received_at=ts) for ts in timestamps])
    micros = times.epoch_micros("received_at")
    actual = rentals_df.select(
        micros, times.period_number(micros, times.MICROS_PER_DAY)
    ).toArrow()
    assert actual[0].to_pylist() == [
        (ts - at("1970-01-01")) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert actual[1].to_pylist() == [(ts - at("1970-01-01")).days for ts in timestamps]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            LongType(),
            {" 007 ": 7, "9" * 18: 10**18 - 1},
            ["9" * 19, "-1", "+1", "1.0", "１", "1\n", "\t1", "", None],
        ),
        (
            DoubleType(),
            {"-0.50": -0.5, " 12 ": 12.0},
            ["12.", ".5", "1e3", "NaN", "Infinity", "1,5", "5 €", "1d"],
        ),
        (
            TimestampNTZType(),
            {
                "2024-02-29T23:59:59.5": at("2024-02-29 23:59:59.5"),
                " 2024-05-01 08:00:00": at("2024-05-01 08:00"),
            },
            [
                "2025-02-29 08:00:00",
                "2024-05-01 24:00:00",
                "2024-05-01",
                "2024",
                "2024-05-01 08:00:00Z",
                "now",
            ],
        ),
    ],
)
def test_parse_field_accepts_only_supported_formats(
    spark, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate(spark, parse_field("x", data_type), expected) == expected


def test_only_null_empty_and_spaces_are_missing(spark):
    expected = {None: True, "": True, "   ": True, "\t": False, "NULL": False}
    assert evaluate(spark, is_missing("x"), expected) == expected


def test_split_fields_follows_csv_quoting_rules(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"",x': ["", "x"],
        '"' + 'x""' * 100_000 + '"': ['x"' * 100_000],
        '"open,b': None,
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",c': None,
    }
    assert (
        evaluate(spark, F.transform(split_fields(F.col("x")), unquote), expected)
        == expected
    )


def test_header_names_are_lowercased_and_trimmed(spark):
    assert evaluate(spark, parse_header(F.col("x")), [" A ,b,"]) == {
        " A ,b,": ["a", "b", ""]
    }


def test_cents_rounds_away_floating_point_error(spark):
    assert set(evaluate(spark, cents("x"), [0.1 + 0.2, 0.3], "double").values()) == {
        30.0
    }


def test_great_circle_distance_from_identical_to_antipodal_points(spark):
    origin = F.struct(F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"))
    expected = {
        (0.0, 0.0): 0.0,
        (90.0, 5.0): 10007.543398,
        (0.0, 180.0): 20015.086796,
        (None, 1.0): None,
    }
    actual = evaluate(
        spark,
        great_circle_km(origin, F.col("x")),
        expected,
        "struct<latitude:double,longitude:double>",
    )
    assert actual == pytest.approx(expected)
