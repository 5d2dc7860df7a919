"""Tests for physical plans: scan and shuffle counts, column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from fleetledger.analytics import fleet
from fleetledger.registry import all_queries
from fleetledger.session import sql_settings


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain_query(name: str) -> str:
        with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            all_queries()[name](spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("revenue_per_location", "pickup_location total_amount"),
        (
            "location_kpis",
            "rental_id vehicle_id pickup_location rental_start_time rental_end_time total_amount",
        ),
        ("daily_kpis", "rental_id rental_start_time total_amount"),
        ("user_metrics", "user_id rental_start_time rental_end_time total_amount"),
        ("kpi_distinct_counts", "user_id rental_start_time"),
    ],
)
def test_kpis_use_single_column_pruned_scan_and_no_join(plan_of, name, columns):
    plan = plan_of(name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert "Join" not in plan and "Python" not in plan


def test_filters_are_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_of("weekday_hour_demand")
    )
    assert pushed_filters == "IsNotNull(pickup_location), IsNotNull(rental_start_time)"


def test_timelines_without_skewed_keys_use_one_scan_and_one_shuffle(plan_of):
    plan = plan_of("vehicle_monthly_utilization")
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize(("threshold", "broadcast"), [("10MB", True), ("100b", False)])
def test_table_is_broadcast_only_below_threshold(spark, plan_of, threshold, broadcast):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert ("Broadcast" in plan_of("approx_duration_quantiles")) == broadcast


def test_type_inference_splits_each_line_once(plan_of):
    assert plan_of("csv_type_inference").count("regexp_extract_all") == 1


def make_overlapping_rentals(spark, num_rentals: int):
    """Return rentals for a single vehicle that all overlap one another."""
    return spark.range(num_rentals).selectExpr(
        "id AS rental_id",
        *(
            f"1L AS {name}"
            for name in ("vehicle_id", "pickup_location", "dropoff_location")
        ),
        "CAST(timestamp_seconds(id) AS TIMESTAMP_NTZ) AS rental_start_time",
        "TIMESTAMP_NTZ '2024-01-01' AS rental_end_time",
    )


def test_double_booking_pairs_for_one_vehicle_are_distributed_across_tasks(spark):
    partition_counts = (
        fleet.double_bookings(make_overlapping_rentals(spark, 2_000))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    pair_counts = [row["count"] for row in partition_counts]
    assert sum(pair_counts) == 2_000 * 1_999 // 2
    assert max(pair_counts) <= 2 * sum(pair_counts) / 8


def test_skewed_vehicle_timeline_uses_at_most_three_scans(spark, at_large_scale):
    rows_read = spark.sparkContext.accumulator(0)
    rentals = make_overlapping_rentals(spark, 2_000)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert fleet.turnaround(
        rentals.mapInArrow(count_rows_read, rentals.schema)
    ).collect() == [(1, 1_999, 0.0, 0.0, 0)]
    assert rows_read.value <= 3 * 2_000
