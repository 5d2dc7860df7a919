"""Completeness checks for missing values and referential integrity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import quote_identifier


def null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and blank values in every column of the given tables, scanning each table once."""
    counts = reduce(
        DataFrame.unionByName,
        (_count_missing_values(name, df) for name, df in tables.items()),
    )
    return counts.withColumn(
        "missing_share",
        F.try_divide(F.col("null_count") + F.col("blank_count"), "row_count"),
    )


def _count_missing_values(table_name: str, df: DataFrame) -> DataFrame:
    def build_counts(name: str, dtype: str) -> Column:
        nulls = f"count(*) - count({quote_identifier(name)})"
        blanks = (
            f"count_if(trim({quote_identifier(name)}) = '')"
            if dtype == "string"
            else "0L"
        )
        return F.expr(
            f"struct(count(*) AS row_count, {nulls} AS null_count, {blanks} AS blank_count)"
        )

    by_column = F.create_map(
        *(
            expr
            for name, dtype in df.dtypes
            for expr in (F.lit(name), build_counts(name, dtype))
        )
    )
    return (
        df.agg(by_column.alias("columns"))
        .select(F.lit(table_name).alias("table_name"), F.explode("columns"))
        .selectExpr("table_name", "key AS column_name", "value.*")
    )


def orphan_report(
    rentals: DataFrame, users: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Report rental foreign keys that are missing from the dimension tables, with the affected rows and revenue.

    All four foreign keys are checked in one scan, and rentals are aggregated to one row per key before the join.
    """
    dimension_ids = {
        "user_id": users.select("user_id"),
        "vehicle_id": vehicles.select("vehicle_id"),
        "pickup_location": locations.select("location_id"),
        "dropoff_location": locations.select("location_id"),
    }
    valid_ids = reduce(
        DataFrame.unionByName,
        (
            ids.toDF("missing_id").withColumn("column_name", F.lit(name))
            for name, ids in dimension_ids.items()
        ),
    )
    return (
        rentals.unpivot(
            ["total_amount", "received_at"],
            list(dimension_ids),
            "column_name",
            "missing_id",
        )
        .filter(F.col("missing_id").isNotNull())
        .groupBy("column_name", "missing_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("total_amount").alias("revenue"),
            F.min("received_at").alias("first_received"),
        )
        .join(valid_ids, ["column_name", "missing_id"], "left_anti")
    )
