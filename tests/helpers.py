"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetledger.operators.skew import ROWS_PER_TASK_SETTING
from fleetledger.sources.schemas import SCHEMAS

# Disable automatic broadcast joins and treat any key with a few dozen rows as skewed.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_SETTING: "25",
}

at = datetime.fromisoformat


def rental(**fields) -> dict:
    """Build a default two-hour rental with the given field overrides. Timestamps may be ISO strings."""
    defaults = {
        "rental_id": 1,
        "user_id": 1,
        "vehicle_id": 1,
        "pickup_location": 1,
        "dropoff_location": 1,
        "rental_start_time": "2024-05-01 08:00",
        "rental_end_time": "2024-05-01 10:00",
        "total_amount": 10.0,
        "received_at": "2024-05-01 11:00",
    }
    timestamp_fields = (
        "rental_start_time",
        "rental_end_time",
        "received_at",
        "changed_at",
    )
    return {
        k: at(v) if k in timestamp_fields and isinstance(v, str) else v
        for k, v in (defaults | fields).items()
    }


def correction(
    correction_id: int, changed_at: str, change_type: str = "upsert", **fields
) -> dict:
    return rental(
        correction_id=correction_id,
        changed_at=changed_at,
        change_type=change_type,
        **fields,
    )


def upload(row_id: int, **fields) -> dict:
    """Build a valid upload row with the given field overrides."""
    raw_fields = {name: str(value) for name, value in rental().items()}
    return (
        {"row_id": row_id, "upload_date": at("2024-05-06").date()} | raw_fields | fields
    )


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def frame(
    spark: SparkSession, rows: Iterable[Mapping], table: str = "rental_transactions"
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), SCHEMAS[table])


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that every scan adds the number of rows it reads to ``rows_read``."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples, in a sort order that tolerates small floating-point differences."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = (
        zip(*(column.to_pylist() for column in result.columns))
        if isinstance(result, pa.Table)
        else result
    )

    def sort_key(row: tuple) -> list:
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key + [
            (1, round(value, 6)) if isinstance(value, float) else (0,) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable[Sequence],
    expected: DataFrame | pa.Table | Iterable[Sequence],
):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def get_data_file_mtimes(data_dir: str | Path) -> dict[Path, int]:
    """Return the modification time of every data file under ``data_dir``."""
    return {path: path.stat().st_mtime_ns for path in Path(data_dir).rglob("part-*")}


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def stop(*args, **kwargs):
    raise SimulatedCrash("stopped on purpose")
