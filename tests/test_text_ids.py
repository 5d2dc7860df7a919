"""Check that streams and stored tables give the same results for CSV with string IDs and Parquet with numeric IDs."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.cli import STREAMS
from fleetledger.plans.corrections import CorrectedRentals
from fleetledger.registry import all_queries
from fleetledger.sources.formats import overwrite
from fleetledger.sources.schemas import ID_FIELDS, SCHEMAS
from fleetledger.sources.tables import Delivery
from tests.helpers import assert_rows_equal, correction, frame, rental
from tests.test_cli import MALFORMED_LINES, VALID_LINE, run

TABLES = {
    "rental_transactions": [
        rental(),
        rental(rental_id=2, user_id=2, vehicle_id=None, pickup_location=2),
        rental(),
        rental(
            rental_id=3, rental_start_time="2024-05-02 08:00", received_at="2024-06-01"
        ),
    ],
    "rental_corrections": [
        correction(1, "2024-05-20", rental_id=2, total_amount=7.0),
        correction(2, "2024-06-02", "delete", rental_id=3),
        correction(3, "2024-05-21", rental_id=2, total_amount=8.0),
    ],
    "locations": [{"location_id": 1, "region_name": "north"}],
}


def with_text_ids(df: DataFrame) -> DataFrame:
    """Convert ID columns to strings that would break an SQL statement if interpolated without escaping."""
    return df.withColumns(
        {
            name: F.concat(F.lit("d'é\\"), name)
            for name in df.columns
            if name in ID_FIELDS
        }
    )


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> tuple[str, Delivery]:
    folder = str(tmp_path_factory.mktemp("both"))
    for table, rows in TABLES.items():
        overwrite(frame(spark, rows, table), f"{folder}/{table}.parquet")
        overwrite(
            with_text_ids(frame(spark, rows, table)), f"{folder}/{table}.csv", "csv"
        )
    return folder, Delivery(folder, "csv", text_ids=True)


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name not in ("validate", "daily-kpis")]
)
def test_stream_results_match_for_text_and_numeric_ids_after_restart(
    spark, sources, tmp_path, name
):
    inboxes = f"{tmp_path}/numbers", Delivery(f"{tmp_path}/text", "csv", text_ids=True)
    numeric_id_job, text_id_job = (
        STREAMS[name](
            spark,
            inbox,
            f"{tmp_path}/out_{index}",
            *([master_source] if name == "return-windows" else []),
        )
        for index, (inbox, master_source) in enumerate(zip(inboxes, sources))
    )
    for offset in (0, 2):
        for table in text_id_job.inputs:
            batch_df = frame(spark, TABLES[table][offset : offset + 2], table)
            overwrite(batch_df, f"{numeric_id_job.inbox.folder}/{table}/{offset}")
            overwrite(
                with_text_ids(batch_df),
                f"{text_id_job.inbox.folder}/{table}/{offset}",
                "csv",
            )
        text_id_job.run()
    numeric_id_job.run()
    assert not text_id_job.result().isEmpty()
    assert_rows_equal(text_id_job.result(), with_text_ids(numeric_id_job.result()))


@pytest.mark.parametrize(
    "name",
    [
        "merge_rental_corrections",
        "late_rows_partition_overwrite",
        "incremental_location_kpis",
        "stream_user_sessions",
    ],
)
def test_table_writing_query_results_match_for_text_and_numeric_ids(
    spark, sources, name
):
    numeric_id_df, text_id_df = (
        all_queries()[name](spark, source) for source in sources
    )
    assert not text_id_df.isEmpty()
    assert_rows_equal(text_id_df, with_text_ids(numeric_id_df))


def test_merge_corrections_command_is_idempotent(spark, sources, tmp_path):
    for _ in range(2):
        assert (
            run(
                "merge-corrections --input-format csv --text-ids",
                sources[0],
                tmp_path / "out",
            )
            == 0
        )
    merged_df = CorrectedRentals(spark, str(tmp_path / "out"), id_type="string").read()
    assert_rows_equal(
        merged_df.select("rental_id", "total_amount"),
        [("d'é\\1", 10.0), ("d'é\\1", 10.0), ("d'é\\2", 8.0)],
    )


@pytest.mark.parametrize("fault", [None, *MALFORMED_LINES])
def test_malformed_csv_line_fails_stream_before_writing_output(
    spark, tmp_path: Path, fault
):
    lines = [
        ",".join(SCHEMAS["rental_transactions"].names),
        VALID_LINE,
        MALFORMED_LINES.get(fault, VALID_LINE),
    ]
    (tmp_path / "rental_transactions").mkdir()
    (tmp_path / "rental_transactions" / "a.csv").write_text("\n".join(lines))
    assert run("stream daily-kpis --input-format csv", tmp_path, tmp_path / "out") == (
        1 if fault else 0
    )
    result_df = STREAMS["daily-kpis"](
        spark, str(tmp_path), str(tmp_path / "out")
    ).result()
    assert_rows_equal(
        result_df, [] if fault else [("2024-05-01", 2, 200.0, 100.0, 100.0)]
    )
