"""Tests for delivery ingestion, table writes, the catalog, scratch storage and incremental batch tables.

The malformed CSV lines are synthetic test data.
"""

from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleetledger.kpis.locations import location_kpis
from fleetledger.plans.exchange import export
from fleetledger.session import run_concurrently, sql_settings
from fleetledger.sources import batch_table
from fleetledger.sources.batch_table import BatchTable, newest_per_key
from fleetledger.sources.catalog import IncompleteTableError, register_folder
from fleetledger.sources.formats import observe_row_count, force_evaluation, write_table
from fleetledger.sources.schemas import SCHEMAS
from fleetledger.sources.scratch import materialize, temporary_scratch
from fleetledger.sources.storage import exists
from fleetledger.sources.tables import (
    Delivery,
    MissingColumnsError,
    land_as_csv,
    read_table,
)
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    get_data_file_mtimes,
    frame,
    rental,
    stop,
)

HEADER = "total_amount,rental_id,user_id,vehicle_id,pickup_location,rental_start_time,rental_end_time"


def write_delivery(folder: Path, *lines: str, **options) -> Delivery:
    (folder / "rental_transactions.csv").write_bytes("\r\n".join(lines).encode())
    return Delivery(str(folder), **options)


class TestDelivery:
    def test_csv_round_trip_preserves_schema_and_rows(self, spark, folders, tmp_path):
        delivery = land_as_csv(spark, folders["awkward"], str(tmp_path), SCHEMAS)
        for table in SCHEMAS:
            loaded_df = delivery.load(spark, table)
            assert loaded_df.schema == SCHEMAS[table]
            assert_rows_equal(loaded_df, read_table(spark, folders["awkward"], table))

    def test_columns_are_matched_by_name(self, spark, tmp_path):
        delivery = write_delivery(
            tmp_path,
            HEADER + ",notes",
            '25.5,1,"",3,4,2024-05-01T08:00:00,2024-05-01 09:30:00,"a,b"',
        )
        kpis_df = location_kpis(delivery.load(spark, "rental_transactions"))
        assert_rows_equal(kpis_df, [(4, 25.5, 1, 25.5, 25.5, 25.5, 1, 25.5, 1.5)])

    def test_load_fails_on_type_mismatch(self, spark, tmp_path):
        delivery = write_delivery(tmp_path, HEADER, "free,1,2,3,4,,")
        with pytest.raises(
            PySparkException, match="total_amount is not a double: free"
        ):
            delivery.load(spark, "rental_transactions").collect()

    def test_schema_inference_accepts_string_ids_and_unparseable_timestamps(
        self, spark, tmp_path
    ):
        lines = [
            "30,R1,U1,V1,north,2024-03-10 00:00:00,2024-03-10 04:00:00",
            "10,R2,U1,V2,north,2024-03-10 02:30:00,soon",
        ]
        with sql_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
            rentals_df = write_delivery(
                tmp_path, HEADER, *lines, infer_schema=True
            ).load(spark, "rental_transactions")
            assert_rows_equal(
                location_kpis(rentals_df),
                [("north", 40.0, 2, 20.0, 30.0, 10.0, 2, 40.0, 4.0)],
            )

    def test_error_lists_missing_columns(self, spark, tmp_path):
        with pytest.raises(MissingColumnsError, match="rental_id, total_amount"):
            write_delivery(
                tmp_path, HEADER.removeprefix("total_amount,rental_id,")
            ).load(spark, "rental_transactions")

    def test_rejects_parquet_table_with_missing_column(self, spark, tmp_path):
        renamed_df = frame(spark, [rental()]).withColumnRenamed(
            "total_amount", "amount"
        )
        renamed_df.write.parquet(str(tmp_path / "rental_transactions.parquet"))
        with pytest.raises(MissingColumnsError, match="columns total_amount$"):
            read_table(spark, str(tmp_path), "rental_transactions")

    @pytest.mark.parametrize(("single_line", "split"), [(False, False), (True, True)])
    def test_csv_is_splittable_only_in_single_line_mode(
        self, spark, tmp_path, single_line, split
    ):
        (tmp_path / "users.csv").write_text(
            "\n".join(["user_id", *map(str, range(1_000))])
        )
        with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            users_df = Delivery(str(tmp_path), single_line=single_line).load(
                spark, "users"
            )
            partition_counts = (
                users_df.groupBy(F.spark_partition_id()).count().collect()
            )
        assert (
            sum(row["count"] for row in partition_counts),
            len(partition_counts) > 1,
        ) == (1_000, split)

    def test_rejects_unknown_file_formats(self, spark, tmp_path):
        with pytest.raises(ValueError, match="unknown file format 'json'"):
            Delivery(str(tmp_path), "json")
        with pytest.raises(ValueError, match="unknown file format 'orc'"):
            write_table(spark.range(1), str(tmp_path / "out"), "orc")
        assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("file_format", "header"), [("csv", True), ("csv", False), ("parquet", True)]
)
def test_export_overwrites_output_and_preserves_strings(
    spark, tmp_path, file_format, header
):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        "",
        None,
        "\\",
        '"',
        '\\"',
        '""',
        "#x",
        "\x00",
        "\t",
        "\\N",
        "a,b",
        "🚐",
    ]
    df = spark.createDataFrame(
        [(n, text, text) for n, text in enumerate(texts)],
        "id long, name string, city string",
    )
    export(spark.range(3), str(tmp_path), file_format)
    assert_rows_equal(export(df, str(tmp_path), file_format, header=header), df)


def test_observed_row_count_is_zero_for_pruned_empty_stage_and_propagates_other_errors(
    spark, monkeypatch
):
    empty_df, get_row_count = observe_row_count(spark.range(9).filter("id > 9"))
    force_evaluation(empty_df.groupBy(F.col("id") % 2).count())
    assert get_row_count() == 0

    monkeypatch.setattr(
        Observation,
        "get",
        property(lambda _: spark._jvm.java.io.FileReader("/no/such/file")),
    )
    with pytest.raises(Py4JJavaError):
        get_row_count()


def test_register_folder_refreshes_overwritten_table_and_rejects_incomplete_write(
    spark, tmp_path
):
    assert write_table(spark.range(2), str(tmp_path)) == 2
    register_folder(spark, "rewritten", str(tmp_path))
    write_table(spark.range(1).withColumn("added", F.lit("x")), str(tmp_path))
    register_folder(spark, "rewritten", str(tmp_path))
    assert_rows_equal(spark.sql("SELECT id, added FROM rewritten"), [(0, "x")])

    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        register_folder(spark, "rewritten", str(tmp_path))


def test_folder_registered_in_database_is_visible_to_other_sessions(spark, tmp_path):
    folder = str(tmp_path / "odd ` name")
    for row_count in (2, 3):
        write_table(spark.range(row_count), folder)
        register_folder(spark, "numbers", folder, "figures")
        assert spark.newSession().table("figures.numbers").count() == row_count
    spark.sql("DROP DATABASE figures CASCADE")
    assert spark.read.parquet(folder).count() == 3


def test_temporary_scratch_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    with pytest.raises(SimulatedCrash), temporary_scratch(spark):
        files = run_concurrently(
            spark,
            lambda row_count: materialize(spark.range(row_count)).inputFiles(),
            [3],
        )[3]
        assert files and all(exists(spark, file) for file in files)
        stop()
    assert not any(exists(spark, file) for file in files)
    assert existing_df.count() == materialize(existing_df).count() == 3


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        f"{checkpoint_dir.removeprefix('file:')}/fleetledger/" in file for file in files
    )


def test_materialize_requires_checkpoint_dir_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.unset("spark.checkpoint.dir")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(session.range(3))

    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert materialize(session.range(3)).count() == 3
    assert get_data_file_mtimes(tmp_path)


class TestBatchTable:
    SCHEMA = "key long, value string"

    def rows(self, spark, *rows):
        return spark.createDataFrame(list(rows), self.SCHEMA)

    def test_snapshot_compaction_preserves_upserts(self, spark, tmp_path):
        table = BatchTable(
            spark, str(tmp_path), self.SCHEMA, newest_per_key("key"), max_deltas=2
        )
        expected = {}
        for batch_id, key in enumerate([None, 1, 2, None, 1, 3, 2], start=7):
            assert table.append(self.rows(spark, (key, f"v{batch_id}")), batch_id)
            expected[key] = f"v{batch_id}"
            assert_rows_equal(table.read(), expected.items())
        assert {Path(file).parent.name for file in table.read().inputFiles()} == {
            "snapshot_12",
            "delta_13",
        }

    def test_compaction_limits_directory_listings_and_read_write_amplification(
        self, spark, tmp_path, monkeypatch
    ):
        table = BatchTable(spark, str(tmp_path), "id long", max_deltas=1, order=["id"])
        for batch_id in range(31):
            table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        listing_spy = Mock(wraps=batch_table.complete_subfolders)
        monkeypatch.setattr(batch_table, "complete_subfolders", listing_spy)
        stored_df = table.read()

        assert_rows_equal(stored_df, spark.range(31))
        assert listing_spy.call_count == 4
        assert len({Path(file).parent for file in stored_df.inputFiles()}) == 5
        assert spark.read.parquet(str(tmp_path / "*" / "*")).count() < 3 * 31
        assert_rows_equal(table.added_by(17), [(17,)])

    def test_skips_replayed_batch_and_rejects_out_of_order_batch(self, spark, tmp_path):
        table = BatchTable(spark, str(tmp_path), self.SCHEMA)
        table.append(self.rows(spark, (1, "first")), 5)
        mtimes_before = get_data_file_mtimes(tmp_path)
        assert not table.append(self.rows(spark, (1, "again")), 5)
        assert not table.replace(self.rows(spark, (1, "again")), 5)
        with pytest.raises(ValueError, match="too late"):
            table.append(self.rows(spark, (1, "older")), 4)
        assert get_data_file_mtimes(tmp_path) == mtimes_before

    def test_uncommitted_batch_is_ignored_and_can_be_retried(self, spark, tmp_path):
        table = BatchTable(spark, str(tmp_path), self.SCHEMA)
        table.append(self.rows(spark, (1, "kept")), 0)
        table.replace(self.rows(spark, (2, "lost")), 1)
        (tmp_path / "generation_1" / "snapshot_1" / "_SUCCESS").unlink()
        assert_rows_equal(table.read(), [(1, "kept")])
        assert table.replace(self.rows(spark, (2, "redone")), 1)
        assert_rows_equal(table.read(), [(2, "redone")])
