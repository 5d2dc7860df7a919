"""Tests for batch job behavior beyond KPI calculation: side outputs, reports, reruns and restarts."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetledger.plans import exchange, kpi_jobs, refresh, reports, workflow
from fleetledger.plans.corrections import CorrectedRentals
from fleetledger.quality import landed_files, uploads
from fleetledger.quality.reconciliation import reconcile
from fleetledger.sources.batch_table import BatchTable
from fleetledger.sources.catalog import IncompleteTableError
from fleetledger.sources.quarantine import write_validated_tables
from fleetledger.sources.schemas import CORE_TABLES
from fleetledger.sources.tables import (
    Delivery,
    MissingColumnsError,
    land_as_csv,
    read_rentals,
    read_table,
)
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    correction,
    get_data_file_mtimes,
    frame,
    rental,
    stop,
    upload,
    write_tables,
)

RENTALS = [
    rental(user_id=10, total_amount=0.1),
    rental(user_id=10, total_amount=0.2),
    rental(
        user_id=9,
        pickup_location=2,
        total_amount=0.3,
        rental_start_time="2024-04-30 08:00",
    ),
    rental(
        user_id=None, pickup_location=None, total_amount=7.0, rental_start_time=None
    ),
]

# The two days tie when rounded to cents, as do users 9 and 10, although their floating-point sums differ.
EXPECTED_REPORT_ROWS = [
    ("days", 1, "2024-04-30", 0.3),
    ("days", 2, "2024-05-01", 0.3),
    ("users", 1, None, 7.0),
    ("users", 2, "9", 0.3),
    ("users", 3, "10", 0.3),
    ("locations", 1, "2", 0.3),
    ("locations", 2, "1", 0.2),
    ("locations", 3, None, None),
]


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    parquet_dir = write_tables(
        tmp_path_factory.mktemp("stored"),
        rental_transactions=RENTALS,
        users=[{"user_id": 9}],
    )
    return land_as_csv(
        spark, parquet_dir, str(tmp_path_factory.mktemp("landing")), CORE_TABLES
    )


class TestKpiJobs:
    def test_user_transaction_job_writes_two_tables_and_is_idempotent(
        self, spark, delivery, tmp_path, caplog
    ):
        with caplog.at_level(logging.INFO, "fleetledger"):
            for _ in range(2):
                report = kpi_jobs.run_user_transaction_job(
                    spark, delivery, str(tmp_path)
                )
        assert report.rows_read == {
            "rental_transactions": 4,
            "users": 1,
            "vehicles": 0,
            "locations": 0,
        }
        assert report.rows_written == {"user_transaction_kpis": 2, "user_metrics": 3}
        assert report.seconds > 0
        assert "struct<location_id:bigint," in caplog.text
        users = spark.read.parquet(str(tmp_path / "user_metrics"))
        assert_rows_equal(
            users, [(10, 0.3, 7200.0), (9, 0.3, 93600.0), (None, 7.0, None)]
        )

    def test_invalid_dimension_table_fails_job_before_writing(self, spark, tmp_path):
        invalid_delivery = land_as_csv(
            spark, write_tables(tmp_path / "stored"), str(tmp_path), CORE_TABLES[:-1]
        )
        (tmp_path / "locations.csv").write_text("location_id,latitude\n1,north\n")
        with pytest.raises(Exception, match="locations.latitude is not a double"):
            kpi_jobs.run_user_transaction_job(
                spark, invalid_delivery, str(tmp_path / "out")
            )
        assert not (tmp_path / "out").exists()

    def test_validated_job_quarantines_rows_unchanged(self, spark, tmp_path):
        # The invalid values are synthetic.
        rows = [
            upload(1, dropoff_location="?"),
            upload(2, user_id=" ", total_amount=" 1,5"),
            upload(3, vehicle_id="V"),
        ]
        delivery = Delivery(
            write_tables(tmp_path / "in", rental_uploads=rows), "parquet"
        )
        report = kpi_jobs.run_validated_location_job(spark, delivery, str(tmp_path))

        assert report.rows_read == {"rental_uploads": 3}
        assert report.rows_written == {
            "accepted": 1,
            "quarantined": 2,
            "location_kpis": 1,
        }
        quarantine = spark.read.parquet(
            str(tmp_path / "screened_uploads" / "outcome=quarantined")
        )
        assert_rows_equal(
            quarantine.select(
                "row_id", "raw.user_id", "raw.total_amount", "reject_reason"
            ),
            [
                (2, " ", " 1,5", "missing_user_id"),
                (3, "1", "10.0", "unreadable_vehicle_id"),
            ],
        )

    def test_validated_job_fails_on_missing_column_before_writing(
        self, spark, tmp_path
    ):
        uploads_df = frame(spark, [upload(1)], "rental_uploads").drop(
            "vehicle_id", "dropoff_location"
        )
        uploads_df.write.parquet(str(tmp_path / "rental_uploads.parquet"))
        with pytest.raises(MissingColumnsError, match="columns vehicle_id$"):
            kpi_jobs.run_validated_location_job(
                spark, Delivery(str(tmp_path), "parquet"), str(tmp_path / "out")
            )
        assert not (tmp_path / "out").exists()


class TestWorkflow:
    def status(self, output_dir: Path) -> str:
        return json.loads((output_dir / "runs" / "may" / "status.json").read_text())[
            "status"
        ]

    def test_failed_run_resumes_after_last_completed_job(
        self, spark, delivery, tmp_path, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(kpi_jobs, "run_user_transaction_job", stop)
            workflow.run_workflow(spark, delivery, str(tmp_path), "may")
        assert self.status(tmp_path) == "failed"
        assert not (tmp_path / "results").exists()

        mtimes_before = get_data_file_mtimes(tmp_path / "location_kpis")
        assert_rows_equal(
            workflow.run_workflow(spark, delivery, str(tmp_path), "may"),
            EXPECTED_REPORT_ROWS,
        )
        assert self.status(tmp_path) == "succeeded"
        assert get_data_file_mtimes(tmp_path / "location_kpis") == mtimes_before
        assert {path.name for path in (tmp_path / "results").iterdir()} == {
            "top_days",
            "top_users",
            "top_locations",
        }

    def test_does_not_reuse_tables_from_another_run_or_input(
        self, spark, delivery, tmp_path, monkeypatch
    ):
        other_delivery = Delivery(
            write_tables(
                tmp_path / "other", rental_transactions=[rental(pickup_location=8)]
            ),
            "parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(kpi_jobs, "run_user_transaction_job", stop)
            workflow.run_workflow(spark, delivery, str(tmp_path), "may")
        other_report_rows = workflow.run_workflow(
            spark, other_delivery, str(tmp_path), "june"
        ).collect()

        assert_rows_equal(
            workflow.run_workflow(spark, delivery, str(tmp_path), "may"),
            EXPECTED_REPORT_ROWS,
        )
        assert_rows_equal(
            workflow.run_workflow(spark, other_delivery, str(tmp_path), "may"),
            other_report_rows,
        )

    def test_incomplete_table_fails_reports_and_is_rebuilt(
        self, spark, delivery, tmp_path
    ):
        workflow.run_workflow(spark, delivery, str(tmp_path), "may")
        for path in (tmp_path / "user_metrics").iterdir():
            path.unlink()
        with pytest.raises(IncompleteTableError):
            reports.run_reports(spark, str(tmp_path))
        assert_rows_equal(
            workflow.run_workflow(spark, delivery, str(tmp_path), "may"),
            EXPECTED_REPORT_ROWS,
        )


class TestChecks:
    def test_profiling_logs_preview_of_each_input(self, spark, delivery, caplog):
        with caplog.at_level(logging.INFO, "fleetledger"):
            exchange.profile_delivery(spark, delivery)
        assert len(caplog.messages) == 4
        assert "2024-04-30 08:00:00 | 2024-05-01 10:00:00 | 0.3" in caplog.text
        assert exchange.format_preview(spark.range(100)).splitlines() == [
            "id",
            "0",
            "1",
            "2",
            "3",
            "4",
        ]

    def test_schema_report_lists_missing_columns(self, spark, caplog):
        report = uploads.schema_report(
            frame(spark, [upload(1)], "rental_uploads").drop("user_id", "total_amount")
        )
        assert "lack the columns user_id, total_amount" in caplog.text
        assert_rows_equal(
            report.filter("missing_values = 1").select("column_name"),
            [("user_id",), ("total_amount",)],
        )

    def test_malformed_lines_are_quarantined_until_overwritten_by_clean_run(
        self, spark, tmp_path
    ):
        def ingest(*raw_lines):
            lines = [
                {"file_name": "f", "line_no": n, "line_text": text}
                for n, text in enumerate(raw_lines, start=1)
            ]
            return write_validated_tables(
                landed_files.validate_lines(frame(spark, lines, "rental_file_lines")),
                str(tmp_path),
            )

        # The malformed lines are synthetic.
        validated, counts = ingest(
            "Total_Amount,rental_id", '"5.5",1', '"5.5,2', "5.5,3,x"
        )
        assert counts == {"accepted": 1, "quarantined": 2}
        assert_rows_equal(
            validated.accepted().select("line_no", "rental_id", "total_amount"),
            [(2, 1, 5.5)],
        )
        expected_quarantined = [
            ("f", 3, '"5.5,2', "broken_quoting"),
            ("f", 4, "5.5,3,x", "wrong_field_count"),
        ]
        assert_rows_equal(validated.quarantined(), expected_quarantined)
        assert ingest("rental_id", "1")[0].quarantined().isEmpty()

    def test_reconciliation_detects_missing_rows(self, spark):
        rentals = frame(spark, RENTALS)
        tables = kpi_jobs.build_kpi_tables(rentals)
        result = reconcile(
            rentals,
            tables | {"user_metrics": tables["user_metrics"].filter("user_id = 9")},
        )
        mismatches = result.filter(
            F.abs(F.expr("source_total - published_total - left_out")) > 0.005
        )
        assert_rows_equal(mismatches, [("user_metrics", "revenue", 7.6, 0.3, 0.0)])


class TestCorrections:
    def amounts(self, table):
        return table.read().select("rental_id", "total_amount", "correction_id")

    @pytest.mark.parametrize("max_deltas", [0, 16])
    def test_older_correction_does_not_overwrite_newer(
        self, spark, tmp_path, max_deltas
    ):
        table = CorrectedRentals(spark, str(tmp_path), max_deltas)
        table.load(
            frame(
                spark,
                [rental(rental_id=rental_id) for rental_id in (1, 1, 2, 3, 3, None)],
            )
        )
        newer = [
            correction(1, "2024-06-02", "delete"),
            correction(2, "2024-06-02", rental_id=2, total_amount=None),
        ]
        older = [
            correction(3, "2024-06-01"),
            correction(4, "2024-06-01", "delete", rental_id=2),
        ]
        assert table.apply(frame(spark, newer, "rental_corrections"))
        assert table.apply(
            frame(
                spark,
                [*older, correction(5, "2024-06-01", rental_id=9)],
                "rental_corrections",
            )
        )
        assert not table.apply(frame(spark, newer, "rental_corrections"))
        expected = [
            (2, None, 2),
            (3, 10.0, None),
            (3, 10.0, None),
            (None, 10.0, None),
            (9, 10.0, 5),
        ]
        assert_rows_equal(self.amounts(table), expected)

    def test_applies_late_records_and_late_correction_with_lower_id(
        self, spark, tmp_path
    ):
        table = CorrectedRentals(spark, str(tmp_path))
        rentals = [rental(rental_id=rental_id) for rental_id in (1, 2, 3)]
        change_log = [correction(9, "2024-06-01")]
        late_rentals = [
            rental(rental_id=3),
            rental(rental_id=4, received_at="2020-01-01"),
            rental(total_amount=99.0),
        ]
        late_correction = correction(5, "2024-06-01", "delete", rental_id=2)
        for records, changes in [
            (rentals, change_log),
            (rentals + late_rentals, [late_correction, *change_log]),
        ]:
            assert table.load(frame(spark, records))
            table.catch_up(frame(spark, changes, "rental_corrections"))
        expected = [(1, 10.0, 9), (3, 10.0, None), (3, 10.0, None), (4, 10.0, None)]
        assert_rows_equal(self.amounts(table), expected)
        assert not table.load(frame(spark, rentals + late_rentals))

    def test_resumed_merge_matches_uninterrupted_merge(self, spark, folders, tmp_path):
        rentals = read_rentals(spark, folders["awkward"])
        change_log = read_table(spark, folders["awkward"], "rental_corrections")

        def merge(name, corrections, batches):
            table = CorrectedRentals(spark, str(tmp_path / name), max_deltas=2)
            table.load(rentals)
            table.catch_up(corrections, batches)
            return table.read()

        merge("resumed", change_log.filter("correction_id < 50"), batches=2)
        assert_rows_equal(
            merge("resumed", change_log, batches=3),
            merge("unbroken", change_log, batches=1),
        )
        mtimes_before = get_data_file_mtimes(tmp_path)
        merge("resumed", change_log, batches=3)
        assert get_data_file_mtimes(tmp_path) == mtimes_before


class TestRefresh:
    def test_records_with_null_id_are_quarantined(self, spark, tmp_path):
        null_id_rentals = [rental(rental_id=None)] * 2
        latest = refresh.write_latest_versions(
            frame(spark, [rental(), rental(), *null_id_rentals]), str(tmp_path)
        )
        assert_rows_equal(latest.select("rental_id", "copies"), [(1, 2)])
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / "unidentified_rentals")),
            frame(spark, null_id_rentals),
        )

    def test_load_overwrites_only_affected_month_partitions(self, spark, tmp_path):
        initial_rentals = [
            rental(rental_start_time=f"2024-0{month}-01 08:00") for month in (3, 4, 5)
        ]
        late_rental = rental(
            rental_start_time="2024-04-01 09:00", received_at="2024-06-01 00:00"
        )
        table = refresh.MonthPartitionedKpis(spark, str(tmp_path))
        table.refresh(frame(spark, initial_rentals), load_no=1)
        unaffected_mtimes = {
            path: mtime
            for path, mtime in get_data_file_mtimes(tmp_path).items()
            if "2024-04" not in path.parent.name
        }

        for received_since in ("2024-06-01", "2024-06-01", "2030-01-01"):
            table.refresh(
                frame(spark, [*initial_rentals, late_rental]),
                load_no=2,
                received_since=received_since,
            )
            stored = table.read().select(
                "rental_month", "total_transactions", "load_no"
            )
            assert_rows_equal(
                stored, [("2024-03", 1, 1), ("2024-04", 2, 2), ("2024-05", 1, 1)]
            )
        assert (
            len(unaffected_mtimes) == 2
            and unaffected_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
        )

    def test_batch_is_merged_exactly_once_after_crash_or_replay(
        self, spark, tmp_path, monkeypatch
    ):
        def reopen_table():
            return refresh.IncrementalLocationKpis(spark, str(tmp_path))

        second_batch = frame(
            spark, [rental(total_amount=40.0), rental(vehicle_id=2, total_amount=None)]
        )
        assert reopen_table().merge(frame(spark, [rental()]), 1)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(BatchTable, "replace", stop)
            reopen_table().merge(second_batch, 2)
        assert_rows_equal(
            reopen_table().read(), [(1, 10.0, 1, 10.0, 10.0, 10.0, 1, 2.0, 1)]
        )

        assert reopen_table().merge(second_batch, 2)
        assert not reopen_table().merge(second_batch, 2)
        assert_rows_equal(
            reopen_table().read(), [(1, 50.0, 3, 25.0, 40.0, 10.0, 2, 6.0, 2)]
        )

    def test_new_rows_in_already_merged_period_raise_error(self, spark, tmp_path):
        table = refresh.IncrementalLocationKpis(spark, str(tmp_path))
        rentals = [rental()]
        table.merge_by_arrival(frame(spark, rentals))
        mtimes_before = get_data_file_mtimes(tmp_path)
        table.merge_by_arrival(frame(spark, rentals))
        with pytest.raises(ValueError, match="had other rows"):
            table.merge_by_arrival(
                frame(
                    spark,
                    [*rentals, rental(total_amount=99.0, received_at="2024-06-30")],
                )
            )
        assert get_data_file_mtimes(tmp_path) == mtimes_before
