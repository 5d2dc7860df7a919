"""Tests for the analyst job, feed consolidation and rental history. All invalid input is synthetic test data."""

import logging
from datetime import timedelta
from pathlib import Path

import pytest

from fleetledger.cli import main
from fleetledger.operators.skew import ROWS_PER_TASK_SETTING
from fleetledger.plans.analyst import INPUT_TABLES, run_analyst_job
from fleetledger.plans.consolidation import run_consolidation
from fleetledger.plans.history import rental_history, rentals_as_of
from fleetledger.session import sql_settings
from fleetledger.sources.schemas import RENTAL_FIELDS
from fleetledger.sources.tables import land_as_csv
from tests.helpers import (
    assert_rows_equal,
    at,
    correction,
    get_data_file_mtimes,
    frame,
    with_read_counter,
    rental,
    upload,
    write_tables,
)


class TestAnalystJob:
    @pytest.fixture
    def delivery(self, spark, tmp_path):
        uploads = [
            upload(1, user_id=" 007 ", vehicle_id="01", pickup_location="Main, St"),
            upload(2, user_id="007", rental_start_time="1.5.2024", total_amount="30"),
            upload(3, user_id="7", rental_id=" ", total_amount="1e3"),
            upload(4, user_id='NULL\n"x"'),
            upload(5, user_id=""),
        ]
        vehicles = [{"vehicle_id": 1, "vehicle_type": "van"}]
        source_dir = write_tables(
            tmp_path / "stored", rental_uploads=uploads, vehicles=vehicles
        )
        return land_as_csv(spark, source_dir, str(tmp_path / "landing"), INPUT_TABLES)

    def test_preserves_string_ids_and_writes_headerless_output(
        self, spark, delivery, tmp_path, caplog
    ):
        with caplog.at_level(logging.INFO, "fleetledger"):
            tables = run_analyst_job(spark, delivery, str(tmp_path / "out"))
        assert_rows_equal(
            tables["user_day_kpis"].select(
                "user_id", "total_transactions", "total_revenue", "total_spent"
            ),
            [
                ("007", 1, 30.0, 40.0),
                ("7", 0, 30.0, None),
                ('NULL\n"x"', 1, 30.0, 10.0),
            ],
        )
        assert_rows_equal(
            tables["duration_by_vehicle_type"],
            [("van", 3, 6.0, 2.0), (None, 1, 2.0, 2.0)],
        )
        assert "covers 1 dates and 3 users" in caplog.text
        csv_text = "".join(
            path.read_text()
            for path in get_data_file_mtimes(tmp_path / "out" / "location_kpis")
        )
        assert sorted(line[:10] for line in csv_text.splitlines()) == [
            '"Main, St"',
            "1,50.0,3,1",
        ]

    @pytest.mark.parametrize(
        ("old", "new"),
        [("brand", "make"), ("1,van,,,\n", "1,van,,,\n" * 9 + "2,van\n")],
    )
    def test_missing_column_or_malformed_line_fails_before_writing(
        self, delivery, tmp_path, old, new
    ):
        (csv_path,) = get_data_file_mtimes(delivery.path("vehicles"))
        csv_path.write_text(csv_path.read_text().replace(old, new))
        Path(csv_path.parent, f".{csv_path.name}.crc").unlink()
        assert (
            main(
                [
                    "analyse",
                    "--input",
                    delivery.folder,
                    "--output",
                    str(tmp_path / "out"),
                ]
            )
            == 1
        )
        assert not (tmp_path / "out").exists()


def test_consolidation_keeps_highest_priority_valid_record_and_reconciles_counts(
    spark, tmp_path
):
    rentals = [
        rental(total_amount=1.0, received_at="2024-06-01", dropoff_location=None),
        rental(total_amount=99.0),
        rental(rental_id=2, rental_end_time="2024-05-01 07:59"),
    ]
    uploads = [
        upload(1),
        upload(2, rental_id="2"),
        upload(3, rental_id=" 2", total_amount="2"),
        upload(4, user_id="?"),
    ]
    header = ",".join(RENTAL_FIELDS)
    timestamps = "2024-05-01 08:00:00,2024-05-01T08:00:00"
    files = {
        "Z": [header, f"2,1,1,1,1,{timestamps},9", f"3,1,1,1,1,{timestamps},9"],
        "a": [header, f"3,1,1,1,?,{timestamps},3", "4,1"],
    }
    lines = [
        {"file_name": f, "line_no": n, "line_text": text}
        for f in files
        for n, text in enumerate(files[f])
    ]

    feeds = (
        frame(spark, rentals),
        frame(spark, uploads, "rental_uploads"),
        frame(spark, lines, "rental_file_lines"),
    )
    consolidated_df = run_consolidation(*feeds, str(tmp_path))
    assert_rows_equal(
        consolidated_df.select(
            "rental_id", "dropoff_location", "total_amount", "feed", "copies"
        ),
        [
            (1, None, 1.0, "transactions", 3),
            (2, 1, 2.0, "uploads", 3),
            (3, None, 3.0, "files", 2),
        ],
    )
    report_df = spark.read.parquet(str(tmp_path / "feed_report"))
    assert_rows_equal(
        report_df,
        [("transactions", 3, 1, 1, 1), ("uploads", 4, 1, 2, 1), ("files", 4, 1, 2, 1)],
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "screened_records" / "outcome=quarantined")
    )
    raw_value_expr = "coalesce(string(raw.transactions.rental_end_time), raw.uploads.user_id, raw.files.line_text)"
    assert_rows_equal(
        quarantine_df.selectExpr("feed", "reject_reason", raw_value_expr),
        [
            ("transactions", "end_before_start", "2024-05-01 07:59:00"),
            ("uploads", "unreadable_user_id", "?"),
            ("files", "wrong_field_count", "4,1"),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "user_transaction_kpis")),
        [("2024-05-01", 3, 6.0, 3.0, 1.0)],
    )


def test_history_collapses_unchanged_versions_and_has_gaps_after_deletes(spark):
    amounts_by_day = [(1, None), (2, None), (3, 5.0), (3, 7.0), (5, 99.0), (7, 99.0)]
    rentals = [
        rental(received_at=f"2024-06-0{day}", total_amount=amount)
        for day, amount in amounts_by_day
    ]
    corrections = [
        correction(9, "2024-06-05", total_amount=7.0),
        correction(1, "2024-06-06", total_amount=8.0),
        correction(2, "2024-06-06", "delete"),
        correction(3, "2024-06-08", total_amount=7.0),
    ]
    history_df = rental_history(
        frame(spark, [*rentals, rental(rental_id=None)]),
        frame(spark, corrections, "rental_corrections"),
    )
    assert_rows_equal(
        history_df.select("version", "total_amount", "valid_from", "valid_to"),
        [
            (1, None, at("2024-06-01"), at("2024-06-03")),
            (2, 7.0, at("2024-06-03"), at("2024-06-06")),
            (3, 7.0, at("2024-06-08"), None),
        ],
    )
    for as_of, expected in {
        "2024-06-03": [(7.0,)],
        "2024-06-06": [],
        "2030-01-01": [(7.0,)],
    }.items():
        assert_rows_equal(
            rentals_as_of(history_df, as_of).select("total_amount"), expected
        )


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_unskewed_history_scans_input_twice_and_sorts_once(spark, capsys, threshold):
    rows_read = spark.sparkContext.accumulator(0)
    rentals_df = with_read_counter(
        frame(spark, [rental(rental_id=i) for i in range(100)]), rows_read
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        history_df = rental_history(
            rentals_df,
            frame(spark, [correction(1, "2024-06-01")], "rental_corrections"),
        )
        history_df.explain()
        assert len(history_df.collect()) == 100
    post_union_plan = capsys.readouterr().out.partition("Union")[0]
    assert [
        post_union_plan.count(f"- {operator} ")
        for operator in ("Window", "Sort", "Exchange")
    ] == [2, 1, 1]
    assert rows_read.value == 2 * 100


@pytest.mark.parametrize("rows_per_task", ["25", "1000000"])
def test_long_history_with_nulls_and_duplicates_is_unaffected_by_skew_splitting(
    spark, rows_per_task
):
    timestamps = [None, *(at("2024-06-01") + timedelta(hours=i) for i in range(1, 204))]
    hot_key_rows = [
        rental(received_at=timestamps[i], total_amount=float(i // 2))
        for i in range(200)
    ]
    null_fields_row = dict.fromkeys(RENTAL_FIELDS) | {
        "rental_id": 2,
        "received_at": timestamps[1],
    }
    corrections = [
        correction(1, timestamps[200], "delete"),
        correction(2, timestamps[201], "delete"),
        correction(3, timestamps[202], None, total_amount=None),
        correction(4, timestamps[203], rental_id=None),
        correction(5, timestamps[203], "delete", rental_id=3),
    ]
    uncorrected_rows = [record | {"rental_id": 4} for record in hot_key_rows]
    rentals_df = frame(
        spark,
        [*hot_key_rows, *uncorrected_rows, null_fields_row, rental(rental_id=None)] * 2,
    )
    with sql_settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        history_df = rental_history(
            rentals_df, frame(spark, corrections * 2, "rental_corrections")
        )
    assert_rows_equal(
        history_df.select(
            "rental_id", "version", "total_amount", "valid_from", "valid_to"
        ),
        [
            # A record with a null received_at is included only if its rental has no corrections.
            (1, 1, 0.0, timestamps[1], timestamps[2]),
            (4, 1, 0.0, None, timestamps[2]),
            *(
                (key, n + 1, float(n), timestamps[2 * n], timestamps[2 * n + 2])
                for key in (1, 4)
                for n in range(1, 99)
            ),
            (1, 100, 99.0, timestamps[198], timestamps[200]),
            (4, 100, 99.0, timestamps[198], None),
            (1, 101, None, timestamps[202], None),
            (2, 1, None, timestamps[1], None),
        ],
    )
