"""Tests for the CLI, run in the shared test Spark session."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetledger.cli import main
from fleetledger.registry import all_queries
from fleetledger.sources.schemas import SCHEMAS
from tests.helpers import (
    arrow_table,
    assert_rows_equal,
    correction,
    get_data_file_mtimes,
    rental,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def stored(tmp_path):
    lines = [
        {"file_name": "f", "line_no": i, "line_text": text}
        for i, text in enumerate(["rental_id", "7"])
    ]
    return write_tables(
        tmp_path / "stored",
        rental_transactions=[rental(total_amount=12.5)],
        rental_corrections=[correction(4, "2024-06-01")],
        rental_file_lines=lines,
    )


def run(command: str, input_path: str | Path, output_path: Path | None = None) -> int:
    return main(
        [
            *command.split(),
            "--input",
            str(input_path),
            *(["--output", str(output_path)] if output_path else []),
        ]
    )


def test_end_to_end_from_landing_to_reports(spark, stored, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "kpis"
    assert run("land", stored, landing_dir) == 0
    assert run("profile", landing_dir) == 0
    assert "timestamp_ntz" in capsys.readouterr().out
    assert run("workflow --run-id may", landing_dir, output_dir) == 0
    assert run("reports --top 1", output_dir) == 0
    assert capsys.readouterr().out.count("2024-05-01|12.5") == 2

    statement = "SELECT user_id, total_spent * 2 FROM user_metrics_parquet ORDER BY total_spent DESC LIMIT 5"
    assert main(["sql", statement, "--input", str(output_dir)]) == 0
    assert "25.0" in capsys.readouterr().out
    assert run("register --database published", output_dir) == 0
    assert spark.table("published.location_kpis_parquet").count() == 1


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n      {query.__doc__}" in help_text and query.__doc__
        for name, query in all_queries().items()
    )


def test_job_respects_input_and_output_formats(spark, stored, tmp_path):
    assert (
        run(
            "job users --input-format parquet --output-format csv",
            stored,
            tmp_path / "out",
        )
        == 0
    )
    assert_rows_equal(
        spark.read.csv(str(tmp_path / "out" / "user_metrics"), header=True),
        [("1", "12.5", "7200.0")],
    )


def test_query_writes_results_to_output_directory(spark, stored, tmp_path):
    for _ in range(2):
        assert run("query revenue_per_location", stored, tmp_path / "out") == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [(1, 12.5)])


@pytest.mark.parametrize("command", ["query revenue_per_location", "ingest"])
def test_directory_with_unrelated_files_is_not_overwritten(stored, caplog, command):
    original_paths = sorted(Path(stored).iterdir())
    assert run(command, stored, Path(stored)) == 1
    assert "choose a new folder" in caplog.text
    assert sorted(Path(stored).iterdir()) == original_paths


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("ingest", "outcome=accepted"),
        ("merge-corrections", "*/delta_*"),
        ("merge-batch --batch-id 3 --input-format parquet", "totals/*/snapshot_*"),
        (
            "refresh-months --load-no 2 --received-since 2024-05-01",
            "rental_month=2024-05",
        ),
    ],
)
def test_maintenance_commands_are_idempotent(spark, stored, tmp_path, command, written):
    for _ in range(2):
        assert run(command, stored, tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out" / written)).count() == 1


def test_stream_processes_available_input_files(tmp_path, capsys):
    (tmp_path / "rental_transactions").mkdir()
    pq.write_table(
        arrow_table("rental_transactions", [rental()]),
        tmp_path / "rental_transactions" / "a.parquet",
    )
    assert run("stream daily-kpis", tmp_path, tmp_path / "out") == 0
    assert "2024-05-01" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["job locations", "job users-and-days", "workflow"])
def test_failure_is_logged_and_returns_nonzero_exit_code(tmp_path, caplog, command):
    assert run(command, tmp_path / "nowhere", tmp_path / "out") == 1
    assert "failed" in caplog.text and "PATH_NOT_FOUND" in caplog.text


VALID_LINE = (
    "1,1,1,1,1,2024-05-01 08:00:00,2024-05-01 10:00:00,1.0E2,2024-05-01 11:00:00"
)

# These malformed lines are synthetic test data.
MALFORMED_LINES = {
    "a field too many": VALID_LINE.replace("1.0E2", "1,250.00"),
    "cut off": VALID_LINE.partition("0E2")[0],
    "a text for an id": VALID_LINE.replace("1,1,1,1,1", "1,1,XX,1,1"),
    "not a number": VALID_LINE.replace("1.0E2", "NaN"),
    "a bare year": VALID_LINE.replace("2024-05-01 08:00:00", "2024"),
}


def write_delivery(landing_dir: Path, *rental_lines: str) -> Path:
    landing_dir.mkdir()
    for table, schema in SCHEMAS.items():
        lines = rental_lines if table == "rental_transactions" else ()
        (landing_dir / f"{table}.csv").write_text(
            "\n".join([",".join(schema.names), *lines])
        )
    return landing_dir


@pytest.mark.parametrize("fault", MALFORMED_LINES)
@pytest.mark.parametrize(
    "command",
    ["job locations", "job users", "job users-and-days", "workflow", "profile"],
)
def test_malformed_line_fails_command_before_publishing(tmp_path, command, fault):
    landing_dir = write_delivery(
        tmp_path / "landing", *[VALID_LINE] * 20, MALFORMED_LINES[fault], VALID_LINE
    )
    assert (
        run(command, landing_dir, None if command == "profile" else tmp_path / "out")
        == 1
    )
    assert not get_data_file_mtimes(tmp_path / "out")


def test_failed_job_leaves_published_table_unchanged(tmp_path):
    assert (
        run(
            "job locations",
            write_delivery(tmp_path / "good", VALID_LINE),
            tmp_path / "out",
        )
        == 0
    )
    original_mtimes = get_data_file_mtimes(tmp_path / "out")
    assert (
        run(
            "job locations",
            write_delivery(tmp_path / "bad", MALFORMED_LINES["cut off"]),
            tmp_path / "out",
        )
        == 1
    )
    assert original_mtimes and get_data_file_mtimes(tmp_path / "out") == original_mtimes


def test_query_fails_on_malformed_line_even_if_filtered_out(tmp_path):
    assert (
        run(
            "query kpi_distinct_counts --input-format csv",
            write_delivery(tmp_path / "landing", VALID_LINE, "1,,1"),
        )
        == 1
    )


def test_query_results_match_for_csv_and_parquet_input(spark, folders, tmp_path):
    assert run("land", folders["awkward"], tmp_path / "landing") == 0
    assert run("query user_day_kpis", folders["awkward"], tmp_path / "a") == 0
    assert (
        run(
            "query user_day_kpis --input-format csv",
            tmp_path / "landing",
            tmp_path / "b",
        )
        == 0
    )
    assert_rows_equal(*(spark.read.parquet(str(tmp_path / name)) for name in "ab"))


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("job users", "007,100.0,7200.0"),
        ("query user_day_kpis", "007,2024-05-01,1," + "100.0," * 5 + "7200.0"),
    ],
)
def test_reads_string_ids_and_writes_headerless_csv(tmp_path, command, expected):
    landing_dir = write_delivery(
        tmp_path / "landing", VALID_LINE.replace("1,1,1,1,1", "R-1, 007 ,V1,north,")
    )
    options = "--input-format csv --text-ids --output-format csv --no-header"
    assert run(f"{command} {options}", landing_dir, tmp_path / "out") == 0
    assert (
        "".join(path.read_text() for path in get_data_file_mtimes(tmp_path / "out"))
        == f"{expected}\n"
    )


def test_merges_batches_with_string_ids(tmp_path, capsys):
    landing_dir = write_delivery(
        tmp_path / "landing", VALID_LINE.replace("1,1,1,1,1", "R-1,U1,V1,north,")
    )
    for batch_id in (1, 2):
        assert (
            run(
                f"merge-batch --text-ids --batch-id {batch_id}",
                landing_dir,
                tmp_path / "out",
            )
            == 0
        )
    assert "|north|200.0|2|100.0|100.0|100.0|1|" in capsys.readouterr().out.replace(
        " ", ""
    )
