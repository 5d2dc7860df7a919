"""Tests for streaming job output across micro-batches and for crash recovery."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetledger.operators.skew import lookup
from fleetledger.sources.batch_table import BatchTable, newest_per_key
from fleetledger.streaming import figures, matching, records, sessions
from fleetledger.streaming.job import StreamJob
from tests.helpers import (
    arrow_table,
    assert_rows_equal,
    at,
    correction,
    get_data_file_mtimes,
    with_read_counter,
    rental,
    stop,
    upload,
    write_tables,
)


class StreamHarness:
    """Feed batches to a streaming job, recreating the job each time to simulate a restart."""

    def __init__(self, spark, base_dir: Path, job_class, **options):
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.new_job = lambda: job_class(
            spark, str(self.inbox), str(self.output), **options
        )
        self.numbers = count()

    def feed(self, *rows_per_input):
        """Write a list of rows to each of the job's inputs, then run and return the job."""
        job = self.new_job()
        for table, rows in zip(job.inputs, rows_per_input, strict=True):
            (self.inbox / table).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(table, rows),
                self.inbox / table / f"{next(self.numbers)}.parquet",
            )
        job.run()
        return job

    def crash_before_commit(self):
        """Simulate a crash between the sink write and the checkpoint commit so that Spark replays the last batch."""
        for commits_dir in self.output.glob("checkpoints/*/commits"):
            latest_commit = max(commits_dir.glob("[0-9]*"))
            latest_commit.unlink()
            (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def inbox_rows_read(spark, monkeypatch):
    """Return an accumulator that counts the rows jobs read from their input directories."""
    rows_read = spark.sparkContext.accumulator(0)
    original_arrivals = StreamJob.arrivals
    monkeypatch.setattr(
        StreamJob,
        "arrivals",
        lambda *args: with_read_counter(original_arrivals(*args), rows_read),
    )
    return rows_read


def test_location_kpis_count_distinct_vehicles_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, figures.LocationKpiStream)
    unchanged_row = (2, None, 1, None, None, None, 0, 2.0)
    job = harness.feed(
        [rental(), rental(pickup_location=2, vehicle_id=None, total_amount=None)]
    )
    assert_rows_equal(
        job.result(), [(1, 10.0, 1, 10.0, 10.0, 10.0, 1, 2.0), unchanged_row]
    )
    harness.crash_before_commit()
    job = harness.feed(
        [rental(total_amount=40.0), rental(vehicle_id=2), rental(pickup_location=None)]
    )
    assert_rows_equal(
        job.result(), [(1, 60.0, 3, 20.0, 40.0, 10.0, 2, 6.0), unchanged_row]
    )


def test_new_global_max_updates_days_outside_current_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, figures.DailyKpiStream)
    assert_rows_equal(
        harness.feed([rental()]).result(), [("2024-05-01", 1, 10.0, 10.0, 10.0)]
    )
    harness.crash_before_commit()
    job = harness.feed(
        [
            rental(rental_start_time=None, total_amount=99.0),
            rental(rental_start_time="2020-01-01"),
        ]
    )
    assert_rows_equal(
        job.result(),
        [("2024-05-01", 1, 10.0, 99.0, 10.0), ("2020-01-01", 1, 10.0, 99.0, 10.0)],
    )


def test_user_upserts_recover_from_crash_before_or_after_write(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, figures.UserMetricsStream)
    harness.feed([rental(), rental(user_id=None), rental(user_id=2)])
    mtimes_before = get_data_file_mtimes(harness.output)
    harness.crash_before_commit()
    harness.new_job().run()
    assert get_data_file_mtimes(harness.output) == mtimes_before

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(BatchTable, "append", stop)
        harness.feed([rental(rental_end_time="2024-05-01 12:00")])
    user_metrics_df = (
        harness.feed([rental(user_id=None)]).result().drop("last_received")
    )
    assert_rows_equal(
        user_metrics_df, [(1, 20.0, 10800.0), (None, 20.0, 7200.0), (2, 10.0, 7200.0)]
    )


def test_out_of_order_return_does_not_overwrite_newer_vehicle_position(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, figures.VehiclePositionStream)
    harness.feed([rental(dropoff_location=5), rental(vehicle_id=2)])
    harness.crash_before_commit()
    older = rental(
        dropoff_location=6, rental_end_time="2024-04-01", received_at="2024-06-01"
    )
    newer = rental(vehicle_id=2, dropoff_location=7, rental_end_time="2024-05-02")
    assert_rows_equal(
        harness.feed([older, newer]).result().select("vehicle_id", "location_id"),
        [(1, 5), (2, 7)],
    )


def test_late_returns_go_to_side_output_and_future_returns_do_not_close_windows(
    spark, tmp_path
):
    master_dir = write_tables(
        tmp_path / "masters", locations=[{"location_id": 1, "region_name": "North"}]
    )
    harness = StreamHarness(
        spark, tmp_path, figures.ReturnWindowStream, master_dir=master_dir
    )
    late_return = rental(rental_id=7, received_at="2024-05-03 10:00:00.000001")
    harness.feed(
        [
            rental(),
            late_return,
            rental(rental_end_time="2030-01-01", dropoff_location=None),
        ]
    )
    harness.crash_before_commit()
    job = harness.feed(
        [rental(received_at="2024-05-03 10:00"), rental(rental_end_time=None)]
    )

    starts = [
        "2024-04-30 12:00",
        "2024-04-30 18:00",
        "2024-05-01 00:00",
        "2024-05-01 06:00",
    ]
    assert_rows_equal(
        job.result().filter("region_name = 'North'"),
        [("North", at(start), 2, 20.0) for start in starts],
    )
    assert_rows_equal(job.late_returns(), [late_return.values()])


def test_each_upload_is_accepted_or_quarantined_exactly_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, records.ValidationStream)
    # The invalid values are synthetic test data.
    harness.feed([upload(1), upload(2, total_amount="N/A")])
    harness.crash_before_commit()
    validation_output = harness.feed(
        [upload(3, rental_end_time="2024-05-01 07:59:59.9"), upload(4)]
    ).screened
    assert_rows_equal(
        validation_output.accepted().select("row_id", "total_amount"),
        [(1, 10.0), (4, 10.0)],
    )
    assert_rows_equal(
        validation_output.quarantined().select(
            "row_id", "total_amount", "reject_reason"
        ),
        [(2, "N/A", "unreadable_total_amount"), (3, "10.0", "end_before_start")],
    )


def test_deduplication_emits_each_version_once_with_earliest_arrival_time(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, records.DeduplicationStream)
    first_received = at("2024-05-01 11:00")
    resent_at = at("2030-01-01")
    harness.feed(
        [
            rental(user_id=None, received_at="2024-05-02"),
            rental(user_id=None),
            rental(rental_id=None),
        ]
    )
    harness.crash_before_commit()
    resent_rentals = [rental(user_id=None), rental(user_id=2), rental(rental_id=None)]
    job = harness.feed([row | {"received_at": resent_at} for row in resent_rentals])
    assert_rows_equal(
        job.result().select("rental_id", "user_id", "first_received"),
        [
            (1, None, first_received),
            (1, 2, resent_at),
            (None, 1, first_received),
            (None, 1, resent_at),
        ],
    )


def test_corrections_match_rentals_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, matching.CorrectionMatchStream)
    early_correction = correction(1, "2024-05-01 12:00", rental_id=2)
    job = harness.feed([rental(), rental()], [early_correction])
    assert_rows_equal(job.result().select("correction_id", "old_amount"), [(1, None)])
    harness.crash_before_commit()
    job = harness.feed(
        [rental(rental_id=2, total_amount=20.0, received_at="2024-05-02 12:00")],
        [
            early_correction,
            correction(2, "2024-05-31 11:00"),
            correction(3, "2024-05-31 11:00:00.000001"),
        ],
    )
    assert_rows_equal(
        job.result().select("correction_id", "old_amount"),
        [(1, 20.0), (2, 10.0), (2, 10.0), (3, None)],
    )


def test_late_arriving_correction_is_matched(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, matching.CorrectionMatchStream)
    harness.feed(
        [rental(), rental(rental_id=2, received_at="2030-01-01")],
        [correction(1, "2030-01-01", rental_id=2)],
    )
    harness.feed([], [])
    job = harness.feed([], [correction(2, "2024-05-02")])
    assert_rows_equal(
        job.result().select("correction_id", "old_amount"), [(1, 10.0), (2, 10.0)]
    )


def test_matching_recovers_from_crash_after_batch_is_stored(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, matching.CorrectionMatchStream)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(matching, "lookup", stop)
        harness.feed([rental()], [correction(1, "2024-05-02")])
    job = harness.feed([rental(total_amount=20.0)], [])
    assert_rows_equal(
        job.result().select("correction_id", "old_amount"), [(1, 10.0), (1, 20.0)]
    )


def test_matching_joins_only_new_rows_within_date_range(spark, tmp_path, monkeypatch):
    def lookup_spy(rentals_df, corrections_df, *join_keys):
        join_row_counts.append(rentals_df.join(corrections_df, list(join_keys)).count())
        return lookup(rentals_df, corrections_df, *join_keys)

    harness = StreamHarness(spark, tmp_path, matching.CorrectionMatchStream)
    join_row_counts = []
    monkeypatch.setattr(matching, "lookup", lookup_spy)
    out_of_range = [
        correction(i, day) for i, day in enumerate(["2024-01-01", "2024-12-01"] * 50)
    ]
    harness.feed(
        [rental(), *[rental(received_at="2024-08-01")] * 100],
        [*out_of_range, correction(100, "2024-05-02")],
    )
    job = harness.feed(
        [rental(received_at="2023-01-01"), rental(received_at="2025-06-01")], []
    )
    assert (
        sum(join_row_counts)
        == job.result().filter("received_at IS NOT NULL").count()
        == 1
    )


def test_matching_reads_batch_once_per_table(spark, tmp_path, inbox_rows_read):
    StreamHarness(spark, tmp_path, matching.CorrectionMatchStream).feed(
        [rental()] * 9, [correction(1, "2024-05-02")]
    )
    assert inbox_rows_read.value == 2 * 10


def test_join_inputs_are_filtered_to_corrected_rentals_and_their_days(
    spark, tmp_path, monkeypatch
):
    def lookup_spy(rentals_df, corrections_df, *join_keys):
        join_input_counts.append(
            (rentals_df.count(), corrections_df.select("day").distinct().count())
        )
        return lookup(rentals_df, corrections_df, *join_keys)

    harness = StreamHarness(spark, tmp_path, matching.CorrectionMatchStream)
    join_input_counts = []
    monkeypatch.setattr(matching, "lookup", lookup_spy)
    harness.feed(
        [rental(rental_id=rental_id) for rental_id in range(50)],
        [correction(1, "2024-05-02")],
    )
    assert join_input_counts == [(1, 1)]


def test_null_ids_and_timestamps_never_match_and_duplicate_rentals_each_match(
    spark, tmp_path, at_large_scale
):
    harness = StreamHarness(spark, tmp_path, matching.CorrectionMatchStream)
    undated_rentals = [rental(received_at=None), rental(rental_id=2, received_at=None)]
    rentals = [rental(total_amount=None), rental(rental_id=None), *undated_rentals]
    corrections = [
        correction(1, "2024-05-02", change_type=None),
        correction(2, "2024-05-02", rental_id=2),
        correction(3, "2024-05-02", rental_id=None),
        correction(4, None),
    ]
    harness.feed(rentals, corrections * 2)
    job = harness.feed(rentals, [*corrections, correction(5, "2024-04-30 11:00")])
    matched = [(1, at("2024-05-01 11:00")), (5, at("2024-05-01 11:00"))]
    assert_rows_equal(
        job.result().select("correction_id", "received_at"),
        [*matched * 2, (2, None), (3, None), (4, None)],
    )


def test_sessions_are_resolved_only_for_users_in_current_batch(
    spark, tmp_path, monkeypatch
):
    def resolve_spy(snapshot_df, changes_df):
        resolved_user_ids.update(
            row.user_id for row in snapshot_df.union(changes_df).collect()
        )
        return newest_per_key("user_id")(snapshot_df, changes_df)

    harness = StreamHarness(spark, tmp_path, sessions.SessionStream)
    resolved_user_ids = set()
    harness.feed([rental(user_id=user_id) for user_id in range(2_000)])
    monkeypatch.setattr(sessions, "newest_per_key", lambda key: resolve_spy)
    harness.feed([rental(user_id=7)])
    assert resolved_user_ids == {7}


def test_late_record_merges_two_sessions(spark, tmp_path):
    def make_rentals(*start_days):
        return [rental(rental_start_time=f"2024-05-{day:02}") for day in start_days]

    harness = StreamHarness(spark, tmp_path, sessions.SessionStream)
    assert (
        harness.feed([*make_rentals(1, 7, 11), rental(user_id=2)]).result().count() == 4
    )
    harness.crash_before_commit()
    assert_rows_equal(
        harness.feed(make_rentals(4)).result(),
        [
            (1, at("2024-05-01"), at("2024-05-07"), 3, 30.0),
            (1, at("2024-05-11"), at("2024-05-11"), 1, 10.0),
            (2, at("2024-05-01 08:00"), at("2024-05-01 08:00"), 1, 10.0),
        ],
    )
