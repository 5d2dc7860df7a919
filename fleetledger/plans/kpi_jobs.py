"""Jobs that build the three published KPI tables from delivered files.

Each job overwrites its tables in the output directory, so reruns on the same input are idempotent.
"""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetledger.kpis.daily import daily_kpis
from fleetledger.kpis.locations import location_kpis
from fleetledger.kpis.users import build_daily_and_user_tables, user_metrics
from fleetledger.quality.uploads import validate_uploads
from fleetledger.session import run_concurrently
from fleetledger.sources.formats import observe_row_count, force_evaluation, write_table
from fleetledger.sources.quarantine import write_validated_tables
from fleetledger.sources.schemas import CORE_TABLES, MASTER_TABLES
from fleetledger.sources.tables import Delivery

log = logging.getLogger(__name__)

LOCATION_TABLE = "location_kpis"
DAILY_TABLE = "user_transaction_kpis"
USER_TABLE = "user_metrics"
KPI_TABLES = (LOCATION_TABLE, DAILY_TABLE, USER_TABLE)

SCREENED_UPLOADS = "screened_uploads"

KpiTransform = Callable[[DataFrame], DataFrame]


@dataclass
class JobReport:
    """Row counts and duration of a job run. Counts are observed during execution and need no extra scan."""

    job: str
    rows_read: dict[str, int] = field(default_factory=dict)
    rows_written: dict[str, int] = field(default_factory=dict)
    seconds: float = 0.0


@contextmanager
def _track_job(job: str) -> Iterator[JobReport]:
    report = JobReport(job)
    start_time = time.monotonic()
    log.info("%s started", job)
    yield report
    report.seconds = time.monotonic() - start_time
    log.info(
        "%s took %.1f s; rows read: %s; written: %s",
        job,
        report.seconds,
        report.rows_read,
        report.rows_written,
    )


def _load(spark: SparkSession, delivery: Delivery, table: str) -> DataFrame:
    df = delivery.load(spark, table)
    log.info("%s has the schema %s", delivery.path(table), df.schema.simpleString())
    return df


def write_kpi_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    output_format: str = "parquet",
    *,
    header: bool = True,
) -> dict[str, int]:
    """Overwrite one directory per table and return the row count written to each. ``header`` applies to CSV."""
    return run_concurrently(
        spark,
        lambda name: write_table(
            tables[name], f"{output_dir}/{name}", output_format, header=header
        ),
        tables,
    )


def build_kpi_tables(rentals: DataFrame) -> dict[str, DataFrame]:
    """Return the three KPI tables by name. Each runs its own column-pruned scan, which suits Parquet input."""
    return {
        LOCATION_TABLE: location_kpis(rentals),
        DAILY_TABLE: daily_kpis(rentals),
        USER_TABLE: user_metrics(rentals),
    }


def _run_kpi_job(
    spark: SparkSession,
    delivery: Delivery,
    table: str,
    figures: KpiTransform,
    folder: str,
    file_format: str,
    header: bool,
) -> JobReport:
    with _track_job(f"{table} job") as report:
        rentals, get_row_count = observe_row_count(
            _load(spark, delivery, "rental_transactions")
        )
        report.rows_written = write_kpi_tables(
            spark, {table: figures(rentals)}, folder, file_format, header=header
        )
        report.rows_read = {"rental_transactions": get_row_count()}
    return report


def run_location_job(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    output_format: str = "parquet",
    *,
    header: bool = True,
) -> JobReport:
    """Write ``location_kpis`` from the delivered rentals."""
    return _run_kpi_job(
        spark,
        delivery,
        LOCATION_TABLE,
        location_kpis,
        output_dir,
        output_format,
        header,
    )


def run_user_metrics_job(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    output_format: str = "parquet",
    *,
    header: bool = True,
) -> JobReport:
    """Write only ``user_metrics``, which requires no input other than the delivered rentals."""
    return _run_kpi_job(
        spark, delivery, USER_TABLE, user_metrics, output_dir, output_format, header
    )


def run_user_transaction_job(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    output_format: str = "parquet",
    *,
    header: bool = True,
) -> JobReport:
    """Write ``user_transaction_kpis`` and ``user_metrics`` from one scan of the delivered rentals.

    No KPI uses the master tables. They are still loaded in full, so that a corrupt delivery fails the job before
    anything is published.
    """
    with _track_job("user and transaction job") as report:
        inputs = run_concurrently(
            spark,
            lambda table: observe_row_count(_load(spark, delivery, table)),
            CORE_TABLES,
        )
        run_concurrently(
            spark, lambda table: force_evaluation(inputs[table].frame), MASTER_TABLES
        )
        daily, users = build_daily_and_user_tables(inputs["rental_transactions"].frame)
        kpis = {DAILY_TABLE: daily, USER_TABLE: users}
        report.rows_written = write_kpi_tables(
            spark, kpis, output_dir, output_format, header=header
        )
        report.rows_read = {
            table: observed.rows() for table, observed in inputs.items()
        }
    return report


def run_validated_location_job(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    output_format: str = "parquet",
    *,
    header: bool = True,
) -> JobReport:
    """Validate the delivered uploads, quarantine invalid rows, and write ``location_kpis`` from the valid ones.

    An upload that lacks a required column fails the job before anything is written.
    """
    with _track_job("validated location job") as report:
        parsed_uploads = validate_uploads(_load(spark, delivery, "rental_uploads"))
        validated, row_counts = write_validated_tables(
            parsed_uploads, f"{output_dir}/{SCREENED_UPLOADS}"
        )
        kpis = {LOCATION_TABLE: location_kpis(validated.accepted())}
        report.rows_written = row_counts | write_kpi_tables(
            spark, kpis, output_dir, output_format, header=header
        )
        report.rows_read = {"rental_uploads": sum(row_counts.values())}
    return report
