"""Orchestrate the end-to-end KPI workflow: both jobs, then the reports."""

import json
import logging
from dataclasses import asdict
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans import kpi_jobs
from fleetledger.plans.reports import run_reports
from fleetledger.sources.schemas import CORE_TABLES
from fleetledger.sources.storage import (
    fingerprint_files,
    is_complete,
    read_text,
    write_text,
)
from fleetledger.sources.tables import Delivery

log = logging.getLogger(__name__)

# Lineage marker stored in the table directory, where readers ignore it and any overwrite of the table deletes it.
_ORIGIN_FILE = "_ORIGIN.json"


def run_workflow(
    spark: SparkSession, delivery: Delivery, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Publish and register a delivery's three KPI tables, then write and return the top-five reports.

    Run metadata is stored in ``<output_dir>/runs/<run_id>``: ``status.json`` plus one file per completed job. When
    an interrupted run is resumed with the same ``run_id``, a job is skipped only if its tables are complete and were
    written by that run from the same input files. Reports are only built from fully written tables.
    """
    run_id = run_id or uuid4().hex
    run_dir = f"{output_dir}/runs/{run_id}"
    jobs = {
        "location_job": (kpi_jobs.run_location_job, [kpi_jobs.LOCATION_TABLE]),
        "user_transaction_job": (
            kpi_jobs.run_user_transaction_job,
            [kpi_jobs.DAILY_TABLE, kpi_jobs.USER_TABLE],
        ),
    }

    def write_status(status: str, **details: str) -> None:
        log.info("run %s: %s", run_id, status)
        entry = {
            "run_id": run_id,
            "status": status,
            "at": datetime.now(UTC).isoformat(),
            **details,
        }
        write_text(spark, f"{run_dir}/status.json", json.dumps(entry))

    def is_up_to_date(table_dir: str, lineage: str) -> bool:
        return (
            is_complete(spark, table_dir)
            and read_text(spark, f"{table_dir}/{_ORIGIN_FILE}") == lineage
        )

    write_status("running")
    try:
        fingerprints = [
            fingerprint_files(spark, delivery.path(table)) for table in CORE_TABLES
        ]
        lineage = json.dumps(
            {"run_id": run_id, "delivery": asdict(delivery), "inputs": fingerprints}
        )
        for job_name, (job, tables) in jobs.items():
            table_dirs = [f"{output_dir}/{table}" for table in tables]
            if all(is_up_to_date(table_dir, lineage) for table_dir in table_dirs):
                log.info(
                    "run %s: %s has finished before and is skipped", run_id, job_name
                )
                continue
            write_text(
                spark,
                f"{run_dir}/{job_name}.json",
                json.dumps(asdict(job(spark, delivery, output_dir))),
            )
            for table_dir in table_dirs:
                write_text(spark, f"{table_dir}/{_ORIGIN_FILE}", lineage)
        reports = run_reports(spark, output_dir)
    except Exception as error:
        write_status("failed", error=str(error))
        raise
    write_status("succeeded")
    return reports
