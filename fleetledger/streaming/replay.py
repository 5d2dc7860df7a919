"""Replay stored tables through a streaming job in arrival order, for backfills or testing."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import time_literal
from fleetledger.session import run_concurrently
from fleetledger.sources.tables import Source, read_table
from fleetledger.streaming.job import StreamJob

# The arrival time column of each table.
_ARRIVAL_COLUMNS = {
    "rental_transactions": "received_at",
    "rental_corrections": "changed_at",
    "rental_uploads": "upload_date",
}


def replay(job: StreamJob, source: Source, num_batches: int = 3) -> DataFrame:
    """Replay the job's input tables into its empty Parquet inbox in similarly sized batches and return its result.

    The job starts and stops once per batch, so every batch after the first restarts from checkpoints.
    """
    tables = {name: read_table(job.spark, source, name) for name in job.inputs}
    for time_range in pairwise(
        [None, *_compute_batch_boundaries(tables, num_batches), None]
    ):
        _deliver_batch(job, tables, *time_range)
        job.run()
    return job.result()


def _compute_batch_boundaries(
    tables: dict[str, DataFrame], num_batches: int
) -> list[str]:
    arrivals = (
        tables[name].selectExpr(
            f"CAST({_ARRIVAL_COLUMNS[name]} AS TIMESTAMP_NTZ) AS at"
        )
        for name in tables
    )
    quantiles = F.percentile_approx(
        "at", [i / num_batches for i in range(num_batches)], 100
    ).cast("array<string>")
    return (reduce(DataFrame.unionByName, arrivals).select(quantiles).first()[0] or [])[
        1:
    ]


def _deliver_batch(
    job: StreamJob, tables: dict[str, DataFrame], start: str | None, end: str | None
) -> None:
    def in_time_range(ts: Column) -> Column:
        return (ts > time_literal(start) if start else F.lit(True)) & (
            ts <= time_literal(end) if end else True
        )

    def append_to_inbox(name: str) -> None:
        batch_df = tables[name].filter(in_time_range(F.col(_ARRIVAL_COLUMNS[name])))
        batch_df.write.mode("append").parquet(f"{job.inbox.folder}/{name}")

    run_concurrently(job.spark, append_to_inbox, tables)
