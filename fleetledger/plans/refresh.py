"""Refresh stored tables incrementally instead of rebuilding them from all rentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.times import (
    format_day,
    format_month,
    month_number,
    month_start,
    rental_day,
    time_literal,
)
from fleetledger.kpis import locations
from fleetledger.quality.arrivals import get_latest_versions
from fleetledger.session import run_concurrently
from fleetledger.sources.batch_table import BatchTable
from fleetledger.sources.formats import overwrite_partitions, publish
from fleetledger.sources.schemas import REQUIRED_FIELDS, with_id_type


def write_latest_versions(rentals: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the deduplicated ``latest_rentals``. Records with a null id go to ``unidentified_rentals``."""
    tables = {
        "latest_rentals": get_latest_versions(rentals),
        "unidentified_rentals": rentals.filter(F.col("rental_id").isNull()),
    }
    written = run_concurrently(
        rentals.sparkSession,
        lambda name: publish(tables[name], f"{output_dir}/{name}"),
        tables,
    )
    return written["latest_rentals"]


class MonthPartitionedKpis:
    """Transactions and revenue per day and location, partitioned by month. ``id_type`` is the location id type."""

    _SCHEMA = (
        "rental_month string, rental_date string, pickup_location bigint, "
        "total_transactions bigint, total_revenue double, load_no int"
    )

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint") -> None:
        self._spark = spark
        self._path = path
        self._schema = with_id_type(self._SCHEMA, id_type)

    def refresh(
        self, rentals: DataFrame, load_no: int, received_since: str | None = None
    ) -> None:
        """Recompute the partitions for the start months of records received at or after ``received_since``.

        ``rentals`` must contain all records so far. Other partitions are left unchanged; without ``received_since``,
        every month is written. Partitions are overwritten rather than appended to, so a load is idempotent.
        """
        start_time = F.col("rental_start_time")
        refresh_filter = start_time.isNotNull()
        if received_since:
            new_records = rentals.filter(
                refresh_filter & (F.col("received_at") >= time_literal(received_since))
            )
            # Collects only one value per calendar month. Literal filters let the scan skip files of earlier months.
            month = F.trunc(rental_day(), "month")
            affected_months = [
                row[0] for row in new_records.select(month).distinct().collect()
            ]
            refresh_filter = month.isin(affected_months) & (
                start_time >= F.lit(min(affected_months, default=None))
            )
        kpis = (
            rentals.filter(refresh_filter)
            .groupBy(rental_day().alias("day"), "pickup_location")
            .agg(
                F.count("rental_id").alias("total_transactions"),
                F.sum("total_amount").alias("total_revenue"),
            )
            .withColumns(
                {"rental_month": format_month("day"), "rental_date": format_day("day")}
            )
            .withColumn("load_no", F.lit(load_no))
        )
        overwrite_partitions(kpis.drop("day"), self._path, "rental_month")

    def read(self) -> DataFrame:
        """Read the stored table; ``load_no`` is the load that last wrote a row's partition."""
        df = self._spark.read.schema(self._schema).parquet(self._path)
        return df.select("rental_month", *df.drop("rental_month").columns)


class IncrementalLocationKpis:
    """Location KPIs updated incrementally from each batch of rentals, without rereading earlier rentals.

    The state holds running totals per location and the distinct (location, vehicle) pairs seen so far, which keep the
    vehicle count exact. A batch appends only its new pairs. ``id_type`` is the SQL type of location and vehicle ids.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint") -> None:
        self._totals = BatchTable(
            spark,
            f"{path}/totals",
            f"{locations.totals_schema(id_type)}, batches_seen bigint",
        )
        self._seen = BatchTable(
            spark,
            f"{path}/vehicles",
            f"pickup_location {id_type}, vehicle_id {id_type}",
        )
        self._batches = BatchTable(
            spark, f"{path}/batches", "row_count bigint, checksum decimal(38, 0)"
        )

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge a batch, or return ``False`` and change nothing if it was already merged. Batch ids must increase.

        Raises ``ValueError`` if a batch id is reused with different rows, since skipping them would lose data.
        """
        checksum = F.sum(F.xxhash64(*REQUIRED_FIELDS).cast("decimal(28, 0)"))
        fingerprint = batch.agg(
            F.count("*").alias("row_count"), checksum.alias("checksum")
        )
        is_new = self._batches.append(fingerprint, batch_id)
        if (
            not is_new
            and fingerprint.first() != self._batches.added_by(batch_id).first()
        ):
            raise ValueError(
                f"batch {batch_id} had other rows when it was merged; give further rows a new batch id"
            )
        # Write the totals last. If the merge fails in between, a retry finds the stored pairs and does not re-add them.
        vehicle_pairs = locations.select_location_vehicles(batch).distinct()
        self._seen.append(
            vehicle_pairs.join(self._seen.read(), vehicle_pairs.columns, "left_anti"),
            batch_id,
        )
        new_vehicles = locations.new_vehicle_totals(self._seen.added_by(batch_id))
        batch_totals = locations.merge_totals(
            locations.rental_totals(batch)
        ).withColumn("batches_seen", F.lit(1))
        return self._totals.replace(
            locations.merge_totals(self._totals.read(), batch_totals, new_vehicles),
            batch_id,
        )

    def merge_by_arrival(self, rentals: DataFrame, months_per_batch: int = 6) -> None:
        """Merge the rentals as one batch per calendar period of ``received_at``, oldest first.

        A previously merged period is skipped if its rows are unchanged, and raises ``ValueError`` if it has new rows.
        """
        month = month_number("received_at")
        periods = rentals.select(month - month % months_per_batch).distinct()
        for first_month in sorted(row[0] for row in periods.collect()):
            start = month_start(F.lit(first_month))
            end = month_start(F.lit(first_month + months_per_batch))
            self.merge(
                rentals.filter(
                    (F.col("received_at") >= start) & (F.col("received_at") < end)
                ),
                first_month,
            )

    def read(self) -> DataFrame:
        """Return the KPIs over all merged batches, with the number of batches in which each location occurred."""
        return locations.kpis_from_totals(self._totals.read(), "batches_seen")
