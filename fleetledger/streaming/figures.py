"""KPIs updated incrementally from the stream of rental records.

Records can arrive months late and must still be counted, so none of these jobs uses a watermark. Each is a streaming
aggregation: map-side partial aggregation reduces a hot key to one row per task before it reaches the state store.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetledger.functions import all_not_null
from fleetledger.functions.times import arrival_delay_hours
from fleetledger.kpis import locations
from fleetledger.kpis.daily import build_daily_table, day_figures
from fleetledger.kpis.users import user_aggregations
from fleetledger.sources.batch_table import BatchTable, newest_per_key
from fleetledger.sources.schemas import SCHEMAS, with_id_type
from fleetledger.sources.tables import Source, read_table
from fleetledger.streaming.first_seen import deduplicate_stream
from fleetledger.streaming.job import StreamJob, batch_writer, file_writer


class LocationKpiStream(StreamJob):
    """Maintains KPIs per pickup location, including an exact distinct vehicle count.

    State is keyed by location and vehicle to avoid one unbounded set per location. Each batch adds its rentals and
    newly seen vehicles to the stored totals, which have one row per location.
    """

    @cached_property
    def _totals(self) -> BatchTable:
        return self.table("location_totals", locations.totals_schema())

    def writers(self) -> dict[str, DataStreamWriter]:
        def merge_batch(increments: DataFrame, batch_id: int) -> bool:
            return self._totals.replace(
                locations.merge_totals(increments, self._totals.read()), batch_id
            )

        rentals = self.arrivals()
        location_vehicles = locations.select_location_vehicles(rentals)
        new_vehicles = locations.new_vehicle_totals(
            deduplicate_stream(location_vehicles, location_vehicles.columns)
        )
        increments = locations.rental_totals(rentals).unionByName(
            new_vehicles, allowMissingColumns=True
        )
        return {"location_totals": batch_writer(increments, "update", merge_batch)}

    def result(self) -> DataFrame:
        return locations.kpis_from_totals(self._totals.read())


class DailyKpiStream(StreamJob):
    """Maintains daily KPIs. A new minimum or maximum amount affects every row, so each batch rewrites the table."""

    _SCHEMA = (
        "rental_date string, total_transactions bigint, total_revenue double, "
        "max_transaction_amount double, min_transaction_amount double"
    )

    @cached_property
    def _days(self) -> BatchTable:
        return self.table("daily_kpis", self._SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        def publish(daily_metrics: DataFrame, batch_id: int) -> bool:
            return self._days.replace(build_daily_table(daily_metrics), batch_id)

        return {
            "daily_kpis": batch_writer(
                day_figures(self.arrivals()), "complete", publish
            )
        }

    def result(self) -> DataFrame:
        return self._days.read()


class UserMetricsStream(StreamJob):
    """Maintains spend, average rental duration and latest arrival per user. Each batch upserts only its own users."""

    _SCHEMA = "user_id bigint, total_spent double, avg_rental_duration double, last_received timestamp_ntz"

    @cached_property
    def _users(self) -> BatchTable:
        return self.table("user_metrics", self._SCHEMA, newest_per_key("user_id"))

    def writers(self) -> dict[str, DataStreamWriter]:
        users = (
            self.arrivals()
            .groupBy("user_id")
            .agg(*user_aggregations(), F.max("received_at").alias("last_received"))
        )
        return {"user_metrics": batch_writer(users, "update", self._users.append)}

    def result(self) -> DataFrame:
        return self._users.read()


class VehiclePositionStream(StreamJob):
    """Tracks each vehicle's latest drop-off location by event time, regardless of arrival order."""

    _SCHEMA = "vehicle_id bigint, location_id bigint, returned_at timestamp_ntz, received_at timestamp_ntz"

    @cached_property
    def _positions(self) -> BatchTable:
        return self.table("positions", self._SCHEMA, newest_per_key("vehicle_id"))

    def writers(self) -> dict[str, DataStreamWriter]:
        dropoff = F.struct(
            F.col("rental_end_time").alias("returned_at"),
            "received_at",
            F.col("dropoff_location").alias("location_id"),
        )
        positions = (
            self.arrivals()
            .filter(all_not_null("vehicle_id", "rental_end_time", "dropoff_location"))
            .groupBy("vehicle_id")
            .agg(F.max(dropoff).alias("latest"))
            .select("vehicle_id", "latest.*")
        )
        return {"positions": batch_writer(positions, "update", self._positions.append)}

    def result(self) -> DataFrame:
        return self._positions.read()


class ReturnWindowStream(StreamJob):
    """Aggregates returns and revenue per region over 24-hour windows that slide every six hours.

    Records received more than ``late_after_hours`` after the return are excluded and routed to ``late_returns``.
    Lateness is evaluated per record. A watermark would make it depend on other records, and a single future-dated
    return would close all open windows.
    """

    _SCHEMA = "region_name string, window_start timestamp_ntz, dropoffs bigint, revenue double"

    def __init__(
        self,
        spark: SparkSession,
        inbox: Source,
        output_dir: str,
        master_dir: Source | None = None,
        late_after_hours: float = 48,
    ) -> None:
        """Read the locations table from ``master_dir``, which defaults to the inbox."""
        super().__init__(spark, inbox, output_dir)
        locations_df = read_table(spark, master_dir or inbox, "locations")
        self._regions = locations_df.select(
            F.col("location_id").alias("dropoff_location"), "region_name"
        )
        self._late_after_hours = late_after_hours
        self._late_path = f"{output_dir}/late_returns"
        self._windows = self.table(
            "windows", self._SCHEMA, newest_per_key("region_name", "window_start")
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        rentals = self.arrivals()
        is_late = arrival_delay_hours() > self._late_after_hours
        windows = (
            rentals.filter(~is_late)
            .join(self._regions, "dropoff_location", "left")
            .groupBy("region_name", F.window("rental_end_time", "24 hours", "6 hours"))
            .agg(F.count("*").alias("dropoffs"), F.sum("total_amount").alias("revenue"))
            .withColumn("window_start", F.col("window.start"))
        )
        return {
            "windows": batch_writer(windows, "update", self._windows.append),
            "late_returns": file_writer(rentals.filter(is_late), self._late_path),
        }

    def result(self) -> DataFrame:
        return self._windows.read()

    def late_returns(self) -> DataFrame:
        """Read the late records that were excluded from the windows."""
        schema = with_id_type(SCHEMAS["rental_transactions"], self.inbox.id_type)
        return self.spark.read.schema(schema).parquet(self._late_path)
