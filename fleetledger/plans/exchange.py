"""Profile incoming deliveries and export KPIs for other teams."""

import logging
import reprlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.kpis.locations import location_figures
from fleetledger.session import run_concurrently
from fleetledger.sources.catalog import describe_tables
from fleetledger.sources.formats import overwrite, read_csv
from fleetledger.sources.schemas import CORE_TABLES
from fleetledger.sources.tables import Delivery

log = logging.getLogger(__name__)


def format_preview(df: DataFrame, num_rows: int = 5) -> str:
    """Format the column names and up to ``num_rows`` arbitrary rows as text, truncating long strings."""
    lines = (
        " | ".join(reprlib.repr(v) if isinstance(v, str) else str(v) for v in row)
        for row in df.take(num_rows)
    )
    return "\n".join([" | ".join(df.columns), *lines])


def profile_delivery(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Load the rentals and the master tables, log a preview of each, and list their columns, types and row counts."""

    def load_and_preview(table: str) -> DataFrame:
        df = delivery.load(spark, table)
        log.info("%s\n%s", delivery.path(table), format_preview(df))
        return df

    return describe_tables(run_concurrently(spark, load_and_preview, CORE_TABLES))


def build_named_location_kpis(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Return every location in ``locations`` with its name, city, transaction count and revenue."""
    kpis = location_figures(rentals).select(
        F.col("pickup_location").alias("location_id"),
        "total_transactions",
        "total_revenue",
    )
    named_kpis = locations.select("location_id", "location_name", "city").join(
        kpis, "location_id", "left"
    )
    return named_kpis.fillna(0, ["total_transactions"])


def export(
    df: DataFrame, path: str, file_format: str = "csv", *, header: bool = True
) -> DataFrame:
    """Overwrite ``path`` with the DataFrame and read it back as a downstream consumer would.

    Strings round-trip exactly, even in CSV, and empty strings stay distinct from null.
    """
    overwrite(df, path, file_format, header=header)
    if file_format == "parquet":
        return df.sparkSession.read.parquet(path)
    return read_csv(df.sparkSession, path, df.schema, header=header, multiline=True)
