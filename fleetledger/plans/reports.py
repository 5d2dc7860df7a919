"""SQL reports over the published KPI tables.

Amounts are compared to the cent and ties are broken by ascending key, so reports are deterministic. Spark executes
``ORDER BY ... LIMIT`` with a bounded heap per task rather than a full sort.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.functions.money import cents
from fleetledger.plans.kpi_jobs import KPI_TABLES
from fleetledger.session import run_concurrently
from fleetledger.sources.catalog import register_folder
from fleetledger.sources.formats import publish

RESULTS_FOLDER = "results"

PEAK_REVENUE_PER_DAY_SQL = """
    SELECT rental_date, max(total_revenue) AS total_revenue
    FROM user_transaction_kpis_parquet
    GROUP BY rental_date
"""


@dataclass(frozen=True)
class TopKReport:
    """A top-k query over ``source`` (a table name or subquery), ranked by ``amount``; ``entity`` is the key column."""

    name: str
    source: str
    entity: str
    amount: str

    @property
    def sql(self) -> str:
        """The SQL statement, with the row limit as the named parameter ``k``."""
        order_by = (
            f"rint({self.amount} * 100) DESC NULLS LAST, {self.entity} NULLS LAST"
        )
        return f"SELECT * FROM {self.source} ORDER BY {order_by} LIMIT :k"


TOP_DAYS = TopKReport(
    "days", f"({PEAK_REVENUE_PER_DAY_SQL})", "rental_date", "total_revenue"
)
TOP_USERS = TopKReport("users", "user_metrics_parquet", "user_id", "total_spent")
TOP_LOCATIONS = TopKReport(
    "locations", "location_kpis_parquet", "pickup_location", "max_transaction"
)
REPORTS = (TOP_DAYS, TOP_USERS, TOP_LOCATIONS)


def register_kpi_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Iterable[str] = KPI_TABLES,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Register the written KPI directories as ``<table>_parquet``, in the session or in a catalog ``database``.

    Partially written directories are rejected.
    """
    paths = {f"{table}_parquet": f"{output_dir}/{table}" for table in tables}
    return run_concurrently(
        spark, lambda name: register_folder(spark, name, paths[name], database), paths
    )


def run_report(
    spark: SparkSession, report: TopKReport, output_dir: str, k: int = 5
) -> DataFrame:
    """Run a report against the registered tables, write it under ``results`` and return the written rows."""
    return publish(
        spark.sql(report.sql, args={"k": k}),
        f"{output_dir}/{RESULTS_FOLDER}/top_{report.name}",
    )


def run_reports(spark: SparkSession, output_dir: str, k: int = 5) -> DataFrame:
    """Register the KPI tables, run and write all reports, and return their ranks, entities and amounts."""
    register_kpi_tables(spark, output_dir)
    return _combine_rankings(
        run_concurrently(
            spark, lambda report: run_report(spark, report, output_dir, k), REPORTS
        )
    )


def _combine_rankings(results: Mapping[TopKReport, DataFrame]) -> DataFrame:
    def rank_rows(report: TopKReport) -> DataFrame:
        # An unpartitioned window is safe here because a stored report has at most k rows.
        window = Window.orderBy(
            cents(report.amount).desc_nulls_last(), F.asc_nulls_last(report.entity)
        )
        return results[report].select(
            F.lit(report.name).alias("report"),
            F.row_number().over(window).alias("place"),
            F.col(report.entity).cast("string").alias("entity"),
            F.col(report.amount).alias("amount"),
        )

    return reduce(DataFrame.unionByName, map(rank_rows, results))
