"""Query wrappers for the jobs: each reads a directory of tables, writes to scratch space and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.times import time_literal
from fleetledger.kpis import daily, facts, locations, users
from fleetledger.plans import (
    analyst,
    corrections,
    exchange,
    history,
    kpi_jobs,
    refresh,
    reports,
    workflow,
)
from fleetledger.plans.consolidation import run_consolidation
from fleetledger.quality import landed_files, reconciliation, uploads
from fleetledger.session import run_concurrently
from fleetledger.sources.catalog import describe_tables
from fleetledger.sources.formats import publish
from fleetledger.sources.quarantine import write_validated_tables
from fleetledger.sources.schemas import CORE_TABLES, RENTAL_FIELDS
from fleetledger.sources.scratch import materialize, scratch_dir
from fleetledger.sources.tables import (
    Delivery,
    Source,
    as_delivery,
    land_as_csv,
    read_rentals,
    read_table,
)


def _ensure_delivery(spark: SparkSession, source: Source, *tables: str) -> Delivery:
    return (
        source
        if isinstance(source, Delivery)
        else land_as_csv(spark, source, scratch_dir(spark, "landing"), tables)
    )


def _write_and_register_tables(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> str:
    """Write and register KPI tables in a new output directory, and return its path."""
    output_dir = scratch_dir(spark, "kpis")
    kpi_jobs.write_kpi_tables(spark, tables, output_dir)
    reports.register_kpi_tables(spark, output_dir, tables)
    return output_dir


def location_kpi_job(spark: SparkSession, source: Source) -> DataFrame:
    """Run the location job end to end on rental CSV files and return the ``location_kpis`` Parquet table."""
    output_dir = scratch_dir(spark, "kpis")
    kpi_jobs.run_location_job(
        spark, _ensure_delivery(spark, source, "rental_transactions"), output_dir
    )
    return spark.read.parquet(f"{output_dir}/{kpi_jobs.LOCATION_TABLE}")


def user_transaction_job(spark: SparkSession, source: Source) -> DataFrame:
    """Run the user and transaction job on the four CSV inputs, write both tables and return the daily one."""
    output_dir = scratch_dir(spark, "kpis")
    kpi_jobs.run_user_transaction_job(
        spark, _ensure_delivery(spark, source, *CORE_TABLES), output_dir
    )
    return spark.read.parquet(f"{output_dir}/{kpi_jobs.DAILY_TABLE}")


def user_metrics_job(spark: SparkSession, source: Source) -> DataFrame:
    """Run the user metrics job on rental CSV files and return the ``user_metrics`` Parquet table."""
    output_dir = scratch_dir(spark, "kpis")
    kpi_jobs.run_user_metrics_job(
        spark, _ensure_delivery(spark, source, "rental_transactions"), output_dir
    )
    return spark.read.parquet(f"{output_dir}/{kpi_jobs.USER_TABLE}")


def validated_location_kpi_job(spark: SparkSession, source: Source) -> DataFrame:
    """Compute location KPIs from the uploaded rows that pass validation, and quarantine the rest."""
    output_dir = scratch_dir(spark, "kpis")
    kpi_jobs.run_validated_location_job(spark, as_delivery(source), output_dir)
    return spark.read.parquet(f"{output_dir}/{kpi_jobs.LOCATION_TABLE}")


def analyst_kpi_job(spark: SparkSession, source: Source) -> DataFrame:
    """Run the analyst job on CSV files with string ids, write headerless CSV and return the user-by-day table."""
    delivery = _ensure_delivery(spark, source, *analyst.INPUT_TABLES)
    return analyst.run_analyst_job(spark, delivery, scratch_dir(spark, "analyst"))[
        analyst.USER_DAY_TABLE
    ]


def consolidated_rentals_job(spark: SparkSession, source: Source) -> DataFrame:
    """Consolidate all three feeds into one valid record per rental, also writing the quarantine and KPI tables."""
    feeds = (
        read_table(spark, source, name)
        for name in ("rental_transactions", "rental_uploads", "rental_file_lines")
    )
    return run_consolidation(*feeds, scratch_dir(spark, "consolidated"))


def rental_history_job(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return the rental history: every version with its validity period."""
    versions = history.rental_history(
        read_rentals(spark, source), read_table(spark, source, "rental_corrections")
    )
    return publish(versions, scratch_dir(spark, "rental-history"))


def kpi_workflow_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run the full workflow from CSV files: both KPI jobs, table registration and the three top-five reports."""
    return workflow.run_workflow(
        spark, _ensure_delivery(spark, source, *CORE_TABLES), scratch_dir(spark, "kpis")
    )


def kpi_catalog_registration(spark: SparkSession, source: Source) -> DataFrame:
    """Write and register the three KPI tables, and list the columns and row count of each."""
    output_dir = scratch_dir(spark, "kpis")
    kpi_jobs.write_kpi_tables(
        spark, kpi_jobs.build_kpi_tables(read_rentals(spark, source)), output_dir
    )
    return describe_tables(reports.register_kpi_tables(spark, output_dir))


def kpi_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the written KPI tables with their source, reporting the revenue and transactions each excludes."""
    rentals = read_rentals(spark, source)
    output_dir = scratch_dir(spark, "kpis")
    tables = kpi_jobs.build_kpi_tables(rentals)
    published = run_concurrently(
        spark, lambda name: publish(tables[name], f"{output_dir}/{name}"), tables
    )
    return reconciliation.reconcile(rentals, published)


def peak_revenue_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue per date by querying the registered daily table with SQL."""
    _write_and_register_tables(
        spark, {kpi_jobs.DAILY_TABLE: daily.daily_kpis(read_rentals(spark, source))}
    )
    return spark.sql(reports.PEAK_REVENUE_PER_DAY_SQL)


def top_revenue_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top five days by revenue from the published daily table."""
    output_dir = _write_and_register_tables(
        spark, {kpi_jobs.DAILY_TABLE: daily.daily_kpis(read_rentals(spark, source))}
    )
    return reports.run_report(spark, reports.TOP_DAYS, output_dir)


def top_users_by_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top five users by total spend from the published user table."""
    output_dir = _write_and_register_tables(
        spark, {kpi_jobs.USER_TABLE: users.user_metrics(read_rentals(spark, source))}
    )
    return reports.run_report(spark, reports.TOP_USERS, output_dir)


def top_locations_by_max_transaction(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top five pickup locations by largest transaction from the published location table."""
    output_dir = _write_and_register_tables(
        spark,
        {kpi_jobs.LOCATION_TABLE: locations.location_kpis(read_rentals(spark, source))},
    )
    return reports.run_report(spark, reports.TOP_LOCATIONS, output_dir)


def csv_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Land the rental records as CSV files and load them back into typed columns."""
    return _ensure_delivery(spark, source, "rental_transactions").load(
        spark, "rental_transactions"
    )


def input_load_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the columns, types and row counts of the four inputs as loaded from CSV files."""
    return exchange.profile_delivery(
        spark, _ensure_delivery(spark, source, *CORE_TABLES)
    )


def kpi_csv_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export the named location KPIs as CSV with and without a header, and read both back."""
    locations_df = read_table(spark, source, "locations")
    output_dir = scratch_dir(spark, "export")
    kpis = materialize(
        exchange.build_named_location_kpis(read_rentals(spark, source), locations_df)
    )

    def export_csv(header: bool) -> DataFrame:
        path = f"{output_dir}/{'with_header' if header else 'without_header'}"
        return exchange.export(kpis, path, header=header).select(
            F.lit(header).alias("has_header"), "*"
        )

    exports = run_concurrently(spark, export_csv, (True, False))
    return exports[True].unionByName(exports[False])


def csv_landing_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Parse landed CSV files and return one typed table that includes the quarantined malformed lines."""
    parsed_lines = landed_files.validate_lines(
        read_table(spark, source, "rental_file_lines")
    )
    validated, _ = write_validated_tables(
        parsed_lines, scratch_dir(spark, "screened-lines")
    )
    is_malformed = F.col("reject_reason").isNotNull().alias("malformed")
    return validated.all_rows().select(
        "file_name", "line_no", is_malformed, *RENTAL_FIELDS
    )


def split_valid_rejected(spark: SparkSession, source: Source) -> DataFrame:
    """Split the uploads into a typed table and a quarantine, and return all rows with any reject reason."""
    parsed_uploads = uploads.validate_uploads(
        as_delivery(source).load(spark, "rental_uploads")
    )
    validated, _ = write_validated_tables(
        parsed_uploads, scratch_dir(spark, "screened-uploads")
    )
    is_valid = F.col("reject_reason").isNull().alias("is_valid")
    return validated.all_rows().select(
        "row_id", is_valid, "reject_reason", *RENTAL_FIELDS
    )


def enriched_rental_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the fact table: every rental record with its date, duration and vehicle, location and user attributes."""
    enriched = facts.rental_facts(
        *(read_table(spark, source, table) for table in CORE_TABLES)
    )
    return publish(enriched, scratch_dir(spark, "rental-facts"))


def latest_rental_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest record for each rental, with the number of copies received."""
    return refresh.write_latest_versions(
        read_rentals(spark, source), scratch_dir(spark, "deduplicated")
    )


def merge_rental_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the change log into the stored rental table in batches and return the result."""
    table_path = scratch_dir(spark, "corrected-rentals")
    table = corrections.CorrectedRentals(
        spark, table_path, id_type=as_delivery(source).id_type
    )
    table.load(read_rentals(spark, source))
    table.catch_up(read_table(spark, source, "rental_corrections"))
    return table.read()


def restated_daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days whose totals change once corrections are applied, with before and after values."""
    return corrections.find_restated_days(
        read_rentals(spark, source), read_table(spark, source, "rental_corrections")
    )


def settled_location_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each location's transactions and revenue before and after deduplication and corrections."""
    change_log = read_table(spark, source, "rental_corrections")
    return corrections.compare_location_revenue(read_rentals(spark, source), change_log)


def late_rows_partition_overwrite(
    spark: SparkSession, source: Source, cutoff: str = "2025-12-01"
) -> DataFrame:
    """Load the month-partitioned table with records received before ``cutoff``, then refresh it with late arrivals."""
    rentals = read_rentals(spark, source)
    table = refresh.MonthPartitionedKpis(
        spark, scratch_dir(spark, "monthly-kpis"), as_delivery(source).id_type
    )
    table.refresh(
        rentals.filter(F.col("received_at") < time_literal(cutoff)), load_no=1
    )
    table.refresh(rentals, load_no=2, received_since=cutoff)
    return table.read()


def incremental_location_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the location KPIs incrementally by merging the rentals in six-month batches."""
    table_path = scratch_dir(spark, "incremental-kpis")
    kpis = refresh.IncrementalLocationKpis(
        spark, table_path, as_delivery(source).id_type
    )
    kpis.merge_by_arrival(read_rentals(spark, source))
    return kpis.read()
