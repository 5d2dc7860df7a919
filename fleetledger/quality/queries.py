"""Data quality queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.quality import arrivals, completeness, landed_files, outliers, uploads
from fleetledger.sources.schemas import CORE_TABLES
from fleetledger.sources.tables import Source, as_delivery, read_rentals, read_table


def validate_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing, parseable and unparseable uploaded values for each rental field."""
    return uploads.schema_report(as_delivery(source).load(spark, "rental_uploads"))


def timestamp_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing, unparseable and reversed rental timestamps in each upload."""
    return uploads.timestamp_report(read_table(spark, source, "rental_uploads"))


def csv_header_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each landed file's header with the expected rental columns."""
    return landed_files.header_report(read_table(spark, source, "rental_file_lines"))


def csv_type_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the data type of each column in each landed file."""
    return landed_files.infer_column_types(
        read_table(spark, source, "rental_file_lines")
    )


def null_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and blank values in every column of the rentals and dimension tables."""
    return completeness.null_report(
        {table: read_table(spark, source, table) for table in CORE_TABLES}
    )


def orphan_reference_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report users, vehicles and locations referenced by rentals but missing from the dimension tables."""
    return completeness.orphan_report(
        *(read_table(spark, source, table) for table in CORE_TABLES)
    )


def duplicate_rental_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicated rentals, whether their records conflict, and the double-counted revenue."""
    return arrivals.duplicate_report(read_rentals(spark, source))


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per arrival date, record delays and the number of past days affected by late records."""
    return arrivals.late_arrival_report(read_rentals(spark, source))


def revenue_completeness_by_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative share of each month's records and revenue received, by days since rental start."""
    return arrivals.completeness_by_lag(read_rentals(spark, source))


def daily_rate_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return rentals whose daily rate is an outlier for their vehicle type."""
    return outliers.find_daily_rate_outliers(
        read_rentals(spark, source), read_table(spark, source, "vehicles")
    )
