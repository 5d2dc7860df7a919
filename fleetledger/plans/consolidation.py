"""Consolidate the main feed, branch uploads and landed files into one validated rental table and compute its KPIs."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.plans.kpi_jobs import build_kpi_tables, write_kpi_tables
from fleetledger.quality.landed_files import validate_lines
from fleetledger.quality.uploads import validate_uploads
from fleetledger.sources.formats import publish
from fleetledger.sources.quarantine import write_validated_tables
from fleetledger.sources.schemas import REQUIRED_FIELDS, VERSION_FIELDS

log = logging.getLogger(__name__)

RENTALS_TABLE = "consolidated_rentals"
SCREENED_RECORDS = "screened_records"
FEED_REPORT = "feed_report"

# Ordered by priority, highest first.
FEEDS = ("transactions", "uploads", "files")

# Columns that order records by recency within a feed. Each is null in feeds that do not provide it.
_RECENCY_COLUMNS = ("received_at", "row_id", "file_name", "line_no")


def run_consolidation(
    rentals: DataFrame, uploads: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite and return the table with one valid record per rental, and publish the three KPI tables from it.

    A record is valid if it has all required fields (only the return location is optional) and does not end before it
    starts. Valid records are deduplicated by feed priority, then recency, with ties broken by the greatest field
    values. Invalid records are quarantined unchanged under ``screened_records`` with their feed and reject reason, and
    ``feed_report`` accounts for every record read.
    """
    validated, _ = write_validated_tables(
        _validate_feeds(rentals, uploads, lines), f"{output_dir}/{SCREENED_RECORDS}"
    )
    consolidated = publish(
        _deduplicate_records(validated.accepted()), f"{output_dir}/{RENTALS_TABLE}"
    )
    write_kpi_tables(rentals.sparkSession, build_kpi_tables(consolidated), output_dir)
    for row in publish(
        _build_feed_report(validated.all_rows(), consolidated),
        f"{output_dir}/{FEED_REPORT}",
    ).collect():
        log.info("%s: %d records read, %d rejected, %d superseded, %d kept", *row)
    return consolidated


def _validate_feeds(
    rentals: DataFrame, uploads: DataFrame, lines: DataFrame
) -> DataFrame:
    """Validate all feeds and union their typed records. ``raw`` holds the original record, with one field per feed."""
    validated_dfs = (
        rentals.withColumns(
            {"raw": F.struct("*"), "reject_reason": _reject_reason("missing")}
        ),
        validate_uploads(uploads),
        validate_lines(lines).withColumn(
            "reject_reason", F.coalesce("reject_reason", _reject_reason("no_readable"))
        ),
    )
    tagged_dfs = (
        df.withColumns({"feed": F.lit(feed), "raw": F.struct(F.col("raw").alias(feed))})
        for feed, df in zip(FEEDS, validated_dfs)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def _reject_reason(prefix: str) -> Column:
    end_before_start = F.when(
        F.col("rental_end_time") < F.col("rental_start_time"), "end_before_start"
    )
    return F.coalesce(
        *(F.when(F.isnull(name), f"{prefix}_{name}") for name in REQUIRED_FIELDS),
        end_before_start,
    )


def _deduplicate_records(valid_records: DataFrame) -> DataFrame:
    feed_priority = (-F.array_position(F.lit(list(FEEDS)), F.col("feed"))).alias(
        "preference"
    )
    preferred_record = F.max(
        F.struct(feed_priority, *_RECENCY_COLUMNS, *VERSION_FIELDS, "feed")
    ).alias("standing")
    return (
        valid_records.groupBy("rental_id")
        .agg(preferred_record, F.count("*").alias("copies"))
        .select(
            "rental_id",
            *(f"standing.{name}" for name in (*VERSION_FIELDS, "feed")),
            "copies",
        )
    )


def _build_feed_report(records: DataFrame, consolidated: DataFrame) -> DataFrame:
    feeds = records.sparkSession.range(1).select(
        F.explode(F.lit(list(FEEDS))).alias("feed")
    )
    input_counts = records.groupBy("feed").agg(
        F.count("*").alias("read"), F.count("reject_reason").alias("rejected")
    )
    output_counts = consolidated.groupBy("feed").agg(F.count("*").alias("kept"))
    counts = (
        feeds.join(input_counts, "feed", "left")
        .join(output_counts, "feed", "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "feed", "read", "rejected", "read - rejected - kept AS superseded", "kept"
    )
