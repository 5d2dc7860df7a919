"""Validate raw branch uploads, in which every rental field is still a string."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.fields import is_missing, parse_field
from fleetledger.functions.money import sum_or_zero
from fleetledger.sources.quarantine import ACCEPTED, OUTCOME_COLUMN, ValidatedTables
from fleetledger.sources.schemas import RENTAL_FIELDS, REQUIRED_FIELDS
from fleetledger.sources.tables import require_columns

log = logging.getLogger(__name__)


def find_missing_columns(uploads: DataFrame) -> list[str]:
    """Return the rental fields that are missing from the input schema."""
    return [name for name in RENTAL_FIELDS if name not in uploads.columns]


def _add_missing_columns(uploads: DataFrame) -> DataFrame:
    missing_columns = find_missing_columns(uploads)
    if missing_columns:
        log.warning(
            "the uploads lack the columns %s; all their values count as missing",
            ", ".join(missing_columns),
        )
    return uploads.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Parse the rental fields, add ``reject_reason`` and keep the original text in ``raw``. Supports streaming.

    The reason names the first missing or unparseable required field, is ``end_before_start`` if that is the only
    error, and is null for a valid row. Refunds and duplicate rentals are not rejected.
    """
    require_columns(uploads, REQUIRED_FIELDS, "rental_uploads")
    parsed = _add_missing_columns(uploads).withColumns(
        {
            "raw": F.struct(*RENTAL_FIELDS),
            **{name: parse_field(name, dtype) for name, dtype in RENTAL_FIELDS.items()},
        }
    )
    time_order_reason = F.when(
        F.col("rental_end_time") < F.col("rental_start_time"), "end_before_start"
    )
    return parsed.withColumn(
        "reject_reason",
        F.coalesce(*map(_field_reject_reason, REQUIRED_FIELDS), time_order_reason),
    )


def _field_reject_reason(name: str) -> Column:
    reason = F.when(is_missing(f"raw.{name}"), f"missing_{name}").otherwise(
        f"unreadable_{name}"
    )
    return F.when(F.isnull(name), reason)


def schema_report(uploads: DataFrame) -> DataFrame:
    """Count each rental field's missing values and those that do and do not parse as its declared type."""
    counts = _add_missing_columns(uploads).agg(
        F.count("*").alias("rows"),
        F.array(*(F.count_if(is_missing(name)) for name in RENTAL_FIELDS)).alias(
            "missing"
        ),
        F.array(
            *(
                F.count(parse_field(name, dtype))
                for name, dtype in RENTAL_FIELDS.items()
            )
        ).alias("readable"),
    )
    type_names = [
        dtype.simpleString().removesuffix("_ntz") for dtype in RENTAL_FIELDS.values()
    ]
    fields = F.inline(
        F.arrays_zip(
            F.lit(list(RENTAL_FIELDS)), F.lit(type_names), "missing", "readable"
        )
    )
    return (
        counts.select(
            fields.alias(
                "column_name", "expected_type", "missing_values", "readable_values"
            ),
            "rows",
        )
        .withColumn(
            "unreadable_values", F.expr("rows - missing_values - readable_values")
        )
        .drop("rows")
    )


def timestamp_report(uploads: DataFrame) -> DataFrame:
    """Count rows with missing, unparseable or reversed timestamps per upload date, to identify bad deliveries."""
    timestamps = uploads.select(
        "upload_date",
        is_missing("rental_start_time").alias("no_start"),
        is_missing("rental_end_time").alias("no_end"),
        parse_field("rental_start_time", RENTAL_FIELDS["rental_start_time"]).alias(
            "start"
        ),
        parse_field("rental_end_time", RENTAL_FIELDS["rental_end_time"]).alias("end"),
    )
    start, end = F.col("start"), F.col("end")
    return timestamps.groupBy("upload_date").agg(
        F.count("*").alias("row_count"),
        F.count_if("no_start").alias("missing_start"),
        F.count_if(start.isNull() & ~F.col("no_start")).alias("unreadable_start"),
        F.count_if("no_end").alias("missing_end"),
        F.count_if(end.isNull() & ~F.col("no_end")).alias("unreadable_end"),
        F.count_if(end < start).alias("end_before_start"),
        F.count_if(start.isNull() | end.isNull() | (end < start)).alias("failed_rows"),
    )


def acceptance_report(validated_tables: ValidatedTables) -> DataFrame:
    """Report accepted and quarantined row counts and accepted revenue per upload date."""
    is_accepted = F.col(OUTCOME_COLUMN) == ACCEPTED
    return (
        validated_tables.all_rows()
        .groupBy("upload_date")
        .agg(
            F.count_if(is_accepted).alias("accepted_rows"),
            F.count_if(~is_accepted).alias("rejected_rows"),
            sum_or_zero(F.when(is_accepted, F.col("total_amount"))).alias(
                "accepted_revenue"
            ),
        )
    )
