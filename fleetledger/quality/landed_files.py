"""Validate and parse landed CSV files that may have header drift or malformed lines.

The input has one row per line: ``file_name``, ``line_no`` and ``line_text``. A file's lowest-numbered line is its
header. Headers are joined to lines, so even a single large file is processed in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType

from fleetledger.functions.csv_lines import parse_header, split_fields, unquote
from fleetledger.functions.fields import parse_field
from fleetledger.operators.skew import lookup
from fleetledger.sources.schemas import RENTAL_FIELDS

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"

# One bit per type, so the types observed in a column can be aggregated into a bitmask.
_BIGINT, _DOUBLE, _TIMESTAMP, _STRING = 1, 2, 4, 8


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        F.min_by("line_text", "line_no").alias("header")
    )


def _is_record() -> Column:
    """Return a predicate that excludes empty lines and headers, including repeated headers in concatenated files."""
    return (F.col("line_text") != "") & (F.col("line_text") != F.col("header"))


def _records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each record to its file's header and add either the split ``fields`` or a ``reject_reason``."""
    layouts = headers.withColumn("width", F.size(F.split("header", ",")))
    records = lookup(lines, layouts, "file_name").filter(_is_record())
    width_matches = F.size("split") == F.col("width")
    return records.withColumn("split", split_fields(F.col("line_text"))).withColumns(
        {
            "fields": F.when(width_matches, F.col("split")),
            "reject_reason": F.when(F.col("split").isNull(), "broken_quoting").when(
                ~width_matches, "wrong_field_count"
            ),
        }
    )


def header_report(lines: DataFrame) -> DataFrame:
    """Report each file's missing rental fields, unexpected columns and record count."""
    files = (
        lookup(lines, _extract_headers(lines), "file_name")
        .groupBy("file_name", "header")
        .agg(F.count_if(_is_record()).alias("data_lines"))
        .withColumn("names", parse_header(F.col("header")))
    )
    expected = F.lit(list(RENTAL_FIELDS))
    unexpected = F.filter("names", lambda name: ~F.array_contains(expected, name))
    return files.select(
        "file_name",
        F.array_join(F.array_except(expected, "names"), ",").alias("missing_columns"),
        F.array_join(unexpected, ",").alias("unexpected_columns"),
        (F.col("names") == expected).alias("exact_layout"),
        "data_lines",
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each record into typed rental fields, resolving columns by name from its file's header.

    A line with invalid quoting or a field count that differs from its header gets a ``reject_reason`` and null
    fields. Its original text is kept in ``raw``. In other lines, missing, empty or unparseable fields are null.
    """
    headers = _extract_headers(lines).withColumn("names", parse_header(F.col("header")))
    indexes = {
        f"{name}_index": F.array_position("names", name).cast("int") - 1
        for name in RENTAL_FIELDS
    }
    raw_records = _records(
        lines, headers.withColumns(indexes).drop("names")
    ).withColumns(
        {
            name: unquote(F.get("fields", F.col(f"{name}_index")))
            for name in RENTAL_FIELDS
        }
    )
    return raw_records.select(
        "file_name",
        "line_no",
        *(
            parse_field(name, dtype).alias(name)
            for name, dtype in RENTAL_FIELDS.items()
        ),
        F.struct("line_text").alias("raw"),
        "reject_reason",
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column. Every value is checked, so a single mismatch widens the type."""
    headers = _extract_headers(lines)
    values = (
        _records(lines, headers)
        # With a plain posexplode, Spark would infer an extra filter that splits every line a second time.
        .select("file_name", F.posexplode_outer("fields").alias("index", "field"))
        .withColumn("value", F.trim(unquote(F.col("field"))))
        .filter(F.col("value") != "")
    )
    narrowest_type = (
        F.when(F.col("value").rlike(_INTEGER_PATTERN), _BIGINT)
        .when(parse_field("value", DoubleType()).isNotNull(), _DOUBLE)
        .when(parse_field("value", TimestampNTZType()).isNotNull(), _TIMESTAMP)
        .otherwise(_STRING)
    )
    type_mask = F.bit_or(narrowest_type)
    inferred_type = (
        F.when(type_mask == _BIGINT, "bigint")
        .when(type_mask.isin(_DOUBLE, _BIGINT | _DOUBLE), "double")
        .when(type_mask == _TIMESTAMP, "timestamp")
    )
    column_types = values.groupBy("file_name", "index").agg(
        inferred_type.alias("type"), F.count("*").alias("values")
    )
    columns = headers.select(
        "file_name",
        F.posexplode(parse_header(F.col("header"))).alias("index", "column_name"),
    )
    return columns.join(column_types, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("column_position"),
        "column_name",
        F.coalesce("type", F.lit("string")).alias("inferred_type"),
        F.coalesce("values", F.lit(0)).alias("value_count"),
    )
