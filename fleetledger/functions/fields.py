"""Parsing of rental fields that arrive as strings.

After trimming spaces, a field is *missing* if null or empty, *readable* if it matches the format for its type, and
*unreadable* otherwise. The formats are stricter than Spark's casts, which would accept ``1e3``, ``NaN`` or a bare year.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, TimestampNTZType

from fleetledger.functions import ColumnOrName, as_column

# Accepted formats for IDs, amounts and timestamps (ASCII digits only). The cast rejects invalid calendar dates.
_TYPE_PATTERNS = {
    LongType(): r"\A[0-9]{1,18}\z",
    DoubleType(): r"\A-?[0-9]++(\.[0-9]++)?\z",
    TimestampNTZType(): (
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
    ),
}


def is_missing(column: str) -> Column:
    """Check whether a string field is null, empty or only spaces."""
    return F.expr(f"coalesce(trim({column}) = '', true)")


def parse_field(column: str, data_type: DataType) -> Column:
    """Parse a string field as ``data_type``. Missing or malformed values return null and never raise."""
    trimmed = f"trim({column})"
    return F.expr(
        f"IF({trimmed} RLIKE r'{_TYPE_PATTERNS[data_type]}', try_cast({trimmed} AS {data_type.simpleString()}), NULL)"
    )


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalised_name(text: ColumnOrName) -> Column:
    """Normalise a name by trimming spaces and lowercasing it."""
    # The first call to lower in each JVM takes seconds to build Unicode tables, so avoid it for ASCII strings.
    name = F.trim(text)
    return F.when(F.octet_length(name) == F.length(name), lower_ascii(name)).otherwise(
        F.lower(name)
    )
