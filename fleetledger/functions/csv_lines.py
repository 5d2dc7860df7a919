"""Parsing of individual CSV lines whose schema is only known from their file's header.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting, so it cannot identify lines to
quarantine. The regexes use possessive quantifiers to run in linear time and constant stack space on any line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions.fields import normalised_name

# An RFC 4180 field: either double-quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def parse_header(header: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return F.transform(F.split(header, ","), normalised_name)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_fields` field and unescape its inner quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
