"""Date and time arithmetic on rental timestamps.

All timestamps are wall-clock values on a common clock (``timestamp_ntz``). Nothing here depends on the session time
zone, so a rental spanning a daylight-saving transition has the same duration in every session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = 1_000_000 * SECONDS_PER_HOUR
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def time_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``."""
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp, or a date at midnight, to exact microseconds since the Unix epoch."""
    return F.call_function(
        "div",
        as_column(timestamp).cast("timestamp_ntz") - F.expr(_EPOCH),
        F.expr(_MICROSECOND),
    )


def period_number(instant: ColumnOrName, period_length: int) -> Column:
    """Return the index of the fixed-length period containing ``instant``. Both arguments must use the same unit."""
    period = F.lit(period_length)
    return F.call_function("div", as_column(instant) - F.pmod(instant, period), period)


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    # unix_timestamp is a plain division, far cheaper than timestamp subtraction, but it rounds up before 1970.
    ts = f"CAST({column} AS TIMESTAMP_NTZ)"
    return F.expr(
        f"unix_timestamp({ts}) - IF({ts} < {_EPOCH} AND extract(SECOND FROM {ts}) % 1 > 0, 1, 0)"
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    return (
        F.call_function("div", as_column(end) - as_column(start), F.expr(_MICROSECOND))
        / MICROS_PER_HOUR
    )


def duration_seconds() -> Column:
    """Return the rental duration in whole seconds; null if either timestamp is null, negative if they are reversed."""
    return epoch_seconds("rental_end_time") - epoch_seconds("rental_start_time")


def duration_hours() -> Column:
    """Return :func:`duration_seconds` in fractional hours."""
    return duration_seconds() / SECONDS_PER_HOUR


def total_hours() -> Column:
    """Aggregate function: return total rental hours. Whole seconds are summed first to avoid rounding error."""
    return F.sum(duration_seconds().cast("double")) / SECONDS_PER_HOUR


def ends_after_start() -> Column:
    """Check whether a rental has both timestamps and ends after it starts."""
    return F.col("rental_end_time") > F.col("rental_start_time")


def arrival_delay_hours() -> Column:
    """Return the hours from the end of a rental to the receipt of its record, with microsecond precision."""
    return hours_between("rental_end_time", "received_at")


def rental_day() -> Column:
    """Return the rental start date. Jobs group by this before formatting, so far fewer rows need to be formatted."""
    return F.col("rental_start_time").cast("date")


def format_day(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(day).cast("string")


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def month_number(day: ColumnOrName) -> Column:
    """Return a date's sequential month index, for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index from :func:`month_number`."""
    return F.add_months(F.expr("DATE '2000-01-01'"), month_index - 2000 * 12)
