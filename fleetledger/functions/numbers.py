"""Scaling transforms for long-tailed distributions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions import ColumnOrName


def signed_log(value: ColumnOrName) -> Column:
    """Apply a monotonic log transform that handles zero and negative values, such as refunds and negative durations."""
    return F.signum(value) * F.log(1 + F.abs(value))
