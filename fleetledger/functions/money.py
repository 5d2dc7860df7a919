"""Column expressions for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions import ColumnOrName, as_column

HALF_A_CENT = 0.005


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents. Used for ranking, since floating-point sums depend on summation order."""
    return F.rint(as_column(amount) * 100)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))
