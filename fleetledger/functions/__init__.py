"""Column expressions shared by all jobs. They use only built-in Spark functions and run entirely in the JVM.

Expressions applied to many columns are written as SQL strings, which take one Py4J call, whereas the Column API
makes about a dozen per operator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
