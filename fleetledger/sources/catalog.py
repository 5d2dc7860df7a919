"""Register Parquet directories as views and describe table schemas."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions import quote_identifier
from fleetledger.sources.storage import is_complete, qualify_path


class IncompleteTableError(RuntimeError):
    """Raised when a table directory is missing or its last write did not complete."""


def register_folder(
    spark: SparkSession, name: str, path: str, database: str | None = None
) -> DataFrame:
    """Register a Parquet directory as a view, using the schema of its files and without copying data.

    The view is session-scoped unless ``database`` is given, in which case it is stored in the catalog and visible
    to other sessions. Registering again picks up the directory's current contents.
    """
    if not is_complete(spark, path):
        raise IncompleteTableError(f"{path} has not been written completely")
    if database is None:
        spark.read.parquet(path).createOrReplaceTempView(name)
        return spark.table(name)
    # Use a view rather than a table, so replacing or dropping it never affects the data files.
    view = f"{quote_identifier(database)}.{quote_identifier(name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{quote_identifier(qualify_path(spark, path))}"
    )
    return spark.table(view)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, with the column's position and type and the table's row count."""
    return reduce(
        DataFrame.unionByName,
        (_describe_table(name, df) for name, df in tables.items()),
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    column_types = F.create_map(
        *(F.lit(text) for name_and_type in df.dtypes for text in name_and_type)
    )
    return (
        df.agg(F.count("*").alias("row_count"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.posexplode(column_types),
            "row_count",
        )
        .selectExpr(
            "table_name",
            "pos + 1 AS column_position",
            "key AS column_name",
            "value AS data_type",
            "row_count",
        )
    )
