"""Input table readers. Each table is a file or directory named ``<table>.parquet`` or ``<table>.csv``."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    TimestampNTZType,
)

from fleetledger.functions import quote_identifier
from fleetledger.functions.fields import null_if_empty
from fleetledger.session import run_concurrently, sql_settings
from fleetledger.sources.formats import check_format, overwrite, read_csv
from fleetledger.sources.schemas import (
    ID_FIELDS,
    REQUIRED_FIELDS,
    SCHEMAS,
    build_schema,
    with_id_type,
)
from fleetledger.sources.storage import get_modification_time

# Tables with free-text columns, whose CSV records may span multiple lines.
_FREE_TEXT_TABLES = (
    "users",
    "vehicles",
    "locations",
    "rental_uploads",
    "rental_file_lines",
)

# Required formats for input strings. Spark's casts alone would accept NaN, a bare year or a non-UTC time zone.
_TYPE_PATTERNS = {
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    DateType(): r"\d{4}-\d\d-\d\d",
    TimestampNTZType(): r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?Z?",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    """Raise :class:`MissingColumnsError` listing any required columns missing from the DataFrame."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}")


@dataclass(frozen=True)
class Delivery:
    """A directory of external input files whose schema has not been validated yet.

    Columns are matched by name and cast to their declared types. A malformed record or invalid value fails any
    query that reads the table, even if the query does not use that row or column.

    With ``text_ids``, IDs and locations are read as trimmed strings. With ``infer_schema``, Spark infers the types in
    an extra scan instead, and unparseable timestamps and amounts become null. Set ``single_line`` only if no value
    contains a line break; it makes large user or vehicle files splittable across tasks.
    """

    folder: str
    file_format: str = "csv"
    infer_schema: bool = False
    text_ids: bool = False
    single_line: bool = False

    def __post_init__(self) -> None:
        check_format(self.file_format)
        if self.infer_schema and self.text_ids:
            raise ValueError(
                "inference would read the id 007 as 7; choose it or text ids, not both"
            )

    @property
    def id_type(self) -> str:
        """The SQL type of ID and location columns when the schema is not inferred."""
        return "string" if self.text_ids else "bigint"

    def path(self, table: str) -> str:
        """Return the path to the table's files."""
        return f"{self.folder}/{table}.{self.file_format}"

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load the table with typed columns."""
        df = self._read(spark, table)
        if table == "rental_transactions":
            require_columns(df, REQUIRED_FIELDS, table)
        return self._checked(df, table)

    def arrivals(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the files arriving under ``<folder>/<table>`` as a stream with typed columns.

        A stream cannot inspect its files up front, so CSV files must have exactly the declared columns, in order.
        """
        if self.infer_schema:
            raise ValueError(
                "a stream cannot infer types from files that have yet to arrive"
            )
        input_dir = f"{self.folder}/{table}"
        if self.file_format == "parquet":
            reader = spark.readStream.schema(with_id_type(SCHEMAS[table], self.id_type))
            return reader.parquet(input_dir, recursiveFileLookup=True)
        raw_schema = build_schema(**dict.fromkeys(SCHEMAS[table].names, StringType()))
        return self._checked(
            read_csv(
                spark,
                input_dir,
                raw_schema,
                multiline=self._multiline(table),
                streaming=True,
            ),
            table,
        )

    def _multiline(self, table: str) -> bool:
        return table in _FREE_TEXT_TABLES and not self.single_line

    def _checked(self, df: DataFrame, table: str) -> DataFrame:
        actual = {field.name: field.dataType for field in df.schema}
        declared = {
            field.name: field.dataType
            for field in SCHEMAS[table]
            if field.name in actual
        }
        typed_df = df.withColumns(
            {
                name: self._typed(table, name, actual[name], declared[name])
                for name in declared
            }
        )
        # Spark only validates what it reads. Counting every column prevents column pruning and predicate pushdown.
        counts = (
            F.count(quote_identifier(name)).alias(name) for name in typed_df.columns
        )
        return typed_df.observe(f"{table} values {uuid4().hex}", *counts)

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.file_format == "parquet":
            return spark.read.parquet(self.path(table))
        multiline = self._multiline(table)
        if not self.infer_schema:
            return read_csv(spark, self.path(table), multiline=multiline)
        with sql_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
            return read_csv(
                spark, self.path(table), multiline=multiline, infer_schema=True
            )

    def _typed(
        self, table: str, name: str, actual_type: DataType, declared_type: DataType
    ) -> Column:
        if self.text_ids and name in ID_FIELDS:
            return null_if_empty(F.trim(F.col(name).cast("string")))
        sql_type = declared_type.simpleString()
        text_expr = f"trim(string({name}))"
        value_expr = (
            name if actual_type == declared_type else f"try_cast({name} AS {sql_type})"
        )
        if actual_type == StringType() and declared_type in _TYPE_PATTERNS:
            value_expr = rf"IF({text_expr} RLIKE r'\A{_TYPE_PATTERNS[declared_type]}\z', {value_expr}, NULL)"
        if declared_type == DoubleType():
            value_expr = (
                f"IF(abs({value_expr}) < double('Infinity'), {value_expr}, NULL)"
            )
        if self.infer_schema or value_expr == name:
            return F.expr(
                value_expr
                if isinstance(declared_type, TimestampNTZType | DoubleType)
                else name
            )
        error_expr = (
            f"raise_error('{table}.{name} is not a {sql_type}: ' || {text_expr})"
        )
        return F.expr(
            f"coalesce({value_expr}, IF({text_expr} != '', {error_expr}, NULL))"
        )


# A query's input source: a directory of stored Parquet tables, or an external delivery.
Source = str | Delivery


def as_delivery(source: Source) -> Delivery:
    """Return the source as a :class:`Delivery`, for jobs that handle missing columns themselves."""
    return source if isinstance(source, Delivery) else Delivery(source, "parquet")


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table with its declared types. Raise if a stored table is missing a declared column."""
    if isinstance(source, Delivery):
        return source.load(spark, table)
    path = f"{source}/{table}.parquet"
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    _check_stored_columns(spark, table, path, get_modification_time(spark, path))
    return df


def read_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Read the rental transactions table."""
    return read_table(spark, source, "rental_transactions")


@lru_cache(maxsize=64)
def _check_stored_columns(
    spark: SparkSession, table: str, path: str, version: int
) -> None:
    """Check for missing columns. Reading the schema runs a Spark job, so successes are cached per table version."""
    require_columns(spark.read.parquet(path), SCHEMAS[table].names, table)


def land_as_csv(
    spark: SparkSession, source: Source, landing_dir: str, tables: Iterable[str]
) -> Delivery:
    """Write tables to a landing directory as CSV files with headers, the format the jobs expect."""
    delivery = Delivery(landing_dir, "csv")

    def write_table(table: str) -> None:
        overwrite(read_table(spark, source, table), delivery.path(table), "csv")

    run_concurrently(spark, write_table, tables)
    return delivery
