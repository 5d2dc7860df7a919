"""CSV and Parquet readers and writers."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE_FORMATS = ("csv", "parquet")

# Lossless RFC 4180: Spark's defaults trim whitespace, escape with backslashes and truncate timestamps to milliseconds.
_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def check_format(file_format: str) -> None:
    """Raise ``ValueError`` unless the format is CSV or Parquet."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose one of {', '.join(FILE_FORMATS)}"
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    header: bool = True,
    multiline: bool = False,
    infer_schema: bool = False,
    streaming: bool = False,
) -> DataFrame:
    """Read CSV files, failing on malformed records and mismatched headers.

    ``multiline`` allows line breaks inside quoted fields. Enable it only when needed, as it prevents files from being
    split across tasks. With ``streaming``, return a streaming DataFrame of files arriving anywhere under the path.
    """
    reader = (spark.readStream if streaming else spark.read).options(
        recursiveFileLookup=streaming,
        header=header,
        multiLine=multiline,
        inferSchema=infer_schema,
        escape='"',
        mode="FAILFAST",
        enforceSchema=False,
        # Use a null marker that never occurs, so missing values are null and quoted empty strings stay empty.
        nullValue=uuid4().hex,
    )
    if multiline and not header:
        # The line separator is otherwise detected from the first record, which may contain a different one in quotes.
        reader = reader.option("lineSep", "\n")
    return reader.csv(path, schema=schema)


class CountedFrame(NamedTuple):
    """A DataFrame and a callable that returns its row count once an action has run on it."""

    frame: DataFrame
    rows: Callable[[], int]


def observe_row_count(df: DataFrame) -> CountedFrame:
    """Count the DataFrame's rows during its next action, avoiding a separate scan."""
    observation = Observation()

    def get_row_count() -> int:
        try:
            return observation.get["rows"]
        except Py4JJavaError as error:
            # Adaptive query execution prunes empty stages, which leaves the observation as a row without a schema.
            if "PythonSQLUtils$.toPyRow" not in str(error):
                raise
            return 0

    return CountedFrame(
        df.observe(observation, F.count(F.lit(1)).alias("rows")), get_row_count
    )


def overwrite(
    df: DataFrame, path: str, file_format: str = "parquet", *, header: bool = True
) -> None:
    """Overwrite a directory with the DataFrame and write a ``_SUCCESS`` marker regardless of the cluster default."""
    check_format(file_format)
    writer = df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    if file_format == "csv":
        writer = writer.options(header=header, **_CSV_WRITE_OPTIONS)
    writer.save(path, format=file_format)


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", *, header: bool = True
) -> int:
    """Overwrite a directory with the DataFrame and return the number of rows written."""
    df, get_row_count = observe_row_count(df)
    overwrite(df, path, file_format, header=header)
    return get_row_count()


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with the DataFrame and return the stored table."""
    overwrite(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite the Parquet partitions present in the DataFrame, leaving all other files unchanged."""
    (
        df.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every column of every row and discard the result."""
    df.write.format("noop").mode("overwrite").save()
