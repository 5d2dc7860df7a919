"""Helpers for directory listings and small marker files on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically in any application."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the latest modification time for a path or glob in epoch milliseconds, or 0 if nothing matches."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return max(
        (
            status.getModificationTime()
            for status in file_system.globStatus(hadoop_path) or ()
        ),
        default=0,
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint an input by its qualified path, file count, size and modification time to detect replacement."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return f"{qualify_path(spark, path)}: absent"
    summary = file_system.getContentSummary(hadoop_path)
    size = f"{summary.getFileCount()} files, {summary.getLength()} bytes"
    return f"{qualify_path(spark, path)}: {size}, modified at {get_modification_time(spark, path)}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a table directory has a ``_SUCCESS`` marker, meaning its last write completed."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if overwriting would delete files not from a completed or interrupted Spark write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    is_non_empty = (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    )
    if (
        is_non_empty
        and not is_complete(spark, folder)
        and not exists(spark, f"{folder}/_temporary")
    ):
        raise FileExistsError(
            f"{folder} holds other files than an earlier result; choose a new folder"
        )


def complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subdirectories of ``folder`` that have a ``_SUCCESS`` marker."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/*/{SUCCESS_MARKER}")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
