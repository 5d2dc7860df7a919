"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss.

Results are evaluated lazily and may read their scratch tables long after a job returns, so cleanup happens only
when the caller opts in with :func:`temporary_scratch`. All other scratch tables remain under
``<checkpoint dir>/fleetledger/<application id>`` and can be deleted once the application has ended.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.formats import publish
from fleetledger.sources.storage import resolve_hadoop_path

# Directories allocated within the innermost temporary_scratch block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="fleetledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path for a new scratch directory."""
    path = f"{_get_checkpoint_dir(spark)}/fleetledger/{spark.sparkContext.applicationId}/{label}-{uuid4().hex}"
    _temporary_folders.get([]).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table, truncating its lineage and giving the planner its actual size."""
    return publish(df, scratch_dir(df.sparkSession, "table"))


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the ``with`` block on exit. Write or collect results inside the block."""
    temp_dirs: list[str] = []
    token = _temporary_folders.set(temp_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for temp_dir in temp_dirs:
            file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
            file_system.delete(hadoop_path, True)
