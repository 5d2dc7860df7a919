"""An incremental Parquet table with exactly-once commits of numbered batches."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetledger.sources.formats import overwrite
from fleetledger.sources.storage import complete_subfolders, exists

# Merges a snapshot with the rows appended since, and returns the current rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_BATCH_COLUMN = "_batch_id"
_FOLDER_NAME_PATTERN = re.compile(
    r"(?P<kind>snapshot|folded|delta)_(?P<batch_id>-?[0-9]+)"
)


class _Commit(NamedTuple):
    generation: int
    batch_id: int
    kind: str

    @property
    def folder(self) -> str:
        return f"generation_{self.generation}/{self.kind}_{self.batch_id}"


class BatchTable:
    """A table in which each batch writes its own directory and is committed once Spark marks it as complete.

    Writes are atomic and idempotent: an interrupted write leaves the table unchanged, and a replayed batch is
    skipped. Most batches write a *delta* containing only their own rows. After ``max_deltas`` deltas, a new generation
    starts by compacting those deltas and, like carries in a binary counter, earlier generations of the same size.
    This keeps both the rewrites per row and the directory listings per read logarithmic.

    ``resolve`` is the merge function for tables where later rows supersede earlier ones, applied on read and during
    compaction. Compacted rows are sorted by the ``order`` columns so that filters on them can skip files. Only a
    single writer is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        resolve: MergeFunction | None = None,
        max_deltas: int = 16,
        order: Sequence[str] = (),
    ) -> None:
        fields = (
            StructType.fromDDL(schema).fields
            if isinstance(schema, str)
            else schema.fields
        )
        self._spark = spark
        self._path = path
        self._schema = StructType([*fields, StructField(_BATCH_COLUMN, LongType())])
        self._resolve = resolve
        self._max_deltas = max_deltas
        self._order = order

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there are no commits."""
        return max((commit.batch_id + 1 for commit in self._live_commits()), default=0)

    def read(
        self,
        batch_column: str | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows, with each row's batch ID in ``batch_column`` if given.

        ``narrow`` filters the stored rows before they are merged, so it must keep or drop all rows of a key together.
        The returned DataFrame is not affected by later batches.
        """
        current = self._combined(self._live_commits(), narrow=narrow)
        return (
            current.withColumnRenamed(_BATCH_COLUMN, batch_column)
            if batch_column
            else current.drop(_BATCH_COLUMN)
        )

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows appended by one batch. Only valid for tables without ``resolve``."""
        batch_commits = [
            commit for commit in self._live_commits() if commit.batch_id >= batch_id
        ][:1]
        return (
            self._stored(batch_commits)
            .filter(F.col(_BATCH_COLUMN) == batch_id)
            .drop(_BATCH_COLUMN)
        )

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch of rows. Return False without writing if the batch is already committed."""
        live_commits = self._live_commits()
        if not self._is_new(batch_id, live_commits):
            return False
        df = self._stamped(df, batch_id)
        generation = live_commits[-1].generation if live_commits else 0
        if sum(commit.kind == "delta" for commit in live_commits) < self._max_deltas:
            self._write(df, _Commit(generation, batch_id, "delta"))
            return True
        parent_generation = _get_parent_generation(generation + 1)
        to_compact = [
            commit
            for commit in live_commits
            if commit.kind == "delta" or commit.generation > parent_generation
        ]
        df = self._combined(to_compact, df)
        if self._order:
            df = df.orderBy(*self._order)
        self._write(
            df,
            _Commit(
                generation + 1,
                batch_id,
                "snapshot" if to_compact == live_commits else "folded",
            ),
        )
        return True

    def replace(self, df: DataFrame, batch_id: int) -> bool:
        """Replace the table contents with ``df``. Return False without writing if the batch is already committed."""
        live_commits = self._live_commits()
        if not self._is_new(batch_id, live_commits):
            return False
        generation = live_commits[-1].generation if live_commits else 0
        self._write(
            self._stamped(df, batch_id), _Commit(generation + 1, batch_id, "snapshot")
        )
        return True

    def _is_new(self, batch_id: int, live_commits: list[_Commit]) -> bool:
        if not live_commits or batch_id > live_commits[-1].batch_id:
            return True
        generations = range(live_commits[-1].generation, -1, -1)
        if any(
            commit.batch_id == batch_id
            for generation in generations
            for commit in self._commits(generation)
        ):
            return False
        raise ValueError(
            f"batch {batch_id} comes too late: {self._path} has reached batch {live_commits[-1].batch_id}"
        )

    def _commits(self, generation: int) -> list[_Commit]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch,
            complete_subfolders(self._spark, f"{self._path}/generation_{generation}"),
        )
        return sorted(
            _Commit(generation, int(match["batch_id"]), match["kind"])
            for match in matches
            if match
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the table's active commits, oldest first. The latest generation is found by galloping search."""
        latest, step = 0, 1
        while step:
            found = exists(self._spark, f"{self._path}/generation_{latest + step}")
            latest, step = (latest + step, 2 * step) if found else (latest, step // 2)
        # A generation with no complete commit was left by an interrupted batch, so fall back to the previous one.
        live_commits = self._commits(latest) or self._commits(latest - 1)
        while live_commits and live_commits[0].kind == "folded":
            parent_commits = self._commits(
                _get_parent_generation(live_commits[0].generation)
            )
            live_commits.insert(0, parent_commits[0])
        return live_commits

    def _combined(
        self,
        commits: list[_Commit],
        new_rows: DataFrame | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        increments = [commit for commit in commits if commit.kind != "snapshot"]
        if new_rows is None and not (self._resolve and increments):
            return narrow(self._stored(commits))
        snapshot, changes = (
            narrow(self._stored(part))
            for part in (commits[: len(commits) - len(increments)], increments)
        )
        merge = self._resolve or DataFrame.unionByName
        return merge(
            snapshot, changes if new_rows is None else changes.unionByName(new_rows)
        )

    def _stored(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{commit.folder}" for commit in commits)
        )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("long")).selectExpr(
            *self._schema.names
        )

    def _write(self, df: DataFrame, commit: _Commit) -> None:
        overwrite(df, f"{self._path}/{commit.folder}")


def _get_parent_generation(generation: int) -> int:
    """Return the latest generation not compacted into ``generation``, computed by clearing its lowest set bit."""
    return generation & (generation - 1)


def newest_per_key(*keys: str) -> MergeFunction:
    """Return an upsert function: a batch's rows for a key replace all earlier ones. Key matching is null-safe."""

    def upsert(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        is_latest = F.col(_BATCH_COLUMN) == F.max(_BATCH_COLUMN).over(
            Window.partitionBy(*keys)
        )
        latest_changes = (
            changes.withColumn("_is_newest", is_latest)
            .filter("_is_newest")
            .drop("_is_newest")
        )
        join_condition = F.expr(
            " AND ".join(f"old.{key} <=> new.{key}" for key in keys)
        )
        return (
            snapshot.alias("old")
            .join(changes.alias("new"), join_condition, "left_anti")
            .unionByName(latest_changes)
        )

    return upsert
