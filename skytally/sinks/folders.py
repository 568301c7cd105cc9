"""Parquet tables versioned by numbered commits.

Each commit is written to a hidden staging folder and then renamed to `commit=<number>`, so it is
atomic even if an executor or the whole application fails. It records the id of the micro-batch
that wrote it, which makes replays idempotent. Data is never deleted or overwritten: replaced rows
remain until the folders listed by `superseded` are expired.

The `_newest` file points to a recent commit, so that writes do not have to list all commits.

A table supports one writer at a time and, like streaming checkpoints, requires atomic renames.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from posixpath import basename, dirname
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.files import FileSystemClient
from skytally.session import cached

_COMMIT_PREFIX = "commit="
_COMMIT_METADATA_FILE = "_commit.json"
_POINTER_FILE = "_newest"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table(Protocol):
    def write(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Write rows to the table. Replaying the latest micro-batch has no effect."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""


class FolderTable:
    """Base class for folder-backed tables.

    If `partition_by` names a date or integer column, each commit is partitioned by it.
    `schema` is only needed to read before the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._declared_schema = schema
        self._files = FileSystemClient(spark, path)

    def commits(self) -> list[str]:
        """Return all commit folders, oldest first."""
        return [self._folder(version) for version in self._numbers()]

    def commits_made(self) -> int:
        """Return the total number of commits, including expired ones."""
        try:
            commit_count = (
                int(self._files.read_text(f"{self.path}/{_POINTER_FILE}")) + 1
            )
        except (Py4JJavaError, ValueError):
            commit_count = 0
        # The pointer is only a hint: it may be missing, partially written, or a commit behind.
        if not commit_count or not self._files.exists(self._folder(commit_count - 1)):
            return max(self._numbers(), default=-1) + 1
        while self._files.exists(self._folder(commit_count)):
            commit_count += 1
        return commit_count

    def newest_first(self) -> Iterator[str]:
        """Iterate lazily over the existing commit folders, newest first."""
        return filter(
            self._files.exists, map(self._folder, reversed(range(self.commits_made())))
        )

    def write(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Write `rows` as a new commit, unless the latest commit came from the same batch."""
        self._commit(rows, batch_id)

    def read_newest(self) -> DataFrame:
        """Read the latest commit."""
        return self.read_folders(list(islice(self.newest_first(), 1)))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = self._schema()
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)

    def _commit(
        self, rows: DataFrame, batch_id: str | None, truncated: Iterable[str] = ()
    ) -> None:
        version = self.commits_made()
        if batch_id and version and self._note(version - 1)["batch_id"] == batch_id:
            # Streaming state is only saved when the batch is evaluated, so force evaluation.
            rows.write.format("noop").mode("append").save()
            return
        staging_dir = f"{self.path}/_pending-{uuid.uuid4().hex}"
        if self.partition_by:
            # Rebalancing writes one file for a small partition and splits a large one into many.
            rows = rows.hint("rebalance", self.partition_by)
        rows.write.parquet(staging_dir, partitionBy=self.partition_by)
        metadata = {"batch_id": batch_id, "schema": rows.schema.jsonValue()}
        metadata |= self._describe(staging_dir, version, truncated)
        self._files.create_text(
            f"{staging_dir}/{_COMMIT_METADATA_FILE}", json.dumps(metadata)
        )
        self._files.rename(staging_dir, self._folder(version))
        self._files.create_text(
            f"{self.path}/{_POINTER_FILE}", str(version), may_exist=True
        )

    def _describe(
        self, staging_dir: str, version: int, truncated: Iterable[str]
    ) -> dict:
        """Return additional metadata for the commit in `staging_dir`."""
        return {}

    def _numbers(self) -> list[int]:
        return sorted(map(_commit_number, self._files.glob(self._folder("*"))))

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/{_COMMIT_PREFIX}{version}"

    def _note(self, version: int) -> dict:
        return json.loads(
            self._files.read_text(f"{self._folder(version)}/{_COMMIT_METADATA_FILE}")
        )

    def _schema(self) -> StructType:
        if self._declared_schema:
            return StructType.fromDDL(self._declared_schema)
        commit_count = self.commits_made()
        if not commit_count:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return StructType.fromJson(self._note(commit_count - 1)["schema"])


class AppendTable(FolderTable):
    """An append-only table: each commit adds rows."""

    def read(self) -> DataFrame:
        return self.read_folders(self.commits())


class OverwriteTable(FolderTable, ABC):
    """Base class for tables whose commits replace existing rows."""

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: str | None = None,
    ) -> None:
        """Replace the rows that `changes` would overwrite with `merge_fn(existing, changes)`.

        If the table has no commits, `changes` is written as is.
        """
        if not self.commits_made():
            self.write(changes, batch_id)
            return
        with cached(changes):
            self.write(merge_fn(self._displaced_by(changes), changes), batch_id)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], batch_id: str | None = None
    ) -> None:
        """Upsert `changes`, which must have one row per key, matching existing rows on `keys`."""

        def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            join_condition = [existing[key].eqNullSafe(updates[key]) for key in keys]
            return existing.join(updates, join_condition, "anti").unionByName(updates)

        self.merge(changes, apply_updates, batch_id)

    @abstractmethod
    def superseded(self) -> list[str]:
        """Return the obsolete folders that new readers will no longer open."""

    @abstractmethod
    def _displaced_by(self, changes: DataFrame) -> DataFrame:
        """Return the existing rows that writing `changes` would overwrite."""


class SnapshotTable(OverwriteTable):
    """Each commit replaces the whole table."""

    def read(self) -> DataFrame:
        return self.read_newest()

    def superseded(self) -> list[str]:
        return self.commits()[:-1]

    def _displaced_by(self, changes: DataFrame) -> DataFrame:
        return self.read()


class PartitionOverwriteTable(OverwriteTable):
    """Each commit replaces only the partitions it has rows for (dynamic partition overwrite).

    Commit metadata maps each partition to the commit with its current data. The cost of a merge
    therefore scales with the affected partitions, not with the table's size or history.
    """

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        current = self._current_folders()
        selected = (
            current if partitions is None else set(map(_partition_name, partitions))
        )
        return self.read_folders(
            [folder for name, folder in current.items() if name in selected]
        )

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return list(self._current_folders())

    def replace(
        self, partitions: Iterable[object], rows: DataFrame, batch_id: str | None = None
    ) -> None:
        """Write `rows` and truncate any of the given partitions that receive no rows."""
        self._commit(rows, batch_id, map(_partition_name, partitions))

    def superseded(self) -> list[str]:
        commits = self.commits()
        current = set(self._current_folders().values())
        in_use = {*map(dirname, current), *commits[-1:]}
        folders = (
            f"{path}/{name}"
            for path in sorted(in_use)
            for name in self._subfolders(path)
        )
        stale = [folder for folder in folders if folder not in current]
        return [commit for commit in commits if commit not in in_use] + stale

    def _displaced_by(self, changes: DataFrame) -> DataFrame:
        partition_values = (
            changes.selectExpr(f"string({self.partition_by})").distinct().collect()
        )
        return self.read(row[0] for row in partition_values)

    def _describe(
        self, staging_dir: str, version: int, truncated: Iterable[str]
    ) -> dict:
        dropped = {f"{self.partition_by}={name}" for name in truncated}
        retained = {
            name: v for name, v in self._holders(version).items() if name not in dropped
        }
        return {
            "partitions": retained
            | dict.fromkeys(self._subfolders(staging_dir), version)
        }

    def _current_folders(self) -> dict[str, str]:
        manifest = self._holders(self.commits_made()).items()
        return {
            name.partition("=")[2]: f"{self._folder(v)}/{name}" for name, v in manifest
        }

    def _holders(self, commit_count: int) -> dict[str, int]:
        """Map each partition subfolder to its commit number as of `commit_count` commits."""
        manifest = (
            self._note(commit_count - 1).get("partitions") if commit_count else {}
        )
        if manifest is None:
            # Legacy commit metadata does not list partitions, so scan the folders instead.
            folders = {version: self._folder(version) for version in self._numbers()}
            manifest = {
                name: v
                for v, path in folders.items()
                for name in self._subfolders(path)
            }
        return manifest

    def _subfolders(self, commit: str) -> list[str]:
        return [
            basename(path)
            for path in self._files.glob(f"{commit}/{self.partition_by}=*")
        ]


def _partition_name(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _commit_number(folder: str) -> int:
    return int(basename(folder).removeprefix(_COMMIT_PREFIX))
