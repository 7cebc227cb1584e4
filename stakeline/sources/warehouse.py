"""Versioned Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A small numbered JSON manifest then lists each table's folders, and readers
use the latest manifest. Nothing is overwritten, so a job can read the table it replaces and an aborted job changes no
table. Concurrency control is optimistic: if two jobs change the same table, the second to commit must retry.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import date
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stakeline.functions.dates import is_in_dates
from stakeline.runtime import literal_table, union_all
from stakeline.sources.storage import Storage
from stakeline.sources.tables import SCHEMAS, empty_table
from stakeline.sources.versions import Folder, Table, Version, Versions, WriteConflict

T = TypeVar("T")

KEEP_VERSIONS = 90
# Each job commits a few times, so this covers two nightly runs, or two hours of refreshes during a long-running read.
KEEP_WORKING_VERSIONS = 16
COMMIT_ATTEMPTS = 5
COMPRESSION = "zstd"

# Each task may write one file per date for up to this many dates; beyond that, rows are shuffled by date first.
MAX_DAYS_PER_TASK = 4
# Maximum open partition files per task. Beyond this, the task falls back to sorting its remaining rows by date.
MAX_OPEN_FILES = 32

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition values are dates, or bucket numbers for keyed tables.
PartitionValues = Collection[date | None] | Collection[int]


def _to_partition_keys(values: PartitionValues) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}


def _parse_partition_key(key: str) -> date | int | None:
    return (
        None
        if key == _NULL_PARTITION
        else int(key) if key.isdigit() else date.fromisoformat(key)
    )


def _partition_filter(column: str, days: PartitionValues) -> Column:
    return (
        col(column).isin(*days)
        if any(isinstance(value, int) for value in days)
        else is_in_dates(column, days)
    )


def _fingerprint_folders(folders: Sequence[Folder]) -> str:
    return f"{len(folders)}:{hashlib.sha256(repr(folders).encode()).hexdigest()}"


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output writers. By default, a task sorts all rows before writing, even for a single partition.

    The setting is session-wide. An existing value is preserved, and ours is never reset because other threads write too.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)


class MissingTableError(LookupError):
    """Raised when a derived table has not been built yet."""


class Warehouse:
    """A snapshot of the tables under ``root``, at the latest version as of construction or the last commit.

    Tables with a ``day_column`` are partitioned by it. ``notes`` is a small metadata dictionary committed with the
    tables, e.g. for high-water marks; its values must be replaced, never mutated in place.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int = KEEP_VERSIONS
    ):
        self.spark = spark
        self._storage = Storage(spark, root)
        self.root = self._storage.root
        self._versions = Versions(self._storage, keep_versions)
        self._tables: dict[str, Table] = {}
        self._frames: dict[str, tuple[Table, DataFrame]] = {}
        self._overruling: set[str] = set()
        self._in_transaction = False
        self.refresh()

    def refresh(self, version: int | None = None) -> None:
        """Load the latest committed version, or time travel to an older ``version`` for reading."""
        self._move_to(self._versions.load(version))

    def has(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str, days: PartitionValues | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions in ``days`` so that other folders are not listed.

        A base table that was never written is read as an empty DataFrame.
        """
        if not (table := self._tables.get(name)):
            if name not in SCHEMAS:
                raise MissingTableError(f"no table {name} in {self.root}")
            return empty_table(self.spark, name)
        if days is not None:
            return self._scan(name, table.folders, _to_partition_keys(days)).filter(
                _partition_filter(table.day_column, days)
            )
        if name not in self._frames or self._frames[name][0] != table:
            self._frames[name] = table, self._scan(name, table.folders)
        return self._frames[name][1]

    def mark(self, name: str) -> str:
        """Return a short fingerprint of the table's current state."""
        return _fingerprint_folders(self._folders(name))

    def appended_since(self, name: str, fingerprint: str) -> DataFrame | None:
        """Return the rows appended since a :meth:`mark` fingerprint, or ``None`` if changes were not append-only."""
        folders = self._folders(name)
        previous_count = int(fingerprint.partition(":")[0])
        if _fingerprint_folders(folders[:previous_count]) != fingerprint:
            return None
        return (
            self._scan(name, folders[previous_count:])
            if previous_count
            else self.read(name)
        )

    def day_marks(self, name: str) -> dict[str, list[str]]:
        """Map partition keys to folder paths, in a form storable in ``notes``. Unchanged paths mean unchanged data."""
        paths_by_partition = defaultdict(list)
        for folder in self._folders(name):
            for key in folder.days or ():
                paths_by_partition[key].append(folder.path)
        return dict(paths_by_partition)

    def days_changed_since(
        self, name: str, previous_paths: dict[str, list[str]]
    ) -> set[date | None]:
        current_paths = self.day_marks(name)
        return {
            _parse_partition_key(key)
            for key in current_paths | previous_paths
            if current_paths.get(key) != previous_paths.get(key)
        }

    def day_folders(self, name: str) -> dict[date | None, list[str]]:
        return {
            _parse_partition_key(key): folders
            for key, folders in self.day_marks(name).items()
        }

    def day_column(self, name: str) -> str | None:
        return self._tables[name].day_column

    def folder_count(self, name: str) -> int:
        return len(self._folders(name))

    @contextmanager
    def transaction(self, overruling: Iterable[str] = ()) -> Iterator[None]:
        """Commit the block's changes as one version, or roll back if it raises. Nested blocks join the outer one.

        Reads within the block see its uncommitted changes, and its threads may write different tables concurrently.
        :class:`WriteConflict` is raised if another job has changed any of the same tables or notes in the meantime,
        except for those listed in ``overruling``, where this transaction's state overwrites the other job's changes.
        """
        self._overruling.update(overruling)
        if self._in_transaction:
            yield
            return
        self._in_transaction = True
        try:
            yield
            self._commit()
        finally:
            self._in_transaction = False
            self._move_to(self._base)

    def commit(self, operation: Callable[[], T]) -> T:
        """Run ``operation`` in a transaction on the latest version, retrying on write conflicts."""
        if self._in_transaction:
            return operation()

        def run_transaction() -> T:
            self.refresh()
            with self.transaction():
                return operation()

        for _ in range(COMMIT_ATTEMPTS - 1):
            with suppress(WriteConflict):
                return run_transaction()
        return run_transaction()

    def attach(
        self,
        name: str,
        path: str,
        day_column: str | None = None,
        predicate: str = "true",
    ) -> None:
        """Register existing Parquet data as a base table. The data is never copied or modified."""
        folder = Folder(Storage(self.spark, path).root, where=predicate)
        self._set(name, StructType.fromDDL(SCHEMAS[name]), day_column, [folder])

    def replace(
        self,
        name: str,
        rows: DataFrame,
        day_column: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. Rows already clustered by date need no ``rebalance``."""
        self._set(
            name,
            rows.schema,
            day_column,
            [self._write(name, rows, day_column, rebalance)],
        )
        return self.read(name)

    def append(
        self,
        name: str,
        rows: DataFrame,
        day_column: str | None = None,
        rebalance: bool = False,
    ) -> DataFrame:
        """Append ``rows`` and read back only those rows. Set ``rebalance`` for unordered rows spanning many dates."""
        folder = self._write(name, rows, day_column, rebalance)
        self._set(name, rows.schema, day_column, [*self._folders(name), folder])
        return self._scan(name, [folder])

    def replace_days(
        self,
        name: str,
        rows: DataFrame,
        day_column: str,
        days: PartitionValues,
        rebalance: bool = True,
    ) -> None:
        """Overwrite only the partitions in ``days`` with the matching ``rows``, clearing any that have no rows."""
        folders = [
            folder.without(_to_partition_keys(days)) for folder in self._folders(name)
        ]
        if days:
            replacement_df = rows.filter(_partition_filter(day_column, days))
            folders.append(
                self._write(
                    name,
                    replacement_df,
                    day_column,
                    rebalance and len(days) > MAX_DAYS_PER_TASK,
                )
            )
        self._set(name, rows.schema, day_column, folders)

    def replace_documents(
        self, name: str, lines_df: DataFrame, day_column: str, file_name: str
    ) -> None:
        """Overwrite each date in ``lines_df`` with one text file. A date's lines must be in a single task, in order."""
        new_folder = self._write(
            name, lines_df, day_column, rebalance=False, as_format="text"
        )
        for path in (
            f"{new_folder.path}/{day_column}={key}" for key in new_folder.days
        ):
            (part_file,) = self._storage.names(path)
            self._storage.rename(f"{path}/{part_file}", f"{path}/{file_name}")
        retained_folders = [
            folder.without(set(new_folder.days)) for folder in self._folders(name)
        ]
        self._set(
            name, lines_df.schema, day_column, [*retained_folders, new_folder], "text"
        )

    def project(self, name: str, source_table: str, columns: Iterable[str]) -> None:
        """Create a zero-copy projection of an unpartitioned table's current state. Both tables share the data files."""
        schema = self.read(source_table).schema
        self._set(
            name,
            StructType([schema[column] for column in columns]),
            None,
            self._folders(source_table),
        )

    def drop(self, name: str) -> None:
        """Drop a table from the next version."""
        with self.transaction():
            self._tables.pop(name, None)

    def versions(self) -> list[int]:
        """Return all stored versions, oldest first, including expired ones left by earlier runs."""
        return self._versions.stored()

    def leftovers(self, keep_versions: int | None = None) -> list[str]:
        """Return orphaned paths that no retained version needs: expired versions and aborted writes of earlier runs.

        Retention defaults to the setting that the latest version was written with, not this instance's setting.
        A run deletes only what it wrote itself, so these paths must be cleaned up separately. Call this only while no
        job is running, because uncommitted folders are also reported as orphaned.
        """
        return [
            self._storage.locate(path)
            for path in self._versions.leftovers(keep_versions)
        ]

    def _folders(self, name: str) -> list[Folder]:
        return self._tables[name].folders if self.has(name) else []

    def _scan(
        self,
        name: str,
        folders: Sequence[Folder],
        partition_keys: set[str] | None = None,
    ) -> DataFrame:
        table = self._tables[name]
        schema = (
            StructType.fromDDL(SCHEMAS[name])
            if name in SCHEMAS
            else StructType.fromJson(table.schema)
        )
        partition_paths = []
        unpartitioned_paths = defaultdict(list)
        for folder in folders:
            path = self._storage.locate(folder.path)
            selected_keys = (
                folder.days
                if partition_keys is None
                else sorted(folder.may_hold(partition_keys))
            )
            if folder.days is not None:
                partition_paths += [
                    f"{path}/{table.day_column}={key}" for key in selected_keys
                ]
            elif selected_keys != []:
                unpartitioned_paths[folder.where, tuple(folder.replaced)].append(path)

        scan_dfs = []
        for (predicate, replaced_keys), paths in unpartitioned_paths.items():
            df = self.spark.read.load(paths, table.file_format, schema).filter(
                predicate
            )
            scan_dfs.append(
                df.filter(
                    ~is_in_dates(
                        table.day_column, list(map(_parse_partition_key, replaced_keys))
                    )
                )
                if replaced_keys
                else df
            )
        if partition_paths:
            df = self.spark.read.load(
                partition_paths,
                table.file_format,
                schema,
                basePath=f"{self.root}/tables/{name}",
            )
            scan_dfs.append(df.selectExpr(*(f"`{column}`" for column in schema.names)))
        return (
            union_all(scan_dfs) if scan_dfs else literal_table(self.spark, [], schema)
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        day_column: str | None,
        rebalance: bool,
        as_format: str = "parquet",
    ) -> Folder:
        folder = Folder(self._versions.new_folder(name))
        _enable_concurrent_writers(rows.sparkSession)
        # Rebalancing splits skewed date partitions across tasks and coalesces small ones.
        output_df = (
            rows.hint("rebalance", day_column) if day_column and rebalance else rows
        )
        options = {"compression": COMPRESSION} if as_format == "parquet" else {}
        output_df.write.save(
            self._storage.locate(folder.path),
            as_format,
            partitionBy=day_column,
            **options,
        )
        if day_column is None:
            return folder
        entries = (entry.partition("=") for entry in self._storage.names(folder.path))
        return replace(
            folder, days=[key for column, _, key in entries if column == day_column]
        )

    def _set(
        self,
        name: str,
        schema: StructType,
        day_column: str | None,
        folders: list[Folder],
        as_format: str = "parquet",
    ) -> None:
        with self.transaction():
            active_folders = [folder for folder in folders if folder.days != []]
            self._tables[name] = Table(
                schema.jsonValue(), as_format, day_column, active_folders
            )

    def _move_to(self, version: Version) -> None:
        self._base, self.version = version, version.number
        self._tables, self.notes, self._overruling = (
            dict(version.tables),
            dict(version.notes),
            set(),
        )

    def _commit(self) -> None:
        if (self._tables, self.notes) != (self._base.tables, self._base.notes):
            self._base = self._versions.add(
                self._base, self._tables, self.notes, self._overruling
            )
