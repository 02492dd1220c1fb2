"""A folder of Parquet tables with atomic multi-table commits.

A job writes its data to new folders, then adds a small commit file that lists the folders and files of every table.
Readers use the latest commit file, so they never see a partial write, and data is never overwritten::

    store/_commits/0000000002.json
    store/_data/venta/commit=v0000000001-5f2c19aa/month=2024-01-01/part-....parquet
    store/_data/venta/commit=v0000000002-9be07d13/month=2024-02-01/part-....parquet

Reading a table is always a plain scan of the listed paths. Updates are copy-on-write: only the files that contain
affected rows are rewritten. A folder without commit files is read as plain tables named ``<table>`` or
``<table>.parquet``. A store supports only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import groupby
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.errors import MissingTable
from tillwright.functions.times import in_period, month_overlaps
from tillwright.operators.sets import union_all
from tillwright.schema import AUDIT, NORMALISED_TABLES, TABLES, Table, Tables
from tillwright.sources.folders import Folder
from tillwright.sources.layout import (
    MONTH_COLUMN,
    conform_to_schema,
    create_empty_df,
    write_table,
)
from tillwright.workspace import run_in_parallel, new_work_folder

FILE_COLUMN = "_file"

_COMMIT_PARTITION_PREFIX = "/commit="
_COMMIT_LOG_FOLDER = "_commits"


@dataclasses.dataclass(frozen=True)
class FileRewrite:
    """The ``files`` to rewrite in a table, and the ``rows`` that replace their contents.

    ``in_order`` means the write needs no shuffle: the rows come directly from those files or are range-partitioned.
    """

    files: Sequence[str]
    rows: DataFrame
    in_order: bool = False


@dataclasses.dataclass(frozen=True)
class _TableCommitEntry:
    """A table's schema and data paths in a commit file. Paths inside the store are relative to its root."""

    columns: Mapping[str, str]
    parts: Sequence[str] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {type_name}" for name, type_name in self.columns.items()
        )

    def rows_of(self, scans: Iterable[DataFrame]) -> DataFrame:
        return union_all(
            df.selectExpr(*(f"`{name}`" for name in self.columns)) for df in scans
        )


@dataclasses.dataclass(frozen=True, eq=False)
class Store(Mapping[str, DataFrame]):
    """A committed snapshot of a store, as a mapping from table name to DataFrame.

    ``marks`` are progress markers that jobs commit with their data, so they can resume after a restart.
    """

    spark: SparkSession
    folder: str
    version: int
    marks: Mapping[str, int]
    _entries: Mapping[str, _TableCommitEntry]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Store:
        """Load the latest snapshot of the store in ``folder``. It has no tables if the folder does not exist yet."""
        root = Folder(spark, folder)
        commit_log = Folder(spark, f"{root.path}/{_COMMIT_LOG_FOLDER}")
        latest_commit = max(
            (name for name in commit_log.names() if name.endswith(".json")),
            default=None,
        )
        if latest_commit is None:
            files = {name.removesuffix(".parquet"): name for name in root.names()}
            plain_entries = {
                name: _TableCommitEntry(TABLES[name].types, [file])
                for name, file in files.items()
                if name in TABLES
            }
            return cls(spark, root.path, 0, {}, plain_entries)
        metadata = json.loads(commit_log.read_text(latest_commit))
        if any(entry.get("patches") for entry in metadata["tables"].values()):
            raise ValueError(
                f"{root.path} has patches of version 0.1; run that version's compact on it first"
            )
        entries = {
            name: _TableCommitEntry(entry["columns"], entry["parts"])
            for name, entry in metadata["tables"].items()
        }
        return cls(spark, root.path, metadata["version"], metadata["marks"], entries)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        tables: Iterable[Table] = (*NORMALISED_TABLES, AUDIT),
    ) -> Store:
        """Open the store in ``folder`` and create any missing ``tables`` as empty tables."""
        store = cls.open(spark, folder)
        missing = {
            table.name: _TableCommitEntry(table.types)
            for table in tables
            if table.name not in store
        }
        return store._successor(missing)._publish() if missing else store

    def reopen(self) -> Store:
        """Load the latest snapshot, including any commits made since this one."""
        return Store.open(self.spark, self.folder)

    def in_session(self, spark: SparkSession) -> Store:
        """Return this snapshot bound to another Spark session."""
        return dataclasses.replace(self, spark=spark)

    def copy_to(self, folder: str) -> Store:
        """Shallow-clone this snapshot into ``folder``, sharing its data files, or return the copy already there."""
        target = Store.open(self.spark, folder)
        if len(target):
            return target
        shared_entries = {
            name: _TableCommitEntry(entry.columns, self._locate(entry.parts))
            for name, entry in self._entries.items()
        }
        return (
            dataclasses.replace(self, folder=target.folder)
            ._successor(shared_entries)
            ._publish()
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    def __contains__(self, name: object) -> bool:
        return name in self._entries

    def __getitem__(self, name: str) -> DataFrame:
        entry = self._entry(name)
        return entry.rows_of(self._scans(entry.ddl, entry.parts))

    def with_files(self, name: str) -> DataFrame:
        """Read a table with each row's source file path in ``FILE_COLUMN``."""
        entry = self._entry(name)
        file_path = F.col("_metadata.file_path") if entry.parts else F.lit("")
        return union_all(
            df.select(*entry.columns, file_path.alias(FILE_COLUMN))
            for df in self._scans(entry.ddl, entry.parts)
        )

    def files_of(self, name: str, matched_df: DataFrame) -> FileRewrite:
        """Return the files that contain ``matched_df``, a subset of ``with_files``, with all their current rows."""
        entry = self._entry(name)
        files = sorted(
            unquote(file).replace(":///", ":/", 1)
            for (file,) in matched_df.select(FILE_COLUMN).distinct().collect()
        )
        return FileRewrite(
            files,
            entry.rows_of(self._scans(entry.ddl, files)),
            all(_COMMIT_PARTITION_PREFIX in file for file in files),
        )

    def period(
        self, name: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read a dated table from ``start`` (inclusive) to ``end`` (exclusive), pruning other month partitions."""
        entry = self._entry(name)
        month_filter = month_overlaps(F.col(MONTH_COLUMN).cast("date"), start, end)
        scans = [
            df.filter(month_filter) if MONTH_COLUMN in df.columns else df
            for df in self._scans(entry.ddl, entry.parts)
        ]
        return entry.rows_of(scans).filter(in_period(TABLES[name].dated_by, start, end))

    def appended_since(self, baseline: Store, name: str) -> DataFrame:
        """Return the rows appended to a table since the ``baseline`` snapshot."""
        entry = self._entries[name]
        baseline_parts = (
            set(baseline._locate(baseline._entries[name].parts))
            if name in baseline
            else set()
        )
        scans = self._scans(
            entry.ddl,
            [part for part in self._locate(entry.parts) if part not in baseline_parts],
        )
        return entry.rows_of(scans)

    def marking_added(self, baseline: Store, name: str) -> DataFrame:
        """Read a table with ``added`` true for rows new since ``baseline``. Assumes only appends since then."""
        added_df = self.appended_since(baseline, name).withColumn("added", F.lit(True))
        return baseline[name].withColumn("added", F.lit(False)).unionByName(added_df)

    def was_written(self, name: str) -> bool:
        """Return whether any job has written to the table."""
        return name in self and bool(self._entries[name].parts)

    def with_mark(self, name: str, value: int) -> Store:
        """Return this snapshot with a progress marker that its next commit will record."""
        return dataclasses.replace(self, marks={**self.marks, name: value})

    def commit(
        self,
        *,
        replace: Tables | None = None,
        append: Tables | None = None,
        rewrite: Mapping[str, FileRewrite] | None = None,
        verify: Callable[[Store], None] | None = None,
    ) -> Store:
        """Write to several tables atomically, using one write mode per table, and return the new snapshot.

        ``verify`` receives the staged snapshot before it is visible to readers, and can raise to abort the commit.
        """
        writes = {
            **{
                name: partial(self._replace, name, df)
                for name, df in (replace or {}).items()
            },
            **{
                name: partial(self._append, name, df)
                for name, df in (append or {}).items()
            },
            **{
                name: partial(self._rewrite, name, file_rewrite)
                for name, file_rewrite in (rewrite or {}).items()
            },
        }
        staged = self._successor(run_in_parallel(self.spark, writes))
        if verify:
            verify(staged)
        return staged._publish()

    def compact(self) -> Store:
        """Rewrite each table that spans multiple paths into a single folder."""
        return self.commit(
            replace={
                name: self[name]
                for name, entry in self._entries.items()
                if len(entry.parts) > 1
            }
        )

    def _entry(self, name: str) -> _TableCommitEntry:
        if name not in self:
            raise MissingTable(f"{self.folder} has no table {name}")
        return self._entries[name]

    def _scans(self, ddl: str, parts: Sequence[str]) -> list[DataFrame]:
        """Build one scan per store that holds any of ``parts``, regardless of how many it holds."""
        scans = [
            self.spark.read.schema(ddl).option("basePath", base_path).parquet(*paths)
            for base_path, paths in groupby(self._locate(parts), _get_table_folder)
        ]
        return scans or [create_empty_df(self.spark, ddl)]

    def _locate(self, parts: Sequence[str]) -> list[str]:
        return [part if ":/" in part else f"{self.folder}/{part}" for part in parts]

    def _new_label(self) -> str:
        """Generate a label that sorts after all earlier commits and does not collide with aborted attempts."""
        return f"v{self.version + 1:010d}-{uuid4().hex[:8]}"

    def _replace(
        self, name: str, df: DataFrame, in_order: bool = False
    ) -> _TableCommitEntry:
        df = conform_to_schema(name, df)
        part = f"_data/{name}{_COMMIT_PARTITION_PREFIX}{self._new_label()}"
        write_table(name, df, f"{self.folder}/{part}", in_order)
        return _TableCommitEntry(dict(df.dtypes), [part])

    def _append(self, name: str, df: DataFrame) -> _TableCommitEntry:
        new_entry = self._replace(name, df, in_order=name == AUDIT.name)
        entry = self._entries.get(name, _TableCommitEntry(new_entry.columns))
        return _TableCommitEntry(entry.columns, [*entry.parts, *new_entry.parts])

    def _rewrite(self, name: str, file_rewrite: FileRewrite) -> _TableCommitEntry:
        entry = self._entry(name)
        unchanged_parts = [
            path.removeprefix(f"{self.folder}/")
            for path in self._without(entry.parts, file_rewrite.files)
        ]
        return _TableCommitEntry(
            entry.columns,
            [
                *unchanged_parts,
                *self._replace(name, file_rewrite.rows, file_rewrite.in_order).parts,
            ],
        )

    def _without(self, parts: Sequence[str], files: Sequence[str]) -> list[str]:
        """Return the fewest paths that cover ``parts`` minus ``files``, listing only those files' ancestor folders."""
        excluded_files = set(files)
        ancestor_folders = {
            file[:end] for file in files for end, char in enumerate(file) if char == "/"
        }

        def expand_path(path: str) -> list[str]:
            if path not in ancestor_folders:
                return [path]
            names = (
                name
                for name in Folder(self.spark, path).names()
                if not name.startswith(("_", "."))
            )
            return [
                subpath for name in names for subpath in expand_path(f"{path}/{name}")
            ]

        paths = [path for part in self._locate(parts) for path in expand_path(part)]
        if unknown_files := excluded_files.difference(paths):
            raise ValueError(
                f"{min(unknown_files)} is not part of the table in this state of the store"
            )
        return [path for path in paths if path not in excluded_files]

    def _successor(self, entries: Mapping[str, _TableCommitEntry]) -> Store:
        return dataclasses.replace(
            self, version=self.version + 1, _entries={**self._entries, **entries}
        )

    def _publish(self) -> Store:
        tables = {
            name: dataclasses.asdict(entry) for name, entry in self._entries.items()
        }
        commit_json = json.dumps(
            {"version": self.version, "marks": self.marks, "tables": tables}, indent=1
        )
        Folder(self.spark, f"{self.folder}/{_COMMIT_LOG_FOLDER}").publish_text(
            f"{self.version:010d}.json", commit_json
        )
        return self


def _get_table_folder(path: str) -> str:
    return path.rpartition(_COMMIT_PARTITION_PREFIX)[0] or posixpath.dirname(
        path.partition(f"/{MONTH_COLUMN}=")[0]
    )


def create_working_copy(spark: SparkSession, folder: str) -> Store:
    """Shallow-clone a store into a new work folder, so a job can run without modifying the original."""
    return Store.open(spark, folder).copy_to(new_work_folder(spark, "store"))
