"""Transactional table store for job output, with atomic multi-table commits.

Each run writes plain files to new ``<table>/run=<id>`` directories and then commits a small
manifest listing each table's active directories and each stream's last batch. Readers use the
latest manifest, so an interrupted run is never visible. Concurrency control is optimistic: of two
runs that start from the same snapshot, only one can publish. Files are never overwritten.
"""

import json
from bisect import bisect
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future, wait
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import submit_in_background
from tillbook.sources.files import SharedPath
from tillbook.sources.schemas import SCHEMAS, to_ddl
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.tables import TableSource

# Sentinel in an input table's folder list, representing the rows that predate the books.
OPENING = "opening"


class ConcurrentRunError(RuntimeError):
    """Raised when another run published first. None of this run's writes are visible; retry it."""


@dataclass(frozen=True)
class Books:
    """The tables published in ``folder``, layered over read-only ``opening`` tables."""

    spark: SparkSession
    folder: str
    opening: TableSource | None = None

    def begin(self) -> "Run":
        """Start a run from the latest published snapshot."""
        return Run(self)

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.begin().has(table)

    def read(self, table: str) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self.begin().read(table)

    def path(self, table: str, folder: str) -> str:
        """Return the storage path of one of the table's folders."""
        return f"{self.folder}/{table}/run={folder}"


@dataclass(frozen=True)
class _TableWrite:
    """An asynchronous write to one table. ``written`` resolves to the folders it created."""

    table: str
    columns: Mapping[str, str]
    file_format: str
    written: Future[list[str]]
    replacing: Collection[str]


@dataclass(frozen=True)
class Receipt:
    """The output of a completed run. ``published`` is false if the run was a no-op."""

    published: bool
    _books: Books
    _parts: Sequence[_TableWrite]

    @property
    def tables(self) -> list[str]:
        """The names of the tables that the run wrote to."""
        return list(dict.fromkeys(write.table for write in self._parts))

    def read(self, table: str) -> DataFrame:
        """Read back only the rows this run wrote to the table; empty if it wrote none."""
        dfs = [
            _scan_table(
                self._books,
                table,
                write.columns,
                write.file_format,
                write.written.result(),
            )
            for write in self._parts
            if write.table == table
        ]
        return _union_by_name(dfs) if dfs else self._books.begin().read(table, [])


class Run:
    """A transaction: a fixed snapshot of the books and the staged changes to publish.

    Background writes start as soon as rows are appended. As a context manager, a run waits for
    pending writes and removes its scratch files on exit, even after a failure. Published runs are
    numbered consecutively in ``number``, starting at 1.
    """

    def __init__(self, books: Books):
        self.spark, self._books = books.spark, books
        self._manifests = SharedPath(books.spark, f"{books.folder}/_published")
        latest_number = self._latest_number()
        manifest = (
            json.loads(self._manifest(latest_number).read_text())
            if latest_number
            else {}
        )
        self._tables = manifest.get("tables", {})
        self._batches = manifest.get("batches", {})
        self.number = latest_number + 1
        self._parts: list[_TableWrite] = []
        self._notes: set[str] = set()
        self._cleanup = ExitStack()

    def __enter__(self) -> "Run":
        self._cleanup.enter_context(scratch_scope(self.spark))
        return self

    def __exit__(self, *exc_info: object) -> None:
        wait(write.written for write in self._parts)
        self._cleanup.close()

    def has(self, table: str) -> bool:
        """Return whether the table exists in this run's snapshot."""
        return table in self._tables or self._has_opening(table)

    def folders(self, table: str) -> list[str]:
        """List the table's active folders, oldest first: ``<id>`` or ``<id>/<column>=<value>``."""
        if table in self._tables:
            return self._tables[table]["folders"]
        return [OPENING] if table in SCHEMAS else []

    def formats(self) -> dict[str, str]:
        """Return the file format of each published table."""
        return {table: metadata["format"] for table, metadata in self._tables.items()}

    def read(self, table: str, folders: Collection[str] | None = None) -> DataFrame:
        """Read the table from this run's snapshot, optionally restricted to ``folders``.

        Columns prefixed with an underscore are used only for partitioning and are dropped.
        """
        if not self.has(table):
            raise KeyError(f"no table {table!r} has been written")
        folders, dfs = self.folders(table) if folders is None else folders, []
        if self._has_opening(table) and (
            OPENING in folders or table not in self._tables
        ):
            opening_df = self._books.opening.read(table)
            dfs.append(opening_df if OPENING in folders else opening_df.limit(0))
        if metadata := self._tables.get(table):
            # Spark cannot read partitioned and unpartitioned directories in a single scan.
            unpartitioned = [
                name for name in folders if "/" not in name and name != OPENING
            ]
            partitioned = [name for name in folders if "/" in name]
            for folder_group in [
                names for names in (unpartitioned, partitioned) if names
            ] or [[]]:
                dfs.append(
                    _scan_table(
                        self._books,
                        table,
                        metadata["columns"],
                        metadata["format"],
                        folder_group,
                    )
                )
        return _union_by_name(dfs)

    def unseen(
        self, rows: DataFrame, table: str, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return the rows whose key does not exist in the table yet."""
        if not self.has(table):
            return rows
        return rows.join(
            self.read(table).select(*key_columns), list(key_columns), "left_anti"
        ).select(rows.columns)

    def last_batch(self, stream: str) -> int:
        """Return the stream's last published batch ID, or -1 if there is none."""
        return self._batches.get(stream, -1)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        *,
        options: Mapping[str, object] | None = None,
        replacing: Collection[str] = (),
    ) -> str:
        """Append rows, superseding the folders in ``replacing``, and return the new folder's ID."""
        folder_id = f"{self.number:010d}-{uuid4().hex}"

        def write_rows(path: str) -> list[str]:
            writer = rows.write.format(file_format).options(**(options or {}))
            writer.partitionBy(*partition_by).save(path)
            if not partition_by:
                return [folder_id]
            return [
                f"{folder_id}/{partition}"
                for partition in SharedPath(self.spark, path).subfolders()
            ]

        future = submit_in_background(
            self.spark, write_rows, self._books.path(table, folder_id)
        )
        self._parts.append(
            _TableWrite(table, dict(rows.dtypes), file_format, future, set(replacing))
        )
        return folder_id

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to multiple tables."""
        for table, rows in tables.items():
            self.append(table, rows)

    def note(self, table: str, rows: DataFrame, replace: bool = False) -> None:
        """Append a run report, which is always available from the ``Receipt``.

        A report does not trigger a publish by itself unless its table is new.
        """
        self._notes.add(table)
        self.append(table, rows, replacing=self.folders(table) if replace else ())

    def finish_writing(self) -> None:
        """Wait for all writes and raise if any failed. The data is not yet visible to readers."""
        wait(write.written for write in self._parts)
        for write in self._parts:
            write.written.result()

    def publish(self, batches: Mapping[str, int] | None = None) -> Receipt:
        """Atomically commit all staged writes, skipping the commit if nothing changed.

        ``batches`` maps each stream to the batch ID that this run covers; see ``last_batch``.
        """
        self.finish_writing()
        has_changes = bool(batches) or any(
            self._is_news(write) for write in self._parts
        )
        if has_changes:
            manifest = {
                "tables": self._next_tables(),
                "batches": {**self._batches, **(batches or {})},
            }
            draft_path = self._manifests / f"{uuid4().hex}.draft"
            draft_path.write_text(json.dumps(manifest))
            if not draft_path.claim(self._manifest(self.number)):
                raise ConcurrentRunError(
                    f"{self._books.folder} changed while this run was working"
                )
        return Receipt(has_changes, self._books, tuple(self._parts))

    def _manifest(self, number: int) -> SharedPath:
        return self._manifests / f"{number:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest manifest number by exponential search; streams write too many to list."""
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect(
            candidates, False, key=lambda n: not self._manifest(n).exists()
        )

    def _has_opening(self, table: str) -> bool:
        return self._books.opening is not None and table in SCHEMAS

    def _is_news(self, write: _TableWrite) -> bool:
        if not self.has(write.table):
            return True
        if write.table in self._notes:
            return False
        df = _scan_table(
            self._books,
            write.table,
            write.columns,
            write.file_format,
            write.written.result(),
        )
        return bool(write.replacing) or not df.isEmpty()

    def _next_tables(self) -> dict:
        tables = dict(self._tables)
        for write in self._parts:
            current_folders = tables.get(write.table, {}).get(
                "folders", self.folders(write.table)
            )
            retained_folders = [
                folder for folder in current_folders if folder not in write.replacing
            ]
            tables[write.table] = {
                "columns": write.columns,
                "format": write.file_format,
                "folders": retained_folders + write.written.result(),
            }
        return tables


def _scan_table(
    books: Books,
    table: str,
    columns: Mapping[str, str],
    file_format: str,
    folders: Sequence[str],
) -> DataFrame:
    reader = books.spark.read.format(file_format).schema(to_ddl(columns))
    if folders:
        reader = reader.option("basePath", f"{books.folder}/{table}")
    df = reader.load([books.path(table, folder) for folder in folders])
    return df.selectExpr(*(name for name in columns if not name.startswith("_")))


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
