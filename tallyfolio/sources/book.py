"""A book is a set of plain Parquet tables with atomic multi-table commits.

A commit writes data to new directories, then adds a small versioned manifest listing the paths of every table.
Readers use the latest manifest, so they never see uncommitted data. Of two concurrent runs, only the first to
finish can commit. Reading a table is a plain Parquet scan. Committed files are never modified or deleted.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from functools import partial
import json
import logging
from typing import Any, NamedTuple
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.operators.groups import union_by_name
from tallyfolio.session import run_concurrently
from tallyfolio.sources.files import Location
from tallyfolio.sources.schemas import INPUT_TABLES, Table
from tallyfolio.sources.scratch import new_output_dir

_log = logging.getLogger(__name__)

# Maps the (session, table name) of each registered temp view to the location of the book that backs it.
_registered_views: dict[tuple[SparkSession, str], str] = {}


class ConcurrentCommitError(RuntimeError):
    """Raised when another run committed after this one read the book. None of this run's changes were committed."""


class Part(NamedTuple):
    """A data file or directory of a table. ``base`` is the base path for partition discovery."""

    path: str
    base: str
    divided_by: str | None = None


@dataclass(frozen=True)
class Change(ABC):
    """A write operation on one table within a commit. ``edition`` is the suffix of its output directory name."""

    table: Table
    edition: str = field(default_factory=lambda: uuid.uuid4().hex, kw_only=True)

    @abstractmethod
    def write(self, book: Book) -> list[Part]:
        """Write the new files and return the parts that will make up the table after the commit."""

    def new_part(self, book: Book, partition_by: str | None = None) -> Part:
        base_path = f"{book.location}/{self.table.name}"
        return Part(
            f"{base_path}/commit=v{book.version + 1}-{self.edition}",
            base_path,
            partition_by,
        )

    def write_part(self, book: Book, df: DataFrame, partition_by: str | None) -> Part:
        part = self.new_part(book, partition_by)
        self.table.conform(df).write.parquet(part.path, partitionBy=partition_by)
        return part

    def moves(self, book: Book) -> list[tuple[str, str]]:
        """Return the (source, destination) directory renames to apply after the commit."""
        return []


@dataclass(frozen=True)
class Replace(Change):
    """Overwrite the table with ``rows``, optionally partitioned by the ``divide_by`` column."""

    rows: DataFrame
    divide_by: str | None = None

    def write(self, book: Book) -> list[Part]:
        return [self.write_part(book, self.rows, self.divide_by)]


class Append(Replace):
    """Append rows with new keys, leaving existing rows unchanged."""

    def write(self, book: Book) -> list[Part]:
        return book.parts(self.table) + super().write(book)


@dataclass(frozen=True)
class ReplaceExternal(Change):
    """Overwrite a table that external consumers read directly, so its directory must contain only one version.

    New rows are staged in ``drafts`` until committed, and the previous version is archived in ``superseded``.
    """

    rows: DataFrame

    def write(self, book: Book) -> list[Part]:
        self.table.conform(self.rows).write.parquet(
            f"{book.location}/drafts/{self.edition}"
        )
        return [self.new_part(book)]

    def moves(self, book: Book) -> list[tuple[str, str]]:
        target_part = self.new_part(book)
        previous_paths = [
            part.path
            for part in book.parts(self.table)
            if part.base == target_part.base
        ]
        archive_moves = [
            (path, f"{book.location}/superseded{path.removeprefix(book.location)}")
            for path in previous_paths
        ]
        return [
            *archive_moves,
            (f"{book.location}/drafts/{self.edition}", target_part.path),
        ]


class Book:
    """A snapshot of the tables at ``location``, as of the latest commit when it was opened or refreshed.

    A location without commits is read as a plain directory of ``<table>.parquet`` datasets. Given a
    ``source`` (a plain directory, another book, or a mapping of table names to paths), it starts as a shallow
    clone of those tables instead. The clone references the source's files and never writes to the source.
    Those files must stay in place until the book has rewritten the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source: str | Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, location).absolute()
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._parts: dict[str, list[Part]] = {}
        self._schemas = {table.name: table for table in INPUT_TABLES}
        self.refresh()
        if not self.version:
            self._start_from(source)

    @classmethod
    def trial_copy(cls, spark: SparkSession, source: str) -> Book:
        """Shallow-clone ``source`` into the shared checkpoint directory, for runs that must not modify it."""
        return cls(spark, new_output_dir(spark, "book"), source)

    def _start_from(self, source: str | Mapping[str, str] | None) -> None:
        if isinstance(source, str):
            source_book = Book(self.spark, source)
            if not source_book._parts:
                raise FileNotFoundError(
                    f"There are no tables at {source_book.location}"
                )
            self._parts, self._schemas, self.notes = (
                source_book._parts,
                source_book._schemas,
                source_book.notes,
            )
            return
        if source:
            paths = {
                name: Location(self.spark, path).absolute()
                for name, path in source.items()
            }
        else:
            entries = [
                entry
                for entry in Location(self.spark, self.location).names()
                if entry.endswith(".parquet")
            ]
            paths = {
                entry.removesuffix(".parquet"): f"{self.location}/{entry}"
                for entry in entries
            }
        self._parts = {name: [Part(path, path)] for name, path in paths.items()}

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.location}/commits/{version:012d}.json")

    def refresh(self) -> None:
        """Update the snapshot to the latest commit."""
        if self.version and not self._commit_file(self.version + 1).exists():
            return
        entries = Location(self.spark, f"{self.location}/commits").names()
        latest_version = max(
            (
                int(entry.removesuffix(".json"))
                for entry in entries
                if entry.endswith(".json")
            ),
            default=0,
        )
        if latest_version > self.version:
            self._adopt(
                latest_version,
                json.loads(self._commit_file(latest_version).read_text()),
            )

    def _adopt(self, version: int, manifest: dict[str, Any]) -> None:
        """Load a committed manifest. Its renames are applied here, so they complete even if the writer has stopped."""
        for source_path, target_path in manifest["moves"]:
            Location(self.spark, source_path).move_if_there(target_path)
        self.version, self.notes = version, manifest["notes"]
        self._parts = {
            name: [Part(*part) for part in parts]
            for name, parts in manifest["tables"].items()
        }
        self._schemas = {
            name: Table(name, columns, tuple(key))
            for name, columns, key in manifest["schemas"]
        }
        registered_tables = [
            table
            for name, table in self.tables().items()
            if _registered_views.get((self.spark, name)) == self.location
        ]
        self.offer_to_sql(*registered_tables)

    def offer_to_sql(self, *tables: Table) -> None:
        """Register the tables as temp views, which are refreshed whenever this session writes or loads a commit."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)
            _registered_views[self.spark, table.name] = self.location

    def tables(self) -> dict[str, Table]:
        """Return the book's tables, keyed by name."""
        return {
            name: table for name, table in self._schemas.items() if name in self._parts
        }

    def holds(self, table: Table) -> bool:
        return table.name in self._parts

    def parts(self, table: Table) -> list[Part]:
        """Return the table's parts in write order, oldest first."""
        return self._parts.get(table.name, [])

    def edition(self, table: Table) -> str:
        """Return a version token that changes on every write to the table and ends with that change's ``edition``."""
        return "".join(part.path for part in self.parts(table)[-1:])

    def divided_by(self, table: Table) -> str | None:
        """Return the partition column of the table's most recent partitioned part, if any."""
        return next(
            (
                part.divided_by
                for part in reversed(self.parts(table))
                if part.divided_by
            ),
            None,
        )

    def require_declared_columns(self) -> None:
        """Raise ValueError if any part lacks a declared column, which a scan with an explicit schema reads as null."""
        for name, table in self.tables().items():
            for part in self.parts(table):
                if self.scan(table, [part]).inputFiles():
                    stored_columns = {
                        column.lower()
                        for column in self._scan_alike([part], None).columns
                    }
                    if missing := [
                        column
                        for column in table.columns
                        if column not in stored_columns
                    ]:
                        raise ValueError(
                            f"The table {name} at {part.path} lacks the columns {missing}"
                        )

    def read(self, table: Table) -> DataFrame:
        """Read a table. Raises FileNotFoundError if it is missing, so a lost ledger is not mistaken for an empty one."""
        if not self.holds(table):
            raise FileNotFoundError(
                f"The book at {self.location} has no table {table.name}"
            )
        return self.read_or_empty(table)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet, as on a job's first run."""
        return self.scan(table, self.parts(table))

    def last_appended(self, table: Table) -> DataFrame:
        """Read only the rows written by the table's latest change."""
        return self.scan(table, self.parts(table)[-1:])

    def scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        """Read and union the given parts. Parts can share a scan only if their base path and partitioning match."""
        parts_by_layout = defaultdict(list)
        for part in parts:
            parts_by_layout[part.base, part.divided_by].append(part)
        scans = [
            self._scan_alike(group, table.ddl).selectExpr(*table.columns)
            for group in parts_by_layout.values()
        ]
        return union_by_name(scans) if scans else table.empty(self.spark)

    def _scan_alike(self, parts: Sequence[Part], schema: str | None) -> DataFrame:
        options = {} if parts[0].path == parts[0].base else {"basePath": parts[0].base}
        return self.spark.read.load(
            [part.path for part in parts], "parquet", schema, **options
        )

    def commit(self, *changes: Change, notes: Mapping[str, Any] | None = None) -> None:
        """Write the changes and commit them atomically. ``notes`` is metadata that a job persists for its next run."""
        table_names = [change.table.name for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"A commit takes one change per table, not {table_names}")
        updated_parts = run_concurrently(
            self.spark, *(partial(change.write, self) for change in changes)
        )
        schemas = {
            **self.tables(),
            **{change.table.name: change.table for change in changes},
        }
        manifest = {
            "tables": {**self._parts, **dict(zip(table_names, updated_parts))},
            "schemas": [astuple(table) for table in schemas.values()],
            "notes": {**self.notes, **(notes or {})},
            "moves": [move for change in changes for move in change.moves(self)],
        }
        try:
            self._commit_file(self.version + 1).create_text(
                json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"The book at {self.location} has changed since it was read"
            ) from error
        self._adopt(self.version + 1, manifest)
        _log.info(
            "Published version %d of %s: %s",
            self.version,
            self.location,
            ", ".join(table_names),
        )
