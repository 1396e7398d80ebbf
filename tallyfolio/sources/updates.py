"""Copy-on-write updates by key: only the files that contain the affected keys are rewritten.

Tables grow in id or date order and most updates target recent rows, so few files are affected.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, input_file_name

from tallyfolio.operators.joins import build_id_bitmaps, lookup_join
from tallyfolio.operators.sieve import build_key_prefilter
from tallyfolio.sources.book import Book, Change, Part
from tallyfolio.sources.schemas import ID, Table
from tallyfolio.sources.scratch import cached

WITHDRAWN = "withdrawn"


def _uri_to_path(address: str) -> str:
    """Normalize a file URI reported by Spark to the path format used by ``Book``."""
    return unquote(address).replace(":///", ":/", 1)


def _find_files_by_key(searched: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the source ``file`` of each row in ``searched`` that matches one of ``keys``."""
    file_keys = searched.select(*keys.columns, input_file_name().alias("file"))
    return lookup_join(file_keys, keys, keys.columns, "left_semi", nulls_match=True)


def _find_files_by_id(searched: DataFrame, ids: DataFrame) -> DataFrame:
    """Find the files containing any of ``ids``, comparing bitmaps to avoid shuffling a file name with every row."""
    file_bitmaps = build_id_bitmaps(
        searched.select("id", input_file_name().alias("file")), "id", "file"
    )
    target_bitmaps = build_id_bitmaps(ids, "id").withColumnRenamed("_bits", "_wanted")
    has_overlap = col("_word").isNull() | (col("_bits").bitwiseAND(col("_wanted")) != 0)
    return lookup_join(
        file_bitmaps,
        target_bitmaps,
        ["_word"],
        "left_semi",
        where=has_overlap,
        nulls_match=True,
    )


def _split_affected_files(
    book: Book, table: Table, matched_files: DataFrame
) -> tuple[list[Part], list[Part]]:
    """Split the table into the files listed in ``matched_files`` and the remaining parts."""
    affected_paths = {
        _uri_to_path(row.file)
        for row in matched_files.select("file").distinct().collect()
    }
    path_prefixes = {
        path.rsplit("/", levels)[0]
        for path in affected_paths
        for levels in range(path.count("/"))
    }
    expanded_parts = []
    for part in book.parts(table):
        files = (
            map(_uri_to_path, sorted(book.scan(table, [part]).inputFiles()))
            if part.path in path_prefixes
            else [part.path]
        )
        expanded_parts += [part._replace(path=path) for path in files]
    affected_parts = [part for part in expanded_parts if part.path in affected_paths]
    if len(affected_parts) != len(affected_paths):
        raise ValueError(
            f"The table {table.name} must be given by a plain path, not a pattern, to be updated"
        )
    return affected_parts, [
        part for part in expanded_parts if part.path not in affected_paths
    ]


@dataclass(frozen=True)
class RewriteFiles(Change):
    """Rewrite the files containing any of ``keys`` by applying ``revision``, which may update or delete those keys."""

    keys: DataFrame
    revision: Callable[[DataFrame], DataFrame]

    def write(self, book: Book) -> list[Part]:
        find_files = (
            _find_files_by_id
            if self.keys.dtypes == [("id", ID)]
            else _find_files_by_key
        )
        affected_parts, unaffected_parts = _split_affected_files(
            book, self.table, find_files(book.read(self.table), self.keys)
        )
        updated_rows = self.revision(book.scan(self.table, affected_parts))
        return [
            *unaffected_parts,
            self.write_part(book, updated_rows, book.divided_by(self.table)),
        ]


@dataclass(frozen=True)
class Upsert(Change):
    """Upsert rows by primary key, or delete the key if ``withdrawn`` is true. Input keys must be unique.

    Changed rows are range-partitioned by key. Other rows in the affected files are copied without a shuffle.
    """

    rows: DataFrame

    def write(self, book: Book) -> list[Part]:
        table = self.table
        changes = table.conform(
            self.rows,
            WITHDRAWN if WITHDRAWN in self.rows.columns else f"false AS {WITHDRAWN}",
        )
        with cached(changes, eager=False):
            upserts = changes.filter(~col(WITHDRAWN)).drop(WITHDRAWN)
            keys = changes.select(*table.key)
            if not book.parts(table):
                return [self.write_part(book, self._in_key_order(upserts), None)]
            key_prefilter = build_key_prefilter(keys)
            affected_parts, unaffected_parts = _split_affected_files(
                book,
                table,
                _find_files_by_key(book.read(table).filter(key_prefilter), keys),
            )
            existing_rows = book.scan(table, affected_parts)
            false_positives = lookup_join(
                existing_rows.filter(key_prefilter),
                keys,
                table.key,
                "left_anti",
                nulls_match=True,
            )
            merged_rows = existing_rows.filter(~key_prefilter).union(
                self._in_key_order(false_positives.union(upserts))
            )
            return [
                *unaffected_parts,
                self.write_part(book, merged_rows, book.divided_by(table)),
            ]

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.table.key).sortWithinPartitions(
            *self.table.key
        )
