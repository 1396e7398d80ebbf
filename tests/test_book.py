"""Tests for Book: atomic commits, copies and upserts."""

from pathlib import Path
import re
from types import SimpleNamespace

from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error
import pytest

from tallyfolio.sources.book import Append, Book, ConcurrentCommitError, Replace
from tallyfolio.sources.schemas import CLAIMS, LEDGER, Table
from tallyfolio.sources.scratch import get_checkpoint_dir, materialize
from tallyfolio.sources.updates import RewriteFiles, Upsert

NOTES = Table("notes", {"id": "bigint", "text": "string"})
OTHER = Table("other", NOTES.columns)


def notes(spark, values: str):
    return spark.sql(f"SELECT * FROM VALUES {values} AS notes(id, text)")


def collect_rows(book: Book, table: Table = NOTES) -> list[tuple]:
    return [tuple(row) for row in book.read(table).orderBy("id").collect()]


def test_commits_are_visible_to_new_readers(spark, tmp_path):
    book = Book(spark, str(tmp_path))
    book.commit(Append(NOTES, notes(spark, "(1, 'a')")), notes={"step": 1})
    old_reader = Book(spark, str(tmp_path))
    book.commit(Append(NOTES, notes(spark, "(2, 'b')")))
    new_reader = Book(spark, str(tmp_path))
    assert collect_rows(old_reader) == [(1, "a")]
    assert (collect_rows(new_reader), new_reader.notes, new_reader.version) == (
        [(1, "a"), (2, "b")],
        {"step": 1},
        2,
    )


def test_replace_preserves_existing_reader_snapshot(spark, tmp_path):
    book = Book(spark, str(tmp_path))
    book.commit(Replace(NOTES, notes(spark, "(1, 'old')")))
    reader = Book(spark, str(tmp_path))
    book.commit(Replace(NOTES, notes(spark, "(1, 'new')")))
    assert (collect_rows(reader), collect_rows(book)) == ([(1, "old")], [(1, "new")])


def test_multi_table_commit_is_atomic_on_failure(spark, tmp_path):
    valid_append = Append(NOTES, notes(spark, "(1, 'a')"))
    failing_df = spark.range(3).withColumn("text", raise_error("disk on fire"))
    with pytest.raises(SparkRuntimeException):
        Book(spark, str(tmp_path)).commit(
            valid_append, Append(OTHER, failing_df), notes={"step": 1}
        )
    book = Book(spark, str(tmp_path))
    assert (book.holds(NOTES), book.holds(OTHER), book.notes) == (False, False, {})


def test_only_first_concurrent_commit_succeeds(spark, tmp_path):
    first_writer = Book(spark, str(tmp_path))
    second_writer = Book(spark, str(tmp_path))
    first_writer.commit(Append(NOTES, notes(spark, "(1, 'first')")))
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit(Append(NOTES, notes(spark, "(1, 'second')")))
    assert collect_rows(Book(spark, str(tmp_path))) == [(1, "first")]


def test_commit_to_copy_does_not_modify_source(spark, messy_dir, messy_book):
    original_contents = {path: path.read_bytes() for path in Path(messy_dir).iterdir()}
    messy_book.commit(
        Replace(CLAIMS, CLAIMS.empty(spark)), Append(LEDGER, messy_book.read(LEDGER))
    )
    assert {
        path: path.read_bytes() for path in Path(messy_dir).iterdir()
    } == original_contents


def test_reads_from_per_table_source_paths(spark, messy_dir, tmp_path):
    book = Book(
        spark,
        str(tmp_path),
        {CLAIMS.name: f"{messy_dir}/legacy_hotel_statement.parquet"},
    )
    assert book.read(CLAIMS).columns == list(CLAIMS.columns)
    with pytest.raises(FileNotFoundError, match="conciliation"):
        book.read(LEDGER)


def test_upserts_insert_update_and_delete(spark, tmp_path):
    book = Book(spark, str(tmp_path))
    book.commit(Append(NOTES, spark.range(5000).withColumn("text", lit("old"))))
    book.commit(
        Upsert(
            NOTES,
            notes(spark, "(1, 'first'), (2, 'first'), (NULL, 'first'), (-1, 'first')"),
        )
    )
    book.commit(Upsert(NOTES, notes(spark, "(1, 'second'), (NULL, 'second')")))
    book.commit(
        Upsert(
            NOTES,
            notes(spark, "(2, NULL), (3, NULL), (-2, NULL)").withColumn(
                "withdrawn", lit(True)
            ),
        )
    )
    stored_rows = collect_rows(Book(spark, str(tmp_path)))
    assert stored_rows[:5] == [
        (None, "second"),
        (-1, "first"),
        (0, "old"),
        (1, "second"),
        (4, "old"),
    ]
    assert len(stored_rows) == 5000


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path, capsys):
    source_dir = tmp_path / "two words é"
    df = spark.range(4000, numPartitions=4).selectExpr(
        "id", "if(id < 2000, 'a:b', 'c d') AS text"
    )
    df.write.partitionBy("text").parquet(str(source_dir / "notes.parquet"))
    book = Book(spark, str(tmp_path / "the book"), str(source_dir))
    original_files = set(book.read(NOTES).inputFiles())
    book.commit(
        Upsert(NOTES, notes(spark, "(1001, 'new'), (1002, 'new'), (9999, 'new')"))
    )
    book.commit(Upsert(NOTES, notes(spark, "(1002, 'newer'), (3000, 'newer')")))
    assert len(original_files & set(book.read(NOTES).inputFiles())) == 2
    assert dict(book.read(NOTES).groupBy("text").count().collect()) == {
        "a:b": 1998,
        "c d": 1999,
        "new": 2,
        "newer": 2,
    }
    book.read(NOTES).explain()
    assert not re.search("Join|Exchange|Aggregate", capsys.readouterr().out)


def test_detects_missing_column_in_any_table_part(spark, tmp_path):
    book = Book(spark, str(tmp_path))
    book.commit(Append(NOTES, notes(spark, "(1, 'a')"), divide_by="text"))
    book.require_declared_columns()
    book.commit(Append(Table(NOTES.name, {"id": "bigint"}), spark.range(1)))
    book.commit(Append(NOTES, notes(spark, "(2, 'b')")))
    with pytest.raises(ValueError, match="lacks the columns"):
        book.require_declared_columns()


def test_filtered_read_prunes_partitions(spark, tmp_path):
    book = Book(spark, str(tmp_path / "original"))
    book.commit(
        Append(NOTES, notes(spark, "(1, 'a'), (2, 'b'), (3, NULL)"), divide_by="text")
    )
    book.commit(Append(NOTES, notes(spark, "(4, 'a')"), divide_by="text"))
    copy = Book(spark, str(tmp_path / "copy"), book.location)
    copy.commit(Append(NOTES, notes(spark, "(5, 'b')"), divide_by="text"))
    copy.commit(Append(NOTES, notes(spark, "(6, 'a')")))
    assert collect_rows(copy) == [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "a"),
        (5, "b"),
        (6, "a"),
    ]
    # Deliberately corrupt another partition to verify that the scan never opens its files.
    for path in tmp_path.glob("**/text=b/*.parquet"):
        path.write_text("not Parquet")
    assert sorted(
        row.id for row in copy.read(NOTES).filter("text = 'a'").collect()
    ) == [1, 4, 6]


def test_read_includes_rows_appended_to_partitioned_source(spark, tmp_path):
    notes(spark, "(1, 'a'), (2, 'b')").write.partitionBy("text").parquet(
        str(tmp_path / "notes.parquet")
    )
    book = Book(spark, str(tmp_path / "book"), str(tmp_path))
    book.commit(Append(NOTES, notes(spark, "(3, 'c')")))
    assert collect_rows(book) == [(1, "a"), (2, "b"), (3, "c")]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_rewrite_transforms_only_files_with_matching_ids(spark, tmp_path):
    book = Book(spark, str(tmp_path))
    for id in ("-1", "62", "63", "127", "NULL"):
        book.commit(Append(NOTES, notes(spark, f"({id}, 'old')")))
    ids = spark.sql("SELECT * FROM VALUES (63L), (NULL) AS ids(id)")
    book.commit(RewriteFiles(NOTES, ids, lambda df: df.withColumn("text", lit("new"))))
    assert dict(book.read(NOTES).collect()) == {
        -1: "old",
        62: "old",
        63: "new",
        127: "old",
        None: "new",
    }
