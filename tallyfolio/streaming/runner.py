"""Exactly-once streaming writes to a ``Book``, and lookups of the stored rows that a micro-batch affects."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.sieve import BUCKET_COLUMN, build_key_prefilter
from tallyfolio.sources.book import Book, ConcurrentCommitError
from tallyfolio.sources.files import Location
from tallyfolio.sources.schemas import INPUT_TABLES, Table
from tallyfolio.sources.scratch import drain

CommitMetadata = Mapping[str, Any]


def follow(
    stream: DataFrame,
    book: Book,
    name: str,
    process_batch: Callable[[DataFrame, CommitMetadata], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must commit once with the given metadata.

    The metadata records the batch id atomically with the data, so a batch replayed after a restart is detected
    and skipped. On a concurrent commit conflict, the batch is retried against the latest version.
    ``every`` is the trigger interval, e.g. ``"1 minute"``. Without it, the query processes available data and stops.
    """
    checkpoint_path = f"{book.location}/streams/{name}"
    last_batch_key = f"last_batch_of_{name}"
    if (
        last_batch_key in book.notes
        and not Location(book.spark, checkpoint_path).exists()
    ):
        raise FileNotFoundError(
            f"The book holds output of the stream {name}, but {checkpoint_path} is missing"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        book.refresh()
        while batch_id > book.notes.get(last_batch_key, -1):
            try:
                return process_batch(batch_df, {last_batch_key: batch_id})
            except ConcurrentCommitError:
                book.refresh()
        # Spark's state store advances only when a batch is consumed, so skipped batches must be evaluated too.
        drain(batch_df)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def read_candidate_rows(book: Book, table: Table, keys: DataFrame) -> DataFrame:
    """Read the stored rows that may match ``keys``, so that shuffle volume scales with the micro-batch size.

    File skipping uses the first key column, or the bucket column if the table has one. Spark can't skip data on
    ``timestamp_ntz`` columns, so tables that are filtered by time also store a date column.
    """
    if not book.holds(table) and table not in INPUT_TABLES:
        return table.empty(book.spark)
    return book.read(table).filter(
        build_key_prefilter(keys, on_shelves=BUCKET_COLUMN in table.columns)
    )


def aggregate_with_stored(
    book: Book, table: Table, df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` for each key in ``df`` over its incoming rows and its stored row."""
    df = table.conform(df)
    keys = df.select(*table.key)
    stored_rows = lookup_join(
        read_candidate_rows(book, table, keys),
        keys.distinct(),
        table.key,
        "left_semi",
        nulls_match=True,
    )
    return df.unionByName(stored_rows).groupBy(*table.key).agg(*aggregates)
