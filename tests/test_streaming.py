"""Streaming jobs produce the same tables regardless of arrival order, batching or restarts."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from itertools import count
import os
from random import Random

import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
import pytest

from tallyfolio import Book, outcomes
from tallyfolio.plans.intake import UNUSABLE_MESSAGES
from tallyfolio.sources.book import Append
from tallyfolio.sources.files import Location
from tallyfolio.sources.schemas import (
    CLAIMS,
    DECISION_COLUMNS,
    FEED,
    LEDGER,
    ORDERS,
    SUPPLIERS,
    Table,
)
from tallyfolio.sources.tables import stream_table
from tallyfolio.streaming import claims, feed, ledger
from tallyfolio.streaming.runner import follow
from tests.support import (
    AS_OF,
    EARLIER,
    assert_matches_sql,
    to_multiset,
    claim,
    collect_column_by_key,
    message,
    order,
    get_shuffle_rows_by_stage,
    session_settings,
    read_rows,
    supplier,
    to_arrow,
)

RECONCILE = partial(claims.reconcile_arrivals, as_of=AS_OF)

# Maps each stream name to its job, source tables and output table.
STREAMS = {
    "stream_reconcile_claims": (RECONCILE, [CLAIMS], LEDGER),
    "stream_match_late_orders": (
        claims.match_late_orders,
        [CLAIMS, ORDERS],
        claims.CLAIM_ORDER_PAIRS,
    ),
    "stream_statement_batches": (
        claims.track_statement_batches,
        [CLAIMS],
        claims.STATEMENT_BATCHES,
    ),
    "stream_upsert_claims": (feed.track_latest_claims, [FEED], feed.LATEST_CLAIMS),
    "stream_feed_intake": (feed.land_feed, [FEED], feed.FEED_BY_DAY),
    "stream_locator_conflicts": (
        feed.watch_locator_conflicts,
        [FEED],
        feed.LOCATOR_CONFLICTS,
    ),
    "stream_claim_status": (ledger.track_claim_status, [LEDGER], ledger.CLAIM_STATUS),
    "stream_supplier_payables": (
        ledger.track_payables,
        [LEDGER],
        ledger.WEEKLY_PAYABLES,
    ),
    "stream_rejection_alerts": (
        ledger.watch_rejections,
        [LEDGER],
        ledger.REJECTION_ALERTS,
    ),
}


class FileStreamSource:
    """Input directories for a streaming job, read as one micro-batch per file."""

    def __init__(self, spark, folder, job: Callable, tables: list[Table]):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.tables = tables
        self.numbers = count()
        for table in tables:
            (folder / table.name).mkdir()

    def deliver(self, table: Table, rows: list[dict]) -> None:
        pq.write_table(
            to_arrow(table, rows),
            self.folder / table.name / f"{next(self.numbers)}.parquet",
        )

    def drain(self, book: Book) -> Book:
        read_stream = partial(stream_table, self.spark, batch_bytes=1)
        streams = [
            read_stream(table, str(self.folder / table.name)) for table in self.tables
        ]
        self.job(*streams, book).awaitTermination()
        return Book(self.spark, book.location)


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_out_of_order_rows_and_crashes(
    spark, messy_book, messy_dir, tmp_path, monkeypatch, name
):
    job, tables, output_table = STREAMS[name]
    source = FileStreamSource(spark, tmp_path, job, tables)
    rows_by_table = {table.name: read_rows(messy_dir, table) for table in tables}
    for rows in rows_by_table.values():
        Random(7).shuffle(rows)
    original_create_text = Location.create_text

    def crash_after_commit(location, text):
        original_create_text(location, text)
        if "last_batch" in text:
            raise ConnectionError("lost before Spark recorded the batch")

    def crash_before_commit(location, text):
        raise ConnectionError("lost with the batch's files written")

    book = messy_book
    for batch_index, crash in enumerate(
        [crash_after_commit, crash_before_commit, None]
    ):
        for table in tables:
            source.deliver(table, rows_by_table[table.name][batch_index::3])
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="lost"
            ):
                patch.setattr(Location, "create_text", crash)
                source.drain(book)
            book = Book(spark, book.location)
    book = source.drain(book)

    if output_table is LEDGER:
        assert collect_column_by_key(book.read(LEDGER), "id", "status_id")
        appended_df = book.read(LEDGER).filter(
            f"id > {max(row['id'] for row in read_rows(messy_dir, LEDGER))}"
        )
        assert_matches_sql(
            appended_df.select(*DECISION_COLUMNS), messy_dir, name, ignoring=["id"]
        )
    else:
        assert_matches_sql(book.read(output_table).drop("last_day"), messy_dir, name)
    if output_table is feed.FEED_BY_DAY:
        landed_df = book.read(feed.LANDED_MESSAGES)
        assert to_multiset(landed_df.drop("day")) == to_multiset(
            book.read(FEED).distinct()
        )
        assert all("/day=" in path for path in landed_df.inputFiles())
    if output_table is feed.LATEST_CLAIMS:
        invalid_df = (
            book.read(FEED)
            .filter("hotel_statement_id IS NULL OR modified IS NULL")
            .distinct()
        )
        assert to_multiset(book.read(UNUSABLE_MESSAGES)) == to_multiset(invalid_df)


def test_duplicate_claims_are_reconciled_once(spark, book_of, tmp_path):
    source = FileStreamSource(spark, tmp_path, RECONCILE, [CLAIMS])
    source.deliver(CLAIMS, [claim(1), claim(1)])
    source.deliver(CLAIMS, [claim(1), claim(2)])
    book = source.drain(book_of((SUPPLIERS, [supplier()]), (ORDERS, [order()])))
    assert collect_column_by_key(
        book.read(LEDGER), "hotel_statement_id", "payment_order_id"
    ) == {1: 11, 2: 11}


def test_later_as_of_includes_new_orders_and_excludes_used_orders(
    spark, book_of, tmp_path
):
    source = FileStreamSource(spark, tmp_path, RECONCILE, [CLAIMS])
    source.deliver(CLAIMS, [claim(1)])
    book = source.drain(book_of((SUPPLIERS, [supplier()]), (ORDERS, [order()])))
    book.commit(
        Append(
            ORDERS,
            spark.createDataFrame(to_arrow(ORDERS, [order(12, record_locator="NEW")])),
        )
    )
    source.job = partial(claims.reconcile_arrivals, as_of=AS_OF + timedelta(days=1))
    source.deliver(CLAIMS, [claim(2), claim(3, record_locator="NEW")])
    order_by_claim = collect_column_by_key(
        source.drain(book).read(LEDGER), "hotel_statement_id", "payment_order_id"
    )
    assert order_by_claim == {1: 11, 2: None, 3: 12}


def test_placeholder_locator_joins_only_orders_within_time_range(spark):
    def make_input_df(num_rows: int, offset: str):
        created_expr = f"TIMESTAMP_NTZ '2024-05-01 12:00:00' + make_dt_interval({offset}) AS created"
        return spark.range(num_rows).selectExpr(
            "id", "1L AS supplier_id", "'TBA' AS record_locator", created_expr
        )

    # Orders 0 and 1 are exactly on the range boundaries; all others are at least an hour outside the range.
    days_expr = "CASE WHEN id IN (0, 2) THEN 30 WHEN id IN (1, 3) THEN -400 ELSE 31 END"
    orders_df = make_input_df(
        200_000, f"{days_expr}, CASE id WHEN 2 THEN 1 WHEN 3 THEN -1 ELSE 0 END"
    )
    counts_df = (
        claims.join_within_time_range(make_input_df(200_000, "0"), orders_df)
        .groupBy("payment_order_id", "state")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (0, "LATE_ORDER", 200_000),
        (1, "ON_TIME", 200_000),
    ]


def test_late_claim_in_old_file_merges_two_statement_batches(spark, book_of, tmp_path):
    source = FileStreamSource(spark, tmp_path, claims.track_statement_batches, [CLAIMS])
    source.deliver(
        CLAIMS, [claim(2), claim(3, created=EARLIER + timedelta(minutes=60))]
    )
    book = source.drain(book_of())
    assert book.read(claims.STATEMENT_BATCHES).count() == 2
    source.deliver(CLAIMS, [claim(1, created=EARLIER + timedelta(minutes=30))])
    os.utime(tmp_path / CLAIMS.name / "1.parquet", (EARLIER.timestamp(),) * 2)
    merged_df = source.drain(book).read(claims.STATEMENT_BATCHES).drop("last_day")
    assert merged_df.collect() == [(1, EARLIER, EARLIER + timedelta(minutes=60), 3, 1)]


def test_later_acceptances_retract_rejection_alert(spark, book_of, tmp_path):
    def make_decisions(ids, status_id):
        return [
            {
                "id": id,
                "hotel_statement_id": 1,
                "status_id": status_id,
                "created": EARLIER,
            }
            for id in ids
        ]

    source = FileStreamSource(spark, tmp_path, ledger.watch_rejections, [LEDGER])
    source.deliver(
        LEDGER,
        make_decisions([1, 2], outcomes.NOT_FOUND)
        + make_decisions([3, 4, 5], outcomes.CONCILIATED),
    )
    book = source.drain(book_of((CLAIMS, [claim()])))
    assert book.read(ledger.REJECTION_ALERTS).count() == 4
    source.deliver(LEDGER, make_decisions([6], outcomes.CONCILIATED))
    assert source.drain(book).read(ledger.REJECTION_ALERTS).count() == 0


def test_batch_is_retried_on_commit_conflict(spark, book_of, tmp_path):
    book = book_of()
    book.commit()

    def process_batch(batch_df, notes):
        if "other job" not in book.notes:
            Book(spark, book.location).commit(notes={"other job": "done"})
        book.commit(Append(CLAIMS, batch_df), notes=notes)

    source = FileStreamSource(
        spark,
        tmp_path,
        lambda stream, book: follow(stream, book, "copy", process_batch, None),
        [CLAIMS],
    )
    source.deliver(CLAIMS, [claim()])
    updated_book = source.drain(book)
    assert updated_book.read(CLAIMS).count() == 1 and "other job" in updated_book.notes
    with pytest.raises(FileNotFoundError, match="is missing"):
        source.drain(Book.trial_copy(spark, book.location))


@pytest.mark.parametrize(
    "name",
    ["stream_reconcile_claims", "stream_match_late_orders", "stream_locator_conflicts"],
)
def test_small_batch_shuffles_few_rows_despite_large_history(
    spark, book_of, tmp_path, name
):
    def make_rows(num_rows: int, start_id: int = 0) -> list[dict]:
        """Build rows usable as claims, orders or messages, with bookings evenly spaced across the history."""
        id_booking_pairs = enumerate(
            range(0, history_size, history_size // num_rows), start_id
        )
        return [
            order() | message(id, id, id=id, record_locator=f"{booking:X}")
            for id, booking in id_booking_pairs
        ]

    history_size, (job, tables, output_table) = 40_000, STREAMS[name]
    source = FileStreamSource(spark, tmp_path, job, tables)
    book = book_of(
        (SUPPLIERS, [supplier(id) for id in range(5000)]),
        (ORDERS, make_rows(history_size)),
        (CLAIMS, make_rows(history_size)),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        source.deliver(tables[0], make_rows(history_size))
        book = source.drain(book)
        rows_before = to_multiset(book.read(output_table))
        last_stage = max(get_shuffle_rows_by_stage(spark))
        for table in tables:
            source.deliver(table, make_rows(10, start_id=history_size))
        book = source.drain(book)
    shuffled_rows = sum(
        rows
        for stage, rows in get_shuffle_rows_by_stage(spark).items()
        if stage > last_stage
    )
    assert (to_multiset(book.read(output_table)) - rows_before).total() >= 10
    assert 10 <= shuffled_rows < 600


def test_stream_uses_rocksdb_state_store_without_changing_parent_session(
    spark, messy_dir
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_conf = spark.conf.getAll
    stream_conf = stream_table(
        spark, LEDGER, f"{messy_dir}/{LEDGER.name}.parquet"
    ).sparkSession.conf
    assert (
        "RocksDB" in stream_conf.get(provider_key)
        and stream_conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )
    assert spark.conf.getAll == original_conf
