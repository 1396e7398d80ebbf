"""Entry points for running the streaming jobs on a plain directory of Parquet tables.

Each function streams all available input into a copy stored under the session's shared checkpoint
directory, waits for the query to finish, and returns the job's output table.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyfolio.closing import RUN_TIME
from tallyfolio.operators.ordering import get_max_id
from tallyfolio.sources.book import Book
from tallyfolio.sources.schemas import (
    CLAIMS,
    DECISION_COLUMNS,
    FEED,
    LEDGER,
    ORDERS,
    Table,
)
from tallyfolio.sources.tables import stream_table, table_path
from tallyfolio.streaming import claims, feed, ledger


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *streamed: Table
) -> Book:
    book = Book.trial_copy(spark, data_dir)
    job(
        *(
            stream_table(spark, table, table_path(data_dir, table))
            for table in streamed
        ),
        book
    ).awaitTermination()
    return book


def stream_reconcile_claims(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile claims as they arrive and return the ledger rows appended across all micro-batches."""
    book = _run_stream_to_completion(
        spark, data_dir, partial(claims.reconcile_arrivals, as_of=as_of), CLAIMS
    )
    return (
        book.read(LEDGER)
        .filter(col("id") > get_max_id(Book(spark, data_dir).read(LEDGER)))
        .select(*DECISION_COLUMNS)
    )


def stream_match_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the claim and order streams, allowing claims to match late-arriving orders."""
    return _run_stream_to_completion(
        spark, data_dir, claims.match_late_orders, CLAIMS, ORDERS
    ).read_or_empty(claims.CLAIM_ORDER_PAIRS)


def stream_statement_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each supplier's claims to reconstruct statements, which the current schema doesn't record."""
    book = _run_stream_to_completion(
        spark, data_dir, claims.track_statement_batches, CLAIMS
    )
    return book.read_or_empty(claims.STATEMENT_BATCHES).drop("last_day")


def stream_upsert_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each claim from the feed."""
    return _run_stream_to_completion(
        spark, data_dir, feed.track_latest_claims, FEED
    ).read_or_empty(feed.LATEST_CLAIMS)


def stream_feed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated feed messages and return daily metrics on volume, lateness and unusable messages."""
    return _run_stream_to_completion(
        spark, data_dir, feed.land_feed, FEED
    ).read_or_empty(feed.FEED_BY_DAY)


def stream_locator_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming record locators that are already used by another claim."""
    return _run_stream_to_completion(
        spark, data_dir, feed.watch_locator_conflicts, FEED
    ).read_or_empty(feed.LOCATOR_CONFLICTS)


def stream_claim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each claim's current status from the ledger stream."""
    return _run_stream_to_completion(
        spark, data_dir, ledger.track_claim_status, LEDGER
    ).read_or_empty(ledger.CLAIM_STATUS)


def stream_supplier_payables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly payables per supplier, counting each order at most once."""
    return _run_stream_to_completion(
        spark, data_dir, ledger.track_payables, LEDGER
    ).read_or_empty(ledger.WEEKLY_PAYABLES)


def stream_rejection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on suppliers with a high claim rejection rate in any four-week sliding window."""
    return _run_stream_to_completion(
        spark, data_dir, ledger.watch_rejections, LEDGER
    ).read_or_empty(ledger.REJECTION_ALERTS)
