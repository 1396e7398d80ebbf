"""Ledger-driven reconciliation: classify outstanding claims and append the decisions to the ledger."""

from collections.abc import Mapping
from datetime import date, datetime, time
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, max_by

from tallyfolio import outcomes
from tallyfolio.functions.times import to_time_column, ceil_to_day
from tallyfolio.operators.decisions import (
    classify_claims,
    decide_outstanding,
    build_ledger_rows,
)
from tallyfolio.operators.groups import filter_not_null, first_per_group
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import (
    BOOKING_KEY,
    available_orders,
    build_rule_inputs,
    select_claim_rule_inputs,
    select_order_rule_inputs,
    undecided_claims,
    with_tolerances,
)
from tallyfolio.operators.ordering import assign_ids, get_max_id, cumulative_window
from tallyfolio.session import run_concurrently
from tallyfolio.sources.book import Append, Book, Change
from tallyfolio.sources.schemas import CLAIMS, LEDGER, ORDERS, SUPPLIERS, Table
from tallyfolio.sources.scratch import cached, drain, materialize


def _ledger_metadata_key(ledger: Table) -> str:
    return f"appends_to_{ledger.name}"


def get_latest_run_time(book: Book, ledger: Table = LEDGER) -> datetime:
    """Return the latest run time of any job that has appended to the ledger."""
    return datetime.fromisoformat(
        book.notes.get(_ledger_metadata_key(ledger), {}).get(
            "as_of", datetime.min.isoformat()
        )
    )


def get_max_ledger_id(book: Book, ledger: Table = LEDGER) -> int:
    """Return the high-water mark of the ledger's ids. After a run, only that run's rows need to be scanned."""
    metadata = book.notes.get(_ledger_metadata_key(ledger))
    if not metadata:
        return get_max_id(book.read(ledger))
    scan_df = (
        book.last_appended(ledger)
        if book.edition(ledger).endswith(metadata["edition"])
        else book.read(ledger)
    )
    return max(metadata["after"], get_max_id(scan_df))


def build_ledger_metadata(
    book: Book, change: Change, previous_max_id: int, as_of: datetime = datetime.min
) -> dict[str, Any]:
    """Build the commit metadata for a ledger ``change``, recording the highest id before it."""
    as_of = max(as_of, get_latest_run_time(book, change.table))
    return {
        _ledger_metadata_key(change.table): {
            "as_of": as_of.isoformat(),
            "after": previous_max_id,
            "edition": change.edition,
        }
    }


def append_ledger(
    book: Book,
    df: DataFrame,
    as_of: datetime,
    *extra_changes: Change,
    ledger: Table = LEDGER,
    notes: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Assign the next ledger ids to the rows (one per claim), commit them with any extra changes, and read them back."""
    with cached(df, eager=False):
        max_id, _ = run_concurrently(
            book.spark,
            lambda: get_max_ledger_id(book, ledger),
            lambda: drain(df.select()),
        )
        ledger_append = Append(ledger, assign_ids(df, "hotel_statement_id", max_id))
        book.commit(
            ledger_append,
            *extra_changes,
            notes={
                **build_ledger_metadata(book, ledger_append, max_id, as_of),
                **(notes or {}),
            },
        )
    return book.last_appended(ledger)


def preview(book: Book, as_of: datetime) -> DataFrame:
    """Return the decisions for a run at ``as_of``, with each claim's order and tolerances. Nothing is written."""
    return decide_outstanding(*book.read_all(CLAIMS, ORDERS, SUPPLIERS, LEDGER), as_of)


def reconcile(book: Book, as_of: datetime) -> DataFrame:
    """Reconcile every outstanding claim and return the rows appended to the ledger. A rerun appends nothing."""
    return append_ledger(book, build_ledger_rows(preview(book, as_of), as_of), as_of)


def _with_first_run(
    df: DataFrame, first_day: date, last_day: date, output_col: str
) -> DataFrame:
    """Add each row's first eligible nightly run time, dropping rows with none. A null ``created`` is always eligible."""
    first_run, last_run = (
        to_time_column(datetime.combine(day, time.min)) for day in (first_day, last_day)
    )
    return df.withColumn(
        output_col, greatest(ceil_to_day("created"), first_run)
    ).filter(col(output_col) <= last_run)


def _build_order_validity_ranges(
    orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the range of run times ``[seen, outranked)`` in which an order has the lowest id for its booking.

    Orders are first deduplicated to one per booking and night, which bounds the window partitions and the later join.
    """
    eligible_df = _with_first_run(
        filter_not_null(orders, *BOOKING_KEY), first_day, last_day, "seen"
    )
    nightly_df = first_per_group(
        select_order_rule_inputs(eligible_df, *BOOKING_KEY, "seen"),
        [*BOOKING_KEY, "seen"],
        by=["payment_order_id"],
    )
    return (
        nightly_df.withColumn(
            "lowest",
            F.min("payment_order_id").over(cumulative_window(BOOKING_KEY, "seen")),
        )
        .filter(col("payment_order_id") == col("lowest"))
        .withColumn(
            "outranked",
            lead("seen").over(Window.partitionBy(*BOOKING_KEY).orderBy("seen")),
        )
    )


def decide_missed_runs(
    claims: DataFrame,
    orders: DataFrame,
    suppliers: DataFrame,
    ledger: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Classify each outstanding claim as of ``run_time``, its first eligible midnight run.

    The run time is a column rather than a loop variable, so all runs are processed in a single pass.
    """
    pending_df = _with_first_run(
        undecided_claims(claims, ledger), first_day, last_day, "run_time"
    )
    run_time = col("run_time")
    in_validity_range = (col("seen") <= run_time) & (
        col("outranked").isNull() | (run_time < col("outranked"))
    )
    matched_df = lookup_join(
        with_tolerances(select_claim_rule_inputs(pending_df, "run_time"), suppliers),
        _build_order_validity_ranges(
            available_orders(orders, ledger), first_day, last_day
        ),
        BOOKING_KEY,
        where=in_validity_range,
    )
    return classify_claims(matched_df, run_time)


def backfill_missed_runs(book: Book, first_day: date, last_day: date) -> DataFrame:
    """Backfill the midnight runs from ``first_day`` through ``last_day``; return the appended rows."""
    if last_day < first_day:
        raise ValueError(
            f"The last run day, {last_day}, is before the first, {first_day}"
        )
    decisions_df = decide_missed_runs(
        *book.read_all(CLAIMS, ORDERS, SUPPLIERS, LEDGER), first_day, last_day
    )
    return append_ledger(
        book,
        build_ledger_rows(decisions_df, col("run_time")),
        datetime.combine(last_day, time.min),
    )


def find_retryable_claims(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return claims whose latest ledger status, added as ``old_status_id``, is checkout pending or not found."""
    retryable_df = (
        filter_not_null(ledger, "hotel_statement_id")
        .groupBy("hotel_statement_id")
        .agg(max_by("status_id", "id").alias("old_status_id"))
        .filter(col("old_status_id").isin(outcomes.RETRYABLE_CODES))
    )
    return claims.join(retryable_df.withColumnRenamed("hotel_statement_id", "id"), "id")


def retry_claims(book: Book, as_of: datetime) -> DataFrame:
    """Reprocess retryable claims, append the outcomes that changed, and return them with their previous status.

    The main job never reprocesses a claim, even if the stay has since ended or its order arrived late.
    """
    claims, orders, suppliers, ledger = book.read_all(CLAIMS, ORDERS, SUPPLIERS, LEDGER)
    matched_df = build_rule_inputs(
        find_retryable_claims(claims, ledger),
        available_orders(orders, ledger),
        suppliers,
        "old_status_id",
    )
    changed_df = classify_claims(matched_df, as_of).filter(
        col("status_id") != col("old_status_id")
    )
    ledger_rows_df = materialize(build_ledger_rows(changed_df, as_of, "old_status_id"))
    append_ledger(book, ledger_rows_df, as_of)
    return ledger_rows_df
