"""Streaming jobs for the ledger: current claim statuses, weekly payables and rejection alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tallyfolio import outcomes
from tallyfolio.functions.status import has_outcome, is_accepted, outcome_name
from tallyfolio.functions.times import week_of
from tallyfolio.operators.groups import (
    filter_not_null,
    first_per_group,
    repartition_for_write,
    sum_columns,
)
from tallyfolio.operators.joins import lookup_join, filter_unreferenced
from tallyfolio.operators.matching import select_claims, select_orders
from tallyfolio.sources.book import Book
from tallyfolio.sources.files import Location
from tallyfolio.sources.schemas import (
    CLAIMS,
    COUNT,
    DATE,
    ID,
    LEDGER,
    MONEY,
    ORDERS,
    TEXT,
    TIME,
    TOTAL,
    Table,
)
from tallyfolio.sources.scratch import cached
from tallyfolio.sources.tables import read_table
from tallyfolio.sources.updates import WITHDRAWN, Upsert
from tallyfolio.streaming.runner import (
    CommitMetadata,
    aggregate_with_stored,
    follow,
    read_candidate_rows,
)

CLAIM_STATUS = Table(
    "claim_status",
    {
        "hotel_statement_id": ID,
        "conciliation_id": ID,
        "status": TEXT,
        "first_status": TEXT,
        "payment_order_id": ID,
        "modified": TIME,
        "decisions": COUNT,
    },
    key=("hotel_statement_id",),
)

_PAY_WEEK_COLUMNS = {"supplier_id": ID, "currency": TEXT, "week_start": DATE}
COUNTED_PAYMENTS = Table(
    "counted_payments",
    {
        "payment_order_id": ID,
        "conciliation_id": ID,
        **_PAY_WEEK_COLUMNS,
        "payable": MONEY,
        "adjustment": MONEY,
    },
    key=("payment_order_id",),
)
WEEKLY_PAYABLES = Table(
    "weekly_payables",
    {**_PAY_WEEK_COLUMNS, "order_count": COUNT, "payable": TOTAL, "adjustment": TOTAL},
    key=("week_start", "supplier_id", "currency"),
)

_PERIOD_COLUMNS = {
    "supplier_id": ID,
    "period_start": DATE,
    "decisions": COUNT,
    "refused": COUNT,
}
REJECTION_COUNTS = Table(
    "rejection_counts", _PERIOD_COLUMNS, key=("period_start", "supplier_id")
)
REJECTION_ALERTS = Table(
    "rejection_alerts", _PERIOD_COLUMNS, key=("period_start", "supplier_id")
)

# An alert requires both a minimum decision count and a minimum rejection rate within the sliding window.
ALERT_MIN_DECISIONS = 5
ALERT_WINDOW_WEEKS = 4
ALERT_THRESHOLD_PERCENT = 40


def export_new_ledger_rows(book: Book, output_dir: str) -> None:
    """Append ledger rows not yet exported to ``output_dir``, the source for this module's streams.

    A book's own directories can't be streamed because they also contain uncommitted and rewritten files. New rows
    are identified by comparing against ``output_dir`` itself, so the next run completes an interrupted export.
    """
    ledger_rows = book.read(LEDGER)
    if Location(book.spark, output_dir).exists():
        ledger_rows = filter_unreferenced(
            ledger_rows, read_table(book.spark, LEDGER, output_dir), "id"
        )
    repartition_for_write(ledger_rows).write.mode("append").parquet(output_dir)


def track_claim_status(
    ledger: DataFrame, book: Book, every: str | None = None
) -> StreamingQuery:
    """Maintain each claim's current and first outcome in ``claim_status``, regardless of arrival order.

    This is a stateful aggregation in update mode: each micro-batch emits and writes only the claims it updated.
    """
    statuses = (
        filter_not_null(ledger.filter(has_outcome()), "hotel_statement_id")
        .groupBy("hotel_statement_id")
        .agg(
            F.max("id").alias("conciliation_id"),
            outcome_name(max_by("status_id", "id")).alias("status"),
            outcome_name(min_by("status_id", "id")).alias("first_status"),
            max_by("payment_order_id", "id").alias("payment_order_id"),
            max_by("modified", "id").alias("modified"),
            count("*").alias("decisions"),
        )
    )

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(batch_df):
            book.commit(Upsert(CLAIM_STATUS, batch_df), notes=metadata)

    return follow(statuses, book, "claim_status", process_batch, every)


def _to_signed_entries(payments: DataFrame, sign: int) -> DataFrame:
    """Convert payments to signed entries for the weekly totals. ``sign`` is 1 to add them or -1 to reverse them."""
    amounts = [
        (coalesce(column, lit(0)) * sign).alias(column)
        for column in ("payable", "adjustment")
    ]
    return payments.select(*_PAY_WEEK_COLUMNS, lit(sign).alias("order_count"), *amounts)


def track_payables(
    ledger: DataFrame, book: Book, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_payables`` per supplier and currency, counting only the lowest-id payment for each order.

    If a payment with a lower id arrives later, the previously counted one is subtracted from its week's totals.
    """

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        orders = read_candidate_rows(
            book, ORDERS, batch_df.select(col("payment_order_id").alias("id"))
        )
        counted_payments = read_candidate_rows(
            book, COUNTED_PAYMENTS, batch_df.select("payment_order_id")
        )
        payment_upserts = (
            first_per_group(batch_df, ["payment_order_id"], by=["conciliation_id"])
            .join(
                select_orders(
                    orders, "supplier_id", col("total_cost_currency").alias("currency")
                ),
                "payment_order_id",
            )
            .join(
                counted_payments.select(
                    "payment_order_id", struct("*").alias("ousted")
                ),
                "payment_order_id",
                "left",
            )
            .filter("ousted IS NULL OR conciliation_id < ousted.conciliation_id")
        )
        with cached(payment_upserts):
            entries = _to_signed_entries(payment_upserts, 1).union(
                _to_signed_entries(
                    filter_not_null(payment_upserts, "ousted").select("ousted.*"), -1
                )
            )
            totals = aggregate_with_stored(
                book,
                WEEKLY_PAYABLES,
                entries,
                *sum_columns("order_count", "payable", "adjustment")
            )
            book.commit(
                Upsert(COUNTED_PAYMENTS, payment_upserts),
                Upsert(
                    WEEKLY_PAYABLES,
                    totals.withColumn(WITHDRAWN, col("order_count") == 0),
                ),
                notes=metadata,
            )

    payments = filter_not_null(
        ledger.filter(is_accepted()), "payment_order_id", "created"
    ).select(
        "payment_order_id",
        col("id").alias("conciliation_id"),
        week_of("created").alias("week_start"),
        col("conciliated_amount").alias("payable"),
        col("adjustment_amount").alias("adjustment"),
    )
    return follow(payments, book, "payables", process_batch, every)


def watch_rejections(
    ledger: DataFrame, book: Book, every: str | None = None
) -> StreamingQuery:
    """Maintain ``rejection_alerts`` for each supplier and four-week sliding window with a high rejection rate.

    Counts are retained for all windows so that later rows can either raise or clear an alert.
    """
    should_alert = (col("decisions") >= ALERT_MIN_DECISIONS) & (
        col("refused") * 100 >= col("decisions") * ALERT_THRESHOLD_PERCENT
    )
    period_starts = explode(
        array(
            *(
                date_sub("week_start", 7 * week_offset)
                for week_offset in range(ALERT_WINDOW_WEEKS)
            )
        )
    )
    aggregates = [
        bool_or(should_alert).alias("may_be_listed"),
        *sum_columns("decisions", "refused"),
    ]

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        claims = read_candidate_rows(
            book, CLAIMS, batch_df.select(col("hotel_statement_id").alias("id"))
        )
        weekly_counts = (
            lookup_join(
                batch_df,
                select_claims(filter_not_null(claims, "supplier_id"), "supplier_id"),
                ["hotel_statement_id"],
                "inner",
            )
            .groupBy("supplier_id", "week_start")
            .agg(count("*").alias("decisions"), count_if("is_refused").alias("refused"))
        )
        with cached(
            weekly_counts.withColumn("period_start", period_starts)
        ) as count_deltas:
            counts = aggregate_with_stored(
                book, REJECTION_COUNTS, count_deltas, *aggregates
            )
            alerts = counts.filter(should_alert | col("may_be_listed")).withColumn(
                WITHDRAWN, ~should_alert
            )
            book.commit(
                Upsert(REJECTION_COUNTS, counts),
                Upsert(REJECTION_ALERTS, alerts),
                notes=metadata,
            )

    decisions = filter_not_null(
        ledger.filter(has_outcome()), "hotel_statement_id", "created"
    ).select(
        "hotel_statement_id",
        week_of("created").alias("week_start"),
        has_outcome(*outcomes.REFUSED).alias("is_refused"),
    )
    return follow(decisions, book, "rejection_alerts", process_batch, every)
