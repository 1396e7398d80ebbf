"""Streaming jobs for incoming claims: reconciliation, matching with incoming orders, and sessionization."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyfolio.functions.times import day_of, epoch_seconds, to_interval
from tallyfolio.operators.decisions import classify_claims, build_ledger_rows
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join, filter_unreferenced
from tallyfolio.operators.matching import (
    BOOKING_KEY,
    select_claims,
    select_orders,
    available_orders,
    union_claims_and_orders,
    select_claim_rule_inputs,
    orders_by_booking,
    undecided_claims,
    with_tolerances,
)
from tallyfolio.operators.ordering import cumulative_window
from tallyfolio.operators.sieve import BUCKET_COLUMN, cluster_by_bucket
from tallyfolio.plans.reconcile import append_ledger
from tallyfolio.session import run_concurrently
from tallyfolio.sources.book import Append, Book, Replace
from tallyfolio.sources.schemas import (
    CODE,
    COUNT,
    DATE,
    ID,
    LEDGER,
    MONEY,
    ORDERS,
    SUPPLIERS,
    TEXT,
    TIME,
    Table,
)
from tallyfolio.sources.scratch import cached
from tallyfolio.sources.updates import WITHDRAWN, Upsert
from tallyfolio.streaming.runner import CommitMetadata, follow, read_candidate_rows

_BOOKING_COLUMNS = {BUCKET_COLUMN: CODE, "supplier_id": ID, "record_locator": TEXT}

OPEN_BOOKINGS = Table(
    "stream_open_bookings",
    {
        **_BOOKING_COLUMNS,
        "payment_order_id": ID,
        "total_cost": MONEY,
        "total_cost_currency": TEXT,
        "checkout": TIME,
    },
    key=tuple(_BOOKING_COLUMNS),
)
ARRIVALS = Table(
    "stream_arrivals",
    {"id": ID, **_BOOKING_COLUMNS, "created": TIME, "is_claim": "boolean", "day": DATE},
    key=(BUCKET_COLUMN, "is_claim", "id"),
)
CLAIM_ORDER_PAIRS = Table(
    "claim_order_pairs",
    {
        "hotel_statement_id": ID,
        "payment_order_id": ID,
        "supplier_id": ID,
        "state": TEXT,
    },
    key=("hotel_statement_id", "payment_order_id"),
)
STATEMENT_BATCHES = Table(
    "statement_batches",
    {
        "supplier_id": ID,
        "first_created": TIME,
        "last_created": TIME,
        "claim_count": COUNT,
        "first_claim_id": ID,
        "last_day": DATE,
    },
    key=("supplier_id", "first_created"),
)

# An order matches a claim if it was created at most MAX_LEAD_TIME before it or MAX_WAIT_TIME after it.
MAX_LEAD_TIME = timedelta(days=400)
MAX_WAIT_TIME = timedelta(days=30)

# A longer gap between a supplier's consecutive claims starts a new session (statement batch).
SESSION_GAP = timedelta(minutes=30)

_RUN_TIME_KEY = "stream_run_time"


def reconcile_arrivals(
    claims: DataFrame, book: Book, as_of: datetime, every: str | None = None
) -> StreamingQuery:
    """Reconcile a stream of claims at ``as_of`` and append each decision to the ledger exactly once.

    Available orders are computed and snapshotted by booking once per ``as_of``. Micro-batches neither repeat that
    join nor depend on earlier micro-batches' decisions, so the ledger matches that of a single batch run. Restart
    the stream with a later ``as_of`` to pick up newer orders and checkouts.
    """
    if book.notes.get(_RUN_TIME_KEY) != as_of.isoformat():
        bookings = orders_by_booking(available_orders(*book.read_all(ORDERS, LEDGER)))
        bucketed_bookings = cluster_by_bucket(bookings, BOOKING_KEY, "payment_order_id")
        book.commit(
            Replace(OPEN_BOOKINGS, bucketed_bookings),
            notes={_RUN_TIME_KEY: as_of.isoformat()},
        )

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(batch_df.dropDuplicates(["id"])) as new_claims:
            ledger, suppliers, orders = run_concurrently(
                book.spark,
                lambda: read_candidate_rows(book, LEDGER, select_claims(new_claims)),
                lambda: read_candidate_rows(
                    book, SUPPLIERS, new_claims.select(col("supplier_id").alias("id"))
                ),
                lambda: read_candidate_rows(
                    book, OPEN_BOOKINGS, new_claims.select(*BOOKING_KEY)
                ),
            )
            claims_with_tolerances = with_tolerances(
                select_claim_rule_inputs(undecided_claims(new_claims, ledger)),
                suppliers,
            )
            decisions = classify_claims(
                lookup_join(claims_with_tolerances, orders, BOOKING_KEY), as_of
            )
            append_ledger(
                book, build_ledger_rows(decisions, as_of), as_of, notes=metadata
            )

    return follow(
        claims.select("id", *BOOKING_KEY, "amount", "currency"),
        book,
        "reconcile",
        process_batch,
        every,
    )


def join_within_time_range(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each claim to all orders for its booking created within its time range, and add each pair's ``state``.

    Inner joins let a skewed booking key be split across tasks regardless of which side is skewed. Claims are first
    joined to the distinct order dates in their range, then only to the orders on those dates.
    """
    order_events = select_orders(
        filter_not_null(orders, *BOOKING_KEY),
        *BOOKING_KEY,
        col("created").alias("ordered")
    )
    claim_events = select_claims(claims, *BOOKING_KEY, "created")
    earliest = col("created") - to_interval(MAX_LEAD_TIME)
    latest = col("created") + to_interval(MAX_WAIT_TIME)
    order_events = order_events.withColumn("order_day", day_of("ordered"))
    join_keys = [*BOOKING_KEY, "order_day"]
    in_date_range = col("order_day").between(earliest.cast("date"), latest.cast("date"))
    claim_events = lookup_join(
        claim_events,
        order_events.select(*join_keys).distinct(),
        BOOKING_KEY,
        "inner",
        where=in_date_range,
    )
    pairs = lookup_join(
        claim_events,
        order_events,
        join_keys,
        "inner",
        where=col("ordered").between(earliest, latest),
    )
    state = when(col("ordered") <= col("created"), "ON_TIME").otherwise("LATE_ORDER")
    return pairs.select(
        "hotel_statement_id", "payment_order_id", "supplier_id", state.alias("state")
    )


def _get_date_bounds(df: DataFrame, timestamp_column: str) -> tuple[Column, Column]:
    """Return the minimum and maximum dates of a timestamp column as literals."""
    min_date, max_date = df.agg(
        F.min(day_of(timestamp_column)).cast("string"),
        F.max(day_of(timestamp_column)).cast("string"),
    ).first()
    return lit(min_date).cast("date"), lit(max_date).cast("date")


def _read_candidate_arrivals(
    book: Book, new_arrivals: DataFrame, lookback: timedelta, lookahead: timedelta
) -> DataFrame:
    """Read stored arrivals that may share a booking key with ``new_arrivals``, within the lookback/lookahead range."""
    if not book.holds(ARRIVALS):
        return new_arrivals.limit(0)
    min_date, max_date = _get_date_bounds(new_arrivals, "created")
    candidates = read_candidate_rows(book, ARRIVALS, new_arrivals.select(*BOOKING_KEY))
    return candidates.filter(
        col("day").between(min_date - lookback.days, max_date + lookahead.days)
    ).drop(BUCKET_COLUMN)


def match_late_orders(
    claims: DataFrame, orders: DataFrame, book: Book, every: str | None = None
) -> StreamingQuery:
    """Join the claim and order streams into ``claim_order_pairs``. A claim is UNMATCHED until a matching order arrives.

    Spark's stream-stream outer join requires watermarks, so it would drop late rows and delay unmatched claims.
    """

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        new_claims = batch_df.filter("is_claim")
        new_orders = batch_df.filter("NOT is_claim")
        stored_orders, stored_claims = run_concurrently(
            book.spark,
            lambda: _read_candidate_arrivals(
                book, new_claims, MAX_LEAD_TIME, MAX_WAIT_TIME
            ).filter("NOT is_claim"),
            lambda: _read_candidate_arrivals(
                book, new_orders, MAX_WAIT_TIME, MAX_LEAD_TIME
            ).filter("is_claim"),
        )
        all_orders = stored_orders.unionByName(new_orders)
        stored_claim_pairs = join_within_time_range(stored_claims, new_orders)
        with cached(join_within_time_range(new_claims, all_orders)) as new_claim_pairs:
            unmatched_claims = select_claims(
                filter_unreferenced(new_claims, new_claim_pairs, "hotel_statement_id"),
                "supplier_id",
            )
            unmatched_tombstones = stored_claim_pairs.select(
                "hotel_statement_id", lit(True).alias(WITHDRAWN)
            ).distinct()
            changes = (
                new_claim_pairs.union(stored_claim_pairs)
                .unionByName(
                    unmatched_claims.withColumn("state", lit("UNMATCHED")),
                    allowMissingColumns=True,
                )
                .withColumn(WITHDRAWN, lit(False))
                .unionByName(unmatched_tombstones, allowMissingColumns=True)
            )
            arrivals_append = Append(
                ARRIVALS,
                cluster_by_bucket(
                    filter_not_null(batch_df, *BOOKING_KEY), BOOKING_KEY, "id"
                ),
            )
            book.commit(
                arrivals_append, Upsert(CLAIM_ORDER_PAIRS, changes), notes=metadata
            )

    arrivals = filter_not_null(
        union_claims_and_orders(claims, orders, "id", *BOOKING_KEY, "created"),
        "created",
    )
    return follow(
        arrivals.withColumn("day", day_of("created")),
        book,
        "match_late_orders",
        process_batch,
        every,
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
        F.sum("claim_count").alias("claim_count"),
        F.min("first_claim_id").alias("first_claim_id"),
    ]


def aggregate_claims_by_slot(claims: DataFrame) -> DataFrame:
    """Pre-aggregate each supplier's claims into tumbling windows (slots) of length ``SESSION_GAP``.

    Claims in one slot always belong to the same session. This limits skew from large hotel chains, since a
    supplier's number of slots is bounded by elapsed time rather than claim volume.
    """
    single_claim_sessions = claims.selectExpr(
        "supplier_id",
        "created AS first_created",
        "created AS last_created",
        "1L AS claim_count",
        "id AS first_claim_id",
    )
    slot = floor(epoch_seconds("first_created") / int(SESSION_GAP.total_seconds()))
    return (
        single_claim_sessions.groupBy("supplier_id", slot.alias("slot"))
        .agg(*_session_aggregates())
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each supplier's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    supplier_window = Window.partitionBy("supplier_id").orderBy(
        "first_created", "first_claim_id"
    )
    previous_end = F.max("last_created").over(
        supplier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause",
            col("first_created") > previous_end + to_interval(SESSION_GAP),
        )
        .withColumn(
            "batch",
            count_if("after_pause").over(
                cumulative_window(["supplier_id"], "first_created", "first_claim_id")
            ),
        )
        .groupBy("supplier_id", "batch")
        .agg(*_session_aggregates())
        .drop("batch")
    )


def _read_adjacent_batches(book: Book, new_sessions: DataFrame) -> DataFrame:
    """Read stored statement batches that ``new_sessions`` may extend: those with the same supplier and nearby dates."""
    if not book.holds(STATEMENT_BATCHES):
        return STATEMENT_BATCHES.empty(book.spark)
    (min_date, max_date), margin_days = (
        _get_date_bounds(new_sessions, "first_created"),
        SESSION_GAP.days + 1,
    )
    supplier_ids = new_sessions.select("supplier_id")
    in_date_range = (col("last_day") >= min_date - margin_days) & (
        day_of("first_created") <= max_date + margin_days
    )
    candidates = read_candidate_rows(book, STATEMENT_BATCHES, supplier_ids).filter(
        in_date_range
    )
    return lookup_join(
        candidates, supplier_ids.distinct(), ["supplier_id"], "left_semi"
    )


def track_statement_batches(
    claims: DataFrame, book: Book, every: str | None = None
) -> StreamingQuery:
    """Sessionize each supplier's claims into ``statement_batches``. A late claim can merge two sessions."""
    join_keys = list(STATEMENT_BATCHES.key)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(aggregate_claims_by_slot(batch_df)) as new_sessions:
            stored_sessions = _read_adjacent_batches(book, new_sessions).drop(
                "last_day"
            )
            changes = (
                merge_sessions(new_sessions.unionByName(stored_sessions))
                .join(
                    stored_sessions.select(
                        *join_keys, col("claim_count").alias("stored_count")
                    ),
                    join_keys,
                    "full",
                )
                .filter("NOT claim_count <=> stored_count")
                .withColumns(
                    {
                        "last_day": day_of("last_created"),
                        WITHDRAWN: col("claim_count").isNull(),
                    }
                )
            )
            book.commit(Upsert(STATEMENT_BATCHES, changes), notes=metadata)

    claim_events = filter_not_null(claims, "supplier_id", "created").select(
        "id", "supplier_id", "created"
    )
    return follow(claim_events, book, "statement_batches", process_batch, every)
