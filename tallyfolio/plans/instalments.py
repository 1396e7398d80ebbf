"""Resumable reconciliation that commits in instalments (batches), so an interrupted run keeps its progress.

The first commit checkpoints the run's inputs, which are the results of its two expensive anti joins. This also
snapshots the available orders: an order referenced by one instalment stays available to the next, exactly as
in a single uninterrupted run.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, pmod, when, xxhash64

from tallyfolio.operators.decisions import classify_claims, build_ledger_rows
from tallyfolio.operators.matching import (
    BOOKING_KEY,
    available_orders,
    build_rule_inputs,
    undecided_claims,
)
from tallyfolio.operators.ordering import get_max_id
from tallyfolio.plans.reconcile import append_ledger
from tallyfolio.sources.book import Book, Replace
from tallyfolio.sources.schemas import CLAIMS, CODE, LEDGER, ORDERS, SUPPLIERS, Table

_RUN_STATE_KEY = "run_in_instalments"


def _define_work_table(name: str, source: Table, *columns: str) -> Table:
    return Table(
        name,
        {**{column: source.columns[column] for column in columns}, "instalment": CODE},
    )


OPEN_CLAIMS = _define_work_table(
    "run_claims", CLAIMS, "id", *BOOKING_KEY, "amount", "currency"
)
OPEN_ORDERS = _define_work_table(
    "run_orders",
    ORDERS,
    "id",
    *BOOKING_KEY,
    "total_cost",
    "total_cost_currency",
    "checkout",
)


def count_remaining_instalments(book: Book) -> int:
    """Return the number of uncommitted instalments in the latest run."""
    run_state = book.notes.get(_RUN_STATE_KEY)
    return run_state["instalments"] - run_state["committed"] if run_state else 0


def _start_run(book: Book, as_of: datetime, instalments: int) -> None:
    claims, orders, ledger = book.read_all(CLAIMS, ORDERS, LEDGER)
    # A booking's claims and orders hash to the same instalment, so each instalment reads only its own partitions.
    instalment = pmod(xxhash64(*BOOKING_KEY), lit(instalments))
    work_tables = (
        (OPEN_CLAIMS, undecided_claims(claims, ledger)),
        (OPEN_ORDERS, available_orders(orders, ledger)),
    )
    run_state = {
        "as_of": as_of.isoformat(),
        "instalments": instalments,
        "committed": 0,
        "after": get_max_id(ledger),
    }
    book.commit(
        *(
            Replace(table, df.withColumn("instalment", instalment), "instalment")
            for table, df in work_tables
        ),
        notes={_RUN_STATE_KEY: run_state},
    )


def _commit_next_instalment(book: Book) -> None:
    run_state = book.notes[_RUN_STATE_KEY]
    as_of = datetime.fromisoformat(run_state["as_of"])
    claims, orders = (
        df.filter(col("instalment") == run_state["committed"])
        for df in book.read_all(OPEN_CLAIMS, OPEN_ORDERS)
    )
    # Another job may have decided some of these claims while the run was paused.
    new_ledger_rows = book.read(LEDGER).filter(col("id") > run_state["after"])
    decided = classify_claims(
        build_rule_inputs(
            undecided_claims(claims, new_ledger_rows), orders, book.read(SUPPLIERS)
        ),
        as_of,
    )
    progress = {_RUN_STATE_KEY: {**run_state, "committed": run_state["committed"] + 1}}
    append_ledger(book, build_ledger_rows(decided, as_of), as_of, notes=progress)


def reconcile_in_instalments(
    book: Book, as_of: datetime, instalments: int = 8, stop_after: int | None = None
) -> DataFrame:
    """Resume the book's unfinished run or start a new one, and return the ledger rows added since it started.

    A resumed run keeps its original ``as_of`` and number of instalments. ``stop_after`` ends this attempt
    after that many instalments, for example to fit a maintenance window.
    """
    if instalments < 1:
        raise ValueError("A run needs at least one instalment")
    if not count_remaining_instalments(book):
        _start_run(book, as_of, instalments)
    for _ in range(count_remaining_instalments(book))[:stop_after]:
        _commit_next_instalment(book)
    return book.read(LEDGER).filter(col("id") > book.notes[_RUN_STATE_KEY]["after"])


def get_run_coverage(book: Book) -> DataFrame:
    """Return each claim's ledger row counts before and since the start of the latest run, and its new decision.

    Use this after a restart to verify that no claim was lost or decided twice.
    """
    claims, ledger = book.read_all(CLAIMS, LEDGER)
    is_new = col("id") > book.notes[_RUN_STATE_KEY]["after"]
    decision_columns = (
        "status_id",
        "payment_order_id",
        "conciliated_amount",
        "adjustment_amount",
    )
    per_claim = ledger.groupBy("hotel_statement_id").agg(
        count_if(~is_new).alias("earlier_rows"),
        count_if(is_new).alias("new_rows"),
        *(
            max_by(column, when(is_new, col("id"))).alias(column)
            for column in decision_columns
        ),
    )
    coverage = claims.select(col("id").alias("hotel_statement_id")).join(
        per_claim, "hotel_statement_id", "left"
    )
    return coverage.fillna(0, ["earlier_rows", "new_rows"])
