"""Status-driven reconciliation jobs for the legacy schema.

Each job appends to the ledger and the audit trail and writes the outcomes back to claims and orders in one atomic
commit, so a decision appears in all four tables or in none.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from tallyfolio.functions.status import is_accepted, outcome_label, outcome_name
from tallyfolio.operators import statements
from tallyfolio.operators.decisions import build_ledger_rows
from tallyfolio.operators.groups import repartition_for_write
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import BOOKING_KEY, lowercase_locator
from tallyfolio.operators.statements import STATEMENT_KEY
from tallyfolio.plans.reconcile import append_ledger
from tallyfolio.quality.constraints import require_no_violations
from tallyfolio.sources.book import Append, Book, Change, Replace
from tallyfolio.sources.schemas import (
    COUNT,
    ID,
    LEGACY_CLAIMS,
    LEGACY_LEDGER,
    LEGACY_ORDERS,
    SUPPLIERS,
    TEXT,
    TIME,
    Table,
)
from tallyfolio.sources.scratch import cached, materialize
from tallyfolio.sources.updates import RewriteFiles

# The claims that the latest run could not decide, with the statements they blocked and the failure reason.
LOOKUP_FAILURES = Table(
    "lookup_failures",
    {
        "hotel_statement_id": ID,
        STATEMENT_KEY: TEXT,
        "reason": TEXT,
        "order_count": COUNT,
    },
    key=("hotel_statement_id",),
)

# Every decision of every run, including the order the claim was compared against, which the ledger may omit.
LEGACY_AUDIT_TRAIL = Table(
    "legacy_audit_trail",
    {
        "hotel_statement_id": ID,
        STATEMENT_KEY: TEXT,
        "supplier_id": ID,
        "record_locator": TEXT,
        "payment_order_id": ID,
        "label": TEXT,
        "run_time": TIME,
    },
    key=("run_time", "hotel_statement_id"),
)


def look_up_statements(book: Book, ignore_case: bool = True) -> DataFrame:
    """Return the pending claims of all statements, each enriched with its supplier, order and any failure reason."""
    claims, orders, suppliers = book.read_all(LEGACY_CLAIMS, LEGACY_ORDERS, SUPPLIERS)
    return statements.look_up_pending(
        statements.filter_claims_in_statements(claims), orders, suppliers, ignore_case
    )


def preview_statements(
    book: Book, as_of: datetime, ignore_case: bool = True
) -> DataFrame:
    """Return the decisions of a dry run over all statements, without modifying the book."""
    return statements.decide_statements(
        materialize(look_up_statements(book, ignore_case)), as_of
    )


def _commit_decisions(
    book: Book, decided: DataFrame, as_of: datetime, *report_changes: Change
) -> DataFrame:
    status_id = col("status_id")
    compared_order_id = col("payment_order_id").alias("compared_order_id")
    status = outcome_name(status_id).alias("status")
    ledger_rows = build_ledger_rows(
        decided,
        as_of,
        STATEMENT_KEY,
        status,
        "supplier_id",
        "billed_locator",
        compared_order_id,
    )
    audit_columns = {
        "record_locator": "billed_locator",
        "payment_order_id": "compared_order_id",
        "run_time": "created",
    }
    audit_rows = ledger_rows.withColumns(
        {
            "label": outcome_label(status_id),
            **{target: col(source) for target, source in audit_columns.items()},
        }
    )
    claim_ids = ledger_rows.select(col("hotel_statement_id").alias("id"))
    order_ids = ledger_rows.filter(is_accepted()).select(
        col("payment_order_id").alias("id")
    )
    return append_ledger(
        book,
        ledger_rows,
        as_of,
        RewriteFiles(
            LEGACY_CLAIMS,
            claim_ids,
            partial(statements.update_claim_status, decided=ledger_rows, as_of=as_of),
        ),
        RewriteFiles(
            LEGACY_ORDERS,
            order_ids,
            partial(statements.update_order_status, decided=ledger_rows, as_of=as_of),
        ),
        Append(LEGACY_AUDIT_TRAIL, audit_rows),
        *report_changes,
        ledger=LEGACY_LEDGER,
    )


def reconcile_legacy(
    book: Book, as_of: datetime, ignore_case: bool = True, strict: bool = False
) -> DataFrame:
    """Reconcile all pending statements, each as a unit, and return the rows added to the ledger.

    A statement with a claim that has no supplier or several orders is skipped and reported in the table
    ``lookup_failures``. With ``strict``, such a claim fails the run instead.
    """
    with cached(look_up_statements(book, ignore_case)) as enriched_claims:
        failures = statements.lookup_failures(enriched_claims)
        if strict:
            require_no_violations(
                failures, "Some pending claims have no supplier or several orders"
            )
        decided = statements.decide_statements(enriched_claims, as_of)
        return _commit_decisions(
            book,
            decided,
            as_of,
            Replace(LOOKUP_FAILURES, repartition_for_write(failures)),
        )


def reconcile_statement(
    book: Book, statement_locator: str, as_of: datetime, ignore_case: bool = True
) -> DataFrame:
    """Reconcile the pending claims of one statement and return the rows added to the ledger.

    If any claim has no supplier or several orders, the whole statement is rejected with RuleViolation. Its booking
    keys and their orders are materialized so that Spark knows they are small before it plans any shuffle for them.
    """
    claims, orders, suppliers = book.read_all(LEGACY_CLAIMS, LEGACY_ORDERS, SUPPLIERS)
    pending_claims = statements.filter_pending(
        statements.claims_for_statement(claims, statement_locator)
    )
    bookings, orders = (
        (lowercase_locator(pending_claims), lowercase_locator(orders))
        if ignore_case
        else (pending_claims, orders)
    )
    candidate_orders = lookup_join(
        orders,
        materialize(bookings.select(*BOOKING_KEY).distinct()),
        BOOKING_KEY,
        "left_semi",
    )
    with cached(
        statements.look_up_pending(
            pending_claims,
            materialize(repartition_for_write(candidate_orders)),
            suppliers,
            ignore_case,
        )
    ) as enriched_claims:
        require_no_violations(
            statements.lookup_failures(enriched_claims),
            f"Statement {statement_locator!r} is refused",
        )
        return _commit_decisions(
            book, statements.decide_claims_individually(enriched_claims, as_of), as_of
        )


def find_largest_pending_statement(book: Book, ignore_case: bool = True) -> str | None:
    """Return the locator of the valid statement with the most pending claims (the lowest on ties), or None."""
    largest_statement = (
        look_up_statements(book, ignore_case)
        .groupBy(STATEMENT_KEY)
        .agg(count("*").alias("claims"), count("reason").alias("failures"))
        .filter(col("failures") == 0)
        .orderBy(desc("claims"), STATEMENT_KEY)
        .first()
    )
    return largest_statement[STATEMENT_KEY] if largest_statement else None


def reconcile_by_status(book: Book, as_of: datetime) -> DataFrame:
    """Reconcile pending claims individually by exact locator match, and return the rows added to the ledger.

    A claim with no supplier or several orders stays pending and is reported in ``lookup_failures``.
    """
    claims, orders, suppliers = book.read_all(LEGACY_CLAIMS, LEGACY_ORDERS, SUPPLIERS)
    claims = statements.rtrim_columns(claims, STATEMENT_KEY)
    with cached(
        statements.look_up_pending(claims, orders, suppliers, ignore_case=False)
    ) as enriched_claims:
        failure_report = Replace(
            LOOKUP_FAILURES,
            repartition_for_write(statements.lookup_failures(enriched_claims)),
        )
        return _commit_decisions(
            book,
            statements.decide_claims_individually(enriched_claims, as_of),
            as_of,
            failure_report,
        )


def write_back_claims(book: Book, decided: DataFrame, as_of: datetime) -> DataFrame:
    """Overwrite and return the claims table, trimming padding and applying the outcomes in ``decided``."""
    updated = statements.update_claim_status(book.read(LEGACY_CLAIMS), decided, as_of)
    book.commit(
        Replace(
            LEGACY_CLAIMS, statements.rtrim_columns(updated, STATEMENT_KEY, "status")
        )
    )
    return book.read(LEGACY_CLAIMS)


def write_back_orders(book: Book, decided: DataFrame, as_of: datetime) -> DataFrame:
    """Overwrite and return the orders table, trimming padding and marking orders accepted in ``decided`` as paid."""
    updated = statements.update_order_status(book.read(LEGACY_ORDERS), decided, as_of)
    book.commit(Replace(LEGACY_ORDERS, statements.rtrim_columns(updated, "status")))
    return book.read(LEGACY_ORDERS)
