"""Downstream outputs of a run: the remittance for treasury and the audit trail for auditors.

Each output has one directory per run, ``<output>/<run time>``, which can be read as plain Parquet
and never contains more than one version. Draft outputs can be regenerated any number of times before the run. They
become final as soon as the ledger changes, since the claims they list can then no longer be reprocessed.
"""

from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyfolio.functions import rules
from tallyfolio.functions.money import total
from tallyfolio.functions.status import is_accepted
from tallyfolio.functions.times import to_time_column
from tallyfolio.operators.decisions import audit_trail, build_ledger_rows
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import select_suppliers
from tallyfolio.plans.reconcile import append_ledger, get_latest_run_time, preview
from tallyfolio.quality.constraints import RuleViolation
from tallyfolio.sources.book import Book, ReplaceExternal
from tallyfolio.sources.schemas import (
    COUNT,
    ID,
    LEDGER,
    MONEY,
    SUPPLIERS,
    TEXT,
    TOTAL,
    Table,
)
from tallyfolio.sources.scratch import cached

_BOOKING_COLUMNS = {
    "hotel_statement_id": ID,
    "supplier_id": ID,
    "record_locator": TEXT,
    "payment_order_id": ID,
}
_SUM_COLUMNS = ("payable", "adjustment", "expected_cost")

AUDIT_TRAIL = Table(
    "audit_trail", {**_BOOKING_COLUMNS, "label": TEXT}, key=("hotel_statement_id",)
)
REMITTANCE_LINES = Table(
    "remittance_lines",
    {
        **_BOOKING_COLUMNS,
        "currency": TEXT,
        "payable": MONEY,
        "adjustment": "decimal(11,2)",
        "expected_cost": MONEY,
    },
    key=("hotel_statement_id",),
)
REMITTANCES = Table(
    "remittances",
    {
        "supplier_id": ID,
        "currency": TEXT,
        "legal_name": TEXT,
        "tax_payer_id": TEXT,
        "claim_count": COUNT,
        **dict.fromkeys(_SUM_COLUMNS, TOTAL),
    },
    key=("supplier_id", "currency"),
)

_RUN_OUTPUT_TABLES = (AUDIT_TRAIL, REMITTANCE_LINES, REMITTANCES)

_LATEST_PAID_RUN_KEY = "latest_paid_run"
_DRAFTED_RUNS_KEY = "drafted_runs"


def get_run_table(table: Table, as_of: datetime) -> Table:
    """Return the definition of ``table`` for the run at ``as_of``."""
    return replace(table, name=f"{table.name}/{as_of:%Y%m%dT%H%M%S}")


def is_run_output_table(table: Table) -> bool:
    """Return whether the table is a run's remittance or audit trail, whose directory consumers read directly."""
    return any(
        table.name.startswith(f"{output_table.name}/")
        for output_table in _RUN_OUTPUT_TABLES
    )


def _get_drafted_runs(book: Book) -> list[str]:
    """Return the run times whose outputs were drafted from the current ledger version."""
    return book.notes.get(_DRAFTED_RUNS_KEY, {}).get(book.edition(LEDGER), [])


def _build_draft_metadata(book: Book, as_of: datetime) -> dict[str, Any]:
    return {
        _DRAFTED_RUNS_KEY: {
            book.edition(LEDGER): sorted({*_get_drafted_runs(book), as_of.isoformat()})
        }
    }


def _compute_run_decisions(book: Book, as_of: datetime) -> DataFrame:
    """Compute the run's decisions. Raise if another job superseded it, as rewriting its outputs would empty them."""
    has_outputs = any(
        book.holds(get_run_table(table, as_of)) for table in _RUN_OUTPUT_TABLES
    )
    if as_of <= get_latest_run_time(book) or (
        has_outputs and as_of.isoformat() not in _get_drafted_runs(book)
    ):
        raise RuleViolation(
            f"The ledger has moved on, so the records of {as_of} are final; choose a later run time"
        )
    return preview(book, as_of)


def build_remittance_lines(decided: DataFrame) -> DataFrame:
    """Build one payment line per accepted claim. Uses the order's currency, since the claim's may be a pattern."""
    return decided.filter(is_accepted()).select(
        *_BOOKING_COLUMNS,
        col("total_cost_currency").alias("currency"),
        col("amount").alias("payable"),
        rules.amount_difference().alias("adjustment"),
        col("total_cost").alias("expected_cost"),
    )


def compute_remittance_totals(lines_df: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Sum payments by supplier and currency. Supplier details are joined after aggregation to keep the join small."""
    sum_exprs = [total(column).alias(column) for column in _SUM_COLUMNS]
    totals_df = lines_df.groupBy("supplier_id", "currency").agg(
        count("*").alias("claim_count"), *sum_exprs
    )
    return totals_df.join(
        select_suppliers(suppliers, "legal_name", "tax_payer_id"), "supplier_id"
    )


def _build_remittance_changes(
    book: Book, lines_df: DataFrame, as_of: datetime
) -> list[ReplaceExternal]:
    totals_df = compute_remittance_totals(lines_df, book.read(SUPPLIERS))
    return [
        ReplaceExternal(get_run_table(REMITTANCE_LINES, as_of), lines_df),
        ReplaceExternal(get_run_table(REMITTANCES, as_of), totals_df),
    ]


def write_remittance(book: Book, as_of: datetime) -> DataFrame:
    """Write the draft remittance lines and totals for the run at ``as_of``; return the totals."""
    with cached(
        build_remittance_lines(_compute_run_decisions(book, as_of))
    ) as lines_df:
        book.commit(
            *_build_remittance_changes(book, lines_df, as_of),
            notes=_build_draft_metadata(book, as_of),
        )
    return book.read(get_run_table(REMITTANCES, as_of))


def write_audit_trail(book: Book, as_of: datetime) -> DataFrame:
    """Write and return the draft audit trail for the run at ``as_of``."""
    audit_table = get_run_table(AUDIT_TRAIL, as_of)
    book.commit(
        ReplaceExternal(audit_table, audit_trail(_compute_run_decisions(book, as_of))),
        notes=_build_draft_metadata(book, as_of),
    )
    return book.read(audit_table)


def reconcile_and_pay(book: Book, as_of: datetime) -> DataFrame:
    """Reconcile claims and write the ledger rows, remittance and audit trail in one commit; return the ledger rows.

    The run is idempotent: repeating it changes nothing and returns the same rows.
    """
    audit_table = get_run_table(AUDIT_TRAIL, as_of)
    if book.notes.get(_LATEST_PAID_RUN_KEY) == as_of.isoformat():
        run_ledger_df = book.read(LEDGER).filter(
            col("created") == to_time_column(as_of)
        )
        min_ids_df = run_ledger_df.groupBy("hotel_statement_id").agg(
            F.min("id").alias("id")
        )
        return run_ledger_df.join(
            min_ids_df.join(book.read(audit_table), "hotel_statement_id", "left_semi"),
            "id",
            "left_semi",
        )
    with cached(_compute_run_decisions(book, as_of)) as decisions_df:
        output_changes = [
            ReplaceExternal(audit_table, audit_trail(decisions_df)),
            *_build_remittance_changes(
                book, build_remittance_lines(decisions_df), as_of
            ),
        ]
        return append_ledger(
            book,
            build_ledger_rows(decisions_df, as_of),
            as_of,
            *output_changes,
            notes={_LATEST_PAID_RUN_KEY: as_of.isoformat()},
        )


def build_run_report(book: Book, appended_df: DataFrame, as_of: datetime) -> DataFrame:
    """Join the ledger rows appended by a paid run to each claim's audit trail and remittance details."""
    audit_df, lines_df, totals_df = book.read_all(
        *(get_run_table(table, as_of) for table in _RUN_OUTPUT_TABLES)
    )
    totals_df = totals_df.select(
        *REMITTANCES.key, col("payable").alias("payment_total")
    )
    payments_df = lookup_join(
        lines_df, totals_df, REMITTANCES.key, "inner", nulls_match=True
    ).selectExpr(
        "hotel_statement_id",
        "payable AS paid_amount",
        "currency AS paid_currency",
        "payment_total",
    )
    audit_details_df = audit_df.withColumnRenamed(
        "payment_order_id", "matched_order_id"
    )
    ledger_cols = (
        "id",
        "hotel_statement_id",
        "status_id",
        "payment_order_id",
        "conciliated_amount",
        "adjustment_amount",
    )
    joined_df = appended_df.join(audit_details_df, "hotel_statement_id").join(
        payments_df, "hotel_statement_id", "left"
    )
    return joined_df.select(
        *ledger_cols, *audit_details_df.columns[1:], *payments_df.columns[1:]
    )
