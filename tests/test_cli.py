"""Tests for the command-line interface."""

import pytest

from tallyfolio import Book
from tallyfolio.cli import main
from tallyfolio.sources.schemas import (
    CLAIMS,
    DECISION_COLUMNS,
    LEDGER,
    ORDERS,
    SUPPLIERS,
)
from tallyfolio.sources.tables import table_path
from tallyfolio.streaming.ledger import CLAIM_STATUS
from tests.support import assert_matches_sql, to_multiset

pytestmark = pytest.mark.usefixtures("spark")


def test_reconcile_with_per_table_source_paths(spark, messy_dir, tmp_path, capsys):
    table_args = []
    for table in (CLAIMS, ORDERS, SUPPLIERS, LEDGER):
        table_args += ["--table", table.name, table_path(messy_dir, table)]
    assert (
        main(
            ["reconcile", "--book", str(tmp_path), "--as-of", "2025-01-01", *table_args]
        )
        == 0
    )
    assert "CONCILIATED" in capsys.readouterr().out
    assert_matches_sql(
        Book(spark, str(tmp_path)).last_appended(LEDGER).select(*DECISION_COLUMNS),
        messy_dir,
        "reconcile_claims",
    )


def test_end_to_end_from_dump_to_report(spark, messy_dir, tmp_path, capsys):
    book_args = ["--book", str(tmp_path / "book")]
    report_path = str(tmp_path / "report")
    assert main(["reload", *book_args, "--dump", messy_dir]) == 0
    assert main(["migrate", *book_args, "--strict"]) == 1
    assert "breaks a locator rule" in capsys.readouterr().err
    for command in (
        ["repair"],
        ["cut-over", "--strict"],
        ["check"],
        ["query", "undecided_claims", "--output", report_path],
    ):
        assert main([*command, *book_args]) == 0
    assert spark.read.parquet(report_path).select("stuck").distinct().collect() == [
        (True,)
    ]


@pytest.mark.parametrize(
    "arguments, shown",
    [
        ("reconcile --instalments 2 --stop-after 1", "Instalments left: 1"),
        ("reconcile --with-reports", "CONCILIATED"),
        ("catch-up --first-day 2024-09-01 --last-day 2024-12-01", "NOT_FOUND"),
        ("retry", "CONCILIATED"),
        ("admit", "LOCATOR_TAKEN"),
        ("merge-feed", "LOCKED"),
        ("merge-feed --checked", "LOCATOR_TAKEN"),
        ("backfill", "COLUMNS"),
        ("archive --cutoff 2025-01-01", "archived"),
        ("close", "decided_now"),
        ("statements --exact-case", "undecided: SEVERAL_ORDERS"),
        ("statements --only nothing", "status"),
        ("by-status", "undecided: NO_SUPPLIER"),
        ("restore --dump {tables}", "NOT_FOUND"),
        ("migrate", "REPEATED_LOCATOR"),
        ("link", "claim_count"),
        ("profile --exact", "distinct_count"),
        ("model forecast --cutoff 2024-11-04", "2024-11-11"),
        ("rebuild", "600"),
        ("compact claim_feed", ""),
    ],
)
def test_command_commits_and_prints_summary(
    spark, messy_dir, tmp_path, capsys, arguments, shown
):
    assert (
        main(
            [
                *arguments.format(tables=messy_dir).split(),
                "--book",
                str(tmp_path),
                "--source",
                messy_dir,
            ]
        )
        == 0
    )
    assert shown in capsys.readouterr().out and Book(spark, str(tmp_path)).version > 0


def test_sql_reads_status_views_and_reports_errors(messy_dir, capsys):
    assert (
        main(
            [
                "sql",
                "--book",
                messy_dir,
                "SELECT DISTINCT status FROM claims_with_status",
            ]
        )
        == 0
    )
    assert "PENDING" in capsys.readouterr().out
    assert main(["sql", "--book", messy_dir, "SELECT * FROM nowhere"]) == 1
    assert "tallyfolio: [TABLE_OR_VIEW_NOT_FOUND]" in capsys.readouterr().err


def test_stream_processes_relayed_ledger_incrementally(spark, messy_dir, tmp_path):
    book_args = ["--book", str(tmp_path / "book"), "--source", messy_dir]
    outbox = str(tmp_path / "outbox")
    for job in ("retry", "reconcile"):
        for command in (
            [job],
            ["relay", "--to", outbox],
            ["stream", "claim-status", "--follow", outbox],
        ):
            assert main([*command, *book_args]) == 0
    ledger, claim_status = Book(spark, str(tmp_path / "book")).read_all(
        LEDGER, CLAIM_STATUS
    )
    assert to_multiset(spark.read.parquet(outbox)) == to_multiset(ledger)
    decisions_by_claim = ledger.filter(
        "hotel_statement_id IS NOT NULL AND status_id BETWEEN 1 AND 5"
    ).groupBy("hotel_statement_id")
    assert to_multiset(
        claim_status.select("hotel_statement_id", "decisions")
    ) == to_multiset(decisions_by_claim.count())


def test_stream_stops_after_processing_available_data(spark, messy_dir, tmp_path):
    book_args = ["--book", str(tmp_path), "--source", messy_dir]
    command = [
        "stream",
        "payables",
        *book_args,
        "--follow",
        table_path(messy_dir, LEDGER),
    ]
    assert main(command) == main(command) == 0
    export_path = str(tmp_path / "exported")
    assert (
        main(
            [
                "export",
                "weekly_payables",
                "--book",
                str(tmp_path),
                "--output",
                export_path,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(export_path), messy_dir, "stream_supplier_payables"
    )


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("reconcile", "has no table"),
        ("reconcile --source {tables}/nowhere", "no tables at"),
        (
            "reconcile --source {tables} --as-of 2025-01-01T00:00+02:00",
            "without a zone",
        ),
        (
            "catch-up --source {tables} --first-day 2024-12-01 --last-day 2024-09-01",
            "before the first",
        ),
        (
            "reconcile --table conciliation {tables}/legacy_conciliation.parquet",
            "lacks the columns ['status_id']",
        ),
        ("check --source {tables}", "break a table rule"),
        ("stream land-feed --follow {tables}/nowhere", "to follow at"),
        ("sql SELECT", "no table"),
        ("export conciliation --output {tables}", "exists already"),
    ],
)
def test_invalid_input_fails_with_error_message(
    messy_dir, tmp_path, capsys, arguments, complaint
):
    assert (
        main([*arguments.format(tables=messy_dir).split(), "--book", str(tmp_path)])
        == 1
    )
    assert complaint in capsys.readouterr().err
