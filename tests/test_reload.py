"""Tests for restoring a book from its text dump."""

from collections import Counter

import pytest

from tallyfolio import Book
from tallyfolio.plans import reload
from tallyfolio.quality.constraints import RuleViolation
from tallyfolio.sources.schemas import (
    CLAIM_DUMP,
    DUMPS,
    LEGACY_CLAIMS,
    LEGACY_LEDGER,
    ORDER_DUMP,
    SUPPLIER_DUMP,
)
from tests.support import (
    AS_OF,
    to_multiset,
    claim,
    collect_column_by_key,
    order,
    records,
    read_rows,
    supplier,
)

LOADED_TABLES = (LEGACY_LEDGER, *(dump.target for dump in DUMPS))


def make_dump_line(line_no: int, row: dict) -> dict:
    return {"line_no": line_no, **{column: str(value) for column, value in row.items()}}


def test_every_line_is_loaded_or_quarantined_unchanged(
    spark, messy_book, messy_dir, tmp_path
):
    target = Book(spark, str(tmp_path / "target"))
    report = records(reload.load_tables(messy_book, target))
    assert target.read(LEGACY_LEDGER).count() == 0
    for dump in DUMPS:
        report_by_line = {
            row["line_no"]: row for row in report if row["table_name"] == dump.name
        }
        annotated_rows = [
            {**row, "verdict": report_by_line[row["line_no"]]["verdict"]}
            for row in read_rows(messy_dir, dump.lines)
        ]
        rejected = sorted(
            (row for row in annotated_rows if row["verdict"] != reload.LOADED),
            key=lambda row: row["line_no"],
        )
        assert (
            rejected
            and records(
                target.read(reload.get_rejected_lines_table(dump)).orderBy("line_no")
            )
            == rejected
        )

        common_columns = [
            column
            for column in reload.LOAD_REPORT.columns
            if column in dump.target.columns
        ]
        loaded = [
            tuple(row[column] for column in common_columns)
            for row in report_by_line.values()
            if row["verdict"] == "LOADED"
        ]
        assert to_multiset(target.read(dump.target).select(*common_columns)) == Counter(
            loaded
        )


def test_reload_overwrites_tables_and_rejected_load_preserves_them(
    spark, messy_book, tmp_path
):
    def snapshot_tables():
        return [
            to_multiset(df)
            for df in Book(spark, str(tmp_path)).read_all(*LOADED_TABLES)
        ]

    assert (
        reload.load_and_reconcile(messy_book, Book(spark, str(tmp_path)), AS_OF).count()
        > 0
    )
    initial_snapshot = snapshot_tables()
    with pytest.raises(RuleViolation):
        reload.load_tables(messy_book, Book(spark, str(tmp_path)), strict=True)
    assert snapshot_tables() == initial_snapshot
    reload.load_and_reconcile(messy_book, Book(spark, str(tmp_path)), AS_OF)
    assert snapshot_tables() == initial_snapshot


def test_empty_currency_loads_as_null_and_spaces_as_empty_string(
    spark, book_of, tmp_path
):
    source = book_of(
        (SUPPLIER_DUMP.lines, [make_dump_line(1, supplier(" 001 "))]),
        (ORDER_DUMP.lines, [make_dump_line(1, order())]),
        (
            CLAIM_DUMP.lines,
            [
                make_dump_line(1, claim(1, currency="     ")),
                make_dump_line(2, claim(2, currency="", amount="99.995")),
            ],
        ),
    )
    target = Book(spark, str(tmp_path))
    ledger = reload.load_and_reconcile(source, target, AS_OF, strict=True)
    assert collect_column_by_key(target.read(LEGACY_CLAIMS), "id", "currency") == {
        1: "",
        2: None,
    }
    assert collect_column_by_key(ledger, "status", "adjustment_amount") == {
        "WRONG_CURRENCY": None,
        "CONCILIATED": 0,
    }


def test_loads_first_valid_line_for_duplicate_id(spark, book_of, tmp_path):
    claims = [
        claim(1, amount="x"),
        claim("01"),
        claim(1),
        claim(2, amount="x"),
        claim(2),
        *[claim(3, amount="x")] * 2,
    ]
    source = book_of(
        (SUPPLIER_DUMP.lines, [make_dump_line(1, supplier())]),
        (
            CLAIM_DUMP.lines,
            [make_dump_line(line_no, row) for line_no, row in enumerate(claims, 10)],
        ),
    )
    report = (
        reload.load_tables(source, Book(spark, str(tmp_path)))
        .filter("line_no >= 10")
        .orderBy("line_no")
    )
    expected = [
        "BAD_VALUE",
        "LOADED",
        "REPEATED_ID",
        "BAD_VALUE",
        "LOADED",
        "BAD_VALUE",
        "BAD_VALUE",
    ]
    assert [row.verdict for row in report.collect()] == expected
