"""Test ingestion of claims and corrections from the feed."""

import pytest

from tallyfolio import Book
from tallyfolio.plans import intake
from tallyfolio.plans.reconcile import reconcile
from tallyfolio.sources.book import Append
from tallyfolio.sources.schemas import CLAIMS, FEED, LEDGER, ORDERS, SUPPLIERS
from tests.support import (
    AS_OF,
    assert_matches_sql,
    to_multiset,
    claim,
    collect_column_by_key,
    message,
    order,
    read_rows,
    supplier,
    to_arrow,
)


def test_ingest_appends_valid_claims_once_and_quarantines_invalid_claims(messy_book):
    existing_ids = set(collect_column_by_key(messy_book.read(CLAIMS), "id", "amount"))
    verdicts = collect_column_by_key(
        intake.ingest_claims(messy_book), "hotel_statement_id", "verdict"
    )
    rejected = {
        id: verdict for id, verdict in verdicts.items() if verdict != intake.ADMITTED
    }
    assert (
        rejected
        and collect_column_by_key(
            messy_book.read(intake.REJECTED_CLAIMS), "hotel_statement_id", "verdict"
        )
        == rejected
    )
    claims_after_ingest = to_multiset(messy_book.read(CLAIMS))
    assert sorted(row[0] for row in claims_after_ingest) == sorted(
        existing_ids | (verdicts.keys() - rejected.keys())
    )

    assert (
        collect_column_by_key(
            intake.ingest_claims(messy_book), "hotel_statement_id", "verdict"
        ).keys()
        == rejected.keys()
    )
    assert to_multiset(messy_book.read(CLAIMS)) == claims_after_ingest
    assert messy_book.read(intake.REJECTED_CLAIMS).count() == len(rejected)


def test_rejected_claim_is_ingested_once_supplier_exists(spark, book_of):
    book = book_of(
        (
            FEED,
            [{**claim(), "message_id": 1, "hotel_statement_id": 7, "received": AS_OF}],
        )
    )
    assert intake.ingest_claims(book).first().verdict == "UNKNOWN_SUPPLIER"
    book.commit(
        Append(SUPPLIERS, spark.createDataFrame(to_arrow(SUPPLIERS, [supplier()])))
    )
    intake.ingest_claims(book)
    assert (
        book.read(CLAIMS).first().id,
        book.read(intake.REJECTED_CLAIMS).count(),
    ) == (7, 0)


def test_merge_feed_is_idempotent(messy_book, messy_dir):
    intake.merge_feed(messy_book)
    merged = to_multiset(messy_book.read(CLAIMS))
    assert messy_book.version == 1
    assert set(
        collect_column_by_key(intake.merge_feed(messy_book), "id", "action").values()
    ) == {"UNCHANGED", "LOCKED", "STALE"}
    assert to_multiset(messy_book.read(CLAIMS)) == merged
    messages = read_rows(messy_dir, FEED)
    unusable_ids = {
        row["message_id"]
        for row in messages
        if None in (row["hotel_statement_id"], row["modified"])
    }
    assert (
        collect_column_by_key(
            messy_book.read(intake.UNUSABLE_MESSAGES), "message_id", "received"
        ).keys()
        == unusable_ids
    )


def test_correction_with_duplicate_locator_is_quarantined_to_prevent_double_payment(
    book_of,
):
    claims = [claim(1), claim(2, record_locator="OWN"), claim(3, record_locator="KEPT")]
    rejected = {
        "LOCATOR_TAKEN": message(1, 2),
        "NOT_UPPER_CASE": message(2, 4, record_locator="new"),
        "UNKNOWN_SUPPLIER": message(3, 5, record_locator="NEW", supplier_id=9),
        "LOCATOR_REPEATED": message(5, 7, record_locator="NEW"),
        "TOO_LONG": message(6, 8, record_locator="ÉÉÉÉ"),
    }
    other_messages = [
        message(4, 6, record_locator="NEW"),
        message(7, 3, record_locator="KEPT"),
        message(8, None),
    ]
    book = book_of(
        (SUPPLIERS, [supplier()]),
        (ORDERS, [order()]),
        (CLAIMS, claims),
        (FEED, [*rejected.values(), *other_messages] * 2),
    )
    actions = collect_column_by_key(intake.merge_feed_checked(book), "id", "action")
    assert actions == {
        1: "UNCHANGED",
        3: "UPDATED",
        6: "INSERTED",
        **dict.fromkeys([2, 4, 5, 7, 8], "REFUSED"),
    }
    quarantine = book.read(intake.REJECTED_MESSAGES)
    assert collect_column_by_key(quarantine, "reason", "message_id") == {
        reason: row["message_id"] for reason, row in rejected.items()
    }
    assert to_multiset(quarantine.drop("reason")) == to_multiset(
        to_arrow(FEED, list(rejected.values()))
    )

    intake.merge_feed_checked(book)
    assert collect_column_by_key(book.read(CLAIMS), "id", "record_locator") == {
        1: "ABC123",
        2: "OWN",
        3: "KEPT",
        6: "NEW",
    }
    assert (
        book.read(intake.REJECTED_MESSAGES).count(),
        book.read(intake.UNUSABLE_MESSAGES).count(),
    ) == (5, 1)
    assert reconcile(book, AS_OF).filter("status_id = 5").count() == 1


@pytest.mark.parametrize("failing_stage", ["reconcile", "closing_status"])
def test_nightly_close_can_be_rerun_after_failure(
    spark, messy_book, messy_dir, monkeypatch, failing_stage
):
    def raise_connection_error(*_):
        raise ConnectionError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(intake, failing_stage, raise_connection_error)
        intake.nightly_close(messy_book, AS_OF)
    reopened_book = Book(spark, messy_book.location)
    status = intake.nightly_close(reopened_book, AS_OF)
    assert_matches_sql(status, messy_dir, "intake_and_reconcile")
    assert (
        reopened_book.read(LEDGER).count()
        == len(read_rows(messy_dir, LEDGER)) + status.filter("decided_now").count()
    )
