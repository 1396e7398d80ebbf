"""Tests for typo suggestions on locators with non-ASCII characters or nonstandard lengths."""

from tallyfolio.linkage.typos import suggest_typo_matches
from tallyfolio.sources.schemas import CLAIMS, LEDGER, ORDERS
from tests.support import to_multiset, claim, order


def test_typo_position_counts_code_points_and_handles_long_strings(book_of):
    # Simulate free text pasted into the locator field.
    remark = "see attached fax " * 3000
    claim_locators = {1: "😀B😀", 2: remark + "A", 3: "X", 4: "", 5: "ABCD"}
    order_locators = {
        1: "😀B😁",
        2: remark + "B",
        3: "Y",
        4: "😀B",
        5: "ABDC",
        6: "S" + remark[1:] + "B",
    }
    book = book_of(
        (
            CLAIMS,
            [
                claim(id, record_locator=locator)
                for id, locator in claim_locators.items()
            ],
        ),
        (
            ORDERS,
            [
                order(id, record_locator=locator)
                for id, locator in order_locators.items()
            ],
        ),
    )
    matches_df = suggest_typo_matches(*book.read_all(CLAIMS, ORDERS, LEDGER))
    pairs = to_multiset(
        matches_df.select("hotel_statement_id", "payment_order_id", "typo_position")
    )
    assert sorted(pairs.elements()) == [(1, 1, 3), (2, 2, len(remark) + 1), (3, 3, 1)]
