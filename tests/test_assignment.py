"""Test one-to-one assignment against a greedy reference implementation over all candidate pairs."""

from collections import defaultdict
from datetime import timedelta
from random import Random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
import pyarrow as pa
from pyspark.sql.functions import col, count, every, expr
import pytest

from tallyfolio.definitions import load_sql_definition
from tallyfolio.linkage import assignment
from tallyfolio.linkage.assignment import assign_unmatched
from tallyfolio.linkage.queries import assign_unmatched_claims
from tallyfolio.linkage.queues import pair_partition
from tallyfolio.sources.schemas import CLAIMS, LEDGER, ORDERS
from tests.support import EARLIER, to_multiset, claim, order, records, run_sql


def assign_greedily(candidates) -> set[tuple]:
    """Greedily select one-to-one matches from ``(days, claim, order, ...)`` candidates."""
    matched_claims = set()
    matched_orders = set()
    matches = set()
    for days, claim_id, order_id, *rest in sorted(candidates):
        if claim_id not in matched_claims and order_id not in matched_orders:
            matched_claims.add(claim_id)
            matched_orders.add(order_id)
            matches.add((claim_id, order_id, *rest, days))
    return matches


def generate_candidates(claims: list[dict], orders: list[dict]):
    orders_by_price = defaultdict(list)
    for row in orders:
        orders_by_price[
            row["supplier_id"], row["total_cost"], row["total_cost_currency"]
        ].append(row)
    for row in claims:
        price_key = row["supplier_id"], row["amount"], row["currency"]
        for order_row in orders_by_price[price_key]:
            if None not in (*price_key, row["created"], order_row["checkout"]):
                if (
                    days := abs(
                        row["created"].date() - order_row["checkout"].date()
                    ).days
                ) <= 60:
                    yield days, row["id"], order_row["id"], *price_key[:2]


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the input row count of each queue-pairing pass."""
    row_counts, pair_once = [], assignment._pair_once

    def pair_once_spy(df, *args):
        row_counts.append(df.count())
        return pair_once(df, *args)

    monkeypatch.setattr(assignment, "_pair_once", pair_once_spy)
    return row_counts


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_query_matches_greedy_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    inputs = [
        records(run_sql(data_dir, load_sql_definition(name)))
        for name in ("unmatched_claims", "unclaimed_orders")
    ]
    expected = assign_greedily(generate_candidates(*inputs))
    assert expected and sorted(
        to_multiset(assign_unmatched_claims(spark, data_dir)).elements()
    ) == sorted(expected)


def test_resolves_ties_exceeding_per_task_id_limit(book_of):
    rng = Random(6)
    days = [
        EARLIER + timedelta(days=rng.choice([0, 2, 4, 5, 20, 20, 38, 42]))
        for _ in range(140)
    ]
    claims = [
        claim(id, record_locator=None, created=day) for id, day in enumerate(days)
    ]
    days = [
        EARLIER + timedelta(days=rng.choice([1, 3, 5, 19, 19, 21, 40, 102]))
        for _ in range(130)
    ]
    orders = [order(id, checkout=day) for id, day in enumerate(days)]
    inputs = book_of((CLAIMS, claims), (ORDERS, orders)).read_all(
        CLAIMS, ORDERS, LEDGER
    )
    assert set(
        to_multiset(assign_unmatched(*inputs, ids_per_task=56))
    ) == assign_greedily(generate_candidates(*map(records, inputs[:2])))


def test_pairs_skewed_price_key_without_enumerating_candidates(spark, book_of, passes):
    book = book_of((CLAIMS, [claim(record_locator=None)]), (ORDERS, [order()]))
    base_claim, base_order, ledger = book.read_all(CLAIMS, ORDERS, LEDGER)
    claims = base_claim.withColumn("id", expr("explode(sequence(1L, 300000))"))
    orders = base_order.withColumn("id", expr("explode(sequence(7L, 7 * 120000, 7))"))
    pairs = assign_unmatched(claims, orders, ledger, ids_per_task=10)
    paired_in_id_order = every(col("payment_order_id") == 7 * col("hotel_statement_id"))
    assert pairs.agg(count("*"), paired_in_id_order).first() == (120_000, True)
    assert passes == []


def test_price_key_with_single_date_on_either_side_uses_only_joins(book_of, passes):
    rng = Random(7)

    def pick_date(is_fixed: bool):
        return EARLIER + timedelta(
            days=0 if is_fixed else rng.choice([-61, -60, -3, 0, 3, 60])
        )

    claims = [
        claim(id, record_locator=None, amount=id % 9, created=pick_date(id % 9 < 4))
        for id in range(90)
    ]
    orders = [
        order(id, total_cost=id % 9, checkout=pick_date(id % 9 >= 4))
        for id in range(70)
    ]
    inputs = book_of((CLAIMS, claims), (ORDERS, orders)).read_all(
        CLAIMS, ORDERS, LEDGER
    )
    assert set(to_multiset(assign_unmatched(*inputs))) == assign_greedily(
        generate_candidates(*map(records, inputs[:2]))
    )
    assert passes == []


def test_alternating_dates_converge_in_bounded_passes_with_shrinking_input(
    book_of, passes
):
    def pick_date(id: int, offset: int):
        return EARLIER + timedelta(days=offset + 2 * (id % 2))

    # The first 400 rows of each side share one price key; the rest form small groups that resolve in one pass.
    claims = [
        claim(
            id, record_locator=None, amount=max(id // 4, 99), created=pick_date(id, 0)
        )
        for id in range(600)
    ]
    orders = [
        order(id, total_cost=max(id // 4, 99), checkout=pick_date(id, 1))
        for id in range(600)
    ]
    inputs = book_of((CLAIMS, claims), (ORDERS, orders)).read_all(
        CLAIMS, ORDERS, LEDGER
    )
    assert set(
        to_multiset(assign_unmatched(*inputs, ids_per_task=320))
    ) == assign_greedily(generate_candidates(*map(records, inputs[:2])))
    ids_per_queue = 320 // 4
    assert 1 < len(passes) <= 1 + 400 // ids_per_queue
    assert passes[0] == 1200 and all(
        row_count <= 800 - 2 * ids_per_queue * i
        for i, row_count in enumerate(passes[1:], 1)
    )


def group_ids_by_day(days: list[int]) -> dict[int, list[int]]:
    return {
        day: [id for id, row_day in enumerate(days) if row_day == day] for day in days
    }


FEW_DAYS = st.lists(st.integers(0, 9), min_size=1, max_size=4)
DAYS = FEW_DAYS.flatmap(lambda days: st.lists(st.sampled_from(days), min_size=9))


@settings(
    max_examples=600,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(DAYS, DAYS), min_size=1, max_size=3),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_queue_pairing_is_greedy_for_any_sampling_stride_and_batch_size(
    price_groups, stride, batch_size
):
    ids = {
        (price, is_claim, day): day_ids
        for price, sides in enumerate(price_groups)
        for is_claim, days in zip((True, False), sides)
        for day, day_ids in group_ids_by_day(days).items()
    }
    consumed, matches, pending_prices = (
        dict.fromkeys(ids, 0),
        defaultdict(list),
        set(range(len(price_groups))),
    )

    def summarize_queue(queue: tuple) -> dict:
        positions = list(range(consumed[queue] + 1, len(ids[queue]) + 1, stride))
        values = (
            *queue,
            len(ids[queue]),
            consumed[queue],
            positions,
            [ids[queue][pos - 1] for pos in positions],
        )
        return dict(
            zip(("price", "is_claim", "day", "size", "taken", "places", "ids"), values)
        )

    def consume_ids(queue: tuple, offset: int, length: int) -> list[int]:
        consumed[queue] += length
        return ids[queue][offset : offset + length]

    while pending_prices:
        summaries = [
            summarize_queue(queue)
            for queue in ids
            if queue[0] in pending_prices and consumed[queue] < len(ids[queue])
        ]
        batches = pair_partition(
            pa.Table.from_pylist(summaries).to_batches(batch_size), reach=5
        )
        runs = [tuple(run.values()) for batch in batches for run in batch.to_pylist()]
        for price, claim_day, claim_offset, order_day, order_offset, length in (
            run for run in runs if run[-1]
        ):
            claims = consume_ids((price, True, claim_day), claim_offset, length)
            orders = consume_ids((price, False, order_day), order_offset, length)
            matches[price] += [
                (*pair, abs(claim_day - order_day))
                for pair in zip(claims, orders, strict=True)
            ]
        pending_prices = {run[0] for run in runs if not run[-1]}
    for price, (claim_days, order_days) in enumerate(price_groups):
        pairs = [
            (abs(a - b), i, j)
            for i, a in enumerate(claim_days)
            for j, b in enumerate(order_days)
        ]
        assert sorted(matches[price]) == sorted(
            assign_greedily(pair for pair in pairs if pair[0] <= 5)
        )
