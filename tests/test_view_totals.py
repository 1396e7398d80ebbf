"""Tests for aggregate totals over the registered status views."""

import re

import pytest

from tallyfolio.plans import service
from tallyfolio.sources.schemas import CLAIMS, LEDGER
from tests.support import EARLIER, to_multiset, claim, decision


def test_view_totals_count_duplicate_rows_and_exact_distinct_ids(spark, book_of):
    decided_ids = [-(2**63), -65, -1, 0, 63, 2**63 - 1]
    pending_ids = [-64, -2, 1, 62, 64, 127, None]
    ledger = [
        decision(id, claim_id)
        for id, claim_id in enumerate([*decided_ids, 63, 63, None])
    ]
    service.register_views(
        book_of(
            (CLAIMS, [claim(id) for id in decided_ids + pending_ids]), (LEDGER, ledger)
        )
    )
    totals_df = (
        service.compute_view_totals(spark)
        .filter("view_name = 'claims_with_status'")
        .drop("view_name")
    )
    assert sorted(to_multiset(totals_df)) == [
        ("CONCILIATED", "USD", 8, 6, 800, EARLIER),
        ("PENDING", "USD", 7, 6, 700, EARLIER),
    ]


@pytest.mark.parametrize(("size", "tasks"), [(2_000_000, 4), (20_000_000, 40)])
def test_view_totals_partition_count_scales_with_table_size(
    spark, book_of, capsys, size, tasks
):
    service.register_views(book_of())
    select_exprs = [
        f"{'id' if column == 'id' else 'NULL'} AS {column}" for column in CLAIMS.columns
    ]
    CLAIMS.conform(spark.range(size).selectExpr(*select_exprs)).createOrReplaceTempView(
        CLAIMS.name
    )
    service.compute_view_totals(spark).explain()
    partition_counts = re.findall(
        r"hashpartitioning\(status.*, id#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert max(map(int, partition_counts)) == tasks
