"""Tests for physical plan properties that keep queries fast on tables too large to test directly."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
import pytest

from tallyfolio import Book
from tallyfolio.catalog import discover_queries
from tallyfolio.operators import matching, statements, views
from tallyfolio.operators.decisions import decide_outstanding
from tallyfolio.operators.joins import lookup_join
from tallyfolio.plans.legacy import reconcile_legacy
from tallyfolio.plans.locators import link_orders
from tallyfolio.plans.reconcile import preview
from tallyfolio.profiling.columns import compute_exact_profile
from tallyfolio.reports.suppliers import rank_suppliers_by_rejections
from tallyfolio.sources.schemas import (
    CLAIMS,
    LEDGER,
    LEGACY_CLAIMS,
    LEGACY_ORDERS,
    ORDERS,
    SUPPLIERS,
    Table,
)
from tallyfolio.sources.scratch import materialize
from tests.support import AS_OF, session_settings

# Plan small tables like large ones: disable automatic broadcast joins and lower the AQE skew join thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}
ROW_COUNT = 90_000

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if re.search("reports|quality", query.__module__)
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def build_skewed_table(spark, table: Table) -> DataFrame:
    """Build a table in which a third of the rows share one booking key or reference the same claim."""
    column_exprs = {
        "id": "id",
        "supplier_id": "if(id % 3 = 0, 0, id % 1000)",
        "record_locator": "if(id % 3 = 0, 'TBA', hex(id))",
        "hotel_statement_id": "if(id % 3 = 0, 0, id)",
        "status_id": "5",
        "modified": "timestamp_seconds(hash(id))",
    }
    df = spark.range(ROW_COUNT, numPartitions=8)
    return table.conform(
        df.selectExpr(
            *(
                f"{column_exprs.get(column, 'NULL')} AS {column}"
                for column in table.columns
            )
        )
    )


def test_hot_booking_key_on_both_sides_uses_skew_join_without_fanout(spark, plan_of):
    claims = build_skewed_table(spark, LEGACY_CLAIMS)
    orders = build_skewed_table(spark, LEGACY_ORDERS)
    joins = {
        "order_count": matching.match_orders(claims, orders),
        "claim_count": link_orders(orders, claims),
    }
    for count_column, joined_df in joins.items():
        summary_df = joined_df.groupBy(*matching.BOOKING_KEY).agg(
            count("*").alias("rows"), F.max(count_column), F.max("modified")
        )
        assert sum(row.rows for row in summary_df.collect()) == ROW_COUNT
        assert "skew=true" in plan_of(summary_df)


def test_consecutive_lookups_on_hot_key_both_use_skew_join(spark, plan_of):
    claims = build_skewed_table(spark, CLAIMS)
    for name in ("first", "second"):
        lookup_df = (
            spark.range(1000)
            .selectExpr("id AS supplier_id", f"id AS {name}")
            .distinct()
        )
        claims = lookup_join(claims, lookup_df, ["supplier_id"])
    summary_df = claims.agg(F.sum("first"), F.sum("second"), F.max("modified"))
    summary_df.collect()
    assert plan_of(summary_df).count("skew=true") == 2


@pytest.mark.parametrize("partners", [0, 1])
def test_constant_join_key_uses_skew_join_or_avoids_shuffle(spark, plan_of, partners):
    small_df = (
        spark.range(1000)
        .groupBy("id")
        .count()
        .where(f"count * {partners} > id")
        .toDF("supplier_id", "count")
    )
    hot_key_df = build_skewed_table(spark, CLAIMS).where("id % 3 = 0")

    def get_join_plan(lookup_df: DataFrame) -> str:
        summary_df = lookup_join(hot_key_df, lookup_df, ["supplier_id"]).agg(
            F.sum("count"), F.max("modified")
        )
        summary_df.collect()
        return plan_of(summary_df)

    assert "skew=true" in get_join_plan(small_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert "hashpartitioning" not in get_join_plan(materialize(small_df))


def test_claim_with_many_ledger_rows_uses_skew_join(spark, plan_of):
    view_df = views.claims_with_status(
        build_skewed_table(spark, CLAIMS), build_skewed_table(spark, LEDGER)
    )
    summary_df = view_df.groupBy("status").agg(
        count("*").alias("rows"), F.max("modified")
    )
    assert {row.status: row.rows for row in summary_df.collect()} == {
        "CONCILIATED": ROW_COUNT,
        "PENDING": ROW_COUNT // 3 - 1,
    }
    assert "skew=true" in plan_of(summary_df)


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    spark, messy_dir, plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas",
        plan_of(READ_ONLY_QUERIES[name](spark, messy_dir)),
    )


def test_reconcile_prunes_columns_and_pushes_down_filters(spark, messy_dir, plan_of):
    plan = plan_of(preview(Book(spark, messy_dir), AS_OF), "formatted")
    assert not re.search("Broadcast|Cartesian|Python|Window|SinglePartition", plan)
    assert "IsNotNull(payment_order_id)" in plan
    scanned_columns = {
        ",".join(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    }
    assert scanned_columns == {
        "hotel_statement_id",
        "payment_order_id",
        "id,record_locator,supplier_id,amount,currency",
        "id,record_locator,supplier_id,total_cost,total_cost_currency,checkout",
        "id,conciliation_tolerance_perc,conciliation_tolerance_max",
    }


def test_orders_with_unique_locators_are_joined_without_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(preview(Book(spark, sample_dir), AS_OF))
    assert (plan.count("Exchange"), plan.count("SortAggregate")) == (8, 0)


@pytest.mark.parametrize(
    ("name", "exchanges"), [("not_found_causes", 5), ("currency_mismatches", 7)]
)
def test_reports_on_staged_claims_have_expected_shuffle_count(
    spark, sample_dir, plan_of, name, exchanges
):
    assert (
        plan_of(READ_ONLY_QUERIES[name](spark, sample_dir)).count("Exchange")
        == exchanges
    )


def test_reconcile_uses_skew_joins_for_hot_supplier_and_booking_keys(spark, plan_of):
    claims, orders, suppliers = (
        build_skewed_table(spark, table) for table in (CLAIMS, ORDERS, SUPPLIERS)
    )
    decisions_df = decide_outstanding(
        claims, orders, suppliers, LEDGER.empty(spark), AS_OF
    )
    summary_df = decisions_df.agg(
        count("payment_order_id"), F.sum("hotel_statement_id"), F.max("status_id")
    )
    assert summary_df.collect()[0][0] == ROW_COUNT
    assert plan_of(summary_df).count("skew=true") == 2


def test_legacy_tables_are_plain_scans_after_reconcile(messy_book, plan_of):
    settings = messy_book.spark.conf.getAll
    reconcile_legacy(messy_book, AS_OF)
    assert messy_book.spark.conf.getAll == settings
    for table in messy_book.tables().values():
        assert not re.search("Join|Exchange", plan_of(messy_book.read(table)))


def test_statement_filter_is_pushed_down_to_scan(messy_book, plan_of):
    plan = plan_of(
        statements.claims_for_statement(messy_book.read(LEGACY_CLAIMS), "S7  "),
        "formatted",
    )
    assert "StringStartsWith(statement_locator,S7)" in plan


def test_supplier_ranking_applies_window_group_limit_before_shuffle(
    messy_book, plan_of
):
    plan = plan_of(
        rank_suppliers_by_rejections(*messy_book.read_all(CLAIMS, SUPPLIERS, LEDGER))
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(("size", "tasks"), [(2_000_000, 8), (20_000_000, 80)])
def test_exact_profile_scales_partition_count_with_table_size(
    spark, plan_of, size, tasks
):
    plan = plan_of(
        compute_exact_profile(spark.range(size).selectExpr("id", "-id AS other"))
    )
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan) == [str(tasks)]
    assert "Aggregate" not in plan.split("hashpartitioning")[1] and "Sort " not in plan
