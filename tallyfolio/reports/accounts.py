"""Period-close reports: control totals, balances, margins, tolerance simulations and audit sampling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tallyfolio import outcomes
from tallyfolio.functions import rules
from tallyfolio.functions.bitmaps import bit_mask, word_index
from tallyfolio.functions.money import total
from tallyfolio.functions.status import has_outcome, is_accepted
from tallyfolio.functions.times import month_of
from tallyfolio.operators.groups import filter_not_null, sum_columns
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import select_claims, select_orders, select_suppliers
from tallyfolio.operators.ordering import block_totals, id_block, cumulative_window
from tallyfolio.sources.schemas import MONEY, TOTAL

SWEPT_PERCENTAGES = tuple(
    map(Decimal, ("0.50", "1.00", "2.00", "5.00", "10.00", "20.00"))
)


def compute_outcome_totals(ledger: DataFrame) -> DataFrame:
    """Roll up ledger counts and amounts by currency, month and outcome, with a subtotal at each ``level``.

    Exact distinct claim counts use bitmaps to avoid shuffling every ledger row once per level.
    """
    group_cols = ["currency", "month", "status_id"]
    amount_cols = {
        "conciliated_total": "conciliated_amount",
        "adjustment_total": "adjustment_amount",
    }
    pre_aggregated = ledger.groupBy(
        col("conciliated_amount_currency").alias("currency"),
        month_of("created").alias("month"),
        "status_id",
        word_index("hotel_statement_id").alias("word"),
    ).agg(
        bit_or(bit_mask("hotel_statement_id")).alias("bits"),
        count("*").alias("decisions"),
        *(F.sum(source_col).alias(name) for name, source_col in amount_cols.items()),
    )
    level = get(
        lit(["OUTCOME", "MONTH", "CURRENCY", "ALL"]), sum(map(grouping, group_cols))
    )
    rollup_by_word = pre_aggregated.groupingSets(
        [["word", *group_cols[:depth]] for depth in range(4)], "word", *group_cols
    ).agg(
        level.alias("level"),
        bit_or("bits").alias("bits"),
        *sum_columns("decisions", *amount_cols),
    )
    return rollup_by_word.groupBy("level", *group_cols).agg(
        *sum_columns("decisions"),
        coalesce(F.sum(bit_count("bits")), lit(0)).alias("claims"),
        # Grand total amounts are null because different currencies cannot be summed.
        *(when(col("level") != "ALL", total(name)).alias(name) for name in amount_cols),
    )


def compute_monthly_balances(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute monthly claimed and accepted totals and the month-end open balance per supplier and currency."""
    first_accepted = (
        ledger.filter(is_accepted())
        .groupBy("hotel_statement_id")
        .agg(F.min("created").alias("decided"))
    )
    account_key = ["supplier_id", "currency"]
    entries = (
        select_claims(
            filter_not_null(claims, "supplier_id", "amount", "created"),
            *account_key,
            "amount",
            "created",
        )
        .join(first_accepted, "hotel_statement_id", "left")
        .select(
            *account_key,
            "amount",
            month_of("created").alias("claimed"),
            month_of("decided").alias("accepted"),
        )
        .unpivot([*account_key, "amount"], ["claimed", "accepted"], "entry", "month")
    )
    total_exprs = [
        total(when(col("entry") == entry, col("amount"))).alias(entry)
        for entry in ("claimed", "accepted")
    ]
    balance = F.sum(col("claimed") - col("accepted")).over(
        cumulative_window(account_key, "month")
    )
    monthly_totals = (
        filter_not_null(entries, "month")
        .groupBy(*account_key, "month")
        .agg(*total_exprs)
    )
    return monthly_totals.withColumn("open_balance", balance.cast(TOTAL))


def compute_realized_margin(
    orders: DataFrame, suppliers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compare expected margin at booking with realized margin after payment, by country, currency and month."""
    payments = (
        ledger.filter(is_accepted())
        .groupBy("payment_order_id")
        .agg(min_by("conciliated_amount", "id").alias("paid"))
    )
    same_currency_orders = filter_not_null(
        orders, "total_amount", "total_cost", "checkout"
    ).filter(col("total_amount_currency") == col("total_cost_currency"))
    paid_orders = select_orders(
        same_currency_orders,
        "supplier_id",
        "total_amount",
        "total_cost",
        "total_cost_currency",
        "checkout",
    ).join(filter_not_null(payments, "paid"), "payment_order_id")
    sales = total("total_amount")
    return (
        lookup_join(
            paid_orders, select_suppliers(suppliers, "country"), ["supplier_id"]
        )
        .groupBy(
            "country",
            col("total_cost_currency").alias("currency"),
            month_of("checkout").alias("month"),
        )
        .agg(
            count("*").alias("order_count"),
            sales.alias("sales"),
            (sales - total("total_cost")).cast(TOTAL).alias("expected_margin"),
            (sales - total("paid")).cast(TOTAL).alias("realized_margin"),
            count_if(col("paid") > col("total_amount")).alias("loss_orders"),
        )
    )


def simulate_tolerances(
    decided: DataFrame, percentages: Sequence[Decimal] = SWEPT_PERCENTAGES
) -> DataFrame:
    """Simulate what a run would accept per currency under alternative one- and two-sided percentage tolerances.

    Scenarios are evaluated map-side, so only the partial aggregates are shuffled.
    """
    scenarios = [
        struct(
            lit(percentage).cast(MONEY).alias("tolerance_perc"),
            lit(two_sided).alias("two_sided"),
        )
        for percentage in percentages
        for two_sided in (False, True)
    ]
    claim_scenarios = decided.filter(
        has_outcome(*outcomes.TOLERANCE_CHECKED_CODES)
    ).select(
        col("total_cost_currency").alias("currency"),
        "amount",
        rules.amount_difference().alias("gap"),
        "tolerance_max",
        inline(array(*scenarios)),
    )

    def abs_if_two_sided(column: str) -> Column:
        return when(col("two_sided"), F.abs(column)).otherwise(col(column))

    within_tolerance = rules.is_within_tolerance(
        abs_if_two_sided("gap"),
        abs_if_two_sided("amount"),
        col("tolerance_perc"),
        col("tolerance_max"),
    )
    return claim_scenarios.groupBy("currency", "tolerance_perc", "two_sided").agg(
        count("*").alias("tested"),
        count_if(within_tolerance).alias("accepted"),
        total(when(within_tolerance, col("amount"))).alias("accepted_amount"),
        total(when(within_tolerance, col("gap"))).alias("adjustment_total"),
    )


def sample_monetary_units(ledger: DataFrame, num_points: int = 100) -> DataFrame:
    """Draw a monetary-unit sample of payments using ``num_points`` evenly spaced sampling points per currency.

    Totals per ID block identify the blocks that contain a sampling point. Only those blocks (at most
    ``num_points`` per currency) are sorted at row level, so currency skew does not increase the sort cost.
    """
    population = ledger.filter(is_accepted() & (col("conciliated_amount") > 0)).select(
        col("id").alias("conciliation_id"),
        "hotel_statement_id",
        col("conciliated_amount_currency").alias("currency"),
        "conciliated_amount",
    )

    def count_points_between(start: Column, end: Column) -> Column:
        def count_points_up_to(position: Column) -> Column:
            return call_function(
                "div",
                position.cast(TOTAL) * (2 * num_points) + col("whole"),
                col("whole") * 2,
            )

        return (count_points_up_to(end) - count_points_up_to(start)).cast("int")

    blocks = block_totals(
        population, "conciliation_id", col("conciliated_amount"), by=["currency"]
    )
    blocks = blocks.withColumn("whole", col("group_total").cast(TOTAL))
    sampled_blocks = blocks.filter(
        count_points_between(col("before"), col("before") + col("block_total")) > 0
    )
    block_key = ["currency", "block"]
    population_with_block = population.withColumn("block", id_block("conciliation_id"))
    candidates = lookup_join(
        population_with_block, sampled_blocks, block_key, "inner", nulls_match=True
    )
    running_total = col("before") + F.sum("conciliated_amount").over(
        cumulative_window(block_key, "conciliation_id")
    )
    return (
        candidates.withColumn("running_total", running_total.cast(TOTAL))
        .withColumn(
            "hits",
            count_points_between(
                col("running_total") - col("conciliated_amount"), col("running_total")
            ),
        )
        .filter(col("hits") > 0)
        .select(*population.columns, "running_total", "hits")
    )
