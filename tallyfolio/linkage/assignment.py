"""Assign unmatched claims one-to-one to unclaimed orders with the same price and a nearby date.

The result equals a greedy matching by fewest days apart, then lowest claim id, then lowest order id. It is
computed without enumerating candidate pairs.

In nearly every price group (supplier, currency and amount), all claims or all orders fall on a single day. Each
side is ranked by distance from that day, and the two sides are joined on rank.

Only groups with multiple days on both sides need more work. Each day's rows are always consumed in id order, so they
form a queue. Queues are paired by length, and ids are only used to break ties between equidistant days. Even a
skewed group that holds a third of all rows therefore reaches its task as a few hundred queues.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    unix_date,
    when,
)

from tallyfolio.functions.times import day_of
from tallyfolio.linkage.queues import RUN_COLUMNS, pair_partition
from tallyfolio.operators.groups import filter_not_null, union_by_name
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import unmatched_claims_and_orders
from tallyfolio.operators.ordering import with_running_total
from tallyfolio.sources.scratch import materialize

_PRICE_KEY = ["supplier_id", "currency", "amount"]
_QUEUE_KEY = ["price", "is_claim", "day"]
_PAIR_COLUMNS = [
    "hotel_statement_id",
    "payment_order_id",
    "supplier_id",
    "amount",
    "days_apart",
]

# Long runs are expanded in chunks of this many pairs to distribute the work across the cluster.
_CHUNK_SIZE = 10_000


def _single_day_or_null(condition: Column) -> Column:
    days = when(condition, col("day"))
    return when(F.min(days) == F.max(days), F.min(days))


def _rank_within_price(claims_and_orders: DataFrame, reach: int) -> DataFrame:
    """Keep price groups with both claims and orders, adding a group id (``price``) and a 1-based rank (``place``).

    If one side has a single day, each side is ranked by ``distance`` from it. Otherwise each day is its own queue.
    """
    dated = claims_and_orders.select(
        "id", "is_claim", *_PRICE_KEY, unix_date(day_of("time")).alias("day")
    )
    rows = materialize(filter_not_null(dated, "day", *_PRICE_KEY))
    is_claim = col("is_claim")
    price_groups = rows.groupBy(*_PRICE_KEY).agg(
        F.min(when(is_claim, col("id"))).alias("price"),
        count_if(~is_claim).alias("orders"),
        coalesce(_single_day_or_null(is_claim), _single_day_or_null(~is_claim)).alias(
            "centre"
        ),
    )
    candidates = lookup_join(
        rows,
        price_groups.filter("price IS NOT NULL AND orders > 0"),
        _PRICE_KEY,
        "inner",
    ).withColumns(
        {
            "distance": F.abs(col("day") - col("centre")),
            "queue": when(isnull("centre"), col("day")),
        }
    )
    in_range = candidates.filter(isnull("distance") | (col("distance") <= reach))
    to_rank = in_range.drop("currency", "orders", "centre")
    return materialize(
        with_running_total(
            to_rank, ["price", "is_claim", "queue"], ["distance", "id"], lit(1), "place"
        )
    )


def _split_claims_and_orders(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    claims = rows.filter("is_claim").selectExpr(
        "price",
        "day AS claim_day",
        "place AS claim_place",
        "id AS hotel_statement_id",
        "supplier_id",
        "amount",
    )
    orders = rows.filter("NOT is_claim").selectExpr(
        "price", "day AS order_day", "place AS order_place", "id AS payment_order_id"
    )
    return claims, orders


def _pair_by_rank(rows: DataFrame) -> DataFrame:
    claims, orders = _split_claims_and_orders(rows)
    return claims.withColumn("order_place", col("claim_place")).join(
        orders, ["price", "order_place"]
    )


def _pair_once(rows: DataFrame, reach: int, ids_per_task: int) -> DataFrame:
    """Compute one pass of runs over the unpaired ``rows``, using queue lengths and a sample of their ids.

    Each price group samples ``ids_per_task`` ids from the heads of its queues, plus half that many for every
    doubling of the offset from the head.
    """
    queues = rows.groupBy(*_QUEUE_KEY).agg(
        F.max("place").alias("size"), (F.min("place") - 1).alias("taken")
    )
    ids_per_queue = ceil(ids_per_task / count("*").over(Window.partitionBy("price")))
    offset = col("place") - col("taken")
    is_sampled = offset <= col("depth") * offset.bitwiseAND(-offset)
    summaries = (
        lookup_join(
            rows,
            queues.withColumn("depth", ids_per_queue),
            _QUEUE_KEY,
            "inner",
            where=is_sampled,
        )
        .repartition("price")
        .groupBy(*_QUEUE_KEY, "size", "taken")
        .agg(
            *(
                sort_array(collect_list(column)).alias(f"{column}s")
                for column in ("place", "id")
            )
        )
        .sortWithinPartitions("price")
    )
    schema = ", ".join(f"{column} bigint" for column in RUN_COLUMNS)
    runs = summaries.mapInArrow(partial(pair_partition, reach=reach), schema)
    return materialize(
        runs.withColumns(
            {
                day_col: col(day_col).cast("int")
                for day_col in ("claim_day", "order_day")
            }
        )
    )


def _remaining_unpaired(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows left unpaired by ``runs`` in the price groups that need more ids."""
    run_ends = union_by_name(
        runs.selectExpr(
            "price",
            f"{is_claim} AS is_claim",
            f"{side}_day AS day",
            f"{side}s_before + length AS taken",
        )
        for side, is_claim in (("claim", True), ("order", False))
    )
    paired_counts = run_ends.groupBy(*_QUEUE_KEY).agg(F.max("taken").alias("taken"))
    unfinished = lookup_join(
        rows, runs.filter(col("length") == 0).select("price"), ["price"], "left_semi"
    )
    return materialize(
        lookup_join(
            unfinished,
            paired_counts,
            _QUEUE_KEY,
            "left_anti",
            where=col("place") <= col("taken"),
        )
    )


def _expand_runs(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Explode runs into one row per pair, and look up the claim and order ids by queue position."""
    run_length, (claims, orders) = col("length"), _split_claims_and_orders(rows)
    return (
        runs.filter(run_length > 0)
        .withColumn("piece", explode(sequence(lit(1), run_length, lit(_CHUNK_SIZE))))
        .repartition("price", "claim_day", "claims_before", "piece")
        .withColumn(
            "step",
            explode(
                sequence("piece", least(col("piece") + (_CHUNK_SIZE - 1), run_length))
            ),
        )
        .withColumns(
            {
                f"{side}_place": col(f"{side}s_before") + col("step")
                for side in ("claim", "order")
            }
        )
        .join(claims, ["price", "claim_day", "claim_place"])
        .join(orders, ["price", "order_day", "order_place"])
    )


def assign_unmatched(
    claims: DataFrame,
    orders: DataFrame,
    ledger: DataFrame,
    reach: int = 60,
    ids_per_task: int = 500_000,
) -> DataFrame:
    """Pair unmatched claims with unclaimed orders of the same price that check out within ``reach`` days of them.

    ``ids_per_task`` bounds memory without affecting the result. Price groups that need more ids to break ties get
    extra passes, which read only their unpaired rows. A pass stops early only after consuming a queue's equal share
    of the ids, so the number of extra passes is at most the number of pairs divided by that share.
    """
    rows = _rank_within_price(
        unmatched_claims_and_orders(claims, orders, ledger), reach
    )
    unpaired = queued = filter_not_null(rows, "queue")
    runs_by_pass = []
    while not unpaired.isEmpty():
        runs_by_pass.append(_pair_once(unpaired, reach, ids_per_task))
        unpaired = _remaining_unpaired(unpaired, runs_by_pass[-1])
    pairs = [_pair_by_rank(filter_not_null(rows, "distance"))]
    if runs_by_pass:
        pairs.append(_expand_runs(union_by_name(runs_by_pass), queued))
    days_apart = F.abs(col("claim_day") - col("order_day"))
    return union_by_name(
        df.withColumn("days_apart", days_apart).select(*_PAIR_COLUMNS) for df in pairs
    )
