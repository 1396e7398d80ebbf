"""A bidirectional as-of join that handles skewed keys."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, struct, when

from tallyfolio.functions.times import day_of
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.ordering import cumulative_window
from tallyfolio.sources.scratch import materialize


def join_nearest_in_time(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each probe to the nearest targets with the same ``key``, ``before`` and ``after`` its ``time``.

    Targets have a ``key``, a ``time`` and an ``id``, and are returned as (``time``, ``id``) structs; ties on time
    resolve to the lowest id. To avoid comparing each probe with every target, both are unioned into one timeline,
    which is partitioned by key and day, falling back to the nearest targets from other days.
    """
    timeline = materialize(
        probes.select("key", "time")
        .unionByName(targets.select("key", "time", "id"), allowMissingColumns=True)
        .groupBy("key", day_of("time").alias("day"), "time")
        .agg(F.min("id").alias("id"), bool_or(col("id").isNull()).alias("asked"))
        .withColumn("target", when(col("id").isNotNull(), struct("time", "id")))
    )

    def preceding_window(order_by: Column | str) -> WindowSpec:
        return (
            Window.partitionBy("key")
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    cross_day_targets = (
        timeline.groupBy("key", "day")
        .agg(
            F.min("target").alias("first"),
            F.max("target").alias("last"),
            bool_or("asked").alias("day_asked"),
        )
        .select(
            "key",
            "day",
            "day_asked",
            F.max("last").over(preceding_window("day")).alias("earlier"),
            F.min("first").over(preceding_window(desc("day"))).alias("later"),
        )
    )
    nearest_targets = timeline.join(
        cross_day_targets.filter("day_asked"), ["key", "day"]
    ).select(
        "key",
        "time",
        "asked",
        coalesce(
            F.max("target").over(cumulative_window(["key", "day"], "time")), "earlier"
        ).alias("before"),
        coalesce(
            F.min("target").over(cumulative_window(["key", "day"], desc("time"))),
            "later",
        ).alias("after"),
    )
    return lookup_join(
        probes, nearest_targets.filter("asked").drop("asked"), ["key", "time"]
    )
