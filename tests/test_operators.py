"""Test the generic DataFrame operators against brute-force implementations."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, every
import pytest

from tallyfolio.operators.components import connected_components, build_star_edges
from tallyfolio.operators.dominance import dominance_min_join
from tallyfolio.operators.groups import KEYS_PER_TASK, reduce_by_key
from tallyfolio.operators.nearest import join_nearest_in_time
from tallyfolio.operators.ordering import assign_ids, number_by_id, with_running_total
from tallyfolio.operators.sieve import build_key_prefilter, cluster_by_bucket
from tests.support import to_multiset, collect_column_by_key, session_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def generate_shuffled_ids() -> list[int]:
    rng = Random(3)
    ids = {*range(-50, 50), -(2**63), 2**63 - 1}
    ids.update(rng.getrandbits(bits) for bits in range(10, 63) for _ in range(8))
    return rng.sample(sorted(ids), len(ids))


@pytest.mark.parametrize("size", [0, 100, 500])
def test_assigns_consecutive_ids_in_key_order(spark, size):
    keys = generate_shuffled_ids()[:size]
    result = assign_ids(
        spark.createDataFrame([(key,) for key in keys], "key bigint"), "key", after=70
    )
    assert collect_column_by_key(result, "key", "id") == {
        key: new_id for new_id, key in enumerate(sorted(keys), 71)
    }


def test_row_numbers_restart_per_group(spark):
    group_counts, expected = Counter(), {}
    for id in sorted(generate_shuffled_ids()):
        group_counts[id % 3] += 1
        expected[id] = group_counts[id % 3]
    df = spark.createDataFrame(
        [(id, id % 3) for id in generate_shuffled_ids()], "id bigint, group int"
    )
    assert (
        collect_column_by_key(
            number_by_id(df, "id", "place", by=["group"]), "id", "place"
        )
        == expected
    )


def test_running_totals_carry_across_partitions(spark):
    rng = Random(4)
    groups = [
        rng.choice([None] * 5 + ["hot"] * 5 + [str(id % 40)]) for id in range(900)
    ]
    rows = [
        (id, group, rng.randrange(3), rng.randrange(-5, 9))
        for id, group in enumerate(groups)
    ]
    sums, expected = Counter(), {}
    for id, group, _, value in sorted(rows, key=lambda row: (-row[2], row[0])):
        sums[group] += value
        expected[id] = sums[group]
    df = spark.createDataFrame(rows, "id bigint, group string, size int, value int")
    result = with_running_total(
        df, ["group"], [desc("size"), "id"], col("value"), "sum"
    )
    assert collect_column_by_key(result, "id", "sum") == expected


def test_dominance_join_returns_min_value_valid_at_time_and_position(spark):
    rng, ids = Random(8), generate_shuffled_ids()
    probes = [(rng.randrange(4), position, rng.randrange(20)) for position in ids]
    end_positions = sorted(rng.choices(ids, k=300)) + [None] * 5
    candidates = [
        (rng.randrange(3), value, rng.choice([None, *range(20)]), until)
        for value, until in enumerate(end_positions)
    ]
    expected = {}
    for key, position, time in probes:
        for candidate_key, value, since, until in candidates:
            if (
                candidate_key == key
                and (since or 0) <= time
                and (until is None or until > position)
            ):
                expected.setdefault(position, value)
    probes_df = spark.createDataFrame(probes, "key int, position bigint, time int")
    candidates_df = spark.createDataFrame(
        candidates, "key int, value int, time int, until bigint"
    )
    assert (
        collect_column_by_key(
            dominance_min_join(probes_df, candidates_df, ["key"]), "position", "value"
        )
        == expected
    )


def test_dominance_join_avoids_row_explosion_on_hot_key(spark):
    probes = spark.range(30_000).selectExpr(
        "0 AS key", "2 * id AS position", "id AS time"
    )
    candidates = spark.range(30_000).selectExpr(
        "0 AS key", "id AS value", "id - 5000 AS time", "2 * id + 1 AS until"
    )
    result = dominance_min_join(probes, candidates, ["key"])
    assert result.agg(
        count("*"), every(col("position") == 2 * col("value"))
    ).first() == (30_000, True)


@pytest.mark.parametrize("wanted", [[], [None], [None, "0", "FF", "zz"]])
def test_prefilter_keeps_matching_keys_with_few_false_positives(spark, wanted):
    df = cluster_by_bucket(
        spark.range(50_000).selectExpr("id", "nullif(hex(id), 'A') AS key"),
        ["key"],
        "id",
    )
    predicate = build_key_prefilter(
        spark.createDataFrame([(key,) for key in wanted], "key string"), on_shelves=True
    )
    matched_keys = {row.key for row in df.filter(predicate).collect()}
    assert matched_keys >= set(wanted) - {"zz"} and len(matched_keys) < 12
    assert df.filter(~predicate).count() == 50_000 - len(matched_keys)


def test_connected_components_of_chain_star_and_pair(spark):
    chain = spark.range(600).selectExpr(
        "id AS node", "explode(array(id, id + 1)) AS key"
    )
    star = spark.range(1000, 6000).selectExpr("id", "-1")
    pair_and_singletons = spark.sql(
        "VALUES (7000, -2), (7001, -2), (7001, -2), (8000, -3), (9000, NULL), (9001, NULL)"
    )
    components = connected_components(
        build_star_edges(chain.union(star).union(pair_and_singletons), "node", ["key"])
    )
    component_stats = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert sorted(component_stats.collect()) == [
        (0, 599, 600),
        (1000, 5999, 5000),
        (7000, 7001, 2),
    ]


def test_nearest_join_finds_preceding_and_following_targets(spark):
    rng = Random(5)

    def generate_events(size: int, num_keys: int) -> list[tuple]:
        start = datetime(2024, 3, 1)
        times = [start + timedelta(hours=rng.randrange(900)) for _ in range(size)]
        return [
            (id, rng.choice([0, rng.randrange(num_keys)]), time)
            for id, time in enumerate(times)
        ]

    probes = generate_events(400, 30)
    targets = generate_events(300, 25)
    dfs = [
        spark.createDataFrame(rows, "id bigint, key bigint, time timestamp_ntz")
        for rows in (probes, targets)
    ]
    result = join_nearest_in_time(*dfs).select("id", "before.id", "after.id").collect()
    expected = []
    for id, key, time in probes:
        offsets = [
            (target_time - time, target_id)
            for target_id, target_key, target_time in targets
            if target_key == key
        ]
        sides = [
            [
                (abs(offset), target_id)
                for offset, target_id in offsets
                if sign * offset >= timedelta(0)
            ]
            for sign in (-1, 1)
        ]
        expected.append((id, *(min(side)[1] if side else None for side in sides)))
    assert sorted(map(tuple, result)) == expected


@pytest.mark.parametrize("tasks", [0, 3])
def test_reduce_by_key_matches_group_by_for_any_task_count(spark, tasks):
    df = spark.range(25_000, numPartitions=2).selectExpr(
        "CAST(if(id % 5 = 0, NULL, 99999999.99 - id) AS decimal(20,2)) AS amount",
        "if(id % 3 = 0, NULL, id % 4000) AS number",
        "get(array('a', 'A', 'a ', ''), int(id % 5)) AS text",
        "nullif(id, 7) AS latest",
    )
    reduced = reduce_by_key(
        df, {"amount": "sum", "latest": "max"}, tasks * KEYS_PER_TASK
    )
    assert to_multiset(reduced) == to_multiset(
        df.groupBy("number", "text").agg(F.sum("amount"), F.max("latest"))
    )
    assert dict(reduced.dtypes) == dict(df.dtypes)
