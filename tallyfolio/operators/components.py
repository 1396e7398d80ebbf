"""Connected components, for grouping records that are linked directly or transitively."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.sources.scratch import materialize


def _node_priority(node_column: str) -> Column:
    """Return a hash-based key that totally orders nodes. In id order, a chain could shrink by only one node per pass."""
    return struct(xxhash64(node_column).alias("hash"), col(node_column).alias("node"))


def build_star_edges(
    memberships: DataFrame, node_column: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect nodes sharing ``keys`` to a single hub, rather than pairwise."""
    members = filter_not_null(memberships, node_column, *keys).select(
        node_column, *keys
    )
    hubs = (
        members.groupBy(*keys)
        .agg(
            F.min(_node_priority(node_column)).alias("hub"),
            F.max(_node_priority(node_column)).alias("last"),
        )
        .filter(col("hub") != col("last"))
        .select(*keys, col("hub.node").alias("a"))
    )
    return (
        lookup_join(members, hubs, keys, "inner")
        .select("a", col(node_column).alias("b"))
        .filter("a != b")
        .distinct()
    )


def _find_leaders(edges: DataFrame) -> DataFrame:
    """Return each node's ``leader``: the minimum of the node and its neighbours by ``_node_priority``."""
    min_endpoint = least(_node_priority("a"), _node_priority("b")).alias("first")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint], "inner"
        )
    endpoints = [
        func("a_leader", "b_leader").alias(endpoint)
        for func, endpoint in ((least, "a"), (greatest, "b"))
    ]
    return edges.filter("a_leader != b_leader").select(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by an arbitrary member node.

    Each pass merges nodes with the same leader, removing a constant fraction on average, so the graph shrinks
    geometrically and even a long chain needs only logarithmically many passes. Every pass is materialized.
    """
    edges = materialize(edges)
    leaders_by_pass = [_find_leaders(edges)]
    while not (
        edges := materialize(_contract_edges(edges, leaders_by_pass[-1]))
    ).isEmpty():
        leaders_by_pass.append(_find_leaders(edges))
    components = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        resolved = lookup_join(leaders, components.toDF("leader", "final"), ["leader"])
        components = resolved.select("node", coalesce("final", "leader"))
    return materialize(components.toDF("node", "component"))
