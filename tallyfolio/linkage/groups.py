"""Group duplicate supplier records, and statements with interdependent outcomes, using connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lower,
    regexp_replace,
    trim,
    upper,
)

from tallyfolio.operators.components import connected_components, build_star_edges
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.matching import (
    BOOKING_KEY,
    select_suppliers,
    lowercase_locator,
)
from tallyfolio.operators.statements import STATEMENT_KEY, filter_claims_in_statements


def _with_component_aggregates(
    nodes: DataFrame, node_col: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each node with ``aggregates`` over its connected component. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    labelled_nodes = nodes.join(components, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )
    component_stats = labelled_nodes.groupBy("component").agg(*aggregates)
    return lookup_join(
        labelled_nodes.select(node_col, "component"),
        component_stats,
        ["component"],
        "inner",
    ).drop("component")


def resolve_supplier_identities(suppliers: DataFrame) -> DataFrame:
    """Assign each supplier to a group of records linked by normalized tax id or legal name."""
    normalized = select_suppliers(suppliers, "tax_payer_id", "legal_name").select(
        "supplier_id",
        upper(regexp_replace("tax_payer_id", "[^A-Za-z0-9]", "")).alias("tax"),
        regexp_replace(trim(lower("legal_name")), " +", " ").alias("name"),
    )
    keys = normalized.unpivot("supplier_id", ["tax", "name"], "kind", "key").filter(
        col("key") != ""
    )
    return _with_component_aggregates(
        select_suppliers(suppliers),
        "supplier_id",
        build_star_edges(keys, "supplier_id", ["kind", "key"]),
        F.min("supplier_id").alias("group_id"),
        count("*").alias("group_size"),
    )


def find_statement_conflicts(claims: DataFrame) -> DataFrame:
    """Assign each statement to a group of statements linked, directly or transitively, by billing the same booking."""
    statement_claims = lowercase_locator(filter_claims_in_statements(claims))
    return _with_component_aggregates(
        statement_claims.groupBy(STATEMENT_KEY).agg(count("*").alias("claims")),
        STATEMENT_KEY,
        build_star_edges(statement_claims, STATEMENT_KEY, BOOKING_KEY),
        F.min(STATEMENT_KEY).alias("group_locator"),
        count("*").alias("group_statements"),
        F.sum("claims").alias("group_claims"),
    )
