"""Near-duplicate detection with one-permutation MinHash, LSH banding and star-shaped candidate edges.

1. Documents with the same shingle set collapse into one node, so a large duplicate group costs no more than one text.
2. Each bucket is a star graph: members are compared only with its hub, which bounds the comparisons by the number of
   documents times the number of bands. The hub is the member with the most bucket collisions, so the most typical.
3. Two members can be similar even if neither matches the hub. Buckets that still span several components are therefore
   resolved exactly: a count filter prunes most members, and the rest are compared pairwise in blocks of bounded size.

Every edge is verified on the full shingle sets, stored as 64-bit hashes. Bucket sizes are not capped, so a similar
pair is missed only if its documents share no bucket at all.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyfolio.llm import minhash
from tallyfolio.llm.arrays import (
    list_array,
    list_view,
    mix64,
    lengths_to_offsets,
    segment_sums,
)
from tallyfolio.llm.batches import map_texts
from tallyfolio.llm.corpus import KeySet
from tallyfolio.operators.components import connected_components
from tallyfolio.operators.groups import filter_not_null
from tallyfolio.operators.joins import lookup_join
from tallyfolio.sources.scratch import materialize

# A shingle set is fingerprinted by two independent sums of its hashes.
_SHINGLE_SET_KEY = ["set_sum", "set_check"]

# Overhead added to each document's shingle count when sizing blocks, which also bounds the documents per block.
_DOCUMENT_WEIGHT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of ``shingle_words``-word shingles reach the Jaccard threshold ``similarity``.

    ``miss_rate`` approximately bounds the probability that a pair at the threshold shares none of its ``bands``
    buckets; more similar pairs are missed far less often. ``block_shingles`` bounds task memory and doesn't affect
    the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    miss_rate: float = 1e-4
    block_shingles: int = 1 << 19

    def links(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold from two sets' overlap and summed sizes. Integer arithmetic keeps it exact."""
        threshold = Fraction(str(self.similarity))
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_size = minhash.rows_per_band(config.similarity, config.bands, config.miss_rate)
    probes = minhash.probe_orders(band_size * config.bands).astype(np.int16)

    def sketch_batch(texts: pa.Array) -> list:
        shingles, offsets = minhash.shingle_sets(texts, config.shingle_words)
        buckets = minhash.band_buckets(
            minhash.compute_signatures(shingles, offsets, probes), config.bands
        )
        checksums = [
            segment_sums(hashes, offsets).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        ]
        return [
            np.diff(offsets),
            *checksums,
            list_array(buckets.ravel(), np.arange(len(texts) + 1) * config.bands),
        ]

    return map_texts(
        docs,
        sketch_batch,
        "n_shingles bigint, set_sum bigint, set_check bigint, buckets array<bigint>",
    )


def _shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> list:
        shingles, offsets = minhash.shingle_sets(texts, config.shingle_words)
        return [list_array(shingles.view(np.int64), offsets)]

    return map_texts(docs.distinct(), shingle_batch, "shingles array<bigint>").toDF(
        "node", "shingles"
    )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``n_shingles``, once per ``bucket`` whose ``hub`` is a different node."""
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    collision_count = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        lookup_join(members, shared_buckets, ["bucket"], "inner")
        .withColumn("mates", collision_count)
        .drop("count")
    )
    hubs = members.groupBy("bucket").agg(
        F.min(struct(-col("mates"), "node"))["node"].alias("hub")
    )
    return (
        lookup_join(members, hubs, ["bucket"], "inner")
        .filter("node != hub")
        .drop("mates")
    )


def _verify_edges(
    star_edges: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the edges that meet the threshold. Hub shingles are joined last, when Spark can detect skew by byte size."""
    edges = star_edges.select("node", "hub").distinct().join(shingle_sets, "node")
    edges = lookup_join(
        edges, shingle_sets.toDF("hub", "hub_shingles"), ["hub"], "inner"
    )
    overlap = size(array_intersect("shingles", "hub_shingles")).cast("bigint")
    size_sum = size("shingles").cast("bigint") + size("hub_shingles")
    return edges.filter(config.links(overlap, size_sum)).select(
        col("hub").alias("a"), col("node").alias("b")
    )


def _with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component of ``node_col`` as ``output_col``. An isolated node is its own component."""
    return lookup_join(
        df, components.toDF(node_col, output_col), [node_col]
    ).withColumn(output_col, coalesce(output_col, node_col))


def _find_unresolved_members(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span components, once per ``family`` (the component of the bucket's hub).

    Most of a document's buckets have their hubs in the same component, so it has far fewer families than buckets.
    """
    members = _with_component(star_edges, components, "node", "component")
    buckets = members.groupBy("bucket", "hub").agg(
        (F.min("component") != F.max("component")).alias("spans"),
        F.min("n_shingles").alias("smallest_mate"),
    )
    buckets = _with_component(
        buckets.filter("spans"), components, "hub", "family"
    ).drop("hub")
    return (
        lookup_join(members, buckets, ["bucket"], "inner")
        .groupBy("family", "node", "component")
        .agg(
            F.min("n_shingles").alias("n_shingles"),
            F.min("smallest_mate").alias("smallest_mate"),
        )
    )


def _prune_candidates(
    unresolved: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop nodes that can't meet the threshold even if one document had every shingle they share with other components.

    This filter is exact and runs in linear time. It resolves buckets filled by a common passage or template.
    """
    nodes = unresolved.select("node", "component").distinct().join(shingle_sets, "node")
    shingles = nodes.select("node", "component", explode("shingles").alias("shingle"))
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("spans"))
        .filter("spans")
    )
    shared_counts = (
        lookup_join(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("node")
        .count()
    )
    max_overlap = least("count", "n_shingles")
    best_match_size = greatest("smallest_mate", max_overlap)
    return unresolved.join(shared_counts, "node").filter(
        config.links(max_overlap, col("n_shingles") + best_match_size)
    )


def _assign_block_pairs(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each row a ``block`` and list the block pairs it is compared in (``meetings``).

    External nodes, which are outside the hub's component (``family``), fill the first blocks. Each of these is paired
    with itself and all later blocks. Blocks of the hub's component, however many, are never paired with each other.
    """
    is_external = col("component") != col("family")
    weight = col("n_shingles") + _DOCUMENT_WEIGHT

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / config.block_shingles)

    block_counts = candidates.groupBy("family").agg(
        count_blocks(is_external).alias("strays"),
        count_blocks(~is_external).alias("own"),
        count("*").alias("members"),
    )
    external_blocks = col("strays")
    internal_blocks = col("own")
    node_hash = xxhash64("node")
    block = col("block")
    paired_blocks = sequence(
        lit(0),
        when(is_external, external_blocks + internal_blocks).otherwise(external_blocks)
        - 1,
    )
    block_pairs = transform(
        paired_blocks,
        lambda other: struct(
            least(block, other).alias("first"), greatest(block, other).alias("second")
        ),
    )
    return (
        lookup_join(
            candidates,
            block_counts.filter("strays > 0 AND members > 1"),
            ["family"],
            "inner",
        )
        .withColumn(
            "block",
            when(is_external, pmod(node_hash, external_blocks)).otherwise(
                external_blocks + pmod(node_hash, internal_blocks)
            ),
        )
        .select("family", "node", "component", "block", block_pairs.alias("meetings"))
    )


def _compare_block_pair(table: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each node in the first block with all nodes in the second; return only edges that merge components."""
    nodes, components, blocks = (
        table[name].to_numpy().copy() for name in ("node", "component", "block")
    )
    shingles, offsets = list_view(table["shingles"].combine_chunks())
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_second = blocks == table["second"][0].as_py()
    members = np.flatnonzero(in_second)
    member_codes = codes[np.repeat(in_second, sizes)]
    member_offsets = lengths_to_offsets(sizes[members])
    edges = []
    for hub in np.flatnonzero(blocks == table["first"][0].as_py()):
        if (components[members] == components[hub]).all():
            continue
        in_hub = np.zeros(len(unique_shingles), np.int32)
        in_hub[codes[offsets[hub] : offsets[hub + 1]]] = 1
        overlap = segment_sums(in_hub.take(member_codes), member_offsets).astype(
            np.int64
        )
        for member in members[config.links(overlap, sizes[members] + sizes[hub])]:
            if components[member] != components[hub]:
                edges.append((hub, member))
                components[components == components[member]] = components[hub]
    endpoints = nodes[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _shared_id_edges(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges from each id with multiple texts to the nodes of those texts, which may be labelled by other ids."""
    multi_text_ids = (
        sketches.groupBy("doc_id")
        .agg((F.min("set_sum") != F.max("set_sum")).alias("varies"))
        .filter("varies")
    )
    versions = lookup_join(sketches, multi_text_ids, ["doc_id"], "left_semi").select(
        "doc_id", *_SHINGLE_SET_KEY
    )
    return (
        lookup_join(versions, nodes, _SHINGLE_SET_KEY, "inner")
        .filter("doc_id != node")
        .select("doc_id", "node")
    )


def _find_components(
    nodes: DataFrame, known_edges: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to another by similarity or ``known_edges``."""
    star_edges = materialize(_build_star_edges(nodes))
    candidate_ids = KeySet(star_edges.select(explode(array("node", "hub"))))
    shingle_sets = materialize(_shingle_sets(candidate_ids.members(docs), config))
    components = connected_components(_verify_edges(star_edges, shingle_sets, config))

    candidates = materialize(
        _prune_candidates(
            materialize(_find_unresolved_members(star_edges, components)),
            shingle_sets,
            config,
        )
    )
    block_members = (
        _assign_block_pairs(candidates, config)
        .join(shingle_sets, "node")
        .select("*", inline("meetings"))
        .drop("meetings")
    )
    block_pairs = block_members.groupBy("family", "first", "second")
    extra_edges = materialize(
        block_pairs.applyInArrow(
            lambda table: _compare_block_pair(table, config), "a bigint, b bigint"
        ).union(known_edges)
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(
        extra_edges.union(components.filter("node != component"))
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle width is one
    shingle; a null or blank text matches nothing. A row with a null id also matches nothing and is kept with a null
    component. Rows with the same id are one document, which can match through any of its texts. Other columns are
    ignored. Empty input returns no rows.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(docs, config))
    valid_sketches = filter_not_null(sketches, "doc_id").filter("n_shingles > 0")
    by_shingle_set = valid_sketches.groupBy(*_SHINGLE_SET_KEY, "n_shingles")
    node = F.min("doc_id").alias("node")
    nodes = by_shingle_set.agg(node, any_value("buckets").alias("buckets"))
    components = _find_components(
        nodes, _shared_id_edges(valid_sketches, by_shingle_set.agg(node)), docs, config
    )

    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    components = lookup_join(components, min_ids, ["component"], "inner")
    canonical_ids = (
        by_shingle_set.agg(node)
        .join(components, "node", "left")
        .select(*_SHINGLE_SET_KEY, coalesce("least", "node").alias("home"))
    )
    component_id = when(isnotnull("doc_id"), coalesce("home", "doc_id"))
    return lookup_join(sketches, canonical_ids, _SHINGLE_SET_KEY).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns."""
    return KeySet(
        find_near_duplicates(docs, config).filter(~col("kept")).select("doc_id")
    ).others(docs)
