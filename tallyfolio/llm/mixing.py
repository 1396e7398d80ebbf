"""Mix sources to target weights using Pareto order sampling.

A source whose target is 2.3 times its size contributes two guaranteed copies of each document. The remaining 0.3 is
a fixed-size sample, measured in words: each document gets an inclusion probability and is ranked by random odds
divided by its inclusion odds, and the lowest ranks are selected (Rosén, "On Sampling with Probability Proportional
to Size", 1997). The probability grows with the logarithm of the size, which mildly favours full articles over stubs.

Ranks are deterministic given the document and the seed. A source's sample is therefore defined by a rank cutoff,
can be applied without shuffling the texts, and is reproducible across runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from tallyfolio.llm.corpus import WORD, with_lookup_columns, deterministic_uniform
from tallyfolio.operators.groups import filter_not_null, repartition_for_write
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.ordering import with_running_total
from tallyfolio.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """The mix targets ``share`` times the corpus word count, with at most ``most_copies`` copies of any document."""

    share: float = 1.0
    most_copies: int = 3
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_running_total(
        sources, [], [asc_nulls_last("source")], lit(1), "place"
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def _word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def _sampling_weight(size: Column) -> Column:
    """Return the bit length of ``size`` as the sampling weight. Integer weights keep sums order-independent."""
    return when(size > 0, length(F.bin(size))).otherwise(0)


def _rank(doc_id: Column, size: Column, prob_per_weight: Column, seed: int) -> Column:
    """Return the Pareto rank, random odds over inclusion odds: at most 0 if inclusion is certain, null if impossible."""
    uniform = deterministic_uniform(seed, doc_id, size)
    inclusion_prob = _sampling_weight(size) * prob_per_weight
    return try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)


def _target_word_count(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its capacity."""
    weight = col("weight")
    capacity = col("source_size") * config.most_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > capacity
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (total_words * config.share - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return least(weight * words_per_weight, capacity)
        words_per_weight = next_words_per_weight


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target``, guaranteed copies (``certain``) and remaining words to sample (``rest``)."""
    size = col("size")
    totals = sizes.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        F.sum(size * _sampling_weight(size)).alias("appeal"),
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = lookup_join(totals, weights, ["source"], nulls_match=True)
    sources = materialize(
        repartition_for_write(
            weighted.withColumn("weight", greatest("weight", lit(0.0)))
        )
    )
    target = _target_word_count(sources, config)
    base_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    remainder = target - base_copies * col("source_size")
    prob_per_weight = try_divide(remainder, "appeal")
    return sources.withColumns(
        {
            "target": target,
            "certain": base_copies,
            "rest": remainder,
            "chance_per_appeal": prob_per_weight,
        }
    )


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the quotas with ``cutoff``, the highest rank that fits in the remaining word budget, and ``closer``.

    ``closer`` is the rank of the one extra document that best fills the sample's shortfall, if any reduces the error.
    """
    quotas = _compute_quotas(sizes, weights, config)
    join_kwargs = {"on": ["source"], "nulls_match": True}
    rank = _rank(col("doc_id"), col("size"), col("chance_per_appeal"), config.seed)
    ranked = lookup_join(sizes, quotas, **join_kwargs).withColumn("rank", rank)
    candidates = materialize(
        filter_not_null(ranked, "rank")
        .groupBy("source", "rest", "rank")
        .agg(F.sum("size").alias("size"))
    )
    candidates = with_running_total(
        candidates, ["source"], ["rank"], col("size"), "so_far"
    )
    within_budget = col("so_far") <= col("rest")
    cutoffs = candidates.groupBy("source").agg(
        F.max(when(within_budget, col("rank"))).alias("cutoff"),
        F.min(col("rest") - when(within_budget, col("so_far")).otherwise(0)).alias(
            "gap"
        ),
    )
    cutoffs = materialize(repartition_for_write(cutoffs))
    abs_error = F.abs(col("size") - col("gap"))
    top_ups = lookup_join(
        candidates.filter(~within_budget), cutoffs, **join_kwargs
    ).filter(abs_error < col("gap"))
    top_ups = top_ups.groupBy("source").agg(
        F.min(struct(abs_error, "rank"))["rank"].alias("closer")
    )
    return materialize(
        repartition_for_write(
            lookup_join(
                lookup_join(quotas, cutoffs, **join_kwargs), top_ups, **join_kwargs
            )
        )
    )


def _document_sizes(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", "source", _word_count(col("text")).alias("size"))
    )


def _copy_count(doc_id: Column, size: Column, plan: DataFrame, seed: int) -> Column:
    rank = _rank(doc_id, size, plan["chance_per_appeal"], seed)
    return plan["certain"] + when(
        (rank <= plan["cutoff"]) | (rank == plan["closer"]), 1
    ).otherwise(0)


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row.

    Sizes are word counts (0 for a null text). ``weights`` has the columns ``source`` and ``weight``; null is a valid
    source, and sources without a positive weight get no copies. Each source is within half a document of its target.
    Rows with the same source, id (including null) and size are sampled as a unit. Other columns are ignored. Empty
    input returns no rows.
    """
    sizes = _document_sizes(docs)
    plan = _build_sampling_plan(sizes, weights, config)
    copies = _copy_count(sizes["doc_id"], sizes["size"], plan, config.seed)
    outputs = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return with_lookup_columns(sizes, plan, {"source": sizes["source"]}, outputs)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus: each row, with all its columns, repeated as often as ``allocate_copies`` specifies."""
    plan = _build_sampling_plan(_document_sizes(docs), weights, config)
    sized_docs = docs.select(
        struct("*").alias("doc"),
        "doc_id",
        "source",
        _word_count(col("text")).alias("size"),
    )
    copies = _copy_count(sized_docs["doc_id"], sized_docs["size"], plan, config.seed)
    sized_docs = with_lookup_columns(
        sized_docs, plan, {"source": sized_docs["source"]}, {"copies": copies}
    )
    return sized_docs.select(inline(array_repeat("doc", col("copies").cast("int"))))
