"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams. A document's
importance weight is its target-to-raw likelihood ratio. Taking the top k log weights after adding Gumbel noise
samples k documents without replacement, in proportion to their weights (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).
"""

from collections.abc import Iterator
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, lit, log, when

from tallyfolio.llm.arrays import (
    GOLDEN_GAMMA,
    WORD_BYTE_CLASSES,
    hash_words,
    mix64,
    segment_sums,
)
from tallyfolio.llm.batches import map_texts, slice_batches, sanitised_text
from tallyfolio.llm.corpus import deterministic_uniform
from tallyfolio.operators.ordering import with_running_total
from tallyfolio.sources.scratch import materialize

# A run of punctuation is a separate token. Case is preserved because all-caps text is a signal of quality.
_TOKEN_BYTE_CLASSES = np.where(
    [chr(byte) in string.punctuation for byte in range(256)],
    np.uint8(2),
    WORD_BYTE_CLASSES,
)


def _ngram_buckets(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two hash buckets per token (its unigram and the bigram it ends) and the per-text bucket offsets."""
    token_hashes, offsets = hash_words(texts, _TOKEN_BYTE_CLASSES)
    prev_hashes = np.concatenate([np.zeros(1, np.uint64), token_hashes])
    prev_hashes[offsets] = 0
    ngram_hashes = np.column_stack(
        [token_hashes, mix64(prev_hashes[:-1] * GOLDEN_GAMMA + token_hashes)]
    ).ravel()
    return (ngram_hashes >> np.uint64(64 - bucket_bits)).view(np.int64), offsets * 2


def count_ngrams(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per hash bucket. Tasks emit one partial count per bucket, and only the totals are collected."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                _ngram_buckets(batch.column(0), bucket_bits)[0], minlength=len(counts)
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitised_text().alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(1 << bucket_bits, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    bucket_bits: int = 18,
    smoothing: float = 10.0,
) -> np.ndarray:
    """Return the target-to-raw log probability ratio of each bucket, counting both corpora in full.

    Raw counts are scaled to the target total before ``smoothing`` is added to both, so a text isn't penalised for
    an n-gram too rare to be expected in the target. All log ratios are 0 if the target has no text.
    """
    target_counts = count_ngrams(target_df, bucket_bits)
    raw_counts = count_ngrams(raw_df, bucket_bits)
    return np.log(
        (target_counts + smoothing)
        / (raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1)) + smoothing)
    )


def compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``log_weight`` for each row. Null or empty text has a log weight of 0."""
    bucket_bits = len(log_ratios).bit_length() - 1

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        buckets, offsets = _ngram_buckets(texts, bucket_bits)
        return [np.diff(offsets) // 2, segment_sums(log_ratios.take(buckets), offsets)]

    return map_texts(docs, score_texts, "n_tokens bigint, log_weight double")


def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Flag a fraction ``share`` of the documents using Gumbel top-k sampling.

    Returns the ``compute_log_weights`` columns plus ``draw``, the 1-based sampling rank, and the ``kept`` flag.
    Texts without tokens rank last. The noise is derived from the seed, id and weight, so results are reproducible
    and repeated rows get consecutive ranks. Other columns are ignored, and empty input yields an empty result.
    """
    weighted_df = materialize(compute_log_weights(docs, log_ratios))
    gumbel_noise = -log(-log(deterministic_uniform(seed, "doc_id", "log_weight")))
    keyed_df = weighted_df.withColumn(
        "key", when(col("n_tokens") > 0, col("log_weight") + gumbel_noise)
    )
    ranked_df = with_running_total(
        keyed_df, [], [desc_nulls_last("key"), asc("doc_id")], lit(1), "draw"
    )
    return ranked_df.drop("key").withColumn(
        "kept", col("draw") <= round(share * weighted_df.count())
    )
