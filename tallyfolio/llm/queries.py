"""Queries that run the corpus operators with production settings on a directory's ``documents`` table.

Each returns one row per document. Large outputs are reduced to digests, so that runs are cheap to store and compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tallyfolio.llm.bpe import BytePairCodec, round_trip
from tallyfolio.llm.corpus import KeySet, read_documents
from tallyfolio.llm.exact_dedup import find_exact_duplicates
from tallyfolio.llm.importance import fit_log_ratios, resample
from tallyfolio.llm.language_id import identify_languages, train_language_model
from tallyfolio.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tallyfolio.llm.mixing import allocate_copies, cyclic_weights
from tallyfolio.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tallyfolio.llm.pii import PII_KINDS, detect_pii
from tallyfolio.llm.quality_rules import evaluate_quality
from tallyfolio.llm.token_counts import WordPieceCounter, count_tokens
from tallyfolio.operators.groups import filter_not_null


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Name the folder that holds {filename}, as tokenizer_dir or in the variable TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)


def load_production_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50,000-token byte-level BPE codec from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_rank_file(
        _tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def token_digests() -> list[Column]:
    """Return the columns that summarize a round trip: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter of the documents are held out from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    return identify_languages(
        docs,
        train_language_model(docs.filter("NOT held_out")),
        carry=("doc_id", "held_out"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII. The counts and digest cover fixed formats; ``spans`` also lists learned ones as likely_<kind>."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            kind = when(span.learned, concat(lit("likely_"), span.kind)).otherwise(
                span.kind
            )
            return concat_ws(":", kind, span.start, span.end)

        return array_join(transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: ~span.learned)
    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters found in at least five documents, keeping them only in the last document."""
    docs = read_documents(spark, data_dir)
    cleaned = apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_length=40, min_documents=5)
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 85% of their five-word shingles, directly or transitively."""
    return find_near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(similarity=0.85, miss_rate=1e-5),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with sources weighted 1, 2, 3, 1..."""
    docs = read_documents(spark, data_dir)
    allocated_words = (col("size") * col("copies")).alias("taken")
    allocated = allocate_copies(docs, cyclic_weights(docs))
    return allocated.select(
        "doc_id", "size", "source_size", "target", allocated_words, "copies", "source"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every text with the byte-level BPE vocabulary and decode the token ids back to text."""
    encoded = round_trip(
        read_documents(spark, data_dir), load_production_codec(tokenizer_dir)
    )
    return encoded.select("doc_id", *token_digests())


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use importance resampling to select documents similar to those marked good in ``labels``.

    The sample fraction equals the fraction of labelled documents that are good.
    """
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_good = col("quality") == 1
    target_docs = KeySet(
        filter_not_null(labels, "doc_id").filter(is_good).select("doc_id")
    ).members(docs)
    sample_fraction = labels.agg(coalesce(avg(is_good.cast("int")), lit(1.0))).first()[
        0
    ]
    return resample(docs, fit_log_ratios(target_docs, docs), sample_fraction)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and evaluate it on the rules and its source's failure rate."""
    return evaluate_quality(read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's greedy WordPiece tokens using the 32,000-piece vocabulary."""
    counter = WordPieceCounter.from_piece_model(
        _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), counter)
