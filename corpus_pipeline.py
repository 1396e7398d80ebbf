"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. It processes the full
output of the previous stage, and every stage except the last preserves the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyfolio import build_session
from tallyfolio.llm.bpe import round_trip
from tallyfolio.llm.corpus import read_documents
from tallyfolio.llm.exact_dedup import drop_exact_duplicates
from tallyfolio.llm.mixing import cyclic_weights, mix_sources
from tallyfolio.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from tallyfolio.llm.quality_rules import drop_low_quality
from tallyfolio.llm.queries import load_production_codec, token_digests
from tallyfolio.sources.files import Location
from tallyfolio.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(similarity=0.8, shingle_words=5))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that per-source word counts follow the weights 1, 2, 3, 1..."""
    return mix_sources(docs, cyclic_weights(docs))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and add digests of its token ids and decoded bytes."""
    encoded_df = round_trip(docs, load_production_codec(), carry=("doc_id", "source"))
    return encoded_df.select("doc_id", *token_digests(), "token_ids", "source")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    spark = build_session()
    if Location(spark, options.output).exists():
        parser.error(f"The output folder {options.output} exists already")
    run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
