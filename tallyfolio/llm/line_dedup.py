"""Line-level deduplication of boilerplate shared by many documents, such as menus and licence notices.

Lines are shuffled as 128-bit hashes. These are range-partitioned and sorted by document and position, so a single
pass over a partition sees each line's first occurrence before its duplicates. The output is a run-length encoded
keep bitmap per document rather than text, so it can be stored and applied the next time the texts are read.

A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A null or empty text is
one empty line. Rows with the same id count as one document, as do rows with a null id, which sort lowest.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    first,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyfolio.llm.corpus import WHITESPACE, with_lookup_columns, let
from tallyfolio.operators.groups import repartition_for_write
from tallyfolio.sources.scratch import materialize

# Hot key detection: the lines sampled per shuffle partition, and the sample count at which a key is considered hot.
_SAMPLES_PER_PARTITION = 100
_HOT_KEY_SAMPLE_THRESHOLD = 25


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but only equivalent for ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each line of at least ``min_length``. ``version`` distinguishes different texts with the same id."""
    split_docs = docs.select(
        "doc_id",
        xxhash64("text").alias("version"),
        _split_lines(col("text")).alias("lines"),
    )
    lines = split_docs.select(
        "doc_id",
        "version",
        size("lines").alias("n_lines"),
        posexplode("lines").alias("position", "line"),
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITESPACE))).filter(
        length("line") >= min_length
    )
    line_hash = unhex(substring(sha2(_ascii_lower(col("line")), 256), 1, 32))
    return trimmed.withColumn("hash", line_hash).drop("line")


def _find_hot_keys(lines: DataFrame) -> DataFrame:
    """Find keys that would each fill a quarter of a partition, so at most about four per partition.

    Detection uses a sample, which only affects how lines are partitioned, not which ones are dropped.
    """
    sample_size = _SAMPLES_PER_PARTITION * int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampled = lines.select("hash").sample(
        sample_size / max(lines.count(), sample_size), seed=0
    )
    hot_keys = (
        sampled.groupBy("hash")
        .count()
        .filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    return materialize(
        hot_keys.select("hash", lit(True).alias("crowded")).repartition(1)
    )


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the lines to drop. Hot keys are salted with the document id to spread them across partitions."""
    flagged = lines.join(broadcast(_find_hot_keys(lines)), "hash", "left")
    partitioned = flagged.withColumn(
        "part", when(col("crowded"), col("doc_id"))
    ).repartitionByRange("hash", "part")
    key_window = Window.partitionBy("hash", "part")
    running_window = key_window.orderBy(desc("doc_id"), "position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = partitioned.withColumns(
        {
            "first_id": first("doc_id").over(running_window),
            "nth": dense_rank().over(key_window.orderBy(desc("doc_id"))),
        }
    ).withColumn("documents", F.max("nth").over(key_window))
    candidates = materialize(
        ranked.filter(col("crowded") | (col("documents") >= min_documents)).drop("nth")
    )

    hot_key_groups = (
        candidates.filter("crowded").select("hash", "part", "first_id").distinct()
    )
    hot_key_stats = hot_key_groups.groupBy("hash").agg(
        F.max("first_id").alias("all_first_id"), count("*").alias("all_documents")
    )
    return candidates.join(broadcast(hot_key_stats), "hash", "left").filter(
        (coalesce("all_documents", "documents") >= min_documents)
        & ~coalesce("all_first_id", "first_id").eqNullSafe(col("doc_id"))
    )


def _kept_line_runs(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the (start, length) runs of kept lines. ``dropped_positions`` must be in ascending order."""
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``kept_runs`` (start and length) for each document with lines to drop.

    A key of at least ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in
    the one with the largest id, with all its occurrences. Duplicate rows share a bitmap. Empty input returns no rows.
    """
    duplicates = _find_duplicate_lines(
        materialize(_line_hashes(docs, min_length)), min_documents
    )
    dropped = duplicates.groupBy("doc_id", "version", "n_lines").agg(
        collect_set("position").alias("dropped")
    )
    kept_runs = let(
        sort_array("dropped"),
        lambda positions: _kept_line_runs(positions, col("n_lines")),
    )
    return materialize(
        repartition_for_write(
            dropped.select("doc_id", "version", kept_runs.alias("kept_runs"))
        )
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from each row's ``text`` (null becomes empty); add the original ``n_lines`` and ``n_dropped``.

    Existing columns with these names are replaced. A text that changed after its bitmap was built is left intact.
    """
    text = coalesce(docs["text"], lit(""))
    runs = bitmaps["kept_runs"]
    kept_slices = let(
        _split_lines(text),
        lambda lines: transform(
            runs, lambda run: F.slice(lines, run.start + 1, run.length)
        ),
    )
    n_lines = size(_split_lines(text)).cast("bigint")
    n_kept = aggregate(runs, lit(0), lambda acc, run: acc + run.length)
    outputs = {
        "text": when(runs.isNull(), text).otherwise(
            array_join(flatten(kept_slices), "\n")
        ),
        "n_lines": n_lines,
        "n_dropped": coalesce(n_lines - n_kept, lit(0)),
    }
    return with_lookup_columns(
        docs,
        bitmaps,
        {"doc_id": docs["doc_id"], "version": xxhash64(docs["text"])},
        outputs,
    )
