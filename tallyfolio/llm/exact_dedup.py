"""Exact deduplication by exchanging Golomb-coded fingerprints.

Most texts are unique, and confirming that shuffles about one byte per text (Sanders, Schlag and Müller,
"Communication Efficient Algorithms for Fundamental Big Data Problems", 2013):

1. Each partition sorts short fingerprints of its texts and sends each range, Golomb-coded, to that range's owner.
2. The owner responds to each message with a bitmap of the fingerprints that also appear in another message.
3. Only these duplicate candidates are grouped by their full text, which eliminates fingerprint collisions.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. The row with
the longest original text is kept, with ties broken by the smallest id (nulls last).
"""

from collections.abc import Iterator
from dataclasses import dataclass
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    explode,
    get,
    getbit,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    substring,
)

from tallyfolio.llm import golomb
from tallyfolio.llm.arrays import list_array, lengths_to_offsets
from tallyfolio.llm.corpus import (
    WHITESPACE,
    KeySet,
    row_key,
    text_or_empty,
    remove_chars,
)
from tallyfolio.operators.joins import lookup_join
from tallyfolio.sources.scratch import materialize

# Approximate number of fingerprints that a sender sorts at a time, and that an owner receives in total.
_ROWS_PER_SENDER = 1 << 20
_ROWS_PER_OWNER = 1 << 21

_MESSAGE_SCHEMA = (
    "owner int, count int, code binary, keys array<bigint>, twins array<bigint>"
)


@dataclass(frozen=True)
class _FingerprintExchange:
    """Both sides of the protocol, with fingerprints partitioned into ``owners`` ranges of size ``universe``."""

    owners: int
    universe: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _ROWS_PER_SENDER:
                yield self._messages(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield self._messages(pa.Table.from_batches(buffer))

    def _messages(self, table: pa.Table) -> pa.RecordBatch:
        """Build one message per owner, along with the row keys needed to interpret the response.

        Fingerprints are deduplicated before sending. ``keys`` holds one row key per fingerprint sent. ``twins`` holds
        the keys of all rows whose fingerprint repeats locally, which are candidates regardless of the response.
        """
        fingerprints = table["hash"].to_numpy() % (self.owners * self.universe)
        order = np.argsort(fingerprints)
        fingerprints = fingerprints[order]
        keys = table["key"].to_numpy()[order]
        distinct, first_idx, freqs = np.unique(
            fingerprints, return_index=True, return_counts=True
        )
        owners, counts = np.unique(distinct // self.universe, return_counts=True)
        offsets = lengths_to_offsets(counts)
        codes = [
            golomb.encode(chunk, self.universe)
            for chunk in np.split(distinct % self.universe, offsets[1:-1])
        ]
        local_candidates = list_array(
            keys[np.repeat(freqs > 1, freqs)],
            lengths_to_offsets(freqs * (freqs > 1))[offsets],
        )
        return pa.record_batch(
            {
                "owner": owners.astype(np.int32),
                "count": counts.astype(np.int32),
                "code": codes,
                "keys": list_array(keys[first_idx], offsets),
                "twins": local_candidates,
            }
        )

    def answer(self, messages: pa.Table) -> pa.Table:
        """Return a bitmap for each of an owner's messages, flagging fingerprints also found in another message."""
        counts = messages["count"].to_pylist()
        decoded = [
            golomb.decode(code, count, self.universe)
            for code, count in zip(messages["code"].to_pylist(), counts)
        ]
        _, inverse, freqs = np.unique(
            np.concatenate(decoded), return_inverse=True, return_counts=True
        )
        flags = np.split(freqs[inverse] > 1, lengths_to_offsets(counts)[1:-1])
        bitmaps = [np.packbits(bits, bitorder="little").view(np.int8) for bits in flags]
        return pa.table(
            {
                "message": messages["message"],
                "bitmap": pa.array(bitmaps, pa.list_(pa.int8())),
            }
        )


def _normalised_text() -> Column:
    return remove_chars(text_or_empty(), WHITESPACE)


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id",
            row_key().alias("key"),
            sha2(_normalised_text(), 256).alias("text_sha256"),
        )
    )


def find_duplicate_candidates(digests: DataFrame, false_alarms: float) -> KeySet:
    """Return the ``key`` of every row with a repeated ``text_sha256``, plus some false positives.

    ``false_alarms`` is the approximate false positive rate.
    """
    if not 0 < false_alarms <= 1:
        raise ValueError(
            f"false_alarms must be above 0 and at most 1, not {false_alarms}"
        )
    n_rows = digests.count()
    n_owners = max(
        int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_rows / _ROWS_PER_OWNER),
    )
    exchange = _FingerprintExchange(
        n_owners, universe=int(n_rows / false_alarms / n_owners) + 1
    )

    hashes = digests.select(
        "key",
        conv(substring("text_sha256", 1, 15), 16, 10).cast("bigint").alias("hash"),
    )
    # Materialize so that message ids and contents stay stable if an executor is lost.
    messages = materialize(
        hashes.mapInArrow(exchange.send, _MESSAGE_SCHEMA).withColumn(
            "message", monotonically_increasing_id()
        )
    )
    responses = (
        messages.select("message", "owner", "count", "code")
        .groupBy("owner")
        .applyInArrow(
            lambda group: exchange.answer(group),
            "message bigint, bitmap array<tinyint>",
        )
    )
    flagged_keys = F.filter(
        "keys", lambda _, i: getbit(get("bitmap", shiftright(i, 3)), i % 8) == 1
    )
    return KeySet(
        messages.join(responses, "message").select(
            explode(concat(flagged_keys, "twins"))
        )
    )


def _group_by_normalised_text(candidates: DataFrame) -> GroupedData:
    """Group ``doc`` structs and their ``precedence`` by ``normalised`` text. Duplicates are combined map-side first."""
    precedence = struct(-length(text_or_empty()), isnull("doc_id"), "doc_id")
    keyed_df = candidates.select(
        struct("*").alias("doc"),
        precedence.alias("precedence"),
        _normalised_text().alias("normalised"),
    )
    return keyed_df.groupBy("normalised")


def find_exact_duplicates(docs: DataFrame, false_alarms: float = 1 / 128) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of normalised text) for each row.

    The false positive rate ``false_alarms`` trades fingerprint size against candidate count without affecting the
    result. Repeated rows count as duplicates, but share an id and so have the same ``kept`` value. Other columns
    are ignored, and empty input yields an empty result.
    """
    docs = docs.select("doc_id", "text")
    digests = _compute_digests(docs)
    duplicate_groups = (
        _group_by_normalised_text(
            find_duplicate_candidates(digests, false_alarms).members(docs)
        )
        .agg(
            F.min("precedence")["doc_id"].alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
        .select(sha2("normalised", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(digests, duplicate_groups, ["text_sha256"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, false_alarms: float = 1 / 128) -> DataFrame:
    """Keep exactly one row per normalised text, with all its columns, even if rows repeat or have null ids."""
    candidates = find_duplicate_candidates(_compute_digests(docs), false_alarms)
    deduplicated_df = _group_by_normalised_text(candidates.members(docs)).agg(
        min_by("doc", "precedence").alias("doc")
    )
    return candidates.others(docs).union(deduplicated_df.select("doc.*"))
