from collections import Counter, defaultdict
import hashlib
import math
import random

from hypothesis import given
from hypothesis import strategies as st
import numpy as np
from pyspark.sql.functions import col, sha2, when
import pytest

from tallyfolio.llm import golomb
from tallyfolio.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_candidates,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text, split_words
from tests.support import to_multiset

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, "a b c"), (21, "abc"), (22, "a\tb\nc"), (23, "A b c"), (24, "a bc")],
    *[
        (-(2**63), "far ids"),
        (2**63 - 1, "far  ids"),
        (30, "twice"),
        (30, "twice"),
        (30, "same id, other text"),
    ],
    *[
        (None, "no id"),
        (31, "no id"),
        (None, "alone without an id"),
        (None, "both without"),
        (None, "both without"),
    ],
    *[(32, "long " * 200_000), (33, "long" * 200_000)],
    *(
        (100 + i, "hot text" if i % 3 == 0 else generate_text(random.Random(i), 5))
        for i in range(300)
    ),
]


def expected_groups() -> dict[str, list[tuple]]:
    """Group rows by normalised text, with the row to keep first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(split_words(row[1]))].append(row)
    return groups


@given(st.sets(st.integers(0, 10**6)), st.integers(1, 10**9))
def test_golomb_code_round_trip(values, headroom):
    sorted_values = np.array(sorted(values), np.int64)
    universe = max(values, default=0) + headroom
    assert golomb.decode(
        golomb.encode(sorted_values, universe), len(sorted_values), universe
    ).tolist() == sorted(values)


def test_golomb_code_size_is_near_entropy_bound():
    sorted_values = np.unique(
        np.random.default_rng(0).integers(0, 128 * 10_000, 10_000)
    )
    assert (
        8 * len(golomb.encode(sorted_values, 128 * 10_000)) / len(sorted_values)
        < math.log2(128) + 1.6
    )


@pytest.mark.parametrize("false_alarms", [1 / 128, 1.0])
def test_groups_match_brute_force_despite_fingerprint_collisions(spark, false_alarms):
    expected = Counter(
        (
            doc_id,
            rows[0][0],
            len(rows),
            doc_id == rows[0][0],
            hashlib.sha256(normalised_text.encode()).hexdigest(),
        )
        for normalised_text, rows in expected_groups().items()
        for doc_id, _ in rows
    )
    assert (
        to_multiset(find_exact_duplicates(make_corpus(spark, ROWS), false_alarms))
        == expected
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_corpus(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text", "doc")) == Counter(
        (*rows[0], "extra") for rows in expected_groups().values()
    )


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    text = when(col("id") < 4000, col("id") % 2000).otherwise(col("id")).cast("string")
    docs = spark.range(0, 50_000, numPartitions=25).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    digests = docs.select(
        col("doc_id").alias("key"), sha2("text", 256).alias("text_sha256")
    )
    candidate_ids = {
        row.doc_id
        for row in find_duplicate_candidates(digests, 1 / 128).members(docs).collect()
    }
    assert candidate_ids >= set(range(4000))
    assert len(candidate_ids) < 4000 + 46_000 / 100
