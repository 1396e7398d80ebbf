from collections import Counter
from itertools import combinations
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyfolio.llm import minhash
from tallyfolio.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    generate_text,
    split_words,
)
from tests.support import to_multiset


def extract_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def expected_groups(rows: list[tuple], threshold_pct: int, width: int = 5) -> Counter:
    shingle_sets = [(doc_id, extract_shingles(text, width)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = generate_text(rng, 1)
    return " ".join(words)


def test_shingle_sets_match_brute_force():
    rng = random.Random(0)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        " ".join(rng.choices(["a", "B", "b", "é" * 9], k=n)) for n in range(60)
    ]
    hashes, offsets = minhash.shingle_sets(pa.array(texts), 5)
    set_pairs = [
        (set(doc_hashes.tolist()), extract_shingles(text))
        for doc_hashes, text in zip(np.split(hashes, offsets[1:-1]), texts)
    ]
    assert np.diff(offsets).tolist() == [len(expected) for _, expected in set_pairs]
    assert all(
        len(a & b) == len(expected_a & expected_b)
        for (a, expected_a), (b, expected_b) in combinations(set_pairs, 2)
    )


@pytest.mark.parametrize("n_words", [10, 50, 1000])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    shared = n_words * 8 // 10
    texts = [
        " ".join(
            f"{pair}-{word if word < shared else f'{side}{word}'}"
            for word in range(n_words)
        )
        for pair in range(300)
        for side in "ab"
    ]
    signatures = minhash.compute_signatures(
        *minhash.shingle_sets(pa.array(texts), 1), minhash.probe_orders(192)
    )
    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        8 / 12, abs=0.015
    )


def test_matches_brute_force_on_clusters_transitive_chains_and_edge_cases(spark):
    rng = random.Random(2)
    hot_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    threshold_case_words = generate_text(rng, 24).split()
    texts = [
        *(apply_random_edits(rng, hot_text, rng.randint(0, 3)) for _ in range(120)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(3, 20))}"
            for _ in range(40)
        ),
        *chain,
        *(" ".join(threshold_case_words[:n]) for n in (24, 21, 18)),
        *[
            long_text,
            apply_random_edits(rng, long_text, 50),
            "Two Words",
            "two\twords",
            "two words more",
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -20),
        (None, hot_text),
        (900, chain[0]),
        (900, chain[0]),
        (900, chain[0]),
    ]
    assert to_multiset(
        find_near_duplicates(make_corpus(spark, rows), SimilarityConfig(0.85))
    ) == expected_groups(rows, 85)


def test_finds_cross_block_pairs_missed_by_hub_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        minhash,
        "band_buckets",
        lambda signatures, bands: np.zeros((len(signatures), bands), np.int64),
    )
    rng = random.Random(3)
    hot_text = generate_text(rng, 60)
    texts = [
        hot_text,
        *(apply_random_edits(rng, hot_text, rng.randint(2, 8)) for _ in range(60)),
    ]
    for base_text in (generate_text(rng, 40) for _ in range(15)):
        texts += [
            apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(4)
        ]
    rows = list(enumerate(texts))
    single_bucket_groups = find_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(shingle_words=1, block_shingles=2000)
    )
    assert to_multiset(single_bucket_groups) == expected_groups(rows, 80, width=1)


def test_id_with_multiple_texts_merges_their_duplicate_groups(spark):
    rng = random.Random(5)
    text_a, text_b, text_c, text_d = (generate_text(rng, 200) for _ in range(4))
    rows = [
        (1, text_a),
        (2, text_b),
        (3, apply_random_edits(rng, text_c, 1)),
        (7, text_a),
        (7, text_b),
        (7, text_c),
        (8, text_d),
    ]
    assert to_multiset(
        find_near_duplicates(make_corpus(spark, rows))
    ) == expected_groups(rows, 80)


def test_keeps_min_id_per_group_and_preserves_columns(spark):
    rng = random.Random(4)
    text = generate_text(rng, 200)
    docs = make_corpus(
        spark,
        [
            (7, text),
            (3, apply_random_edits(rng, text, 2)),
            (9, text.upper()),
            (5, generate_text(rng, 200)),
            (6, None),
            (8, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [3, 5, 6, 8]
