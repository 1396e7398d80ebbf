from collections import Counter, defaultdict
import random

import pytest

from tallyfolio.llm.mixing import (
    MixConfig,
    allocate_copies,
    cyclic_weights,
    mix_sources,
)
from tests.llm.support import make_corpus
from tests.support import to_multiset


def make_documents(sizes_by_source: dict[str | None, list[int]]) -> list[tuple]:
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (doc_id, "w " * size or None, None, source)
        for doc_id, (source, size) in enumerate(pairs)
    ]


def weights(spark, **weight_by_source: float):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight double"
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_corpus(
        spark,
        make_documents({source: [1] for source in ["b", None, "😀", "￮", "Z", ""]}),
    )
    assert dict(cyclic_weights(docs).collect()) == {
        "": 1,
        "Z": 2,
        "b": 3,
        "￮": 1,
        "😀": 2,
        None: 3,
    }


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes_by_source = {
        "a": [rng.randint(1, 60) for _ in range(600)] + [0, 5000],
        "b": [20] * 100,
        "c": [10] * 10,
        "d": [0],
        None: [30] * 80,
    }
    docs = make_corpus(
        spark,
        [
            *make_documents(sizes_by_source),
            (None, "no id", None, "a"),
            *[(-1, "the same row", None, "a")] * 2,
        ],
    )
    rows = allocate_copies(docs, cyclic_weights(docs)).collect()

    source_a_size = sum(sizes_by_source["a"]) + 8
    targets = {
        "a": source_a_size + 4500 - 3 * 4500,
        "b": 6000,
        "c": 300,
        "d": 0,
        None: 7200,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    allocated_sizes = defaultdict(int)
    for row in rows:
        allocated_sizes[row.source] += row.size * row.copies
        assert row.copies in ((0, 1) if row.source in ("a", "d") else (3,))
    assert allocated_sizes == pytest.approx(targets, rel=0.01)

    mixed = mix_sources(docs.repartition(5, "doc_id"), cyclic_weights(docs))
    assert mixed.columns == docs.columns
    assert to_multiset(mixed.select("doc_id")) == Counter(
        (row.doc_id,) for row in rows for _ in range(row.copies)
    )


def test_allocates_guaranteed_copies_then_samples_remainder_with_unequal_probabilities(
    spark,
):
    docs = make_corpus(
        spark, make_documents({"a": [1] * 3000 + [8] * 3000, "unweighted": [27] * 1000})
    )
    rows = allocate_copies(
        docs, weights(spark, a=1.0, absent=5.0), MixConfig(share=1.15, seed=7)
    ).collect()
    extra_copies_by_size = Counter(row.size for row in rows if row.copies == 3)
    assert {(row.source, row.copies) for row in rows} == {
        ("a", 2),
        ("a", 3),
        ("unweighted", 0),
    }
    assert extra_copies_by_size[1] + 8 * extra_copies_by_size[8] == pytest.approx(
        0.3 * 27_000, abs=4
    )
    assert extra_copies_by_size[8] / extra_copies_by_size[1] == pytest.approx(
        4, rel=0.2
    )
