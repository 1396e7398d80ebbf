from collections import Counter
import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, xxhash64
import pytest

from tallyfolio.llm.quality_rules import (
    METRIC_COLUMNS,
    fit_beta_prior,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text, split_words
from tests.support import to_multiset


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    repeated_passage = generate_text(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n) for n in (49, 50, 60_000)),
        *(
            f"{repeated_passage} {generate_text(rng, n)} {repeated_passage}"
            for n in (29, 30)
        ),
        "spam " * 60_000,
        *(
            "".join(
                rng.choices(
                    ["a", "b ", "É ", " ", "\n", "\r", "#", "<é> "],
                    k=rng.randint(1, 200),
                )
            )
            for _ in range(200)
        ),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "a a a a"), (0, "a a a a")]
    metrics = evaluate_quality(make_corpus(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS, "base_failed"
    )
    assert to_multiset(metrics) == Counter(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 2)
    texts = ["a b c d e f g h", "a b c d a b c e", "ab c d a bc d"]
    metrics = evaluate_quality(make_corpus(spark, enumerate(texts))).select(
        "doc_id", "n_repeat_words"
    )
    assert dict(metrics.collect()) == {0: 0, 1: 6, 2: 0}


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 60, 4000)
    failure_counts = rng.binomial(page_counts, rng.beta(2, 8, len(page_counts)))
    mean, weight = fit_beta_prior(
        spark.createDataFrame(
            zip(page_counts.tolist(), failure_counts.tolist()),
            "pages long, failures long",
        )
    )
    assert (mean, weight) == (pytest.approx(0.2, abs=0.01), pytest.approx(10, rel=0.2))


def test_drops_host_only_with_enough_distinct_failing_pages(spark):
    rng = random.Random(1)

    def make_pages(host: str | None, n_passing: int, n_failing: int) -> list[tuple]:
        return [
            (generate_text(rng, n_words), None, host)
            for n_words in [60] * n_passing + [10] * n_failing
        ]

    rows = [
        *(page for i in range(30) for page in make_pages(f"usual{i}", 18, 2)),
        *make_pages("farm", 10, 60),
        *make_pages(None, 10, 60),
        *make_pages("small", 1, 2),
        *make_pages("errors", 10, 0),
        *[("page not found", None, "errors")] * 200,
        ("### " + " ### ".join(generate_text(rng, 60).split()), None, "usual0"),
    ]
    docs = make_corpus(
        spark, [(None if i % 7 == 0 else i, *row) for i, row in enumerate(rows)]
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert to_multiset(filtered.select(regexp_replace("source", r"\d", ""))) == {
        ("usual",): 30 * 18,
        ("small",): 1,
        ("errors",): 10,
    }
