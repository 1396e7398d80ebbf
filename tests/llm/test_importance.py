from collections import Counter
import math
import random
import re
import string

import numpy as np
import pytest

from tallyfolio.llm.importance import (
    count_ngrams,
    fit_log_ratios,
    compute_log_weights,
    resample,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text

PUNCTUATION = re.escape(string.punctuation)


def extract_ngrams(text: str | None) -> list:
    tokens = re.findall(rf"[{PUNCTUATION}]+|[^{PUNCTUATION}\x20\x09-\x0D]+", text or "")
    return [*tokens, *zip([None, *tokens], tokens)]


def test_log_weights_match_reference_ngram_models(spark):
    texts = [*EDGE_CASE_TEXTS, "a b, a b.", "b a!! b", "a b " * 100_000]
    target, raw = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[-3:-1], texts)
    )
    scale = target.total() / raw.total()
    expected = [
        sum(
            math.log((target[ngram] + 10) / (raw[ngram] * scale + 10))
            for ngram in extract_ngrams(text)
        )
        for text in texts
    ]
    docs = make_corpus(spark, enumerate(texts))
    log_ratios = fit_log_ratios(make_corpus(spark, enumerate(texts[-3:-1])), docs)
    assert [
        row.log_weight
        for row in sorted(compute_log_weights(docs, log_ratios).collect())
    ] == pytest.approx(expected)


def test_keeps_texts_similar_to_held_out_target(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 80, "ba de ki") for _ in range(300)]
    spam_texts = [
        generate_text(rng, 80, "ba de ki").replace(" ", "!! ") for _ in range(40)
    ]
    docs = make_corpus(
        spark,
        [
            *enumerate(clean_texts[:155]),
            (None, clean_texts[0]),
            (1, clean_texts[1]),
            *enumerate([*spam_texts, None, "", " "], 1000),
        ],
    )
    rows = resample(
        docs,
        fit_log_ratios(make_corpus(spark, enumerate(clean_texts[155:])), docs),
        share=157 / 200,
    ).collect()
    assert sorted(row.draw for row in rows) == list(range(1, 201))
    assert all(row.kept == ((row.doc_id or 0) < 1000) for row in rows)
    assert {row.n_tokens for row in rows if row.draw > 197} == {0}


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.where(
        count_ngrams(make_corpus(spark, [(0, "heavy")]), 10) > 0, math.log(3) / 2, 0.0
    )
    docs = make_corpus(
        spark,
        [(doc_id, "heavy" if doc_id % 2 else "light") for doc_id in range(40_000)],
    )
    sample_counts = Counter(
        row.doc_id % 2
        for row in resample(docs, log_ratios, share=0.025).filter("kept").collect()
    )
    assert sample_counts.total() == 1000
    assert sample_counts[1] / 1000 == pytest.approx(0.75, abs=0.04)
