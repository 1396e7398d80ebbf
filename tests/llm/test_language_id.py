"""Language identification tests using three synthetic languages."""

from itertools import product
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyfolio.llm import crf
from tallyfolio.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.support import make_corpus, generate_text

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "sch ung ke it lo", "cc": "ña ció ez de ro"}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 60, SYLLABLES[lang]).replace(" ", " ok ", 9), lang)
        for doc_id in range(30)
        for lang in SYLLABLES
    ]
    edge_cases = [
        (None, None, "dd"),
        (1, "12 34", "ee"),
        (2, generate_text(rng, 50), None),
        (3, "ba" * 50_000, "aa"),
    ]
    return train_language_model(make_corpus(spark, [*rows, *rows[:5], *edge_cases]))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    potentials = rng.random((3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = potentials[paths, positions].prod(axis=1) * np.exp(
            transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert crf.forward_backward(potentials, transitions, lengths) == (
        pytest.approx(marginals),
        pytest.approx(transition_counts),
    )


@pytest.mark.parametrize("stickiness", [0.0, 3.0, 12.0])
def test_long_sequence_marginals_match_sequential_forward_backward(stickiness):
    rng = np.random.default_rng(1)
    lengths = np.array([0, 1000, 1, 0, 99, 100, 701, 0])
    potentials = 1 + rng.random((3, lengths.sum())) / 10
    transition_weights = np.exp(rng.normal(size=(3, 3)) + stickiness * np.eye(3))
    forward = np.ones_like(potentials)
    backward = np.ones_like(potentials)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        for pos in positions[1:]:
            message = transition_weights.T @ (forward * potentials)[:, pos - 1]
            forward[:, pos] = message / message.sum()
        for pos in positions[-2::-1]:
            message = transition_weights @ (backward * potentials)[:, pos + 1]
            backward[:, pos] = message / message.sum()
    expected = forward * potentials * backward
    assert crf.forward_backward(potentials, np.log(transition_weights), lengths)[
        0
    ] == pytest.approx(expected / expected.sum(axis=0))


def test_ambiguous_word_gets_context_language_at_any_offset_in_long_text(model):
    for word, language in (("bamu", "aa"), ("schung", "bb"), ("ñació", "cc")):
        segments = model.label(
            pa.array([f"{word} " * count + "ok" for count in range(90, 300)])
        )[2]
        assert {
            tuple(segment["lang"] for segment in doc_segments)
            for doc_segments in segments.to_pylist()
        } == {(language,)}


def test_identifies_languages_of_unseen_texts_and_edge_cases(spark, model):
    rng = random.Random(1)
    rows = [
        *(
            (doc_id, generate_text(rng, 8, SYLLABLES[lang]).upper(), lang)
            for doc_id in range(40)
            for lang in SYLLABLES
        ),
        (
            None,
            generate_text(rng, 20, SYLLABLES["aa"])
            + " "
            + generate_text(rng, 100_000, SYLLABLES["cc"]),
            "cc",
        ),
        *((7, text, "und") for text in (None, "", " \n", "12 + 34 😀", "12 + 34 😀")),
    ]
    result = identify_languages(
        make_corpus(spark, rows), model, carry=("lang",)
    ).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert len(result) == len(rows)
    assert all(row.lang_pred == row.lang for row in result)
    assert all(
        (
            (row.score, row.segments) == (0, [])
            if row.lang == "und"
            else 0.8 < row.score <= 1
        )
        for row in result
    )


def test_locates_language_switches_and_labels_ambiguous_words_from_context(model):
    text = "bamu kiba ok muki baba 42 schung keit ok itsch ungke itke"
    language, score, segments = model.label(pa.array([text]))
    assert segments.to_pylist() == [
        [
            {"lang": "aa", "first_word": 0, "last_word": 4},
            {"lang": "bb", "first_word": 6, "last_word": 11},
        ]
    ]
    assert (language.to_pylist(), score[0]) == (["bb"], pytest.approx(6 / 11, abs=0.03))


def test_unseen_script_gets_known_language_and_empty_text_is_undetermined(model):
    assert model.label(pa.array(["日本語"]))[0][0].as_py() in model.languages
    assert model.label(pa.array(["", ""]))[0].to_pylist() == ["und", "und"]


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_corpus(spark, [(1, "some words"), (2, None)])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, train_language_model(docs)).collect()
    } == {("und", 0)}
