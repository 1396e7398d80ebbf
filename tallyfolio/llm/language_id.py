"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and membership in each language's lexicon. Learned
transitions use context to disambiguate words shared by several languages. Forward-backward yields per-word
language probabilities, which determine a text's language and its code-switching points.

Labels are only available per document, so the CRF is trained on synthetic sequences that concatenate short runs of
words from different documents. Words are normalised to lowercase letters, and words without letters are skipped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from tallyfolio.llm import crf
from tallyfolio.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    split_words,
)
from tallyfolio.llm.batches import map_texts, sanitised_text
from tallyfolio.llm.corpus import deterministic_uniform
from tallyfolio.operators.groups import filter_not_null, repartition_for_write
from tallyfolio.sources.scratch import materialize

UNDETERMINED = "und"

_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4

# N-grams, prefixes and suffixes hash into separate feature index ranges, followed by the lexicon features.
_FEATURE_HASH_BITS = 16
_NGRAMS, _PREFIXES, _SUFFIXES, _LEXICONS = (
    family << _FEATURE_HASH_BITS for family in range(4)
)

# A training run has up to 12 words of up to 40 characters. Each training sequence joins _RUNS_PER_CHAIN runs.
_WORD_RUN_PATTERN = r"(?:\S{1,40}\s?){1,12}"
_RUNS_PER_CHAIN = 4

_MIN_LEXICON_COUNT = 3

_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, first_word: bigint, last_word: bigint>>"


def _extract_word_forms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Normalise words to lowercase letters, skipping words that have none.

    Returns the distinct forms, each word's form id, each word's position in its text, and the per-text offsets.
    """
    words, offsets = split_words(texts)
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(words.dictionary, r"\PL+", "")
    ).dictionary_encode()
    form_ids = normalised.indices.to_numpy()[words.indices.to_numpy()]
    valid_idx = np.flatnonzero(
        (pc.binary_length(normalised.dictionary).to_numpy() > 0)[form_ids]
    )
    valid_offsets = np.searchsorted(valid_idx, offsets)
    return (
        normalised.dictionary,
        form_ids[valid_idx],
        valid_idx - np.repeat(offsets[:-1], np.diff(valid_offsets)),
        valid_offsets,
    )


def _extract_features(
    forms: pa.Array, lexicons: Sequence[pa.Array]
) -> crf.SparseFeatures:
    lengths = pc.utf8_length(forms).to_numpy()
    offsets = lengths_to_offsets(lengths)
    form_ids = lengths_to_segment_ids(lengths)
    padded_text = byte_view(forms)[0].tobytes().decode() + " " * _LONGEST_AFFIX
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(form_ids))

    pairs = []
    hashes = np.zeros(len(form_ids), np.uint64)
    for size in range(1, _LONGEST_AFFIX + 1):
        hashes = (
            hashes + code_points[size - 1 : size - 1 + len(form_ids)]
        ) * GOLDEN_GAMMA
        slots = (hashes >> np.uint64(64 - _FEATURE_HASH_BITS)).view(np.int64)
        eligible_ids = np.flatnonzero(lengths >= size)
        pairs.append((eligible_ids, _PREFIXES + slots[offsets[eligible_ids]]))
        pairs.append(
            (eligible_ids, _SUFFIXES + slots[offsets[eligible_ids + 1] - size])
        )
        if size <= _LONGEST_NGRAM:
            fits_in_word = remaining_chars >= size
            pairs.append((form_ids[fits_in_word], _NGRAMS + slots[fits_in_word]))
    for language_id, lexicon in enumerate(lexicons):
        matched_ids = np.flatnonzero(pc.is_in(forms, lexicon))
        pairs.append((matched_ids, np.full_like(matched_ids, _LEXICONS + language_id)))
    return crf.SparseFeatures(len(forms), *map(np.concatenate, zip(*pairs)))


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Its size depends on the number of languages and the training sample, not on the corpus size."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Predict the language, score and segments of each text, treating it as one sequence regardless of length."""
        forms, form_ids, positions, offsets = _extract_word_forms(texts)
        word_counts = np.diff(offsets)
        label_names = pa.array([*self.languages, UNDETERMINED])
        marginals = np.zeros((1, len(form_ids)))
        if self.languages:
            potentials = (
                _extract_features(forms, self.lexicons)
                .potentials(self.weights)
                .take(form_ids, axis=1)
            )
            marginals, _ = crf.forward_backward(
                potentials, self.transitions, word_counts
            )
        mean_probs = np.array(
            [segment_sums(row.astype(float), offsets) for row in marginals]
        ) / np.maximum(word_counts, 1)
        text_labels = np.where(
            word_counts > 0, mean_probs.argmax(axis=0), len(self.languages)
        )

        word_labels = marginals.argmax(axis=0)
        boundaries = np.union1d(np.flatnonzero(np.diff(word_labels)) + 1, offsets)
        starts, ends = boundaries[:-1], boundaries[1:] - 1
        segments = pa.StructArray.from_arrays(
            [label_names.take(word_labels[starts]), positions[starts], positions[ends]],
            ["lang", "first_word", "last_word"],
        )
        scores = mean_probs.max(axis=0).clip(0, 1).round(5)
        return [
            label_names.take(text_labels),
            scores,
            list_array(segments, np.searchsorted(starts, offsets)),
        ]


def _sample_training_runs(
    labelled_df: DataFrame, documents_per_language: int, max_runs: int, seed: int
) -> pa.Table:
    """Sample runs of words with their ``lang``, in a random order that is independent of partitioning."""
    labelled_df = filter_not_null(labelled_df, "lang").select(
        "lang", sanitised_text().alias("text")
    )
    with_counts_df = labelled_df.join(
        materialize(repartition_for_write(labelled_df.groupBy("lang").count())), "lang"
    )
    sampled_df = with_counts_df.filter(
        deterministic_uniform(seed, "text") * col("count") <= documents_per_language
    )
    runs = sampled_df.select(
        "lang",
        explode(regexp_extract_all("text", lit(_WORD_RUN_PATTERN), 0)).alias("run"),
    )
    runs = runs.filter(col("run").rlike(r"\p{L}")).distinct()
    return (
        runs.orderBy(deterministic_uniform(seed, "run"), "lang")
        .limit(max_runs)
        .toArrow()
    )


def train_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 500,
    max_runs: int = 8000,
    steps: int = 30,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    About ``documents_per_language`` documents are sampled per language, and at most ``max_runs`` runs of up to
    12 words are collected to the driver. If the sample is empty, the model predicts ``und`` for every text.
    """
    runs = _sample_training_runs(labelled_df, documents_per_language, max_runs, seed)
    if not runs.num_rows:
        return LanguageModel([], [], np.zeros((0, 0)), np.zeros((0, 0)))
    languages, run_labels = np.unique(runs["lang"].to_numpy(), return_inverse=True)
    forms, form_ids, _, offsets = _extract_word_forms(runs["run"].combine_chunks())
    labels = np.repeat(run_labels, np.diff(offsets))
    lexicons = [
        forms.filter(
            np.bincount(form_ids[labels == label], minlength=len(forms))
            >= _MIN_LEXICON_COUNT
        )
        for label in range(len(languages))
    ]
    lengths = np.diff(offsets[:-1:_RUNS_PER_CHAIN], append=len(form_ids))
    shape = (len(languages), _LEXICONS + len(languages))
    weights, transitions = crf.fit(
        _extract_features(forms, lexicons), form_ids, labels, lengths, shape, steps
    )
    return LanguageModel(list(languages), lexicons, weights, transitions)


def identify_languages(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns unchanged, plus ``lang_pred``, ``score`` and ``segments``, for each document.

    Predictions use only the text. ``score`` is the expected fraction of words in ``lang_pred``, with ties broken
    alphabetically by language. ``segments`` lists single-language spans by 0-based word position. Text that is null
    or has no letters yields ``und`` with score 0. An output column replaces a passthrough column with the same name.
    Empty input yields an empty result.
    """
    return map_texts(docs, model.label, _PREDICTION_SCHEMA, carry)
