"""Shingle sets and one-permutation MinHash signatures for a batch of texts.

Signatures follow Li, Owen and Zhang, "One Permutation Hashing" (2012), with empty bins densified as in
Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfolio.llm.arrays import (
    GOLDEN_GAMMA,
    hash_words,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

_MAX_ROWS_PER_BAND = 16


def rows_per_band(similarity: float, num_bands: int, miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    band_sizes = range(1, _MAX_ROWS_PER_BAND + 1)
    valid_sizes = [
        rows
        for rows in band_sizes
        if math.pow(1 - similarity**rows, num_bands) <= miss_rate
    ]
    if not valid_sizes:
        raise ValueError(
            f"{num_bands} bands miss more than {miss_rate} of the pairs of similarity {similarity}"
        )
    return max(valid_sizes)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    word_hashes, word_offsets = hash_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)
    # Zero-pad between texts so that a short text's shingle doesn't include words from the next text.
    text_starts = word_offsets[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = word_hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[i : i + len(window_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(window_hashes[concat_ranges(text_starts, shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)

    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    np.not_equal(shingles[1:], shingles[:-1], out=is_first[1:-1])
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def probe_orders(num_bins: int) -> np.ndarray:
    """Build the densification probe table shared by all texts. Row ``t`` holds each bin's donor for attempt ``t``."""
    return np.argsort(
        mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(num_bins, num_bins),
        axis=0,
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Compute each set's minimum hash per bin. An empty bin copies the first non-empty bin in its probe order."""
    num_bins, sizes = len(probes), np.diff(offsets)
    flat_bins = lengths_to_segment_ids(sizes) * num_bins + (
        ((shingles >> np.uint64(32)) * np.uint64(num_bins)) >> np.uint64(32)
    ).view(np.int64)
    min_indices = np.flatnonzero(np.diff(flat_bins, prepend=-1))
    signatures = np.zeros(len(sizes) * num_bins, np.uint64)
    is_filled = np.zeros(len(sizes) * num_bins, bool)
    signatures[flat_bins[min_indices]], is_filled[flat_bins[min_indices]] = (
        shingles[min_indices],
        True,
    )

    empty_indices = np.flatnonzero(~is_filled & np.repeat(sizes > 0, num_bins))
    bin_ids = empty_indices % num_bins
    for probe in probes:
        if not len(empty_indices):
            break
        donor_indices = empty_indices - bin_ids + probe[bin_ids]
        found = is_filled[donor_indices]
        signatures[empty_indices[found]] = signatures[donor_indices[found]]
        empty_indices = empty_indices[~found]
        bin_ids = bin_ids[~found]
    return signatures.reshape(len(sizes), num_bins)


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket. Equal values in different bands map to different buckets."""
    num_signatures, num_bins = signatures.shape
    salted = mix64(signatures + np.arange(num_bins, dtype=np.uint64) * GOLDEN_GAMMA)
    return (
        salted.reshape(num_signatures, num_bands, num_bins // num_bands)
        .sum(axis=2, dtype=np.uint64)
        .view(np.int64)
    )
