"""Vectorized pre-tokenization: split a batch of texts into the pieces that byte-level BPE encodes independently.

Piece boundaries match ``SPLIT_PATTERN`` and are found by comparing each character with its neighbours. Letters and
numbers are classified using Arrow's Unicode tables.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfolio.llm.arrays import byte_view

# Pre-tokenization regex for the 50,000-token rank files: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class. Arrow treats separators 0x1C-0x1F as whitespace, but Unicode doesn't."""
    counts = np.bincount(code_points)
    unique_code_points = np.flatnonzero(counts)
    characters = pa.array(map(chr, unique_code_points), pa.string())
    class_masks = [
        np.asarray(predicate(characters))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    ]
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[unique_code_points] = np.select(
        class_masks, [_LETTER, _NUMBER, _SPACE], _SIGN
    )
    class_lookup[0x1C:0x20] = _SIGN
    return class_lookup.take(code_points)


def _find_piece_boundaries(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a piece, with an extra entry for the end of the last text."""
    char_classes = _classify_code_points(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    is_piece_start = is_text_boundary.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run unless it ends the text. If it is a space, it prefixes the next piece.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & is_piece_start[1:-1] & ~is_text_boundary[1:-1]
    )
    is_piece_start[last_whitespace], is_piece_start[last_whitespace + 1] = (
        True,
        code_points[last_whitespace] != ord(" "),
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[code_points[matches + i] == letter]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_piece_start


def split_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pieces of all texts as a zero-copy view of their bytes, and the offsets of each text's pieces."""
    data, offsets = byte_view(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    character_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    piece_starts = character_starts[
        _find_piece_boundaries(code_points, character_starts.searchsorted(offsets))
    ]
    buffers = [None, pa.py_buffer(piece_starts.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(piece_starts) - 1, buffers
    ), piece_starts.searchsorted(offsets)
