"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

Gaps between sorted random values are geometrically distributed, so each takes about log2(mean gap) + 1.5 bits.
All remainders are stored before all quotients so that encoding and decoding can be vectorised with NumPy.
"""

import math

import numpy as np


def _remainder_bits(count: int, universe: int) -> int:
    return max(round(math.log2(math.log(2) * universe / max(count, 1))), 0)


def encode(sorted_values: np.ndarray, universe: int) -> bytes:
    """Encode ascending integers in the range ``[0, universe)``."""
    width = _remainder_bits(len(sorted_values), universe)
    gaps = np.diff(sorted_values, prepend=0)
    remainders = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    quotients = gaps >> width
    unary = np.zeros(quotients.sum() + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    return np.packbits(np.concatenate([remainders.ravel(), unary])).tobytes()


def decode(encoded: bytes, count: int, universe: int) -> np.ndarray:
    width = _remainder_bits(count, universe)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)
