"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array with ``offsets``."""

import numpy as np
import pyarrow as pa

from tallyfolio.llm.corpus import WHITESPACE

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# The class of each byte value: 0 for whitespace, 1 for anything else.
WORD_BYTE_CLASSES = np.array(
    [chr(byte) not in WHITESPACE for byte in range(256)], dtype=np.uint8
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_view(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_byte_runs(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of bytes in the same nonzero class. Runs never cross text boundaries."""
    classes = byte_classes.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    in_run = classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_run)
    return starts, np.flatnonzero(is_boundary[1:] & in_run) + 1 - starts


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace and return the dictionary-encoded words and per-text word offsets."""
    data, offsets = byte_view(texts)
    starts, lengths = _find_byte_runs(data, offsets, WORD_BYTE_CLASSES)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(data[WORD_BYTE_CLASSES.view(bool).take(data)]),
    ]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def hash_words(
    texts: pa.Array, byte_classes: np.ndarray = WORD_BYTE_CLASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, computed in 8-byte chunks, and the per-text word offsets."""
    data, offsets = byte_view(texts)
    starts, lengths = _find_byte_runs(data, offsets, byte_classes)
    windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    chunk_counts = (lengths + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + (
        concat_ranges(0, chunk_counts) << 3
    )
    remaining_bytes = (np.repeat(starts + lengths, chunk_counts) - chunk_starts).view(
        np.uint64
    )
    excess_bits = (
        np.uint64(8) - np.minimum(remaining_bytes, np.uint64(8))
    ) << np.uint64(3)
    hashes = mix64((windows[chunk_starts] << excess_bits) + mix64(remaining_bytes))
    return segment_sums(hashes, lengths_to_offsets(chunk_counts)), np.searchsorted(
        starts, offsets
    )


class IntHashTable:
    """A linear-probing hash table from distinct non-negative integers to integers, with vectorised lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._values = np.full(1 << self._bits, missing, np.int32)
        self._dict: dict[int, int] | None = None
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def _taken_by_another(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys.take(slots)
        return (stored_keys != keys) & (stored_keys >= 0)

    def get(self, keys: np.ndarray) -> np.ndarray:
        flat_keys = keys.ravel()
        slots = self._home(flat_keys)
        collisions = np.flatnonzero(self._taken_by_another(slots, flat_keys))
        while len(collisions):
            slots[collisions] = self._next(slots[collisions])
            collisions = collisions[
                self._taken_by_another(slots[collisions], flat_keys[collisions])
            ]
        return self._values.take(slots).reshape(keys.shape)

    def as_dict(self) -> dict[int, int]:
        """Return a dict for scalar lookups. It is built lazily so that it isn't serialised with every task."""
        if self._dict is None:
            occupied = self._keys >= 0
            self._dict = dict(
                zip(self._keys[occupied].tolist(), self._values[occupied].tolist())
            )
        return self._dict
