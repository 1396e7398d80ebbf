"""Byte-level BPE encoding and decoding with a given rank table.

Texts are pre-tokenised into pieces, and each distinct piece in a batch is encoded once. Pieces are bucketed by
length into padded matrices, and each step merges the leftmost lowest-ranked pair in every row. Ranks are looked up
in a hash table keyed by token id pair. Finished rows and the freed column are dropped after each step.
"""

import base64
from collections.abc import Callable, Iterator, Mapping, Sequence
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyfolio.llm.arrays import (
    IntHashTable,
    byte_view,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tallyfolio.llm.batches import map_column, map_texts
from tallyfolio.llm.pieces import split_pieces

# A pre-tokeniser: takes texts and returns the bytes of all their pieces and the per-text piece offsets.
Splitter = Callable[[pa.Array], tuple[pa.BinaryArray, np.ndarray]]

# Matrix merging is quadratic in the width, so pieces longer than the largest width are merged with a heap.
_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)

_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """A BPE codec that uses ranks as token ids. The vocabulary must include all 256 bytes and has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], splitter: Splitter = split_pieces):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"The ranks lack the bytes {missing}")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._padding = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._padding)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = splitter
        merges = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self._merges = IntHashTable(
            *np.array(merges, np.int64).reshape(-1, 2).T, missing=_NO_MERGE
        )

    @classmethod
    def from_rank_file(
        cls, path: str, splitter: Splitter = split_pieces
    ) -> "BytePairCodec":
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, splitter
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get(left.astype(np.int64) << 32 | right)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply merges to each row until none remain. Rows are padded at both ends so every pair has two neighbours."""
        result = np.full_like(ids, self._padding)
        rows = np.arange(len(ids))
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            row_idx = np.arange(len(rows))
            width = ids.shape[1]
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[row_idx, merge_pos]
            can_merge = merged_ids != _NO_MERGE
            result[rows[~can_merge], :width] = ids[~can_merge]

            keep_mask = np.repeat(can_merge, width).reshape(-1, width)
            keep_mask[row_idx, merge_pos] = False
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = merged_ids[can_merge]
            ids = ids[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width - 2)
            row_idx = row_idx[: len(rows)]
            ids[row_idx, merge_pos] = merged_ids
            ranks[row_idx, merge_pos - 1] = self._rank(
                ids[row_idx, merge_pos - 1], merged_ids
            )
            ranks[row_idx, merge_pos] = self._rank(
                merged_ids, ids[row_idx, merge_pos + 1]
            )
        return result

    def _merge_long(self, byte_ids: np.ndarray) -> np.ndarray:
        """Apply merges to one long piece using a linked list and a min-heap of pairs keyed by rank and position."""
        merges = self._merges.as_dict()
        pad_id = self._padding
        ids = [pad_id, *byte_ids.tolist(), pad_id]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(left: int) -> int | None:
            return merges.get(ids[left] << 32 | ids[next_pos[left]])

        heap = sorted(
            (rank, left)
            for left in range(len(ids) - 1)
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_pos[left]
                ids[left], ids[right], next_pos[left], prev_pos[next_pos[right]] = (
                    rank,
                    pad_id,
                    next_pos[right],
                    left,
                )
                for pos in (prev_pos[left], left):
                    if (rank := get_pair_rank(pos)) is not None:
                        heapq.heappush(heap, (rank, pos))
        return np.array([token_id for token_id in ids if token_id != pad_id], np.int32)

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the piece indices, token counts and flattened token ids for each group of pieces."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        in_vocab_rows = np.flatnonzero(vocab_ids >= 0)
        yield in_vocab_rows, np.ones_like(in_vocab_rows), vocab_ids[in_vocab_rows]

        data, offsets = byte_view(pieces)
        byte_ids = self._byte_ids.take(data)
        lengths = np.diff(offsets)
        buckets = np.where(vocab_ids < 0, np.searchsorted(_WIDTHS, lengths), -1)
        for bucket, width in enumerate(_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            ids = np.full((len(rows), width + 2), self._padding, np.int32)
            ids[:, 1:-1][np.arange(width) < lengths[rows, None]] = byte_ids[
                concat_ranges(offsets[rows], lengths[rows])
            ]
            ids = self._merge_rows(ids)
            yield rows, (ids != self._padding).sum(axis=1), ids[ids != self._padding]
        for row in np.flatnonzero(buckets == len(_WIDTHS)):
            ids = self._merge_long(byte_ids[offsets[row] : offsets[row + 1]])
            yield np.array([row]), np.array([len(ids)]), ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, piece_offsets = self._split(texts)
        pieces = pieces.dictionary_encode()
        piece_idx, counts, ids = map(
            np.concatenate, zip(*self._encode_pieces(pieces.dictionary))
        )
        gather_idx = np.argsort(piece_idx)[pieces.indices.to_numpy()]
        offsets = lengths_to_offsets(counts[gather_idx])[piece_offsets]
        return list_array(
            ids[
                concat_ranges(
                    lengths_to_offsets(counts)[gather_idx], counts[gather_idx]
                )
            ],
            offsets,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self._padding))
        offsets = pa.array(
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=token_ids.is_null()), b""
        )


def encode(
    docs: DataFrame, codec: BytePairCodec, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenise each document, returning the ``carry`` columns unchanged and ``token_ids``.

    Null or empty text yields an empty list. An output column replaces a passthrough column with the same name.
    Empty input yields an empty result.
    """
    return map_texts(
        docs, lambda texts: [codec.encode(texts)], "token_ids array<int>", carry
    )


def decode(
    df: DataFrame, codec: BytePairCodec, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` to bytes, returning the ``carry`` columns and ``decoded``.

    ``decoded`` is null if ``token_ids`` is null or contains an unknown id.
    """
    return map_column(
        df, col("token_ids"), lambda ids: [codec.decode(ids)], "decoded binary", carry
    )


def round_trip(
    docs: DataFrame, codec: BytePairCodec, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in one pass, returning both results so callers can verify that encoding is lossless."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    return map_texts(
        docs, encode_and_decode, "token_ids array<int>, decoded binary", carry
    )
