"""Count greedy WordPiece tokens in linear time, without materializing them.

The vocabulary is stored as a trie. On a mismatch, a failure link leads to the node for the suffix that remains after
popping the longest matching pieces, and each node stores how many pieces are popped. This avoids backtracking
(Song et al., "Fast WordPiece Tokenization", 2021). Traversal is vectorized over the distinct words of a batch.
"""

from collections import deque
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
import sentencepiece

from tallyfolio.llm.arrays import IntHashTable, byte_view, segment_sums, split_words
from tallyfolio.llm.batches import map_texts

# The trie roots for word-initial and continuation pieces, and the sentinel that ends every failure link chain.
_START, _CONTINUE, _NOWHERE = 0, 1, -1

# The sentinel symbol after a word's last byte. It has no edges, so it pops the remaining pieces.
_END_OF_WORD = 256
_SYMBOL_BITS = 9

# Vectorized traversal takes as many NumPy steps as the longest word needs, so words over this many bytes are
# processed individually.
_LONG_WORD_THRESHOLD = 128


class WordPieceCounter:
    """A token-counting automaton built from word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, vocabulary in (
            (_START, initial_pieces),
            (_CONTINUE, continuation_pieces),
        ):
            for piece in vocabulary:
                node = root
                for byte in piece.encode():
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        failure_links = [_NOWHERE] * len(children)
        pop_counts = [0] * len(children)
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = _CONTINUE, 1
                    continue
                fallback, pop_counts[node] = failure_links[parent], pop_counts[parent]
                while fallback != _NOWHERE and byte not in children[fallback]:
                    fallback, pop_counts[node] = (
                        failure_links[fallback],
                        pop_counts[node] + pop_counts[fallback],
                    )
                failure_links[node] = (
                    _NOWHERE if fallback == _NOWHERE else children[fallback][byte]
                )

        edges = [
            (node << _SYMBOL_BITS | byte, child)
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        ]
        self._edges = IntHashTable(
            *np.array(edges, np.int64).reshape(-1, 2).T, missing=_NOWHERE
        )
        self._links = np.array(failure_links, np.int64)
        self._pops = np.array(pop_counts, np.int32)

    @classmethod
    def from_vocabulary_file(cls, path: str, prefix: str = "##") -> "WordPieceCounter":
        """Load a vocabulary with one piece per line, where continuation pieces begin with ``prefix``."""
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        continuation_pieces = [
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(prefix)],
            continuation_pieces,
        )

    @classmethod
    def from_piece_model(cls, path: str, prefix: str = "▁") -> "WordPieceCounter":
        """Load the non-special pieces of a SentencePiece model.

        Pieces that begin with ``prefix``, and single-character pieces, can start a word.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        initial_pieces = [
            piece.removeprefix(prefix)
            for piece in pieces
            if piece.startswith(prefix) or len(piece) == 1
        ]
        return cls(
            initial_pieces, [piece for piece in pieces if not piece.startswith(prefix)]
        )

    def _walk_alone(self, word: bytes) -> int:
        edges = self._edges.as_dict()
        node = _START
        count = 0
        for symbol in (*word, _END_OF_WORD):
            while (child := edges.get(node << _SYMBOL_BITS | symbol)) is None:
                if node in (_CONTINUE, _NOWHERE):
                    return count if (node, symbol) == (_CONTINUE, _END_OF_WORD) else 0
                node, count = self._links.item(node), count + self._pops.item(node)
            node = child

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each word, or 0 if greedy matching cannot tokenize it."""
        data, offsets = byte_view(words)
        counts = np.zeros(len(words), np.int64)
        is_long = np.diff(offsets) > _LONG_WORD_THRESHOLD
        for index in np.flatnonzero(is_long):
            counts[index] = self._walk_alone(
                data[offsets[index] : offsets[index + 1]].tobytes()
            )

        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        active = np.flatnonzero(~is_long)
        position = offsets[active] + active
        node = np.full_like(active, _START)
        popped = np.zeros_like(active)
        while len(active):
            symbol = symbols.take(position)
            child = self._edges.get(node << _SYMBOL_BITS | symbol)
            mismatch = child == _NOWHERE
            popped += self._pops.take(node) * mismatch
            position += ~mismatch
            node = np.where(mismatch, self._links.take(node), child)
            done = (symbol == _END_OF_WORD) & (node == _CONTINUE)
            counts[active[done]] = popped[done]
            remaining = np.flatnonzero(~done & (node != _NOWHERE))
            active = active[remaining]
            position = position[remaining]
            node = node[remaining]
            popped = popped[remaining]
        return counts


def count_tokens(
    docs: DataFrame, counter: WordPieceCounter, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns unchanged, plus ``n_words``, ``n_tokens`` and ``n_unknown``, for each input row.

    Words are split on ASCII whitespace and have no length limit; a null text has no words. A word that cannot be
    tokenized counts as one unknown token. An output column replaces a ``carry`` column of the same name, and empty
    input gives empty output.
    """

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words, offsets = split_words(texts)
        piece_counts = counter.count(words.dictionary)[words.indices.to_numpy()]
        unknown_counts = segment_sums((piece_counts == 0).astype(np.int64), offsets)
        return [
            np.diff(offsets),
            segment_sums(piece_counts, offsets) + unknown_counts,
            unknown_counts,
        ]

    return map_texts(
        docs, count_batch, "n_words bigint, n_tokens bigint, n_unknown bigint", carry
    )
