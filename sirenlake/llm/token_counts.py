"""Count WordPiece tokens in a single pass over the bytes, without materializing the tokens.

Greedy longest-match tokenization normally rescans the rest of a word after every piece. Here the vocabulary is a
trie in which each node also stores how to handle a mismatch: the number of pieces to pop from the matched prefix,
and a failure link to the node for the remaining suffix (Song et al., "Fast WordPiece Tokenization").
"""

from collections import deque
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sirenlake.llm.arrays import row_sums
from sirenlake.llm.tasks import BoundedCache, WorkerSingleton, map_texts, split_words
from sirenlake.llm.vocabularies import CONTINUATION_PREFIX

# Trie roots for word-initial and continuation pieces, and the sentinel for a node with no failure link.
_OPENING, _CONTINUING, _STUCK = 0, 1, -1

_WORD_CACHE_SIZE = 500_000


class LongestMatchCounter:
    """WordPiece token counter backed by a vocabulary trie with failure links and failure pop counts."""

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure = [_STUCK] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link(terminal_nodes)
        self._counts = BoundedCache(self.count_pieces, _WORD_CACHE_SIZE)

    def count_pieces(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if longest-match-first cannot tokenize it."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, count = _OPENING, 0
        for byte in word:
            while (child := children[node].get(byte)) is None:
                count += pop_counts[node]
                if (node := failure_links[node]) == _STUCK:
                    return 0
            node = child
        while node != _CONTINUING:
            count += pop_counts[node]
            if (node := failure_links[node]) == _STUCK:
                return 0
        return count

    def count_texts(
        self, texts: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of words, tokens and unknown words in each text."""
        words = split_words(texts)
        piece_counts = np.fromiter(
            map(self._counts.__getitem__, words.distinct), np.int64
        )[words.codes]
        n_unknown = row_sums(piece_counts == 0, words.offsets)
        return (
            np.diff(words.offsets),
            row_sums(piece_counts, words.offsets) + n_unknown,
            n_unknown,
        )

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUING if is_continuation else _OPENING
        for byte in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ).encode():
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Build the failure links breadth-first, since a link always points to a shallower node."""
        queue = deque([_OPENING, _CONTINUING])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _CONTINUING, 1
                    continue
                fallback = self._failure[parent]
                pop_count = self._popped[parent]
                while fallback != _STUCK and byte not in self._children[fallback]:
                    fallback, pop_count = (
                        self._failure[fallback],
                        pop_count + self._popped[fallback],
                    )
                if fallback != _STUCK:
                    self._failure[node], self._popped[node] = (
                        self._children[fallback][byte],
                        pop_count,
                    )


def count_tokens(
    docs: DataFrame, vocabulary: Sequence[str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_words``, ``n_tokens`` and ``n_unknown``.

    Words are split on ASCII whitespace, with no normalization or length limit. A word that cannot be tokenized counts
    as a single unknown token. All counts are 0 for null or empty text. No shuffle is required.
    """
    counter = WorkerSingleton(docs.sparkSession, LongestMatchCounter, list(vocabulary))
    result_ddl = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return map_texts(
        docs, lambda texts: counter.get().count_texts(texts), result_ddl, keep
    )
