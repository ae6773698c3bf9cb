"""Canonical, length-limited Huffman codes for token ids.

Each id sequence is encoded as a bit string, most significant bit first and padded to a byte boundary, with a
*checkpoint* (a bit offset) for every block of ids. Blocks are independent, so decoding is vectorized across
thousands of them, with one table lookup per id.
"""

from functools import cached_property

import numpy as np

from sirenlake.llm.arrays import lengths_to_offsets, concat_ranges, run_starts

# A codeword plus up to seven preceding bits in its first byte must fit in 32 bits.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    packages, is_leaf_by_level = counts[:0], []
    for _ in range(max_bits):
        items = np.concatenate([counts[used_ids], packages])
        order = np.argsort(items, kind="stable")
        is_leaf_by_level.append(order < len(used_ids))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(is_leaf_by_level):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths. Codewords are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_ids = block_ids
        self._width = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        self._ordered = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        # Each codeword gets one decoding table entry per full-width bit string that starts with it.
        self._shares = 1 << (self._width - self.lengths[self._ordered].astype(np.int64))

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword for each id, left-aligned in 64 bits."""
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._ordered] = lengths_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table from each full-width bit string to its first id, with the code length in the low five bits."""
        return np.repeat(
            self._ordered << 5 | self.lengths[self._ordered], self._shares
        ).astype(np.uint32)

    def block_counts(self, n_ids: np.ndarray) -> np.ndarray:
        """Return the number of blocks (and therefore checkpoints) for each sequence length in ``n_ids``."""
        return -(-n_ids // self.block_ids)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty id sequences. Return the packed bytes, each sequence's byte offset, and all checkpoints."""
        ids = ids.astype(np.intp)
        bit_lengths = self.lengths[ids]
        if not bit_lengths.all():
            raise ValueError("an id has no word in this code")
        bit_lengths[offsets[1:] - 1] += (
            -np.add.reduceat(bit_lengths, offsets[:-1], dtype=np.uint8) % 8
        )
        bit_offsets = lengths_to_offsets(bit_lengths)

        word_indices = bit_offsets[:-1] >> 6
        shifts = bit_offsets[:-1].view(np.uint64) & np.uint64(63)
        codewords = self._words[ids]
        first_in_word = run_starts(word_indices)
        last_in_word = np.append(first_in_word[1:], len(ids)) - 1
        packed = np.zeros(len(first_in_word) + 1, np.uint64)
        packed[:-1] = np.bitwise_or.reduceat(codewords >> shifts, first_in_word)
        # Only the last codeword that starts in a 64-bit word can overflow into the next word.
        packed[1:] |= (
            codewords[last_in_word]
            << (np.uint64(63) - shifts[last_in_word])
            << np.uint64(1)
        )

        n_blocks = self.block_counts(np.diff(offsets))
        starts = bit_offsets[offsets]
        checkpoints = bit_offsets[
            concat_ranges(offsets[:-1], n_blocks, self.block_ids)
        ] - np.repeat(starts[:-1], n_blocks)
        return packed.astype(">u8").view(np.uint8), starts >> 3, checkpoints

    def decode_blocks(
        self, content: np.ndarray, bit_offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts[i]`` ids from the block at each ``bit_offsets[i]`` and return them concatenated."""
        n_steps = int(counts.max(initial=0))
        # Short blocks harmlessly decode past their end, which avoids a bounds check at every step.
        padded = np.concatenate([content, np.zeros(4 * n_steps + 4, np.uint8)])
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        entries = np.empty((n_steps, len(counts)), np.uint32)
        bit_offsets = bit_offsets.astype(np.int64)
        for entry in entries:
            window = (
                lookahead[bit_offsets >> 3]
                << (bit_offsets & 7).astype(np.uint32)
                >> np.uint32(32 - self._width)
            )
            bit_offsets += self._table.take(window, out=entry, mode="clip") & 31
        return (entries.T[np.arange(n_steps) < counts[:, None]] >> 5).view(np.int32)

    def decode(
        self,
        content: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        n_ids: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of :meth:`encode`, given the number of ids in each sequence."""
        n_blocks = self.block_counts(n_ids)
        remaining = np.repeat(n_ids, n_blocks) - concat_ranges(
            np.zeros_like(n_blocks), n_blocks, self.block_ids
        )
        bit_offsets = np.repeat(offsets[:-1] * 8, n_blocks) + checkpoints
        return self.decode_blocks(
            content, bit_offsets, np.minimum(remaining, self.block_ids)
        )
