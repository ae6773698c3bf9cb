"""Longest common prefix (LCP) arrays, computed from the Burrows-Wheeler transform (BWT) up to a threshold.

Suffixes that share a prefix form an interval of the suffix array, and the BWT gives the intervals of all one-symbol
left extensions of that prefix. Expanding intervals breadth-first therefore visits the boundaries between adjacent
suffixes in increasing LCP order (Beller, Gog, Ohlebusch and Schnattinger, 2013).
Any boundary still unvisited at the threshold has an LCP of at least the threshold.

A text is an array of symbols from 0 to 256. Symbol 0 terminates each string in the text and never matches.
"""

import numpy as np

from sirenlake.llm.arrays import concat_ranges, run_starts

SEPARATOR = 0

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(_SYMBOLS_PER_KEY, np.int64)])
    padded[:size] += 1
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]

    suffixes = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied):
        order = np.argsort(keys)
        sorted_suffixes = suffixes[tied] = suffixes[tied][order]
        group_starts = run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied))
        new_ranks = rank[sorted_suffixes] = np.repeat(
            tied[group_starts] + 1, group_sizes
        )
        still_tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        tied = tied[still_tied]
        keys = (
            new_ranks[still_tied] * (size + 1)
            + rank[sorted_suffixes[still_tied] + prefix_length]
        )
        prefix_length *= 2
    return suffixes


def bounded_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each BWT row with the previous row, capped at ``threshold``."""
    size = len(bwt)
    # BWT row ``psi[i]`` holds the first symbol of suffix ``i``; ``lf_mapping`` is the inverse permutation.
    psi = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[psi] = np.arange(size, dtype=np.int32)
    n_separators = np.count_nonzero(bwt == SEPARATOR)
    starts = np.union1d(run_starts(bwt[psi]), np.arange(n_separators))
    stops = np.append(starts[1:], size)

    # Previous and next row with the same symbol. Separators point to themselves, so they never extend an interval.
    prev_row = np.roll(psi, 1).astype(np.int32)
    next_row = np.roll(psi, -1).astype(np.int32)
    prev_row[starts], next_row[stops - 1] = -1, size
    prev_row[:n_separators] = next_row[:n_separators] = psi[:n_separators]
    prev_row = prev_row[lf_mapping]
    next_row = next_row[lf_mapping]

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[0] = 0
    for length in range(threshold):
        unvisited = lcp[stops] == threshold
        starts = starts[unvisited]
        stops = stops[unvisited]
        if not len(stops):
            break
        lcp[stops] = length
        # A symbol's first and last rows in an interval map to the bounds of the interval extended by that symbol.
        counts = stops - starts
        rows = concat_ranges(starts, counts)
        first_rows = rows.compress(prev_row[rows] < np.repeat(starts, counts))
        last_rows = rows.compress(next_row[rows] >= np.repeat(stops, counts))
        starts = np.sort(lf_mapping[first_rows])
        stops = np.sort(lf_mapping[last_rows]) + 1
    return lcp[:size]


def count_occurrences(
    symbols: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return the weighted occurrence count of the ``length``-symbol substring starting at each position."""
    suffixes = suffix_array(symbols)
    group_starts = np.flatnonzero(
        bounded_lcp_array(symbols[suffixes - 1], length) < length
    )
    totals = np.empty(len(symbols), np.int64)
    totals[suffixes] = np.repeat(
        np.add.reduceat(weights[suffixes], group_starts),
        np.diff(group_starts, append=len(symbols)),
    )
    return totals
