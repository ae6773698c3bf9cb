"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored in one flat array."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values starting at ``starts[i]``, spaced by ``step``."""
    offsets = lengths_to_offsets(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def flatten_bytes(rows: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and the row offsets into it."""
    _, offsets, content = rows.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(rows) + 1, 4 * rows.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_rows(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from ``content`` and element (not byte) offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.array(offsets * content.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into its items and row offsets. Null rows are treated as empty."""
    return rows.flatten().to_numpy(), lengths_to_offsets(
        rows.value_lengths().fill_null(0).to_numpy()
    )


def list_rows(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from items and row offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def row_sums(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer items in each row."""
    return np.diff(lengths_to_offsets(items)[offsets])


def row_histograms(items: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Count the occurrences of each value in ``range(n_bins)`` per row."""
    return np.array(
        [
            np.bincount(items[start:stop], minlength=n_bins)
            for start, stop in pairwise(offsets.tolist())
        ]
    )
