"""Per-document metrics used to assess text quality."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sirenlake.llm.arrays import flatten_bytes, row_histograms, row_sums
from sirenlake.llm.tasks import DictionaryEncodedWords, map_texts, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

_UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))
# Non-ASCII characters are counted by their UTF-8 lead byte.
_LETTERS = _UPPERCASE + _UPPERCASE.lower() + bytes(range(0xC0, 0x100))
_WORD_CHARACTERS = b"".join(bytes(range(0x80)).split()) + bytes(range(0xC0, 0x100))
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class TextMetrics(NamedTuple):
    """Metric arrays with one entry per text. Characters are code points, and all non-ASCII ones count as letters."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_letters: np.ndarray
    n_capitals: np.ndarray
    n_lines: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def count_repeated_words(
    words: DictionaryEncodedWords, ngram_size: int = REPEAT_WORDS
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    text_indices = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + ngram_size <= words.offsets[text_indices + 1]
    )
    hashes = text_indices[starts]
    for shift in range(ngram_size):
        hashes = hashes * _HASH_MULTIPLIER + words.codes[starts + shift]
    order = np.argsort(hashes)
    candidates = starts[order[_has_adjacent_duplicate(hashes[np.newaxis, order])]]

    # Hashing only filters out n-grams that are definitely unique. Compare the rest word by word to rule out collisions.
    ngrams = np.array(
        [
            text_indices[candidates],
            *(words.codes[candidates + shift] for shift in range(ngram_size)),
        ]
    )
    order = np.lexsort(ngrams)
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        np.add.outer(
            candidates[order[_has_adjacent_duplicate(ngrams[:, order])]],
            np.arange(ngram_size),
        )
    ] = True
    return row_sums(is_repeated, words.offsets)


def _has_adjacent_duplicate(columns: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(columns.shape[1] + 1, bool)
    equals_previous[1:-1] = (columns[:, 1:] == columns[:, :-1]).all(axis=0)
    return equals_previous[1:] | equals_previous[:-1]


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def measure_texts(
    texts: pa.BinaryArray, words: DictionaryEncodedWords | None = None
) -> TextMetrics:
    """Compute metrics for UTF-8 texts. Blank lines are ignored; a line is a duplicate if it equals an earlier one."""
    words = words or split_words(texts)
    byte_counts = row_histograms(*flatten_bytes(texts), 256)
    n_lines, n_dup_lines = np.array(
        [_count_lines(text) for text in texts.to_pylist()]
    ).T

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return byte_counts[:, list(byte_values)].sum(axis=1)

    return TextMetrics(
        n_words=np.diff(words.offsets),
        word_chars=count_bytes(_WORD_CHARACTERS),
        n_symbols=count_bytes(SYMBOLS),
        n_letters=count_bytes(_LETTERS),
        n_capitals=count_bytes(_UPPERCASE),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=count_repeated_words(words),
    )


def with_text_metrics(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Return the ``keep`` columns plus the :class:`TextMetrics` fields. All metrics are 0 for null or empty text."""
    return map_texts(
        docs,
        measure_texts,
        ", ".join(f"{name} bigint" for name in TextMetrics._fields),
        keep,
    )
