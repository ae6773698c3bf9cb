"""Helpers for running Python over documents in bounded memory: batch slicing, bounded caches and per-worker state."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sirenlake.llm.arrays import flatten_bytes, lengths_to_offsets, run_starts
from sirenlake.llm.corpus import text_or_empty

# Target slice size and fixed overhead per row, both in bytes or list elements.
_SLICE_SIZE = 2 * 1024 * 1024
_ROW_OVERHEAD = 256

# A key of this length and its value use about as much memory as the overhead of one cache entry.
_CACHE_ENTRY_LENGTH = 16


class BoundedCache(dict):
    """Memoization cache that is cleared when it reaches ``limit`` entries.

    Long keys count as multiple entries, because in languages written without spaces a word can be a whole paragraph.
    """

    __slots__ = ("_compute", "_limit", "_load")

    def __init__(self, func: Callable[[Any], Any], limit: int):
        self._compute = func
        self._limit = limit
        self._load = 0

    def __missing__(self, key: str | bytes | tuple) -> Any:
        if self._load >= self._limit:
            self.clear()
            self._load = 0
        value = self[key] = self._compute(key)
        self._load += 1 + len(key) // _CACHE_ENTRY_LENGTH
        return value


class WorkerSingleton:
    """An object initialized lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, creating it on first use."""
        state = self._slot.value
        if "built" not in state:
            # Caches from an earlier job's instance have reference cycles and would otherwise stay in memory.
            gc.collect()
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch: text ``i`` is ``distinct[k] for k in codes[offsets[i]:offsets[i + 1]]``."""

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.BinaryArray) -> DictionaryEncodedWords:
    """Split texts into words and dictionary-encode them, so Python processes each distinct word only once."""
    word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
    encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    # Leading or trailing whitespace produces empty words, which must be dropped.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index(b"").as_py())
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return DictionaryEncodedWords(
        distinct,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``_SLICE_SIZE``, measured on a binary or list column."""
    for batch in batches:
        values = batch.column(column)
        sizes = np.diff(
            flatten_bytes(values)[1]
            if pa.types.is_binary(values.type)
            else values.offsets.to_numpy()
        )
        starts = run_starts(
            lengths_to_offsets(sizes + _ROW_OVERHEAD)[:-1] // _SLICE_SIZE
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``key`` into batches of about ``target_size``, never splitting a key across batches."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_starts = run_starts(rows[key].to_numpy())
        starts = key_starts[
            run_starts(
                lengths_to_offsets(get_row_sizes(rows))[key_starts] // target_size
            )
        ]
        for start, stop in pairwise(starts):
            yield rows.slice(start, stop - start)
        pending = rows.slice(starts[-1])
    if pending is not None:
        yield pending


def map_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Iterable],
    result_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``func`` to ``inputs`` as Arrow arrays and add the columns it returns, declared by ``result_ddl``.

    Batches are sliced by the size of the first input, so it should be the largest. ``keep`` lists the existing columns
    to pass through (default: all). Spark cannot prune them automatically, so set it to avoid copying unneeded text.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_fields = [
        f
        for f in df.schema
        if f.name.lower() not in result_schema.names
        and (keep is None or f.name in keep)
    ]
    schema = StructType([*passthrough_fields, *result_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, len(passthrough_fields)):
            results = zip(
                func(*batch.columns[len(passthrough_fields) :]),
                arrow_types,
                strict=True,
            )
            columns = [
                *batch.columns[: len(passthrough_fields)],
                *(pa.array(values, dtype) for values, dtype in results),
            ]
            yield pa.record_batch(columns, schema.names)

    passthrough_columns = [
        col(f"`{field.name.replace('`', '``')}`") for field in passthrough_fields
    ]
    aliased_columns = (
        column.alias(f"_{i}")
        for i, column in enumerate([*passthrough_columns, *inputs])
    )
    return df.select(*aliased_columns).mapInArrow(process_batches, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.BinaryArray], Iterable],
    result_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply :func:`map_columns` to the ``text`` column as UTF-8 bytes."""
    return map_columns(docs, [text_or_empty().cast("binary")], func, result_ddl, keep)
