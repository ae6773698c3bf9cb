"""Suffix-array deduplication: remove every substring of a minimum length that occurs more than once in a corpus.

A *window* is the ``min_length`` bytes starting at a given offset in a text. The corpus is too large for one suffix
array, so windows are sharded by *anchor* (minimizer): the minimum hash of their fixed-length substrings. Equal windows
therefore land in the same shard. Adjacent windows usually share an anchor and are shuffled as one *segment* of text.

1. Count anchors without shuffling any text. Windows whose anchor occurs only once are unique.
2. Extract the remaining segments and deduplicate them, recording the occurrence count in ``copies``.
3. Re-split the segments of skewed anchors, which exceed the shard size limit, using longer anchors.
4. Apply the Burrows-Wheeler transform to each shard and count windows by interval expansion (:mod:`sirenlake.llm.bwt`).

Only the *unique* windows are joined back to the documents. Each has a single source, so no join on passage content is
needed, however many documents share a passage. Hashes only partition the windows; equality is checked on the bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sirenlake import settings
from sirenlake.llm.arrays import flatten_bytes, concat_ranges, run_starts
from sirenlake.llm.bwt import SEPARATOR, count_occurrences
from sirenlake.llm.corpus import unpack_columns, pack_columns, text_or_empty
from sirenlake.llm.tasks import slice_batches, rebatch_by_key
from sirenlake.operators.skew import LookupTable
from sirenlake.sources.workspace import materialize

MIN_LENGTH = 200
MAX_SHARD_BYTES = 256 * 1024

# Rows with the same id and text share a key. This is safe because none of their windows is unique.
_DOCUMENT_KEYS = ["doc", "digest"]
_WINDOWS_SCHEMA = "doc bigint, digest bigint, start int, stop int"

_MAX_SEGMENT_WINDOWS = 1024
_WINDOWS_IN_CACHE = 15_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _doubling_shifts(target_width: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself so each element covers ``target_width`` positions."""
    width = 1
    while width < target_width:
        shift = min(width, target_width - width)
        yield shift
        width += shift


def _rolling_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each offset."""
    hashes = content.astype(np.uint64)
    for shift in _doubling_shifts(length):
        hashes = hashes[:-shift] * _HASH_MULTIPLIER + hashes[shift:]
        hashes ^= hashes >> np.uint64(29)
    return hashes * _HASH_MULTIPLIER


def _find_anchor_runs(
    content: np.ndarray, min_length: int, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows that share an anchor, plus the anchor repeats.

    An anchor covers ``min_length - slack`` bytes. A repeat marks a window after which the anchor slides out of range
    but stays the minimum because it occurs again. There is a repeat between any two equal windows in a run.
    """
    starts, anchors, anchor_repeats = (
        [np.empty(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
    )
    for offset in range(0, len(content) - min_length + 1, _WINDOWS_IN_CACHE):
        min_hashes = hashes = _rolling_hashes(
            content[offset : offset + _WINDOWS_IN_CACHE + min_length],
            min_length - slack,
        )
        for shift in _doubling_shifts(slack + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        changes = run_starts(min_hashes)
        starts.append(offset + changes)
        anchors.append(min_hashes[changes])
        anchor_repeats.append(
            offset + np.flatnonzero(hashes[: len(min_hashes) - 1] == min_hashes[1:])
        )
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)
    changes = run_starts(anchors)
    return starts[changes], anchors[changes], np.concatenate(anchor_repeats)


def _segment_batch(
    passages: pa.RecordBatch, min_length: int, slack: int, with_content: bool
) -> pa.RecordBatch:
    content, offsets = flatten_bytes(passages["content"])
    run_offsets, anchors, anchor_repeats = _find_anchor_runs(content, min_length, slack)
    window_stops = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_offsets, offsets, window_stops]))
    starts = concat_ranges(
        boundaries[:-1],
        -(-np.diff(boundaries) // _MAX_SEGMENT_WINDOWS),
        _MAX_SEGMENT_WINDOWS,
    )
    stops = np.append(starts[1:], boundaries[-1])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = np.flatnonzero(starts < window_stops[rows])
    rows, starts, stops = rows[in_bounds], starts[in_bounds], stops[in_bounds]

    shifts = passages["start"].to_numpy()[rows] - offsets[rows]
    columns = {name: passages[name].take(rows) for name in _DOCUMENT_KEYS} | {
        "start": pa.array(starts + shifts, pa.int32()),
        "stop": pa.array(stops + shifts, pa.int32()),
        "anchor": anchors[np.searchsorted(run_offsets, starts, side="right") - 1],
    }
    if not with_content:
        return pa.record_batch(
            columns
            | {
                "echoes": np.searchsorted(anchor_repeats, stops)
                > np.searchsorted(anchor_repeats, starts)
            }
        )
    raw_bytes = content.tobytes()
    bounds = zip(starts.tolist(), (stops + min_length - 1).tolist())
    segments = pa.array([raw_bytes[start:stop] for start, stop in bounds], pa.binary())
    return pa.record_batch(
        columns | {"copies": passages["copies"].take(rows), "content": segments}
    )


def _split_into_segments(
    passages: DataFrame, min_length: int, slack: int, with_content: bool
) -> DataFrame:
    """Split document passages, with columns ``content``, ``start`` and ``copies``, into segments.

    Each segment has an ``anchor`` and a window range from ``start`` to ``stop``. It also has ``content`` and ``copies``
    if ``with_content`` is set, and otherwise ``echoes``, which flags an anchor repeat within the segment.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _segment_batch(batch, min_length, slack, with_content)
            for batch in slice_batches(batches, "content")
        )

    schema = f"{_WINDOWS_SCHEMA}, anchor bigint, " + (
        "copies bigint, content binary" if with_content else "echoes boolean"
    )
    return passages.select(*_DOCUMENT_KEYS, "start", "copies", "content").mapInArrow(
        segment_batches, schema
    )


def _origin_columns() -> list[Column]:
    """Return aggregates for a segment's source location. They are only meaningful for single-segment groups."""
    return [F.min(name).alias(name) for name in (*_DOCUMENT_KEYS, "start", "stop")]


def _deduplicate_segments(
    passages: DataFrame, min_length: int, slack: int, max_shard_bytes: int
) -> DataFrame:
    """Return the distinct segments of the passages, re-splitting skewed anchors that exceed ``max_shard_bytes``."""
    non_skewed_parts = []
    while True:
        segments = _split_into_segments(passages, min_length, slack, with_content=True)
        distinct = materialize(
            segments.groupBy("anchor", "content").agg(
                F.sum("copies").alias("copies"), *_origin_columns()
            )
        )
        sizes = distinct.groupBy("anchor").agg(
            F.sum(col("stop") - col("start") + min_length).alias("bytes")
        )
        skewed_anchors = LookupTable(
            sizes.filter(col("bytes") > max_shard_bytes).select("anchor"), ["anchor"]
        )
        # With zero slack an anchor covers a whole window, so it cannot be split further.
        if skewed_anchors.is_empty or not slack:
            return reduce(DataFrame.unionByName, non_skewed_parts, distinct)
        non_skewed_parts.append(skewed_anchors.join(distinct, "left_anti"))
        passages = skewed_anchors.join(distinct, "left_semi")
        slack = slack // 3


def _find_unique_windows(
    min_length: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that occur exactly once. Input segments must be sorted by anchor."""
    for shard in rebatch_by_key(
        batches,
        "anchor",
        lambda batch: np.diff(flatten_bytes(batch["content"])[1]),
        shard_bytes,
    ):
        content, offsets = flatten_bytes(shard["content"])
        symbols = np.insert(content.astype(np.uint16) + 1, offsets[1:], SEPARATOR)
        lengths = np.diff(offsets)
        segment_starts = offsets[:-1] + np.arange(len(shard))
        counts = count_occurrences(
            symbols, np.repeat(shard["copies"].to_numpy(), lengths + 1), min_length
        )

        windows = concat_ranges(segment_starts, lengths - min_length + 1)
        unique = windows[counts[windows] == 1]
        runs = run_starts(unique - np.arange(len(unique)))
        rows = np.searchsorted(segment_starts, unique[runs], side="right") - 1
        starts = shard["start"].to_numpy()[rows] + unique[runs] - segment_starts[rows]
        bounds = (
            pa.array(positions, pa.int32())
            for positions in (starts, starts + np.diff(runs, append=len(unique)))
        )
        yield pa.record_batch(
            [*(shard[name].take(rows) for name in _DOCUMENT_KEYS), *bounds],
            [*_DOCUMENT_KEYS, "start", "stop"],
        )


def _runs_to_boundaries(runs: DataFrame) -> DataFrame:
    return runs.select(*_DOCUMENT_KEYS, array("start", "stop").alias("edges"))


def _merge_boundaries(boundaries: DataFrame) -> DataFrame:
    """Collect each document's disjoint runs into alternating start and stop offsets, merging adjacent runs."""
    edges = col("edges")
    grouped = boundaries.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(flatten(collect_list("edges"))).alias("edges")
    )
    merged = F.filter(
        edges,
        lambda edge, i: ~(
            edge.eqNullSafe(get(edges, i - 1)) | edge.eqNullSafe(get(edges, i + 1))
        ),
    )
    return grouped.withColumn("edges", merged)


def _range_struct(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _slice_bytes(content: Column, start: Column, stop: Column) -> Column:
    return substring(content, start + 1, stop - start)


def _transform_ranges(
    content: Column, ranges: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(content, range)`` to each range. The content is bound once to avoid copying it per range."""
    return transform(
        array(content),
        lambda bound_content: transform(ranges, lambda span: func(bound_content, span)),
    )[0]


def _find_gaps(edges: Column, length: Column) -> Column:
    """Return the non-empty ranges between 0 and ``length`` not covered by the runs that ``edges`` delimits."""
    bounds = concat(
        array(lit(0)), coalesce(edges, array().cast("array<int>")), array(length)
    )
    gaps = zip_with(
        F.filter(bounds, lambda _, i: i % 2 == 0),
        F.filter(bounds, lambda _, i: i % 2 == 1),
        _range_struct,
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["stop"])


def _with_candidate_windows(
    texts: DataFrame, unique_runs: DataFrame, min_length: int
) -> DataFrame:
    """Add an ``open`` column with the runs of windows that are not known to be unique."""
    # Use a shuffle hash join to avoid sorting the texts.
    joined = texts.join(unique_runs.hint("shuffle_hash"), _DOCUMENT_KEYS, "left")
    return joined.withColumn(
        "open", _find_gaps(col("edges"), col("n_bytes") - min_length + 1)
    )


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Add a ``spans`` column with the maximal UTF-8 byte ranges (``start``, ``stop``) covered by repeated substrings.

    A substring is repeated if it has ``min_length`` bytes and also occurs at another offset in any text, including
    overlapping matches. All occurrences are marked, including the first, so duplicate rows are fully covered. Null,
    empty and shorter texts have no spans. ``max_shard_bytes`` limits task memory and does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    content = text_or_empty().cast("binary")
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(-1))
    doc_columns = {
        "doc": doc_id,
        "digest": xxhash64(content),
        "n_bytes": F.length(content),
    }
    texts = docs.select(
        *(column.alias(name) for name, column in doc_columns.items()),
        content.alias("content"),
    )
    texts = texts.withColumns({"start": lit(0), "copies": lit(1).cast("bigint")})
    slack = min_length * 2 // 3

    by_anchor = _split_into_segments(
        texts, min_length, slack, with_content=False
    ).groupBy("anchor")
    anchor_counts = by_anchor.agg(
        F.sum(1 + col("echoes").cast("int")).alias("sightings"), *_origin_columns()
    )
    unique_anchor_runs = materialize(
        _merge_boundaries(
            _runs_to_boundaries(anchor_counts.filter(col("sightings") == 1))
        )
    )

    def extract_passage(text: Column, run: Column) -> Column:
        passage = _slice_bytes(text, run["start"], run["stop"] + min_length - 1)
        return struct(run["start"].alias("start"), passage.alias("content"))

    candidate_passages = inline(
        _transform_ranges(col("content"), col("open"), extract_passage)
    )
    passages = _with_candidate_windows(texts, unique_anchor_runs, min_length).select(
        *_DOCUMENT_KEYS, "copies", candidate_passages
    )
    segments = _deduplicate_segments(passages, min_length, slack, max_shard_bytes)
    n_partitions = settings.get_shuffle_partitions(docs.sparkSession)
    shards = segments.repartition(n_partitions, "anchor").sortWithinPartitions("anchor")
    unique_windows = shards.mapInArrow(
        partial(_find_unique_windows, min_length, max(1, max_shard_bytes // 2)),
        _WINDOWS_SCHEMA,
    )
    unique_runs = materialize(
        _merge_boundaries(
            unique_anchor_runs.unionByName(_runs_to_boundaries(unique_windows))
        )
    )

    annotated = _with_candidate_windows(
        pack_columns(docs, **doc_columns), unique_runs, min_length
    )
    repeated_runs = col("open")

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(right["start"] >= left["stop"] + min_length, lit(True))

    first_runs = F.filter(
        repeated_runs, lambda run, i: has_gap(get(repeated_runs, i - 1), run)
    )
    last_runs = F.filter(
        repeated_runs, lambda run, i: has_gap(run, get(repeated_runs, i + 1))
    )
    spans = zip_with(
        first_runs,
        last_runs,
        lambda first, last: _range_struct(
            first["start"], last["stop"] + min_length - 1
        ),
    )
    return unpack_columns(annotated, spans=spans)


def bytes_outside_spans(spans: Column) -> Column:
    """Concatenate the bytes of the text that are not covered by any span."""
    content = text_or_empty().cast("binary")
    gaps = _find_gaps(
        flatten(transform(spans, lambda span: array(span["start"], span["stop"]))),
        F.length(content),
    )
    fragments = _transform_ranges(
        content, gaps, lambda text, gap: _slice_bytes(text, gap["start"], gap["stop"])
    )
    return array_join(fragments.cast("array<string>"), "").cast("binary")


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Run :func:`find_repeated_spans` and remove the spans from ``text``.

    A partially covered multi-byte character is removed entirely. Texts without spans, including nulls, are unchanged.
    """

    def find_char_boundary(text: Column, position: Column, step: int) -> Column:
        """Return the nearest UTF-8 character boundary in the direction of ``step``."""
        is_continuation = (
            substring(text, position + step * k + 1, 1).between(b"\x80", b"\xbf")
            for k in range(3)
        )
        return position + step * (
            array_position(array(*is_continuation, lit(False)), False) - 1
        ).cast("int")

    def align_span(text: Column, span: Column) -> Column:
        return _range_struct(
            find_char_boundary(text, span["start"], -1),
            find_char_boundary(text, span["stop"], 1),
        )

    aligned_spans = _transform_ranges(
        col("text").cast("binary"), col("spans"), align_span
    )
    cleaned_text = when(
        size("spans") > 0, bytes_outside_spans(aligned_spans).cast("string")
    ).otherwise(col("text"))
    return find_repeated_spans(docs, min_length, max_shard_bytes).withColumn(
        "text", cleaned_text
    )
