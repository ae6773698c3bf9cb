"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most ``2 r`` bits if and only if some variant is within ``r`` bits of both. Each distinct
fingerprint is therefore expanded to all variants in its Hamming ball, and fingerprints that share a variant are linked.

Variants are partitioned by *cell*, a bucket id computed by XOR-folding their 64 bits down to a few. Flipping one bit of
a fingerprint flips one bit of its cell, so a ball spans few cells. All its variants in a cell are shuffled as a single
row and expanded by the receiving task: about 100 rows instead of 2,081 for a radius of two.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sirenlake import settings
from sirenlake.llm.arrays import concat_ranges, run_starts
from sirenlake.llm.corpus import unpack_columns, pack_columns
from sirenlake.llm.tasks import map_texts, rebatch_by_key
from sirenlake.operators.components import connected_components
from sirenlake.operators.skew import join_large_lookup
from sirenlake.sources.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_VARIANTS_PER_BATCH = 1 << 18
_CELLS_PER_TASK = 8


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingle hashes.

    Shingles are lowercased (ASCII only) and weighted by frequency. A text with fewer than ``shingle_words`` words is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    bit_votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(bit_votes > 0), signed=True)


def with_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus a ``fingerprint`` column with each text's :func:`simhash`."""

    def compute_fingerprints(texts: pa.BinaryArray) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    return map_texts(docs, compute_fingerprints, "fingerprint bigint", keep)


class _HammingBall:
    """Bit masks that flip at most ``radius`` bits, grouped by the XOR offset (``moves``) they apply to a cell id."""

    def __init__(self, radius: int, cell_bits: int):
        self.cell_bits = cell_bits
        bit_flips = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(64), count)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
        )
        folded = np.bitwise_xor.reduce(
            [masks >> shift for shift in range(0, 64, cell_bits)]
        ) % (1 << cell_bits)
        order = np.argsort(folded)
        self.masks = masks[order]
        self.moves, self.starts, self.sizes = np.unique(
            folded[order], return_index=True, return_counts=True
        )

    def cell(self, fingerprint: Column) -> Column:
        """XOR-fold a fingerprint into its cell id."""
        folded = fingerprint
        for shift in range(self.cell_bits, 64, self.cell_bits):
            folded = folded.bitwiseXOR(shiftrightunsigned(fingerprint, shift))
        return folded.bitwiseAND(lit((1 << self.cell_bits) - 1).cast("bigint"))


def _find_colliding_pairs(
    fingerprints: np.ndarray, variants: np.ndarray, max_distance: int
) -> np.ndarray:
    """Pair fingerprints that share a variant with the one closest to that variant, if within ``max_distance``.

    Any two fingerprints within ``max_distance`` share a variant for which both pass this check. The resulting star
    graphs therefore give the same connected components as all pairs, without a quadratic number of edges.
    """
    order = np.argsort(variants)
    matches = np.flatnonzero(np.diff(variants[order]) == 0)
    collisions = order[np.union1d(matches, matches + 1)]
    fingerprints = fingerprints[collisions]
    variants = variants[collisions]
    distance_order = np.lexsort(
        (fingerprints, np.bitwise_count(fingerprints ^ variants), variants)
    )
    fingerprints = fingerprints[distance_order]
    group_starts = run_starts(variants[distance_order])
    centers = np.repeat(
        fingerprints[group_starts], np.diff(group_starts, append=len(fingerprints))
    )
    is_edge = (centers != fingerprints) & (
        np.bitwise_count(centers ^ fingerprints) <= max_distance
    )
    return np.unique(np.sort([centers[is_edge], fingerprints[is_edge]], axis=0), axis=1)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``src``, ``dst``) between fingerprints within a Hamming distance of ``max_distance``.

    Not every such pair is returned, but all are connected transitively. Fingerprints are deduplicated first, and the
    number of cells scales with the corpus to keep the cell size roughly constant.
    """
    spark = fingerprints.sparkSession
    distinct, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct(), rows=F.count("*")
    )
    radius = math.ceil(max_distance / 2)
    n_partitions = settings.get_shuffle_partitions(spark)
    n_variants = metrics["rows"] * sum(
        math.comb(64, count) for count in range(radius + 1)
    )
    ball = _HammingBall(
        radius,
        max(
            n_variants // _VARIANTS_PER_BATCH, n_partitions * _CELLS_PER_TASK
        ).bit_length(),
    )
    masks = ball.masks
    starts = ball.starts
    sizes = ball.sizes

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(
            batches,
            "cell",
            lambda rows: sizes[rows["move"].to_numpy()],
            _VARIANTS_PER_BATCH,
        ):
            mask_groups = batch["move"].to_numpy()
            sources = np.repeat(
                batch["fingerprint"].to_numpy().view(np.uint64), sizes[mask_groups]
            )
            pairs = _find_colliding_pairs(
                sources,
                sources ^ masks[concat_ranges(starts[mask_groups], sizes[mask_groups])],
                max_distance,
            )
            yield pa.record_batch(
                [endpoints.view(np.int64) for endpoints in pairs], ["src", "dst"]
            )

    offsets = lit(ball.moves.astype(np.int64))
    # Repartition first: the fingerprints fit in a few small files, but each explodes into about 100 rows.
    repartitioned = distinct.repartition(n_partitions, "fingerprint")
    exploded = repartitioned.select(
        "fingerprint", posexplode(offsets).alias("move", "offset")
    ).select(
        "fingerprint",
        "move",
        ball.cell(col("fingerprint")).bitwiseXOR(col("offset")).alias("cell"),
    )
    return (
        exploded.repartition(n_partitions, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "src bigint, dst bigint")
    )


def _component_ids(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``component_id``."""
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct.join(components, "fingerprint"))
    canonical_ids = members.groupBy("component").agg(
        F.min("first_id").alias("leader_id")
    )
    labelled = join_large_lookup(members.drop("first_id"), canonical_ids, ["component"])
    return distinct.join(labelled, "fingerprint", "left").select(
        "fingerprint", coalesce("leader_id", "first_id").alias("component_id")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts with no words share fingerprint 0 and
    form one group. Rows with null ids are included, but ``component_id`` is null only if all ids in the group are null.
    """
    fingerprinted = materialize(with_fingerprints(docs, shingle_words, keep=["doc_id"]))
    labelled = join_large_lookup(
        fingerprinted,
        materialize(_component_ids(fingerprinted, max_distance)),
        ["fingerprint"],
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each :func:`group_near_duplicates` group.

    Ties between different texts with the same id are broken deterministically by hash. Exact duplicates keep one row.
    """
    key_columns = {"doc": xxhash64("doc_id"), "digest": xxhash64("text")}
    keyed = docs.select("doc_id", "text").withColumns(key_columns)
    fingerprinted = materialize(
        with_fingerprints(keyed, shingle_words, keep=["doc_id", *key_columns])
    )
    components = connected_components(
        build_fingerprint_edges(fingerprinted, max_distance)
    )
    canonical_keys = materialize(
        fingerprinted.groupBy(col("fingerprint").alias("node"))
        .agg(
            F.min(struct(col("doc_id").isNull(), "doc_id", *key_columns)).alias("first")
        )
        .join(components, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(F.min("first").alias("first"))
        .select("first.doc", "first.digest")
    )
    distinct_rows = pack_columns(docs, **key_columns).dropDuplicates(list(key_columns))
    return unpack_columns(
        distinct_rows.join(canonical_keys, list(key_columns), "left_semi")
    )
