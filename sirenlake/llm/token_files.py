"""Read and write a tokenized corpus as Huffman-coded files, sorted by ascending ``doc_id``.

    <folder>/shards/part-*.parquet   consecutive document ranges; Parquet is only used as an uncompressed container
    <folder>/manifest.json           Huffman code lengths, block size and the starting token offset of each shard

Each shard row holds one document: ``shard``, ``doc_id``, its token ``offset`` within the shard, ``n_tokens``,
``checkpoints`` and the encoded ``bits`` (see :mod:`sirenlake.llm.huffman`). The manifest is written last, so a missing
manifest indicates an incomplete write.
"""

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from sirenlake import settings
from sirenlake.llm.arrays import (
    binary_rows,
    flatten_bytes,
    flatten_lists,
    list_rows,
    lengths_to_offsets,
    concat_ranges,
)
from sirenlake.llm.huffman import HuffmanCode, code_lengths
from sirenlake.llm.tasks import WorkerSingleton, map_columns, map_texts, slice_batches
from sirenlake.llm.word_cache import CachingTokenizer
from sirenlake.sources import filesystem
from sirenlake.sources.workspace import SHUFFLE_CLEANUP_CONF, materialize, scratch_scope

_SHARD_SCHEMA = "shard int, doc_id bigint, offset bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"


def _count_ids(tokenized: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. At most one row per id is collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_shards(
    tokenized: DataFrame, id_type: np.dtype, codec: WorkerSingleton
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_batches(batches, "ids"):
            content, offsets = flatten_bytes(batch["ids"])
            offsets //= id_type.itemsize
            n_tokens = np.diff(offsets)
            bits, bit_offsets, checkpoints = codec.get().encode(
                content.view(id_type), offsets
            )
            yield pa.record_batch(
                {
                    "shard": batch["shard"],
                    "doc_id": batch["doc_id"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": n_tokens,
                    "checkpoints": list_rows(
                        checkpoints,
                        lengths_to_offsets(codec.get().block_counts(n_tokens)),
                    ),
                    "bits": binary_rows(bits, bit_offsets),
                }
            )
            tokens_written += offsets[-1]

    # Break ties by file row index: it lets duplicate rows span range partitions and is stable across task retries.
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("ids"), "place"]
    indexed = tokenized.withColumn("place", col("_metadata.row_index"))
    sorted_docs = indexed.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sharded = sorted_docs.select(
        spark_partition_id().alias("shard"), col("doc_id").cast("bigint"), "ids"
    )
    return sharded.mapInArrow(encode_partition, _SHARD_SCHEMA)


class TokenFiles:
    """Reader and writer for a directory of token files on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._shards = f"{folder}/shards"
        self._manifest = f"{folder}/manifest.json"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str | Path,
        end_id: int,
        max_code_bits: int = 20,
        block_size: int = 256,
    ) -> None:
        """Tokenize each text without adding special tokens, append ``end_id``, and write the ids to a new directory.

        Null or empty text yields only ``end_id``. Null ``doc_id`` values sort last, and ties are ordered deterministically.
        """
        tokenizer = WorkerSingleton(
            self.spark,
            CachingTokenizer,
            Path(tokenizer_path).read_text("utf-8"),
            end_id,
        )
        id_type = tokenizer.get().id_type
        vocab_size = tokenizer.get().n_ids
        with scratch_scope(), settings.overridden(self.spark, SHUFFLE_CLEANUP_CONF):
            tokenized = map_texts(
                docs,
                lambda texts: [tokenizer.get().tokenize(texts)],
                "ids binary",
                ["doc_id"],
            )
            tokenized = materialize(tokenized, compression="zstd")
            lengths = code_lengths(
                _count_ids(tokenized, id_type, vocab_size), max_code_bits
            )
            shards = _encode_shards(
                tokenized,
                id_type,
                WorkerSingleton(self.spark, HuffmanCode, lengths, block_size),
            )
            writer = filesystem.writer(shards).option(
                "parquet.enable.dictionary", False
            )
            writer.parquet(self._shards, compression="none")

        shard_sizes = dict(self._scan().groupBy("shard").sum("n_tokens").collect())
        shard_starts = lengths_to_offsets(
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0) + 1)
            ]
        )
        manifest = {
            "block_ids": block_size,
            "shard_starts": shard_starts.tolist(),
            "code_lengths": lengths.tolist(),
        }
        filesystem.publish_text(self.spark, self._manifest, json.dumps(manifest))

    def read(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` per document, where ``start`` is the global token offset of ``ids``.

        If a token range is given, return only the ids in that range and decode only the blocks that contain them.
        """
        return self._decoded(start, stop, list_rows, "array<int>")

    def read_packed(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Like :meth:`read`, but pack the ids as little-endian 32-bit integers that a training loop can memory-map."""
        return self._decoded(start, stop, binary_rows, "binary")

    def _decoded(
        self, start: int, stop: int | None, build_rows: Callable, ids_type: str
    ) -> DataFrame:
        manifest = json.loads(filesystem.read_text(self.spark, self._manifest))
        block_size = manifest["block_ids"]
        shard_starts = np.array(manifest["shard_starts"], np.int64)
        stop = int(shard_starts[-1]) if stop is None else stop
        codec = WorkerSingleton(
            self.spark, HuffmanCode, manifest["code_lengths"], block_size
        )

        def decode_batch(
            bits: pa.BinaryArray,
            checkpoints: pa.ListArray,
            n_discard: pa.Array,
            n_read: pa.Array,
        ) -> list:
            n_discard = n_discard.to_numpy()
            n_read = n_read.to_numpy()
            ids = codec.get().decode(
                *flatten_bytes(bits), flatten_lists(checkpoints)[0], n_discard + n_read
            )
            ids = np.delete(
                ids,
                concat_ranges(lengths_to_offsets(n_discard + n_read)[:-1], n_discard),
            )
            return [build_rows(ids, lengths_to_offsets(n_read))]

        doc_start = lit(shard_starts)[col("shard")] + col("offset")
        read_offset = greatest(start - doc_start, lit(0))
        n_discard = read_offset % block_size
        n_read = least(stop - doc_start, "n_tokens") - read_offset
        blocks = F.slice(
            "checkpoints",
            floor(read_offset / block_size) + 1,
            ceil((n_discard + n_read) / block_size),
        )
        first_shard, last_shard = (
            np.searchsorted(shard_starts, [start, stop], side="right") - 1
        ).tolist()
        docs = self._scan().filter(
            col("shard").between(first_shard, last_shard) & (n_read > 0)
        )
        inputs = [col("bits"), blocks, n_discard, n_read]
        keep = ["doc_id", "start"]
        return map_columns(
            docs.withColumn("start", doc_start + read_offset),
            inputs,
            decode_batch,
            f"ids {ids_type}",
            keep,
        )

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(self._shards)
