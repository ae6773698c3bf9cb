"""Distributed write, list, read and copy operations on files with caller-defined names.

Spark's writers generate their own file names, and its readers skip empty files and list folders on a single machine.
Here each task uses PyArrow to open the objects named in its rows, so a store can be a local folder or a location on
HDFS, S3, GCS or Azure. Objects are written atomically, and tasks hold at most one buffer of an object in memory.
"""

import gzip
import os
import re
import shutil
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import reduce
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_url_decode,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirenlake import settings
from sirenlake.operators.skew import build_hot_key_filter, get_task_count
from sirenlake.sources.filesystem import ScratchFolder, get_uri_parts
from sirenlake.sources.workspace import materialize, materialize_with_metrics

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1024 * 1024

# The placeholder for an empty key, and the separator and chunk length used to split a long key into nested folders.
_EMPTY, _CONTINUED, _NAME_LENGTH = "=", "+/+", 200


def name_of(key: str) -> str:
    """Percent-encode a key as an object name. A leading dot or underscore is encoded too, as it would hide the file."""
    encoded = re.sub(
        r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote(key, safe="")
    )
    return _CONTINUED.join(map("".join, batched(encoded, _NAME_LENGTH))) or _EMPTY


def as_name(key: Column | str) -> Column:
    """Encode a key column as object names, using the same rules as :func:`name_of`."""
    name = url_encode(key)
    for form_encoded, percent_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        name = replace(name, lit(form_encoded), lit(percent_encoded))
    rules = (
        (r"\A\.", "%2E"),
        (r"\A_", "%5F"),
        (r"\A\z", _EMPTY),
        (rf"\G.{{{_NAME_LENGTH}}}(?=.)", f"$0{_CONTINUED}"),
    )
    for pattern, replacement in rules:
        name = regexp_replace(name, pattern, replacement)
    return name


def parse_object_keys(name: Column, count: int) -> Column:
    """Decode an object name into ``count`` keys, all but the last being folders. Undecodable parts are kept as is."""

    def decode_key(part: Column) -> Column:
        key = try_url_decode(replace(part, lit("+"), lit("%2B")))
        return when(part == _EMPTY, "").otherwise(coalesce(key, part))

    return transform(split(replace(name, lit(_CONTINUED)), "/", count), decode_key)


class ObjectLayout(NamedTuple):
    """An object's serialization format: the bytes before, between and after its items, and whether it is gzipped."""

    opening: bytes = b""
    separator: bytes = b""
    closing: bytes = b""
    gzipped: bool = False

    def pack(self, content: bytes) -> bytes:
        """Compress the content if the layout is gzipped. Concatenated gzip members form a valid gzip file."""
        return (
            gzip.compress(content, compresslevel=3, mtime=0)
            if self.gzipped and content
            else content
        )


class _TaskFileSystem:
    """Executor-side access to a store's files."""

    def __init__(self, uri: str):
        self.system, self.root = FileSystem.from_uri(uri)

    def open(self, name: str) -> pa.NativeFile:
        return self.system.open_input_file(f"{self.root}/{name}")

    def rename(self, name: str, new_name: str) -> None:
        self.system.create_dir(f"{self.root}/{new_name}".rpartition("/")[0])
        self.system.move(f"{self.root}/{name}", f"{self.root}/{new_name}")

    @contextmanager
    def create(self, name: str, staging_folder: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a staging file, which is renamed to ``name`` on success."""
        staging_file = f"{staging_folder}/{uuid4().hex}"
        with self.system.open_output_stream(
            f"{self.root}/{staging_file}", compression=None
        ) as stream:
            yield stream
        self.rename(staging_file, name)

    def expand(self, name: str) -> Iterator[FileInfo]:
        """Yield a folder's direct children, or the named file itself. Entries without a size still need expanding.

        On a local disk each size costs a stat call, so folders yield only names and leave the sizes to other tasks.
        """
        path = f"{self.root}/{name}".rstrip("/")
        if not isinstance(self.system, LocalFileSystem):
            yield from self.system.get_file_info(
                FileSelector(path, allow_not_found=True)
            )
        elif (info := self.system.get_file_info(path)).is_file and name:
            yield info
        elif info.type == FileType.Directory or not name:
            with suppress(FileNotFoundError), os.scandir(path) as entries:
                yield from (FileInfo(entry.path) for entry in entries)

    def digest(self, name: str) -> bytes:
        digest = sha256()
        with self.open(name) as stream:
            while chunk := stream.read(_BUFFER_BYTES):
                digest.update(chunk)
        return digest.digest()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _run(rows: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches. It must yield dicts in which only ``content`` may be large."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in work(batches):
            buffer.append(row)
            buffered_bytes += _NAME_LENGTH + len(row.get("content", ""))
            if buffered_bytes > _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def _iter_item_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], list[bytes]]]:
    """Yield ``((name, piece), items)`` for each run of rows with the same name in each sorted batch."""
    for batch in batches:
        names = pc.run_end_encode(batch["name"])
        run_ends = names.run_ends.to_pylist()
        for name, start, stop in zip(
            names.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield (name, batch["piece"][start].as_py()), batch["item"][
                start:stop
            ].to_pylist()


def _find_next_split_offset(stream: pa.NativeFile, offset: int, marker: bytes) -> int:
    """Return the first split point at or after ``offset``: the start or end of the file, or the start of a marker."""
    while 0 < offset < stream.size():
        marker_index = stream.read_at(
            min(_BUFFER_BYTES + len(marker), stream.size() - offset), offset
        ).find(marker)
        if marker_index >= 0:
            return offset + marker_index
        offset += _BUFFER_BYTES
    return min(offset, stream.size())


class ObjectStore:
    """The files under a location. As in Spark, names starting with ``.`` or ``_`` are treated as hidden."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        scheme, authority, path = get_uri_parts(spark, location)
        self._uri = f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}{quote(path)}"

    def listing(self) -> DataFrame:
        """Return a snapshot of the ``name``, ``size_bytes`` and ``stored_at`` (in UTC) of every object.

        The store is listed breadth-first, and the entries of each level are repartitioned across tasks.
        """
        uri = self._uri
        schema = "name string, size_bytes bigint, stored_at timestamp_ntz"

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            fs = _TaskFileSystem(uri)
            for row in _iter_rows(batches):
                for info in fs.expand(row["name"]):
                    if not info.base_name.startswith((".", "_")):
                        name = info.path.removeprefix(f"{fs.root}/")
                        yield {
                            "name": name,
                            "size_bytes": info.size,
                            "stored_at": (info.mtime_ns or 0) // 1000,
                        }

        is_pending = col("size_bytes").isNull()
        levels = []
        pending_df = self.spark.range(1, numPartitions=1).select(lit("").alias("name"))
        while True:
            level_df, metrics = materialize_with_metrics(
                _run(pending_df, list_entries, schema), pending=count_if(is_pending)
            )
            levels.append(level_df.where(~is_pending))
            if not metrics["pending"]:
                return reduce(DataFrame.unionByName, levels)
            num_tasks = min(
                metrics["pending"], self.spark.sparkContext.defaultParallelism
            )
            pending_df = (
                level_df.where(is_pending).select("name").repartition(num_tasks)
            )

    def write(
        self,
        df: DataFrame,
        layout: ObjectLayout = ObjectLayout(),
        order: Sequence[str] = (),
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Write one object per ``name`` with its ``item`` values sorted by ``order``, overwriting any existing object.

        An object with too many items for one task is range-partitioned, serialized and compressed in parallel, and
        the pieces are then concatenated. Detecting these hot keys takes an extra pass, unless ``counts`` provides
        the ``count`` of each ``name``. Returns the ``name``, ``n_items`` and ``size_bytes`` of each object.
        """
        num_tasks = get_task_count(df)
        is_hot_key = build_hot_key_filter(df, ["name"], counts=counts)
        sort_keys = ["name", *order]
        with self._drafts() as staging_folder:
            regular_df = (
                df if is_hot_key is None else df.where(~is_hot_key)
            ).repartition(num_tasks, "name")
            written_df = self._write_runs(
                regular_df.sortWithinPartitions(*sort_keys),
                layout,
                staging_folder,
                as_pieces=False,
            )
            written_df = written_df.drop("piece", "file")
            if is_hot_key is not None:
                hot_df = (
                    df.where(is_hot_key)
                    .repartitionByRange(num_tasks, *sort_keys)
                    .sortWithinPartitions(*sort_keys)
                )
                pieces_df = materialize(
                    self._write_runs(hot_df, layout, staging_folder, as_pieces=True)
                )
                written_df = written_df.unionByName(
                    self._join(
                        pieces_df.repartition(num_tasks, "name"), layout, staging_folder
                    )
                )
            return materialize(written_df)

    def read(
        self, objects_df: DataFrame, split_marker: bytes | None = None
    ) -> DataFrame:
        """Read the objects given by ``name`` and ``size_bytes`` into a new ``content`` column.

        With ``split_marker``, large objects are split before the marker and read in parallel as numbered ``segment``s.
        """
        uri = self._uri
        segment_bytes = settings.get_max_segment_bytes(self.spark)

        def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            fs = _TaskFileSystem(uri)
            for row in _iter_rows(batches):
                with fs.open(row["name"]) as stream:
                    raw_start = row["segment"] * segment_bytes
                    raw_stop = (
                        stream.size() if row["is_last"] else raw_start + segment_bytes
                    )
                    start, stop = (
                        _find_next_split_offset(stream, offset, split_marker)
                        for offset in (raw_start, raw_stop)
                    )
                    if start < stop or not row["segment"]:
                        yield row | {
                            "size_bytes": stream.size(),
                            "content": stream.read_at(stop - start, start),
                        }

        last_segment = (
            floor(col("size_bytes") / segment_bytes)
            if split_marker
            else lit(0).cast("bigint")
        )
        segments_df = objects_df.withColumn(
            "segment", explode(sequence(lit(0), last_segment))
        )
        partitioned_df = segments_df.repartition(
            get_task_count(objects_df), "name", "segment"
        )
        partitioned_df = partitioned_df.withColumn(
            "is_last", col("segment") == last_segment
        )
        return _run(
            partitioned_df,
            read_segments,
            f"{segments_df.schema.toDDL()}, content binary",
        )

    def copy_from(self, source: "ObjectStore", objects_df: DataFrame) -> None:
        """Copy the objects whose ``name`` is in ``objects_df`` from ``source``, failing on a checksum mismatch."""
        uri, source_uri = self._uri, source._uri

        def copy_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            target_fs = _TaskFileSystem(uri)
            source_fs = _TaskFileSystem(source_uri)
            for row in _iter_rows(batches):
                name = row["name"]
                staging_file = f"{staging_folder}/{uuid4().hex}"
                with source_fs.open(name) as source_stream, target_fs.create(
                    staging_file, staging_folder
                ) as stream:
                    shutil.copyfileobj(source_stream, stream, _BUFFER_BYTES)
                if target_fs.digest(staging_file) != source_fs.digest(name):
                    raise OSError(f"the copy of {name} differs from its source")
                target_fs.rename(staging_file, name)
                yield row

        with self._drafts() as staging_folder:
            _run(
                objects_df.select("name").repartition(
                    get_task_count(objects_df), "name"
                ),
                copy_objects,
                "name string",
            ).count()

    @contextmanager
    def _drafts(self) -> Iterator[str]:
        """Yield the name of a new, hidden staging folder in the store."""
        with ScratchFolder(self.spark, self.location, prefix="_drafts") as folder:
            yield folder.rpartition("/")[2]

    def _write_runs(
        self,
        sorted_df: DataFrame,
        layout: ObjectLayout,
        staging_folder: str,
        as_pieces: bool,
    ) -> DataFrame:
        """Write each partition's rows for a name as a full object, or as a staged piece with no opening or closing."""
        uri = self._uri
        opening, closing = (b"", b"") if as_pieces else (layout.opening, layout.closing)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            fs = _TaskFileSystem(uri)
            for (name, piece), item_groups in groupby(
                _iter_item_groups(batches), itemgetter(0)
            ):
                file = f"{staging_folder}/{uuid4().hex}" if as_pieces else name
                n_items = 0
                with fs.create(file, staging_folder) as stream:
                    for _, items in item_groups:
                        prefix = layout.separator if n_items else opening
                        stream.write(layout.pack(prefix + layout.separator.join(items)))
                        n_items += len(items)
                    stream.write(layout.pack(closing))
                    size = stream.tell()
                yield {
                    "name": name,
                    "n_items": n_items,
                    "size_bytes": size,
                    "piece": piece,
                    "file": file,
                }

        items_df = sorted_df.select(
            "name", spark_partition_id().alias("piece"), col("item").cast("binary")
        )
        return _run(
            items_df,
            write_partition,
            "name string, n_items bigint, size_bytes bigint, piece int, file string",
        )

    def _join(
        self, pieces_df: DataFrame, layout: ObjectLayout, staging_folder: str
    ) -> DataFrame:
        uri = self._uri

        def concatenate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            fs = _TaskFileSystem(uri)
            for row in _iter_rows(batches):
                with fs.create(row["name"], staging_folder) as stream:
                    for index, piece in enumerate(row["pieces"]):
                        stream.write(
                            layout.pack(layout.separator if index else layout.opening)
                        )
                        with fs.open(piece["file"]) as piece_stream:
                            shutil.copyfileobj(piece_stream, stream, _BUFFER_BYTES)
                    stream.write(layout.pack(layout.closing))
                    size = stream.tell()
                yield row | {"size_bytes": size}

        # The collected list is bounded: an object has at most one piece per task.
        sorted_pieces = sort_array(collect_list(struct("piece", "file"))).alias(
            "pieces"
        )
        objects_df = pieces_df.groupBy("name").agg(
            F.sum("n_items").alias("n_items"), sorted_pieces
        )
        return _run(
            objects_df,
            concatenate_pieces,
            "name string, n_items bigint, size_bytes bigint",
        )
