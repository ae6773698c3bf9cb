"""Read and write call files: text files, usually gzipped, with a skipped first line followed by one call per line.

Delivery order is determined by the numbers in each file name, compared numerically from left to right with no length
limit, so both ``calls-17.csv`` and ``calls-2022-10-05-3.csv`` are supported. Ties, including names without numbers,
are broken by the numbers in the path and then lexicographically. ``file_id`` is the concatenated digits of the file
name, or null if they do not form a valid bigint.
"""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit

from sirenlake import settings
from sirenlake.operators.skew import estimate_input_bytes, join_lookup, get_task_count
from sirenlake.sources.filesystem import batched_listing, escape_glob, get_uri_parts
from sirenlake.sources.objects import ObjectLayout, ObjectStore

FILES_PER_BATCH = 10_000

_GZIPPED_LINES = ObjectLayout(separator=b"\n", closing=b"\n", gzipped=True)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_METADATA_SCHEMA = "file string, file_id bigint, delivery string"

# With the default open cost of 4 MB per file, Spark packs the largest of many small gzip files into a single task.
FILE_PACKING_CONF = {"spark.sql.files.openCostInBytes": "64k"}


def _make_path_parser(spark: SparkSession, folder: str):
    """Return an executor-side function that parses paths under a folder into ``file``, ``file_id`` and ``delivery``.

    ``file`` is the path relative to the folder, and ``delivery`` is a string sort key for delivery order.
    """
    root = f"{get_uri_parts(spark, folder)[2]}/"

    def encode_sort_key(number: int) -> str:
        num_digits = len(str(abs(number)))
        return (
            f"{500 + num_digits}{number}"
            if number >= 0
            else f"{500 - num_digits}{10**num_digits + number:0{num_digits}}"
        )

    def parse_path(path: str) -> tuple[str, int | None, str]:
        file = path.partition(root)[2] or path.rpartition("/")[2]
        parent, _, name = re.sub(r"\.(bz2|lz4)\Z", "", file).rpartition("/")
        name_numbers, parent_numbers = (
            re.findall("(?:(?<==)-)?[0-9]+", text) for text in (name, parent)
        )
        id_match = re.fullmatch("-?[0-9]+", "".join(name_numbers) or "0")
        file_id = (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        )
        sort_keys = (
            "".join(encode_sort_key(int(n)) for n in numbers)
            for numbers in (name_numbers, parent_numbers)
        )
        return file, file_id, " ".join([*sort_keys, file])

    def parse_paths(paths: list[str]) -> pa.RecordBatch:
        metadata_type = pa.struct(
            {"file": pa.string(), "file_id": pa.int64(), "delivery": pa.string()}
        )
        return pa.RecordBatch.from_struct_array(
            pa.array(list(map(parse_path, paths)), metadata_type)
        )

    return parse_paths


def write_call_files(
    lines: DataFrame, folder: str, subfolders: Sequence[str] = ()
) -> None:
    """Write stored lines (``file_id``, ``line_no``, ``line``) as one gzip file per ``file_id``, regardless of size.

    The files are added to ``folder``. ``subfolders`` lists partition columns, which must be constant within a file.
    """
    path_parts = (
        concat(lit(f"{column}="), col(column).cast("string"))
        for column in (*subfolders, "file_id")
    )
    object_name = concat(concat_ws("/", *path_parts), lit(".csv.gz"))
    items_df = lines.select(
        object_name.alias("name"), "line_no", col("line").alias("item")
    )
    ObjectStore(lines.sparkSession, folder).write(
        items_df, _GZIPPED_LINES, order=["line_no"]
    )


def list_call_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file``, ``file_id``, ``delivery`` and ``path`` for every file under a folder, without opening it."""
    parse_paths = _make_path_parser(spark, folder)

    def add_file_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            parse_paths(batch["path"].to_pylist()).append_column("path", batch["path"])
            for batch in batches
        )

    with batched_listing(spark):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
    return files_df.select("path").mapInArrow(
        add_file_metadata, f"{_FILE_METADATA_SCHEMA}, path string"
    )


def watch_call_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``folder`` and ``path`` of files arriving in a folder, for use with :func:`read_call_files`."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    # The default maxFileAge of one week would skip late-arriving files with an old modification time.
    files_df = reader.load(
        folder,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )
    return files_df.select(lit(folder).alias("folder"), "path")


def _number_lines_within_blocks(text_df: DataFrame, folder: str) -> DataFrame:
    """Assign line numbers in scan order, restarting at 1 for each ``block`` (file split) that a task reads."""
    parse_paths = _make_path_parser(text_df.sparkSession, folder)

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_block, last_line_no = None, 0
        for batch in filter(len, batches):
            file_starts = pc.run_end_encode(batch["file_path"]).run_ends.to_numpy()[:-1]
            starts = np.union1d(
                file_starts, np.flatnonzero(np.diff(batch["block"], prepend=-1))
            )
            sizes, blocks = (
                np.diff(starts, append=len(batch)),
                batch.drop_columns("line").take(starts).to_pylist(),
            )
            line_no = np.arange(1, len(batch) + 1) - np.repeat(starts, sizes)
            line_no[: sizes[0]] += last_line_no if blocks[0] == last_block else 0
            last_block, last_line_no = blocks[-1], line_no[-1]
            metadata = parse_paths([unquote(block["file_path"]) for block in blocks])
            lines = metadata.take(
                np.repeat(np.arange(len(blocks)), sizes)
            ).append_column("line_no", pa.array(line_no))
            yield lines.append_column("line", batch["line"]).append_column(
                "block", batch["block"]
            )

    block_start = col("_metadata.file_block_start").alias("block")
    lines = text_df.select(
        "_metadata.file_path", block_start, col("value").alias("line")
    )
    return lines.mapInArrow(
        add_line_numbers,
        f"{_FILE_METADATA_SCHEMA}, line_no bigint, line string, block bigint",
    )


def _number_lines_across_blocks(lines: DataFrame) -> DataFrame:
    """Convert per-block line numbers to per-file line numbers. Requires an extra pass to count each block's lines."""
    offset = F.sum("count").over(Window.partitionBy("file").orderBy("block")) - col(
        "count"
    )
    offsets_df = (
        lines.groupBy("file", "block")
        .count()
        .select("file", "block", offset.alias("before"))
    )
    return join_lookup(lines, offsets_df, ["file", "block"]).withColumn(
        "line_no", col("line_no") + col("before")
    )


def read_call_files(
    spark: SparkSession, folder: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from a single file, all files under a folder, or the subset listed in ``paths``.

    The columns are ``file``, ``file_id``, ``delivery``, ``line_no``, ``line`` and ``is_first``. Each gzip file is read
    and numbered in one pass by a single task. Lines from large gzip files are then repartitioned for parallel parsing.
    """
    with batched_listing(spark):
        text_df = spark.read.text(
            [escape_glob(path) for path in paths or [folder]], recursiveFileLookup=True
        )
    is_gzip = col("_metadata.file_name").endswith(".gz")
    max_bytes = settings.get_max_segment_bytes(spark)
    is_large = col("_metadata.file_size") > max_bytes
    columns = ["file", "file_id", "delivery", "line_no", "line"]

    lines = _number_lines_within_blocks(
        text_df.filter(is_gzip & ~is_large), folder
    ).select(*columns)
    if estimate_input_bytes(text_df) > max_bytes:
        large_gzip_df = _number_lines_within_blocks(
            text_df.filter(is_gzip & is_large), folder
        ).select(*columns)
        lines = lines.unionByName(
            large_gzip_df.repartition(get_task_count(text_df), "file", "line_no")
        )
    if not all(path.endswith(".gz") for path in text_df.inputFiles()):
        splittable_df = _number_lines_across_blocks(
            _number_lines_within_blocks(text_df.filter(~is_gzip), folder)
        )
        lines = lines.unionByName(splittable_df.select(*columns))
    return lines.withColumn("is_first", col("line_no") == 1)


def mark_first_lines(lines: DataFrame) -> DataFrame:
    """Add an ``is_first`` flag to stored lines, true for the lowest ``line_no`` of each file."""
    starts_df = lines.groupBy("file_id").agg(F.min("line_no").alias("first_line_no"))
    flagged_df = join_lookup(lines, starts_df, ["file_id"]).withColumn(
        "is_first", col("line_no") == col("first_line_no")
    )
    return flagged_df.drop("first_line_no")
