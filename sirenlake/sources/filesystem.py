"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from contextlib import AbstractContextManager, closing
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from sirenlake import settings


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_uri_parts(spark: SparkSession, location: str) -> tuple[str, str, str]:
    """Return the scheme, authority and absolute path of a location as resolved by Spark."""
    fs, path = _resolve_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = _resolve_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def make_folders(spark: SparkSession, *folders: str) -> None:
    """Create each folder if it does not already exist."""
    for folder in folders:
        fs, path = _resolve_path(spark, folder)
        fs.mkdirs(path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    fs, path = _resolve_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` rather than overwrite an existing file."""
    fs, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"another writer has created {location}")


def move(spark: SparkSession, location: str, new_location: str) -> None:
    """Move a file or folder to a path that must not exist. The move is atomic on file systems with native rename."""
    fs, source = _resolve_path(spark, location)
    _, target = _resolve_path(spark, new_location)
    if fs.exists(target) or not (
        fs.mkdirs(target.getParent()) and fs.rename(source, target)
    ):
        raise OSError(f"could not move {location} to {new_location}")


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return ``rows.write`` configured to skip the ``.crc`` checksum files that Hadoop creates for ``file:`` paths."""
    raw_fs_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": True,
    }
    return rows.write.options(**raw_fs_options)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism at a few tasks per core, instead of one task per folder."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return settings.overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


class ScratchFolder:
    """A temporary folder with a unique, random name. These are the only paths that this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "scratch"):
        self.location = f"{parent}/{prefix}-{uuid4().hex}"
        self._system, self._path = _resolve_path(spark, self.location)

    def __enter__(self) -> str:
        self._system.mkdirs(self._path)
        return self.location

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits. The folder must already exist."""
        self._system.deleteOnExit(self._path)
