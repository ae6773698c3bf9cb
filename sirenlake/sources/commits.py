"""Atomic output replacement using a commit log.

Overwriting a folder in place leaves partial output if a job fails. Every write therefore goes to a new
folder under ``data/``, and a small versioned file under ``commits/`` then lists the active folders.
Nothing is overwritten or deleted, so concurrent readers are unaffected. An output supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from sirenlake.sources import filesystem

# Maps folder names under ``data/`` to their sizes in bytes, oldest first.
Parts = dict[str, int]


class Batch(NamedTuple):
    """A writer ID and batch number for idempotent writes. Numbers up to the last committed one are skipped."""

    writer: str
    number: int


class Commit(NamedTuple):
    """A snapshot of an output at ``version``: its data folders, each writer's last batch, and its table name."""

    version: int
    parts: Parts
    batches: dict[str, int]
    name: str | None = None


class VersionedOutput:
    """An output location whose contents are defined by its latest commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._known = Commit(0, {}, {})

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._head().version

    def last_batch(self, writer: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        return self._head().batches.get(writer, -1)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self.last_batch(batch.writer)

    def mark(self, batch: Batch) -> None:
        """Commit a batch without changing the data."""
        head = self._head()
        self._commit(head, head.parts, batch)

    def unused_paths(self) -> list[str]:
        """Return the folders of superseded, incomplete or in-progress writes, for a retention policy to expire.

        A location with no commits may not be a versioned output, so none of its paths are reported as unused.
        """
        head = self._head()
        names = (
            filesystem.list_folder(self.spark, f"{self.location}/data")
            if head.version
            else []
        )
        return [self._folder(name) for name in sorted(names) if name not in head.parts]

    def _folder(self, part: str) -> str:
        return f"{self.location}/data/{part}"

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/commits/{version:012d}.json"

    def _head(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so binary search avoids listing the commit log."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_file(version))

        cached_version, step = self._known.version, 1
        while not is_missing(cached_version + step):
            step *= 2
        if step > 1:
            version = cached_version + bisect_left(
                range(cached_version + 1, cached_version + step), True, key=is_missing
            )
            self._known = Commit(
                **json.loads(
                    filesystem.read_text(self.spark, self._commit_file(version))
                )
            )
        return self._known

    def _new_part(self, write_fn: Callable[[str], None]) -> Parts:
        """Call ``write_fn`` on a new data folder, which is not visible to readers until committed."""
        name = uuid4().hex
        write_fn(self._folder(name))
        return {name: filesystem.get_folder_size(self.spark, self._folder(name))}

    def _commit(self, head: Commit, parts: Parts, batch: Batch | None = None) -> None:
        """Commit the version after ``head``, failing if another writer has already committed it."""
        batches = head.batches | ({batch.writer: batch.number} if batch else {})
        commit = Commit(head.version + 1, parts, batches, head.name)
        filesystem.publish_text(
            self.spark, self._commit_file(commit.version), json.dumps(commit._asdict())
        )
        self._known = commit


class AtomicExport(VersionedOutput):
    """An export in any file format that replaces the previous version only once it is fully written."""

    @property
    def folder(self) -> str:
        """The data folder of the latest committed export."""
        if not self.version:
            raise FileNotFoundError(f"no finished export at {self.location}")
        (part,) = self._head().parts
        return self._folder(part)

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a new folder, commit it as the current export and return its path."""
        self._commit(self._head(), self._new_part(write_fn))
        return self.folder

    def write_once(self, write_fn: Callable[[str], None]) -> str:
        """Return the committed export's folder, calling :meth:`replace` only if there is none yet."""
        return self.folder if self.version else self.replace(write_fn)
