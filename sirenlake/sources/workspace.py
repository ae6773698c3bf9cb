"""Intermediate results, stored as Parquet in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sirenlake import settings
from sirenlake.sources.filesystem import ScratchFolder, writer

# Dictionary encoding takes a third of the write time and is not worth it for files read only a few times. Small row
# groups let the output of a single task, such as the lines of one large gzip file, be read in parallel.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * 1024 * 1024,
}

# Without this, shuffle files stay on executor disks until the next garbage collection releases them.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Let a task write two partition folders without sorting. Spark falls back to sorting on reaching this many writers.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Without this, AQE replaces a plan that returns no rows with an empty relation, and its observed metrics are lost.
PRESERVE_OBSERVATIONS_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='sirenlake-')}"


def resolve_output_folder(
    spark: SparkSession, job_name: str, output: str | None = None
) -> str:
    """Return ``output`` if given, otherwise a unique path for the job under the shared folder."""
    return output or f"{get_shared_folder(spark)}/sirenlake/{job_name}-{uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results of a ``with`` block when it exits, rather than at application exit.

    Intended for streams and other long-running jobs. DataFrames built in the block must not be used after it.
    """
    folders: list[ScratchFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    rows: DataFrame, compression: str = "snappy", split_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage and releasing its shuffle files.

    Unlike a cached or checkpointed DataFrame, the result has accurate size statistics for the planner and supports
    column pruning and predicate pushdown. ``split_by`` must name a boolean column that comes last and has no nulls.
    If given, the output is partitioned by that column, so a filter on it reads only one partition.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/sirenlake")
    with settings.overridden(
        spark, SHUFFLE_CLEANUP_CONF | (_CONCURRENT_WRITERS_CONF if split_by else {})
    ):
        writer(rows).options(**_SCRATCH_WRITE_OPTIONS).parquet(
            folder.location, partitionBy=split_by, compression=compression
        )
    if (scope := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.location)


def materialize_with_metrics(
    rows: DataFrame, /, split_by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, split_by=split_by), observation.get
