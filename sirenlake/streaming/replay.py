"""Replay stored input through streaming jobs to backfill or rebuild their tables.

The input is written once, partitioned into stages, and then moved into an inbox one stage at a time. After each move
the jobs resume from their checkpoints, process the new stage and stop. Rerunning a replay resumes where it left off,
and fails if the input has changed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lpad,
    ntile,
    percentile_approx,
    when,
)

from sirenlake import settings
from sirenlake.functions.times import to_seconds
from sirenlake.operators.skew import estimate_input_bytes, join_lookup, get_task_count
from sirenlake.sources import filesystem
from sirenlake.sources.call_files import watch_call_files, write_call_files
from sirenlake.sources.commits import AtomicExport
from sirenlake.sources.inputs import ensure_input_unchanged, watch_feed
from sirenlake.streaming.runtime import StreamJob, run_streams

_MIN_STAGES, _MAX_STAGES = 3, 1000
_STAGE_BYTES_PER_TASK = 32 * 1024 * 1024


def _count_stages(input_df: DataFrame) -> int:
    """Return a stage count that keeps each micro-batch and its state proportional to the cluster size."""
    num_stages = estimate_input_bytes(input_df) // (
        _STAGE_BYTES_PER_TASK * settings.get_shuffle_partitions(input_df.sparkSession)
    )
    return min(max(num_stages, _MIN_STAGES), _MAX_STAGES)


def _format_stage_name(stage_number: Column) -> Column:
    return lpad(stage_number.cast("string"), len(str(_MAX_STAGES)), "0")


def _replay(
    input_df: DataFrame,
    write_stages: Callable[[str], None],
    read_stream: Callable[[SparkSession, str], DataFrame],
    folder: str,
    jobs: Sequence[StreamJob],
) -> None:
    spark = input_df.sparkSession
    inbox = f"{folder}/inbox"
    ensure_input_unchanged(input_df, folder, "replayed")
    staging_folder = AtomicExport(spark, f"{folder}/staged").write_once(write_stages)
    with settings.overridden(
        spark, {"spark.sql.shuffle.partitions": get_task_count(input_df)}
    ):
        if filesystem.exists(spark, inbox):
            run_streams(jobs, read_stream(spark, inbox))
        for name in sorted(filesystem.list_folder(spark, staging_folder)):
            if name.startswith("stage="):
                filesystem.move(spark, f"{staging_folder}/{name}", f"{inbox}/{name}")
                run_streams(jobs, read_stream(spark, inbox))


def replay_feed(feed_df: DataFrame, folder: str, *jobs: StreamJob) -> None:
    """Replay a stored feed in ``received_at`` order, split into time ranges with roughly equal row counts."""

    def write_stages(location: str) -> None:
        received_seconds = to_seconds(col("received_at"))
        num_stages = _count_stages(feed_df)
        (upper_bounds,) = feed_df.agg(
            percentile_approx(
                received_seconds, [i / num_stages for i in range(1, num_stages)]
            )
        ).first()
        stage_number = coalesce(
            *(
                when(received_seconds <= bound, i)
                for i, bound in enumerate(upper_bounds or [], 1)
            ),
            lit(num_stages),
        )
        filesystem.writer(
            feed_df.withColumn("stage", _format_stage_name(stage_number))
        ).partitionBy("stage").parquet(location)

    _replay(feed_df, write_stages, watch_feed, folder, jobs)


def replay_call_files(call_lines_df: DataFrame, folder: str, *jobs: StreamJob) -> None:
    """Rebuild the original gzip files from stored lines and replay each file whole, in no particular order."""

    def write_stages(location: str) -> None:
        # The unpartitioned window holds only one row per file.
        stage_number = ntile(_count_stages(call_lines_df)).over(
            Window.orderBy(F.hash("file_id"), "file_id")
        )
        file_stages_df = (
            call_lines_df.select("file_id")
            .distinct()
            .withColumn("stage", _format_stage_name(stage_number))
        )
        write_call_files(
            join_lookup(call_lines_df, file_stages_df, ["file_id"]),
            location,
            subfolders=["stage"],
        )

    _replay(call_lines_df, write_stages, watch_call_files, folder, jobs)
