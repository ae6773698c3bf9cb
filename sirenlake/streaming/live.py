"""Consume a live feed whose files may arrive out of order, without a watermark dropping late messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sirenlake.schema import INPUT_SCHEMAS
from sirenlake.sources import filesystem
from sirenlake.sources.commits import Batch
from sirenlake.sources.inputs import watch_feed
from sirenlake.sources.tables import KeyedTable, Table
from sirenlake.streaming.runtime import StreamJob, await_all, run_streams


class LateMessageFilter(StreamJob):
    """Forwards the feed to ``in_order``, quarantining messages older than the high-water mark of earlier batches."""

    name = "order_gate"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._folder = folder
        self.in_order = f"{folder}/ordered_feed"
        self.out_of_order = KeyedTable(
            spark,
            f"{folder}/out_of_order_messages",
            INPUT_SCHEMAS["call_feed"],
            ["msg_id"],
        )
        self.table = Table(
            spark, f"{folder}/latest_receipt", "received_at timestamp_ntz"
        )
        filesystem.make_folders(spark, self.in_order)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        high_water_mark_df = self.table.read()
        is_late = coalesce(
            col("received_at") < high_water_mark_df.agg(F.max("received_at")).scalar(),
            lit(False),
        )
        self.out_of_order.upsert(batch_df.filter(is_late).distinct(), batch)
        batch_folder = f"{self.in_order}/{batch.number}"
        if not filesystem.exists(self.spark, batch_folder):
            with filesystem.ScratchFolder(self.spark, self._folder) as staging_folder:
                filesystem.writer(batch_df.filter(~is_late)).parquet(
                    staging_folder, mode="append"
                )
                filesystem.move(self.spark, staging_folder, batch_folder)
        timestamps_df = high_water_mark_df.unionByName(batch_df.select("received_at"))
        self.table.replace(
            timestamps_df.agg(F.max("received_at").alias("received_at")), batch
        )


def run_live_feed(
    spark: SparkSession,
    inbox: str,
    folder: str,
    jobs: Sequence[StreamJob],
    trigger_interval: str | None = None,
) -> None:
    """Run jobs on the feed in ``inbox``. Jobs that need ordered input read it through a :class:`LateMessageFilter`."""
    late_filter = LateMessageFilter(spark, folder)
    ordered_jobs = [job for job in jobs if job.needs_order]
    direct_jobs = [job for job in jobs if not job.needs_order] + [late_filter] * bool(
        ordered_jobs
    )
    job_groups = [
        (direct_jobs, watch_feed(spark, inbox)),
        (ordered_jobs, watch_feed(spark, late_filter.in_order)),
    ]
    if trigger_interval is None:
        for job_group, stream_df in job_groups:
            run_streams(job_group, stream_df)
    else:
        await_all(
            job.start(stream_df, trigger_interval)
            for job_group, stream_df in job_groups
            for job in job_group
        )
