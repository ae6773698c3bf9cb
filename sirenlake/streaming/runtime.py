"""Shared streaming utilities: query lifecycle, checkpoint recovery and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from sirenlake import settings
from sirenlake.functions.times import DAY, to_micros
from sirenlake.sources.commits import Batch
from sirenlake.sources.tables import Table
from sirenlake.sources.workspace import scratch_scope

_POLL_SECONDS = 5
_YEARS_TO_1970_MICROS = 1970 * 366 * DAY * 1_000_000

_STREAM_SETTINGS = {
    # No output waits for the watermark to advance, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # State grows with the number of incidents, so store it on executor disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that apply each micro-batch exactly once to tables in a folder.

    Spark's checkpoint guarantees that a retried batch contains the same rows, and tables skip batches they
    have already committed. ``table`` must be the last table that :meth:`apply` writes: until it commits a batch,
    that batch is retried from the same state. Jobs that set ``needs_order`` evict old messages from state, so
    a batch must not contain a message received before those of an earlier batch.
    """

    name: str
    table: Table
    needs_order = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoints/{self.name}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the groups updated by each batch."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of the prepared stream."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If it is None, process the available input and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._run)
            .trigger(**trigger)
        )
        with settings.overridden(self.spark, _STREAM_SETTINGS):
            return writer.start(checkpointLocation=self.checkpoint)

    def _run(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(self.name, batch_id)
        if self.table.has_applied(batch):
            # Streaming state only advances when the rows are consumed, so write them to the noop sink.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self.apply(batch_df, batch)


def run_streams(
    jobs: Sequence[StreamJob], stream: DataFrame, interval: str | None = None
) -> None:
    """Run jobs concurrently using :meth:`StreamJob.start` and wait for them to terminate."""
    await_all(job.start(stream, interval) for job in jobs)


def await_all(pending_queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If any query fails or cannot start, stop them all."""
    queries = []
    try:
        queries.extend(pending_queries)
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``batch_time``. Spark preserves it when retrying a batch."""
    return stream.withColumn("batch_time", current_timestamp())


def is_first_occurrence() -> Column:
    """Return a streaming aggregate that is true if all rows of an updated group are in the current micro-batch.

    Requires :func:`with_batch_time`. The timestamp only identifies the batch, so the result is correct even if the
    clock moves backwards. Equivalent to ``dropDuplicates``, but pre-aggregates before the shuffle to avoid skew
    from heavily duplicated keys.
    """
    return F.min("batch_time") == F.max("batch_time")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a message stream ordered by ``received_at``, retaining one hour of state."""
    # The initial watermark is the Unix epoch, which would drop messages from an unset clock.
    # Shift arrival times well past it.
    arrival = timestamp_micros(to_micros(col("received_at")) + _YEARS_TO_1970_MICROS)
    return (
        with_batch_time(messages)
        .withColumn("arrival", arrival)
        .withWatermark("arrival", "1 hour")
        .groupBy("arrival", *messages.columns)
        .agg(is_first_occurrence().alias("is_new"))
        .filter("is_new")
        .select(*messages.columns)
    )
