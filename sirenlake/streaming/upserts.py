"""Streaming jobs that incrementally update the call table, type counts and Fire documents.

Each incident row stores the version of the write that produced it, so these jobs need no watermark: they
handle out-of-order, duplicate and arbitrarily late input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from sirenlake import sql_rules as sql
from sirenlake.functions.ids import has_id
from sirenlake.functions.records import record_json
from sirenlake.functions.text import clean_type, is_fire
from sirenlake.functions.times import date_key
from sirenlake.operators.keyed import get_latest_messages
from sirenlake.plans.loading import IncrementalLoad
from sirenlake.plans.type_counts import (
    apply_count_deltas,
    get_count_table,
    compute_type_deltas,
)
from sirenlake.schema import CALL_FIELDS, CALL_SCHEMA, INPUT_SCHEMAS
from sirenlake.sources.commits import Batch
from sirenlake.sources.documents import DocumentBucket
from sirenlake.sources.inputs import ensure_input_unchanged, read_input
from sirenlake.sources.tables import KeyedTable, SortedTable
from sirenlake.sources.workspace import materialize, resolve_output_folder
from sirenlake.streaming.replay import replay_call_files, replay_feed
from sirenlake.streaming.runtime import StreamJob


def _get_incident_state_table(
    spark: SparkSession, location: str, schema: str
) -> SortedTable:
    """Return a state table holding each incident's write with the highest ``msg_id``, sorted for lookups by id."""
    return SortedTable(
        spark, location, f"id string, {schema}, msg_id bigint", ["id"], ["msg_id"]
    )


def _get_effective_writes(
    table: KeyedTable, messages: DataFrame, *tracked_columns: str
) -> DataFrame:
    """Return the latest message per incident if the incident is new or the message is newer than its stored row.

    The ``before`` and ``after`` structs hold the stored and incoming values of ``tracked_columns``.
    """
    tracked_values = struct(*tracked_columns)
    stored = table.read_keys(messages.select("id").distinct())
    stored = stored.select(
        "id", tracked_values.alias("before"), col("msg_id").alias("stored_msg_id")
    )
    is_newer = col("stored_msg_id").isNull() | (col("msg_id") > col("stored_msg_id"))
    writes = (
        get_latest_messages(messages)
        .join(stored, "id", "left")
        .filter(is_newer)
        .drop("stored_msg_id")
    )
    return materialize(writes).withColumn("after", tracked_values)


class FileLoader(StreamJob):
    """Upserts call files into a keyed table as they arrive, and quarantines rejected lines."""

    name = "file_loader"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.load = IncrementalLoad(spark, folder)
        self.table = self.load.calls

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # Safe to collect: the stream limits each batch to ``files_per_batch`` files.
        if files := batch_df.collect():
            self.load.apply(files[0].folder, [file.path for file in files], batch)


class CallUpserts(StreamJob):
    """Upserts feed messages into a keyed call table, and stores messages without an id separately."""

    name = "call_upserts"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.keyless = KeyedTable(
            spark, f"{folder}/keyless_messages", INPUT_SCHEMAS["call_feed"], ["msg_id"]
        )
        # Seeded calls have a null ``msg_id``, so any message supersedes them.
        self.table = KeyedTable(
            spark,
            f"{folder}/live_calls",
            f"{CALL_SCHEMA}, msg_id bigint",
            ["id"],
            ["msg_id"],
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.keyless.upsert(batch_df.filter(~has_id()).distinct(), batch)
        self.table.upsert(get_latest_messages(batch_df), batch)


class TypeCounter(StreamJob):
    """Maintains the type count table, moving a reclassified incident from its old type to its new one."""

    name = "type_counter"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = get_count_table(spark, folder)
        self.table = _get_incident_state_table(
            spark, f"{folder}/incident_types", "calltype string"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        writes = _get_effective_writes(
            self.table,
            batch_df.select("id", clean_type().alias("calltype"), "msg_id"),
            "calltype",
        )
        apply_count_deltas(self.counts, compute_type_deltas(writes), batch)
        self.table.upsert(writes, batch)


class FireDocuments(StreamJob):
    """Maintains one Fire document per date, rewriting only those that a batch changes.

    Call records are stored only in the documents. The state table holds each incident's document date
    and a digest of its record, so a batch never reads unchanged documents.
    """

    name = "fire_documents"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bucket = DocumentBucket(spark, f"{folder}/bucket")
        self.table = _get_incident_state_table(
            spark, f"{folder}/filings", "call_date string, digest binary"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        digest = when(col("call_date").isNotNull(), unhex(sha2(record_json(), 256)))
        messages = batch_df.select(
            *CALL_FIELDS, "msg_id", when(is_fire(), date_key()).alias("call_date")
        )
        writes = _get_effective_writes(
            self.table, messages.withColumn("digest", digest), "call_date", "digest"
        )
        if not self.bucket.has_applied(batch):
            self._rewrite(writes, batch)
        self.table.upsert(writes, batch)

    def _rewrite(self, writes: DataFrame, batch: Batch) -> None:
        dates = explode(
            array_compact(array("before.call_date", "after.call_date"))
        ).alias("call_date")
        changed_dates = materialize(
            writes.filter(~col("before").eqNullSafe(col("after")))
            .select(dates)
            .distinct()
        )
        retained_calls = self.bucket.read_calls(changed_dates).join(
            writes, "id", "left_anti"
        )
        self.bucket.update(
            changed_dates,
            retained_calls.unionByName(writes.select(*retained_calls.columns)),
            batch,
        )


def stream_load_call_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Watch a folder and upsert each gzipped call file into the keyed table as it arrives."""
    folder = resolve_output_folder(spark, "stream_load_call_files", output)
    job = FileLoader(spark, folder)
    replay_call_files(read_input(spark, data_dir, "call_lines"), folder, job)
    return job.table.read().select(*CALL_FIELDS, "file_id")


def stream_upsert_calls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the live feed into the existing calls, tolerating late and redelivered messages."""
    folder = resolve_output_folder(spark, "stream_upsert_calls", output)
    job = CallUpserts(spark, folder)
    job.table.seed(
        ensure_input_unchanged(
            read_input(spark, data_dir, "calls"), folder, "calls"
        ).withColumn("msg_id", lit(None))
    )
    replay_feed(read_input(spark, data_dir, "call_feed"), folder, job)
    return job.table.read()


def stream_type_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the call type counts from the feed."""
    folder = resolve_output_folder(spark, "stream_type_frequency", output)
    job = TypeCounter(spark, folder)
    replay_feed(read_input(spark, data_dir, "call_feed"), folder, job)
    return job.counts.read().select("calltype", "count")


def stream_fire_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update one Fire document per date from the feed, and return the final document listing."""
    folder = resolve_output_folder(spark, "stream_fire_documents", output)
    job = FireDocuments(spark, folder)
    replay_feed(read_input(spark, data_dir, "call_feed"), folder, job)
    return job.bucket.listing()


LOADED_FILES_SQL = f"WITH {sql.LINES_CTES} SELECT {sql.FIELDS}, file_id FROM loaded"

UPSERTED_CALLS_SQL = f"WITH {sql.MERGED_CTES} SELECT * FROM merged"

LIVE_TYPE_COUNTS_SQL = f"""WITH {sql.FEED_CTES}
SELECT {sql.clean_type()} AS calltype, count(*)::INT AS count FROM winners GROUP BY 1"""

LIVE_DOCUMENTS_SQL = f"""WITH {sql.FEED_CTES}
SELECT calltime[:10] AS call_date, count(*) AS n_calls, (1 + sum({sql.RECORD_BYTES}))::BIGINT AS size_bytes
FROM winners WHERE {sql.is_fire()} AND length(calltime) >= 10 GROUP BY 1"""
