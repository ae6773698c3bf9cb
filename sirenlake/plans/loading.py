"""Load call files into the keyed call table as a full refresh, an upsert, or resumable batches."""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from sirenlake import settings
from sirenlake import sql_rules as sql
from sirenlake.plans.parsing import (
    DELIVERY_ORDER,
    EMPTY_KEY,
    FIRST_LINE,
    TOO_WIDE,
    parse_lines,
    get_quarantine_table,
    deduplicate_lines_with_rejects,
)
from sirenlake.schema import CALL_FIELDS, CALL_SCHEMA
from sirenlake.sources import filesystem
from sirenlake.sources.call_files import (
    FILES_PER_BATCH,
    FILE_PACKING_CONF,
    list_call_files,
    read_call_files,
    write_call_files,
)
from sirenlake.sources.commits import Batch, AtomicExport
from sirenlake.sources.inputs import ensure_input_unchanged, read_input
from sirenlake.sources.tables import KeyedTable, Table
from sirenlake.sources.workspace import (
    PRESERVE_OBSERVATIONS_CONF,
    resolve_output_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)


class StagedDelivery(NamedTuple):
    """Staging paths for deduplicated ``calls`` and rejected lines (``refused``), plus line counters."""

    calls: str
    refused: str
    counters: dict[str, int]


def get_call_table(
    spark: SparkSession, folder: str, schema: str = CALL_SCHEMA
) -> KeyedTable:
    """Return the job folder's call table: seven string columns by default, keyed by id with last-write-wins."""
    return KeyedTable(spark, f"{folder}/calls", schema, ["id"])


@contextmanager
def unpacked(
    spark: SparkSession, files: str, folder: str, paths: Sequence[str] | None = None
) -> Iterator[StagedDelivery]:
    """Stage call files as Parquet for the tables in ``folder``, using one scan, one shuffle and one write."""
    observation = Observation()
    reason = col("reason")
    lines_read = coalesce(F.sum("versions"), lit(0)).alias("lines_read")
    reject_counts = (
        count_if(reason == name).alias(name) for name in (TOO_WIDE, EMPTY_KEY)
    )
    with filesystem.ScratchFolder(spark, folder, prefix="_delivery") as staging_folder:
        calls_path, rejected_path = (
            f"{staging_folder}/is_refused={value}" for value in ("false", "true")
        )
        with scratch_scope(), settings.overridden(
            spark, FILE_PACKING_CONF | PRESERVE_OBSERVATIONS_CONF
        ):
            deduplicated = deduplicate_lines_with_rejects(
                parse_lines(read_call_files(spark, files, paths))
            )
            # Observe after the shuffle; before it, tasks rerun after an executor loss would double-count lines.
            observed = deduplicated.observe(observation, lines_read, *reject_counts)
            flagged = observed.filter(~reason.eqNullSafe(FIRST_LINE)).withColumn(
                "is_refused", reason.isNotNull()
            )
            filesystem.writer(flagged).partitionBy("is_refused").parquet(
                staging_folder, mode="append"
            )
        filesystem.make_folders(spark, calls_path, rejected_path)
        log.info("read %s: %s", files, observation.get)
        yield StagedDelivery(calls_path, rejected_path, observation.get)


def load_files(spark: SparkSession, files: str, folder: str) -> dict[str, int]:
    """Overwrite the call and quarantine tables in ``folder`` with the contents of the files.

    Returns the number of lines read, including each file's first line, and the number rejected for each reason.
    """
    with unpacked(spark, files, folder) as delivery:
        get_quarantine_table(spark, folder).replace(delivery.refused)
        get_call_table(spark, folder).replace(delivery.calls)
        return delivery.counters


@contextmanager
def merged_with_files(
    stored: DataFrame, files: str, folder: str
) -> Iterator[DataFrame]:
    """Yield the stored calls with the files upserted and each row's change type in ``change``.

    Newly rejected lines are quarantined in ``folder``. Extra columns in ``stored`` are preserved,
    and are null for inserted calls.
    """
    spark = stored.sparkSession
    quarantine = get_quarantine_table(stored.sparkSession, folder)
    with unpacked(spark, files, folder) as delivery:
        existing_rejects = quarantine.read()
        rejects = spark.read.schema(existing_rejects.schema).parquet(delivery.refused)
        new_rejects = rejects.join(
            existing_rejects, ["file", "line_no", "line"], "left_anti"
        )
        quarantine.append(new_rejects if quarantine.version else delivery.refused)

        call = struct(*CALL_FIELDS)
        before = col("before")
        after = col("after")
        incoming = (
            spark.read.schema(CALL_SCHEMA)
            .parquet(delivery.calls)
            .select("id", call.alias("after"))
        )
        extra_columns = [name for name in stored.columns if name not in CALL_FIELDS]
        change_type = (
            when(after.isNull(), "kept")
            .when(before.isNull(), "inserted")
            .when(before == after, "same")
        )
        joined = stored.select("id", call.alias("before"), *extra_columns).join(
            incoming, "id", "full"
        )
        merged_columns = (
            coalesce(after, before)[name].alias(name) for name in CALL_FIELDS
        )
        yield joined.select(
            *merged_columns,
            *extra_columns,
            change_type.otherwise("updated").alias("change"),
        )


def merge_files(spark: SparkSession, files: str, folder: str) -> DataFrame:
    """Upsert the files into the call table in ``folder`` and return the table with each incident's ``change``."""
    target_table = get_call_table(spark, folder, f"{CALL_SCHEMA}, change string")
    with merged_with_files(
        get_call_table(spark, folder).read(), files, folder
    ) as merged:
        target_table.replace(merged)
    return target_table.read()


class IncrementalLoad:
    """Incremental loader that upserts batches of files into a call table in any order.

    Each row stores its source line position, so a late-arriving file never overwrites a newer
    delivery. It also stores the number of accepted lines for its incident (``versions``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        schema = f"{CALL_SCHEMA}, file_id bigint, delivery string, line_no bigint, versions bigint"
        self.calls = KeyedTable(
            spark,
            f"{folder}/loaded_calls",
            schema,
            ["id"],
            DELIVERY_ORDER,
            ["versions"],
        )
        self.quarantine = get_quarantine_table(spark, folder)

    def apply(self, files: str, paths: Sequence[str], batch: Batch) -> None:
        """Load ``paths`` from the ``files`` folder. The batch is complete once committed to the call table."""
        with unpacked(self.spark, files, self.folder, paths) as delivery:
            self.quarantine.append(delivery.refused, batch)
            self.calls.upsert(delivery.calls, batch)


class ResumableLoad(IncrementalLoad):
    """Incremental loader that applies each file in a folder exactly once, even across restarts.

    A batch's files are recorded in a write-ahead ledger before they are read. On restart, a batch that is
    in the ledger but not committed to the call table is replayed with the same files.
    """

    _WRITER = "file_load"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = Table(
            spark, f"{folder}/file_ledger", "batch bigint, file_id bigint, path string"
        )

    def finished_files(self) -> DataFrame:
        """Return the files committed to the call table, with the batch that loaded each."""
        return self.ledger.read().filter(
            col("batch") <= self.calls.last_batch(self._WRITER)
        )

    def run(
        self,
        files: str,
        files_per_batch: int = FILES_PER_BATCH,
        max_batches: int | None = None,
    ) -> int:
        """Load pending files, stopping after ``max_batches`` batches if set. Returns the number of batches loaded."""
        listing = list_call_files(self.spark, files)
        start_batch = self.calls.last_batch(self._WRITER) + 1
        for batch_number in islice(count(start_batch), max_batches):
            batch = Batch(self._WRITER, batch_number)
            paths = self._claim(listing, batch, files_per_batch)
            if not paths:
                break
            self.apply(files, paths, batch)
            log.info("batch %d loaded %d files", batch_number, len(paths))
        return self.calls.last_batch(self._WRITER) + 1 - start_batch

    def _claim(self, listing: DataFrame, batch: Batch, size: int) -> list[str]:
        """Return the batch's paths from the ledger, first recording the next ``size`` pending files if it is new."""
        if not self.ledger.has_applied(batch):
            pending = listing.join(self.ledger.read(), "path", "left_anti")
            if pending.isEmpty():
                return []
            self.ledger.append(
                pending.orderBy("delivery")
                .limit(size)
                .withColumn("batch", lit(batch.number)),
                batch,
            )
        return [
            row.path
            for row in self.ledger.read().filter(col("batch") == batch.number).collect()
        ]


@contextmanager
def restored_call_files(call_lines: DataFrame, folder: str) -> Iterator[str]:
    """Rebuild the original call files from stored lines in a temporary folder and yield its path."""
    with filesystem.ScratchFolder(
        call_lines.sparkSession, folder, prefix="call_files"
    ) as files:
        with scratch_scope():
            write_call_files(call_lines, files)
        yield files


def load_calls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load gzipped call files into a new keyed table, keeping each incident's latest line and quarantining rejects."""
    folder = resolve_output_folder(spark, "load_calls", output)
    with restored_call_files(
        read_input(spark, data_dir, "call_lines"), folder
    ) as files:
        load_files(spark, files, folder)
    return get_call_table(spark, folder).read()


def upsert_call_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered files into a copy of the existing calls, marking each row inserted, updated, same or kept."""
    folder = resolve_output_folder(spark, "upsert_call_files", output)
    get_call_table(spark, folder).replace(read_input(spark, data_dir, "calls"))
    with restored_call_files(
        read_input(spark, data_dir, "call_lines"), folder
    ) as files:
        return merge_files(spark, files, folder)


def resume_call_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered files in batches, stopping after the first batch and resuming from the ledger alone."""
    folder = resolve_output_folder(spark, "resume_call_load", output)
    call_lines = ensure_input_unchanged(
        read_input(spark, data_dir, "call_lines"), folder, "call_lines"
    )
    files = AtomicExport(spark, f"{folder}/call_files").write_once(
        partial(write_call_files, call_lines)
    )
    files_per_batch = min(
        math.ceil(list_call_files(spark, files).count() / 3), FILES_PER_BATCH
    )
    # The first run stops early, the second completes the load, and the third is a no-op.
    for max_batches in (1, None, None):
        loader = ResumableLoad(spark, folder)
        loader.run(files, files_per_batch, max_batches)
    return loader.calls.read().select(
        "id", "file_id", "calltype", "calltime", "versions"
    )


LOADED_CALLS_SQL = f"WITH {sql.LINES_CTES} SELECT {sql.FIELDS} FROM loaded"

MERGED_FILES_SQL = f"""WITH {sql.LINES_CTES}
SELECT {sql.qualify_fields("loaded")},
       CASE WHEN calls.id IS NULL THEN 'inserted' WHEN {sql.calls_equal("loaded", "calls")} THEN 'same'
            ELSE 'updated' END AS change
FROM loaded LEFT JOIN calls ON calls.id = loaded.id
UNION ALL SELECT {sql.FIELDS}, 'kept' FROM calls ANTI JOIN loaded USING (id)"""

LOADED_VERSIONS_SQL = f"""WITH {sql.LINES_CTES}
SELECT id, file_id, calltype, calltime, versions
FROM loaded JOIN (SELECT id, count(*) AS versions FROM accepted GROUP BY id) USING (id)"""
