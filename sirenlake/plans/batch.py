"""End-to-end batch pipeline: load call files, then write the call table, type counts and daily Fire documents."""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from sirenlake import sql_rules as sql
from sirenlake.functions.text import FIRE, has_word
from sirenlake.plans.documents import export_documents
from sirenlake.plans.loading import (
    get_call_table,
    load_files,
    merged_with_files,
    restored_call_files,
)
from sirenlake.plans.type_counts import get_count_table, count_types
from sirenlake.sources import filesystem
from sirenlake.sources.catalog import (
    ensure_database,
    get_sibling_folder,
    overwrite_table,
)
from sirenlake.sources.documents import DocumentBucket
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def _verify_sample_document(bucket: DocumentBucket) -> None:
    """Read one document by key, as a consumer would, and verify its call count."""
    entry = bucket.contents().first()
    if entry is None:
        return
    actual_count = bucket.read_calls([entry.call_date]).count()
    if actual_count != entry.n_calls:
        raise OSError(
            f"the document {entry.call_date!r} holds {actual_count} calls instead of {entry.n_calls}"
        )
    log.info("read back the document %r with %d calls", entry.call_date, actual_count)


def _build_report_section(section: str, metrics: DataFrame) -> DataFrame:
    return metrics.toDF("name", "value").select(
        lit(section).alias("section"), "name", col("value").cast("bigint")
    )


def _publish_documents(
    calls: DataFrame, bucket: DocumentBucket, folder: str, keyword: str, strict: bool
) -> dict[str, int]:
    counters = export_documents(
        calls, has_word("calltype", lit(keyword)), bucket, folder, strict
    )
    counters["fire_calls"] = counters.pop("matched")
    _verify_sample_document(bucket)
    return counters


def _build_report(
    call_types: DataFrame, bucket: DocumentBucket, counters: dict[str, int]
) -> DataFrame:
    structs = (
        struct(lit(name), lit(value).cast("bigint")) for name, value in counters.items()
    )
    return (
        _build_report_section("call_type", call_types.select("calltype", "count"))
        .unionByName(
            _build_report_section(
                "document", bucket.listing().select("call_date", "size_bytes")
            )
        )
        .unionByName(
            _build_report_section(
                "counter",
                call_types.sparkSession.range(1).select(inline(array(*structs))),
            )
        )
    )


def run_batch(
    spark: SparkSession,
    input_folder: str,
    database: str,
    bucket_location: str,
    *,
    database_location: str | None = None,
    keyword: str = FIRE,
    strict: bool = False,
) -> DataFrame:
    """Rebuild ``<database>.calls``, ``<database>.call_types`` and the bucket from a folder of call files.

    Rejected lines and calls without a date key are quarantined in the database folder. Every output is fully
    overwritten, so an interrupted run is safe to retry. Returns a report with ``section``, ``name`` and
    ``value`` columns, covering the count per call type, the size of each document and the run counters.
    """
    folder = ensure_database(spark, database, database_location)
    counters = load_files(spark, input_folder, folder)
    calls = get_call_table(spark, folder).register(f"{database}.calls")

    count_table = get_count_table(spark, folder)
    count_table.replace(count_types(calls))
    call_types = count_table.register(f"{database}.call_types")

    bucket = DocumentBucket(spark, bucket_location)
    return _build_report(
        call_types,
        bucket,
        counters | _publish_documents(calls, bucket, folder, keyword, strict),
    )


def run_update(
    spark: SparkSession,
    calls_table: str,
    counts_table: str,
    storage_format: str,
    input_folder: str,
    bucket_location: str,
    *,
    keyword: str = FIRE,
    strict: bool = False,
) -> DataFrame:
    """Upsert any call files in a folder into an existing catalog table, then rebuild the counts and documents.

    Existing tables keep their format; a missing count table is created with ``storage_format``. Rejected lines and
    calls without a date key are quarantined in the database's ``<table>-kept`` folder. The run is idempotent.
    Returns the same report as :func:`run_batch`, without the line counters.
    """
    folder = get_sibling_folder(spark, calls_table, "kept")
    if filesystem.list_folder(spark, input_folder):
        with merged_with_files(
            spark.table(calls_table), input_folder, folder
        ) as merged:
            overwrite_table(merged, calls_table)
    calls = spark.table(calls_table)
    bucket = DocumentBucket(spark, bucket_location)
    overwrite_table(
        count_types(calls).select("count", "calltype"), counts_table, storage_format
    )
    return _build_report(
        spark.table(counts_table),
        bucket,
        _publish_documents(calls, bucket, folder, keyword, strict),
    )


def _get_database_name(spark: SparkSession, folder: str) -> str:
    """Return a deterministic database name for the job folder, creating the database if needed."""
    name = f"calls_{sha256(folder.encode()).hexdigest()[:16]}"
    ensure_database(spark, name, f"{folder}/database")
    return name


def run_call_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch pipeline on the delivered files in the output folder's database and return its report."""
    folder = resolve_output_folder(spark, "run_call_batch", output)
    with restored_call_files(
        read_input(spark, data_dir, "call_lines"), folder
    ) as input_folder:
        return run_batch(
            spark, input_folder, _get_database_name(spark, folder), f"{folder}/bucket"
        )


def run_call_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    storage_format: str = "parquet",
) -> DataFrame:
    """Run the recurring update on a catalog table of existing calls, before and after the files are delivered."""
    folder = resolve_output_folder(spark, "run_call_update", output)
    database = _get_database_name(spark, folder)
    tables = f"{database}.calls", f"{database}.call_types"
    overwrite_table(read_input(spark, data_dir, "calls"), tables[0], storage_format)

    def run_and_report(run_number: int, input_folder: str) -> DataFrame:
        report = run_update(
            spark, *tables, storage_format, input_folder, f"{folder}/bucket"
        )
        return materialize(report.select(lit(run_number).alias("run"), "*"))

    first_report = run_and_report(1, f"{folder}/no_files")
    with restored_call_files(
        read_input(spark, data_dir, "call_lines"), folder
    ) as input_folder:
        return first_report.unionByName(run_and_report(2, input_folder))


BATCH_REPORT_SQL = f"""WITH {sql.LINES_CTES}, fires AS (SELECT * FROM loaded WHERE {sql.is_fire()})
SELECT 'call_type' AS section, {sql.clean_type()} AS name, count(*) AS value FROM loaded GROUP BY 2
UNION ALL SELECT 'document', calltime[:10], (1 + sum({sql.RECORD_BYTES}))::BIGINT
          FROM fires WHERE length(calltime) >= 10 GROUP BY 2
UNION ALL SELECT 'counter', 'lines_read', count(*) FROM call_lines
UNION ALL SELECT 'counter', 'too_wide', count(*) FROM parsed WHERE width > 7
UNION ALL SELECT 'counter', 'empty_key', count(*) FROM parsed WHERE width < 7
UNION ALL SELECT 'counter', 'calls', count(*) FROM loaded
UNION ALL SELECT 'counter', 'fire_calls', count(*) FROM fires
UNION ALL SELECT 'counter', 'short_time', count(*) FROM fires WHERE length(calltime) < 10"""

UPDATE_REPORTS_SQL = f"""WITH {sql.LINES_CTES},
stored AS (
    SELECT 1 AS run, {sql.FIELDS} FROM calls UNION ALL SELECT 2, {sql.FIELDS} FROM loaded
    UNION ALL SELECT 2, {sql.FIELDS} FROM calls ANTI JOIN loaded USING (id)),
fires AS (SELECT *, length(coalesce(calltime, '')) < 10 AS is_short FROM stored WHERE {sql.is_fire()}),
runs AS (SELECT unnest([1, 2]) AS run)
SELECT run, 'call_type' AS section, {sql.clean_type()} AS name, count(*) AS value FROM stored GROUP BY 1, 3
UNION ALL SELECT run, 'document', calltime[:10], (1 + sum({sql.RECORD_BYTES}))::BIGINT
          FROM fires WHERE NOT is_short GROUP BY 1, 3
UNION ALL SELECT run, 'counter', 'calls', count(id) FROM runs LEFT JOIN stored USING (run) GROUP BY 1
UNION ALL SELECT run, 'counter', 'fire_calls', count(id) FROM runs LEFT JOIN fires USING (run) GROUP BY 1
UNION ALL SELECT run, 'counter', 'short_time', count(*) FILTER (is_short) FROM runs LEFT JOIN fires USING (run)
          GROUP BY 1"""
