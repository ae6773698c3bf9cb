"""Jobs that list, read, audit, restore and merge archived documents from earlier exports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count_distinct,
    format_string,
    lit,
    octet_length,
    posexplode_outer,
    when,
)

from sirenlake import sql_rules as sql
from sirenlake.functions.ids import has_id
from sirenlake.functions.records import (
    record_to_call_columns,
    is_valid_document,
    parse_records,
    remove_line_breaks,
)
from sirenlake.functions.text import is_fire
from sirenlake.functions.times import date_key
from sirenlake.operators.keyed import with_before_and_after, get_latest_records
from sirenlake.operators.selection import with_materialized_column
from sirenlake.operators.skew import join_lookup, with_group_total
from sirenlake.plans.documents import filter_fire_calls, quarantine_undated_calls
from sirenlake.plans.loading import get_call_table
from sirenlake.schema import CALL_FIELDS, CALL_SCHEMA
from sirenlake.sources.documents import DocumentBucket
from sirenlake.sources.inputs import ensure_input_unchanged, read_input
from sirenlake.sources.tables import KeyedTable, Table
from sirenlake.sources.workspace import materialize, resolve_output_folder

OBJECT_KEY_COLUMNS = ("bucket", "object_key")
_OBJECT_SCHEMA = "bucket string, object_key string"
_RECORD_ORDER = ("stored_at", *OBJECT_KEY_COLUMNS, "position")


def list_objects(archive: DataFrame) -> DataFrame:
    """List each object with its size in bytes, a one-line description and the total size of its bucket."""
    sizes = archive.select(
        *OBJECT_KEY_COLUMNS, octet_length("body").cast("bigint").alias("size_bytes")
    )
    description = format_string(" - %s  (size = %d)", "object_key", "size_bytes")
    sizes_with_totals = with_group_total(
        sizes, ["bucket"], "size_bytes", "bucket_bytes"
    )
    return sizes_with_totals.select(
        *OBJECT_KEY_COLUMNS,
        "size_bytes",
        description.alias("description"),
        "bucket_bytes",
    )


def _with_records(archive: DataFrame) -> DataFrame:
    """Parse the body into a ``records`` array, which is null if and only if the body is unreadable."""
    json_text = remove_line_breaks("body")
    return with_materialized_column(
        archive, "records", when(is_valid_document(json_text), parse_records(json_text))
    )


def get_unreadable_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the job's quarantine table for documents that are not a strict JSON array of records."""
    return Table(spark, f"{output_dir}/unreadable", f"{_OBJECT_SCHEMA}, body string")


def get_missing_id_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the job's quarantine table for archived records without an incident ID."""
    return Table(
        spark,
        f"{output_dir}/keyless_records",
        f"{_OBJECT_SCHEMA}, position int, {CALL_SCHEMA}",
    )


def read_records(archive: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Parse readable documents into calls, each with its source object and 1-based ``position``.

    If ``output_dir`` is set, unreadable documents are quarantined there. Each body is still parsed only once.
    """
    parsed = _with_records(archive).withColumn(
        "body", when(col("records").isNull(), col("body"))
    )
    exploded = parsed.select("*", posexplode_outer("records").alias("index", "record"))
    position = (col("index") + 1).alias("position")
    records = exploded.select(
        "stored_at",
        *OBJECT_KEY_COLUMNS,
        "body",
        position,
        *record_to_call_columns(col("record")),
    )
    if output_dir is not None:
        records = materialize(records)
        get_unreadable_table(archive.sparkSession, output_dir).replace(
            records.filter(col("body").isNotNull())
        )
    return records.filter(col("position").isNotNull()).drop("body")


def newest_records(archive: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Return the latest stored record per incident. If ``output_dir`` is set, invalid input is quarantined there."""
    records = read_records(archive, output_dir)
    if output_dir is not None:
        get_missing_id_table(archive.sparkSession, output_dir).replace(
            records.filter(~has_id())
        )
    return materialize(
        get_latest_records(records.filter(has_id()), ["id"], _RECORD_ORDER)
    )


def audit_documents(archive: DataFrame) -> DataFrame:
    """Report whether each object is readable, with counts of missing-ID, duplicate, wrong-date and non-Fire records."""

    def count_matching(predicate: Callable[[Column], Column]) -> Column:
        return array_size(F.filter("records", predicate)).cast("bigint")

    ids = F.filter(col("records")["incidentId"], lambda value: value != "")
    n_records = array_size("records").cast("bigint")
    return _with_records(archive).select(
        *OBJECT_KEY_COLUMNS,
        col("records").isNotNull().alias("readable"),
        n_records.alias("n_records"),
        (n_records - array_size(ids)).alias("no_id"),
        (array_size(ids) - array_size(array_distinct(ids)))
        .cast("bigint")
        .alias("repeated"),
        count_matching(
            lambda record: ~date_key(record["dateTime"]).eqNullSafe(col("object_key"))
        ).alias("misfiled"),
        count_matching(lambda record: ~is_fire(record["callType"])).alias("not_fire"),
    )


def restore_calls(archive: DataFrame, output_dir: str) -> DataFrame:
    """Insert archived incidents missing from the call table in ``output_dir``, leaving existing calls unchanged.

    Returns the call table with the source ``bucket`` of each restored call.
    """
    spark = archive.sparkSession
    call_table = get_call_table(spark, output_dir)
    lineage_table = KeyedTable(
        spark, f"{output_dir}/restored_from", "id string, bucket string", ["id"]
    )
    archived = newest_records(archive, output_dir)
    missing_calls = materialize(
        archived.join(call_table.read_keys(archived).select("id"), "id", "left_anti")
    )
    # Write the call table last: once it has the calls, a rerun finds nothing missing and cannot record their lineage.
    lineage_table.upsert(missing_calls)
    call_table.upsert(missing_calls)
    return call_table.read().join(lineage_table.read(), "id", "left")


def reconcile_archive(archive: DataFrame, calls: DataFrame) -> DataFrame:
    """Classify each archived incident as ``same``, ``stale`` or ``only_archive``.

    Fire calls that fall on an archived date but appear in no document are added as ``not_archived``.
    """
    archived = newest_records(archive)
    before, after = col("before"), col("after")
    status = (
        when(before.isNull(), "only_archive")
        .when(before == after, "same")
        .otherwise("stale")
    )
    compared = with_before_and_after(calls, archived, CALL_FIELDS).select(
        "id", status.alias("status"), "object_key"
    )

    fire_calls = filter_fire_calls(calls).select(
        "id", col("call_date").alias("object_key")
    )
    expected_calls = join_lookup(
        fire_calls, archive.select("object_key").distinct(), ["object_key"], "left_semi"
    )
    return compared.unionByName(
        expected_calls.join(archived, "id", "left_anti").withColumn(
            "status", lit("not_archived")
        )
    )


def consolidate(
    archive: DataFrame, bucket: DocumentBucket, output_dir: str
) -> DataFrame:
    """Overwrite a bucket with the latest record of each incident, partitioned by that record's call date.

    Returns the new documents, each with its number of source objects.
    """
    dated_calls = quarantine_undated_calls(
        newest_records(archive, output_dir), output_dir
    )
    bucket.replace(dated_calls)
    source_counts = dated_calls.groupBy("call_date").agg(
        count_distinct(*OBJECT_KEY_COLUMNS).alias("n_sources")
    )
    return (
        bucket.listing()
        .join(source_counts, "call_date")
        .select("call_date", "n_calls", "n_sources", "size_bytes")
    )


def list_archive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived documents in all buckets, with their sizes."""
    return list_objects(read_input(spark, data_dir, "call_archive"))


def read_archive_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse archived documents into calls, quarantining unreadable documents."""
    output_dir = resolve_output_folder(spark, "read_archive_records", output)
    return read_records(read_input(spark, data_dir, "call_archive"), output_dir).drop(
        "stored_at"
    )


def audit_archive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived document parses and contains only Fire calls for its date, without duplicates."""
    return audit_documents(read_input(spark, data_dir, "call_archive"))


def restore_calls_from_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore archived calls to the call table without overwriting existing rows."""
    output_dir = resolve_output_folder(spark, "restore_calls_from_archive", output)
    get_call_table(spark, output_dir).seed(
        ensure_input_unchanged(
            read_input(spark, data_dir, "calls"), output_dir, "calls"
        )
    )
    return restore_calls(read_input(spark, data_dir, "call_archive"), output_dir)


def reconcile_archive_with_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare archived documents with the call table to find missing, stale and orphaned calls."""
    return reconcile_archive(
        read_input(spark, data_dir, "call_archive"),
        read_input(spark, data_dir, "calls"),
    )


def consolidate_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge overlapping documents from all buckets into one deduplicated document per call date."""
    output_dir = resolve_output_folder(spark, "consolidate_archive", output)
    return consolidate(
        read_input(spark, data_dir, "call_archive"),
        DocumentBucket(spark, f"{output_dir}/bucket"),
        output_dir,
    )


ARCHIVE_LISTING_SQL = """
SELECT bucket, object_key, strlen(body) AS size_bytes,
       ' - ' || object_key || '  (size = ' || strlen(body) || ')' AS description,
       (sum(strlen(body)) OVER (PARTITION BY bucket))::BIGINT AS bucket_bytes
FROM call_archive"""

ARCHIVE_RECORDS_SQL = f"WITH {sql.ARCHIVE_CTES} SELECT bucket, object_key, position, {sql.FIELDS} FROM records"

ARCHIVE_AUDIT_SQL = f"""WITH {sql.ARCHIVE_CTES},
counts AS (
    SELECT bucket, object_key, count(position) AS n_records, count(position) - count(nullif(id, '')) AS no_id,
           count(nullif(id, '')) - count(DISTINCT nullif(id, '')) AS repeated,
           count(position) - count(*) FILTER (length(calltime) >= 10 AND calltime[:10] = object_key) AS misfiled,
           count(position) FILTER (NOT {sql.is_fire()}) AS not_fire
    FROM objects LEFT JOIN records USING (bucket, object_key) WHERE readable GROUP BY ALL)
SELECT bucket, object_key, readable, n_records, no_id, repeated, misfiled, not_fire
FROM objects LEFT JOIN counts USING (bucket, object_key)"""

RESTORED_CALLS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT {sql.FIELDS}, bucket FROM newest ANTI JOIN calls USING (id)
UNION ALL SELECT {sql.FIELDS}, NULL FROM calls"""

ARCHIVE_RECONCILIATION_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT newest.id, CASE WHEN calls.id IS NULL THEN 'only_archive' WHEN {sql.calls_equal("newest", "calls")} THEN 'same'
                       ELSE 'stale' END AS status, object_key
FROM newest LEFT JOIN calls ON calls.id = newest.id
UNION ALL
SELECT id, 'not_archived', calltime[:10] FROM calls ANTI JOIN newest USING (id)
WHERE {sql.is_fire()} AND calltime[:10] IN (SELECT object_key FROM call_archive WHERE length(object_key) = 10)"""

CONSOLIDATED_DOCUMENTS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT calltime[:10] AS call_date, count(*) AS n_calls, count(DISTINCT (bucket, object_key)) AS n_sources,
       (1 + sum({sql.RECORD_BYTES}))::BIGINT AS size_bytes
FROM newest WHERE length(calltime) >= 10 GROUP BY 1"""
