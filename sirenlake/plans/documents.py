"""Export Fire calls, or calls matching any keyword or topic, as one JSON document per date."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from sirenlake import sql_rules as sql
from sirenlake.functions.records import record_columns
from sirenlake.functions.text import is_fire
from sirenlake.functions.times import date_key, is_valid_date
from sirenlake.operators.keyed import with_before_and_after, get_latest_messages
from sirenlake.operators.keywords import WordList
from sirenlake.operators.selection import filter_with_call_date
from sirenlake.operators.skew import join_lookup
from sirenlake.schema import CALL_FIELDS, CALL_SCHEMA, RECORD_FIELDS
from sirenlake.sources.commits import Batch
from sirenlake.sources.documents import DocumentBucket
from sirenlake.sources.inputs import ensure_input_unchanged, read_input
from sirenlake.sources.tables import Table
from sirenlake.sources.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

SHORT_TIME = "short_time"

_UNDATED = "is_undated"
_OVERWRITTEN = "is_overwritten"


class ShortTimeError(ValueError):
    """Raised when a strict export finds calls whose ``calltime`` is too short to derive a date key."""


def get_undated_table(spark: SparkSession, folder: str) -> Table:
    """Return the job folder's quarantine table for calls without a date key."""
    return Table(spark, f"{folder}/set_aside", f"{CALL_SCHEMA}, reason string")


def quarantine_undated_calls(
    calls: DataFrame, folder: str, is_undated: Column | None = None
) -> DataFrame:
    """Quarantine calls without a date key in the job folder and return the rest with their ``call_date``.

    If the input is partitioned by an undated flag, pass it as ``is_undated`` so the write can prune dated calls.
    """
    is_undated = date_key().isNull() if is_undated is None else is_undated
    undated = calls.filter(is_undated).withColumn("reason", lit(SHORT_TIME))
    get_undated_table(calls.sparkSession, folder).replace(undated)
    return filter_with_call_date(calls)


def select_for_export(
    calls: DataFrame, predicate: Column, folder: str, strict: bool = False
) -> tuple[DataFrame, dict[str, int]]:
    """Return the calls matching ``predicate`` with their ``call_date``, along with row counts.

    Matching calls without a date key are quarantined and fail a ``strict`` export. The table is scanned once,
    and the same scan collects the ``calls``, ``matched`` and ``short_time`` counts.
    """
    observation = Observation()
    matched = (
        calls.observe(observation, count("*").alias("calls"))
        .filter(predicate)
        .withColumn(_UNDATED, date_key().isNull())
    )
    matched, counts = materialize_with_metrics(
        matched, split_by=_UNDATED, matched=count("*"), short_time=count_if(_UNDATED)
    )
    counts = observation.get | counts
    log.info("calls before and after the filter: %s", counts)
    dated_calls = quarantine_undated_calls(matched, folder, col(_UNDATED)).drop(
        _UNDATED
    )
    if strict and counts[SHORT_TIME]:
        raise ShortTimeError(
            f"{counts[SHORT_TIME]} calls have no date key; they are set aside in {folder}"
        )
    return dated_calls, counts


def export_documents(
    calls: DataFrame,
    predicate: Column,
    bucket: DocumentBucket,
    folder: str,
    strict: bool = False,
) -> dict[str, int]:
    """Overwrite the bucket with the matching calls, one document per date, and return the filter's row counts.

    A failed strict export leaves the bucket unchanged.
    """
    with scratch_scope():
        dated_calls, counts = select_for_export(calls, predicate, folder, strict)
        bucket.replace(dated_calls)
    return counts


def filter_fire_calls(calls: DataFrame) -> DataFrame:
    """Return the Fire calls that have a date key, with that key as ``call_date``."""
    return filter_with_call_date(calls.filter(is_fire()))


def compute_document_deltas(changes: DataFrame) -> DataFrame:
    """Compute the ``net`` change in call count per affected Fire document from ``before`` and ``after`` structs."""
    old, new = col("before"), col("after")
    versions = changes.filter(~old.eqNullSafe(new)).select(
        posexplode(array(old, new)).alias("is_new", "call")
    )
    fire_versions = filter_fire_calls(versions.select("is_new", "call.*"))
    return fire_versions.groupBy("call_date").agg(
        F.sum(2 * col("is_new") - 1).alias("net")
    )


def _select_exported_or_updated_calls(
    calls: DataFrame, updates: DataFrame
) -> DataFrame:
    """Select calls that are in a Fire document or are overwritten by an update, flagging the latter.

    The fields of an unexported call cannot affect any document, so everything except its id is set to null.
    """
    fields = struct(*(name for name in CALL_FIELDS if name != "id"))
    projected = calls.select(
        "id", when(is_fire() & date_key().isNotNull(), fields).alias("filed")
    )
    joined = projected.join(
        updates.select("id", lit(True).alias("written")), "id", "left"
    )
    is_overwritten = col("written").isNotNull()
    relevant_calls = joined.filter(col("filed").isNotNull() | is_overwritten)
    return relevant_calls.select("id", "filed.*", is_overwritten.alias(_OVERWRITTEN))


def refresh_documents(
    bucket: DocumentBucket,
    calls: DataFrame,
    messages: DataFrame,
    batch: Batch,
    seed: bool = False,
) -> DataFrame:
    """Apply a batch of messages to the Fire documents for ``calls``, rewriting only the documents that change.

    With ``seed``, a bucket that has never been written is first initialized from ``calls``, which is still scanned
    only once. Returns, per date, the call counts before and after and the action taken on the document.
    """
    updates = materialize(get_latest_messages(messages).select(*CALL_FIELDS))
    stored = materialize(
        _select_exported_or_updated_calls(calls, updates), split_by=_OVERWRITTEN
    )
    if seed and bucket.version == 0:
        bucket.replace(filter_with_call_date(stored))

    deltas = materialize(
        compute_document_deltas(
            with_before_and_after(stored.filter(_OVERWRITTEN), updates)
        )
    )
    unchanged = filter_with_call_date(
        stored.filter(~col(_OVERWRITTEN)).drop(_OVERWRITTEN)
    )
    bucket.update(deltas, unchanged.unionByName(filter_fire_calls(updates)), batch)

    after = coalesce("n_calls", lit(0))
    before = after - coalesce("net", lit(0))
    action = (
        when(col("net").isNull(), "unchanged")
        .when(before == 0, "created")
        .when(after == 0, "deleted")
        .otherwise("rewritten")
    )
    joined = bucket.contents().join(deltas, "call_date", "full")
    return joined.select(
        "call_date",
        before.alias("calls_before"),
        after.alias("calls_after"),
        action.alias("action"),
    )


def tag_calls_by_topic(calls: DataFrame, watch_words: DataFrame) -> DataFrame:
    """Return one row per call and ``topic`` with a keyword in the call type. Each distinct type is searched once."""
    matches = WordList.by_topic(watch_words).find_in(
        calls.select("calltype").distinct(), "calltype"
    )
    return join_lookup(
        calls, matches.select("calltype", "topic").distinct(), ["calltype"], "inner"
    )


def find_invalid_date_keys(calls: DataFrame) -> DataFrame:
    """Find calls whose time is too short for a date key (``short_time``) or gives an invalid date (``bad_date``)."""
    key = col("call_date")
    problem = when(key.isNull(), SHORT_TIME).otherwise("bad_date")
    invalid_calls = calls.withColumn("call_date", date_key()).filter(
        ~is_valid_date(key)
    )
    return invalid_calls.select("id", "calltime", problem.alias("problem"), "call_date")


def fire_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all calls, Fire calls, and Fire calls that an export would quarantine, in a single scan."""
    return read_input(spark, data_dir, "calls").agg(
        count("*").alias("calls"),
        count_if(is_fire()).alias("fire_calls"),
        count_if(date_key().isNull() & is_fire()).alias(SHORT_TIME),
    )


def fire_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the export: return each Fire call with its date key and exported field names."""
    return filter_fire_calls(read_input(spark, data_dir, "calls")).select(
        "call_date", *record_columns()
    )


def fire_date_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Fire calls that would fail a strict export or be exported under an invalid date key."""
    return find_invalid_date_keys(
        read_input(spark, data_dir, "calls").filter(is_fire())
    )


def export_fire_documents(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the Fire calls as one JSON array per date, and read them back with their document sizes."""
    folder = resolve_output_folder(spark, "export_fire_documents", output)
    bucket = DocumentBucket(spark, f"{folder}/bucket")
    export_documents(
        read_input(spark, data_dir, "calls"), is_fire(), bucket, folder, strict
    )
    return bucket.read_calls(with_size=True)


def refresh_fire_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply feed updates to the stored Fire documents, rewriting only those that change."""
    folder = resolve_output_folder(spark, "refresh_fire_documents", output)
    calls, feed = (
        ensure_input_unchanged(read_input(spark, data_dir, name), folder, name)
        for name in ("calls", "call_feed")
    )
    bucket = DocumentBucket(spark, f"{folder}/bucket")
    return refresh_documents(bucket, calls, feed, Batch("call_feed", 0), seed=True)


def export_topic_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one JSON array per watch list topic and date, and list the documents with their sizes."""
    location = (
        f"{resolve_output_folder(spark, 'export_topic_documents', output)}/bucket"
    )
    bucket = DocumentBucket(spark, location, ["topic", "call_date"])
    calls = read_input(spark, data_dir, "calls")
    watch_words = read_input(spark, data_dir, "watch_words")
    bucket.replace(filter_with_call_date(tag_calls_by_topic(calls, watch_words)))
    return bucket.listing()


FIRE_FILTER_COUNTS_SQL = f"""
SELECT count(*) AS calls, count(*) FILTER ({sql.is_fire()}) AS fire_calls,
       count(*) FILTER ({sql.is_fire()} AND length(coalesce(calltime, '')) < 10) AS short_time
FROM calls"""

FIRE_RECORDS_SQL = f"""
SELECT calltime[:10] AS call_date, {", ".join(f"{column} AS {field}" for column, field in RECORD_FIELDS.items())}
FROM calls WHERE {sql.is_fire()} AND length(calltime) >= 10"""

INVALID_DATE_KEYS_SQL = f"""
SELECT id, calltime, if(call_date IS NULL, 'short_time', 'bad_date') AS problem, call_date
FROM (SELECT *, CASE WHEN length(calltime) >= 10 THEN calltime[:10] END AS call_date FROM calls)
WHERE {sql.is_fire()} AND ({sql.valid_time("call_date || ' 01:00:00 AM'")}) IS NULL"""

FIRE_DOCUMENTS_SQL = f"""
SELECT calltime[:10] AS call_date, {sql.FIELDS},
       (1 + sum({sql.RECORD_BYTES}) OVER (PARTITION BY calltime[:10]))::BIGINT AS size_bytes
FROM calls WHERE {sql.is_fire()} AND length(calltime) >= 10"""

REFRESHED_DOCUMENTS_SQL = f"""WITH {sql.MERGED_CTES},
versions AS (
    SELECT {sql.FIELDS}, bool_or(is_old) AS was_filed, bool_or(NOT is_old) AS is_filed
    FROM (SELECT {sql.FIELDS}, true AS is_old FROM calls UNION ALL SELECT {sql.FIELDS}, false FROM merged)
    WHERE {sql.is_fire()} AND length(calltime) >= 10 GROUP BY ALL)
SELECT calltime[:10] AS call_date, count(*) FILTER (was_filed) AS calls_before,
       count(*) FILTER (is_filed) AS calls_after,
       CASE WHEN NOT bool_or(was_filed) THEN 'created' WHEN NOT bool_or(is_filed) THEN 'deleted'
            WHEN bool_and(was_filed AND is_filed) THEN 'unchanged' ELSE 'rewritten' END AS action
FROM versions GROUP BY 1"""

TOPIC_DOCUMENTS_SQL = f"""
WITH topics AS (
    SELECT DISTINCT calltype, topic
    FROM (SELECT DISTINCT calltype FROM calls)
    JOIN (SELECT * FROM watch_words WHERE topic <> '' AND word <> '') ON {sql.has_watch_word()})
SELECT topic, calltime[:10] AS call_date, count(*) AS n_calls, (1 + sum({sql.RECORD_BYTES}))::BIGINT AS size_bytes
FROM calls JOIN topics USING (calltype) WHERE length(calltime) >= 10 GROUP BY 1, 2"""
