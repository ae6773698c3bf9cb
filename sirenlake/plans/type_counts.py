"""Build and maintain the count table, which stores the number of calls per cleansed type."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    lit,
    posexplode,
    raise_error,
    when,
)

from sirenlake import settings
from sirenlake import sql_rules as sql
from sirenlake.functions.text import clean_type
from sirenlake.operators.keyed import with_before_and_after, get_latest_messages
from sirenlake.operators.skew import join_lookup
from sirenlake.sources.commits import Batch
from sirenlake.sources.inputs import ensure_input_unchanged, read_input
from sirenlake.sources.tables import KeyedTable
from sirenlake.sources.workspace import materialize, resolve_output_folder


def get_count_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the count table in a job's folder, keyed by ``calltype``."""
    schema = f"count {settings.get_count_type(spark)}, calltype string"
    return KeyedTable(spark, f"{folder}/call_types", schema, ["calltype"])


def _cast_to_count_type(spark: SparkSession, n_calls: Column) -> Column:
    """Cast a count to the configured count type, failing the job on overflow instead of wrapping around."""
    overflow_error = raise_error(
        f"a count does not fit the count table; set {settings.COUNT_TYPE}=bigint"
    )
    return coalesce(
        n_calls.try_cast(settings.get_count_type(spark)), overflow_error
    ).alias("count")


def count_types(calls: DataFrame, calltype: Column | None = None) -> DataFrame:
    """Return ``calltype`` and ``count``, grouped by the given string expression (default: the cleansed type)."""
    key = clean_type() if calltype is None else calltype
    return calls.groupBy(key.alias("calltype")).agg(
        _cast_to_count_type(calls.sparkSession, count("*"))
    )


def rank_types(counts: DataFrame, ascending: bool = False) -> DataFrame:
    """Add a frequency ``rank`` and sort by count, descending by default. Equal counts share a rank."""
    # The unpartitioned window is small: n calls produce at most sqrt(2n) distinct counts.
    higher_counts_window = Window.orderBy(desc("count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("types").over(higher_counts_window), lit(0)) + 1
    ranks = (
        counts.groupBy("count")
        .agg(count("*").alias("types"))
        .select("count", rank.cast("int").alias("rank"))
    )
    ranked = join_lookup(counts, ranks, ["count"]).select("calltype", "count", "rank")
    return ranked.orderBy("count", "calltype", ascending=[ascending, True])


def upsert_counts(table: KeyedTable, counts: DataFrame) -> DataFrame:
    """Upsert counts by call type and return the updated table with ``old_count`` and ``change``."""
    existing = table.read().select(
        "calltype", col("count").alias("old_count"), lit(True).alias("stood")
    )
    counts = materialize(counts)
    table.upsert(counts)
    upserted_keys = counts.select("calltype", lit(True).alias("written"))
    change_type = (
        when(col("stood").isNull(), "inserted")
        .when(col("written"), "replaced")
        .otherwise("kept")
    )
    joined = (
        table.read()
        .join(existing, "calltype", "left")
        .join(upserted_keys, "calltype", "left")
    )
    return joined.select("calltype", "count", "old_count", change_type.alias("change"))


def compute_type_deltas(changes: DataFrame) -> DataFrame:
    """Count incidents ``gained`` and ``lost`` per type, from ``before`` and ``after`` structs with cleansed types."""
    old_type = col("before.calltype")
    new_type = col("after.calltype")
    type_changes = changes.filter(~old_type.eqNullSafe(new_type)).select(
        posexplode(array(old_type, new_type)).alias("is_new", "calltype")
    )
    return (
        type_changes.filter(col("calltype").isNotNull())
        .groupBy("calltype")
        .agg(F.sum("is_new").alias("gained"), F.sum(1 - col("is_new")).alias("lost"))
    )


def apply_count_deltas(table: KeyedTable, deltas: DataFrame, batch: Batch) -> None:
    """Apply deltas to the count table and drop types whose count reaches zero. Idempotent per batch."""
    net_deltas = deltas.select("calltype", (col("gained") - col("lost")).alias("count"))
    totals = (
        table.read()
        .unionByName(net_deltas)
        .groupBy("calltype")
        .agg(_cast_to_count_type(table.spark, F.sum("count")))
    )
    table.replace(totals.filter(col("count") != 0), batch)


def adjust_counts(
    table: KeyedTable, calls: DataFrame, messages: DataFrame, batch: Batch
) -> DataFrame:
    """Incrementally update the counts of ``calls`` from a batch of messages, without a full recount.

    Returns, per type, the count before, the incidents gained and lost, and the count after.
    """
    calltype = clean_type().alias("calltype")
    updates = materialize(
        get_latest_messages(messages.select("id", "msg_id", calltype)).drop("msg_id")
    )
    deltas = materialize(
        compute_type_deltas(
            with_before_and_after(calls.select("id", calltype), updates)
        )
    )
    apply_count_deltas(table, deltas, batch)

    updated_counts = table.read().select(
        "calltype", col("count").cast("bigint").alias("count_after")
    )
    count_before = col("count_after") - col("gained") + col("lost")
    joined = updated_counts.join(deltas, "calltype", "full").fillna(0)
    return joined.select(
        "calltype", count_before.alias("count_before"), "gained", "lost", "count_after"
    )


def call_type_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the calls of each cleansed type, write the count table and rank the types."""
    table = get_count_table(
        spark, resolve_output_folder(spark, "call_type_frequency", output)
    )
    table.replace(count_types(read_input(spark, data_dir, "calls")))
    return rank_types(table.read())


def upsert_type_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert recomputed counts into a copy of the existing count table, leaving types without calls unchanged."""
    table = get_count_table(
        spark, resolve_output_folder(spark, "upsert_type_counts", output)
    )
    table.replace(read_input(spark, data_dir, "type_counts"))
    return upsert_counts(table, count_types(read_input(spark, data_dir, "calls")))


def adjust_type_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update type counts from the feed, decrementing the old type of each reclassified call."""
    folder = resolve_output_folder(spark, "adjust_type_counts", output)
    calls, feed = (
        ensure_input_unchanged(read_input(spark, data_dir, name), folder, name)
        for name in ("calls", "call_feed")
    )
    table = get_count_table(spark, folder)
    table.seed(count_types(calls))
    return adjust_counts(table, calls, feed, Batch("call_feed", 0))


TYPE_FREQUENCY_SQL = f"""
SELECT {sql.clean_type()} AS calltype, count(*)::INT AS count, (rank() OVER (ORDER BY count(*) DESC))::INT AS rank
FROM calls GROUP BY 1 ORDER BY 2 DESC"""

UPSERTED_COUNTS_SQL = f"""
WITH fresh AS (SELECT {sql.clean_type()} AS calltype, count(*)::INT AS n FROM calls GROUP BY 1)
SELECT coalesce(fresh.calltype, standing.calltype) AS calltype, coalesce(n, standing.count) AS count,
       standing.count AS old_count,
       CASE WHEN standing.calltype IS NULL THEN 'inserted' WHEN n IS NULL THEN 'kept' ELSE 'replaced' END AS change
FROM fresh FULL JOIN type_counts standing ON fresh.calltype = standing.calltype"""

ADJUSTED_COUNTS_SQL = f"""WITH {sql.MERGED_CTES},
earlier AS (SELECT id, {sql.clean_type()} AS calltype, true AS had FROM calls),
later AS (SELECT id, {sql.clean_type()} AS calltype, true AS has FROM merged)
SELECT calltype, count(had) AS count_before, count(*) - count(had) AS gained, count(*) - count(has) AS lost,
       count(has) AS count_after
FROM earlier FULL JOIN later USING (id, calltype) GROUP BY calltype"""
