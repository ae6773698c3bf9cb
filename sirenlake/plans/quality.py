"""Data quality checks for the calls table: column profiles and missing or duplicate incident numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
)

from sirenlake import sql_rules as sql
from sirenlake.functions.ids import id_prefix, id_serial, is_serial_id, normalize_id
from sirenlake.functions.text import APOSTROPHE_ESCAPE, is_ascii
from sirenlake.operators.ordered import OrderedGroups, lag
from sirenlake.operators.skew import join_lookup
from sirenlake.schema import CALL_FIELDS
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize

_BLOCK_BITS = 6
_BLOCK_SIZE = 1 << _BLOCK_BITS


def profile_fields(calls: DataFrame) -> DataFrame:
    """Profile each column: missing and distinct values, leftover quotes and escapes, maximum length and mode."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value_counts = (
        calls.unpivot([], list(CALL_FIELDS), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    # Add a zero-count row per column so that every column is profiled even when the table is empty.
    fields = calls.sparkSession.range(1).select(
        explode(lit(list(CALL_FIELDS))).alias("field")
    )
    value_counts = value_counts.unionByName(
        fields.withColumn("count", lit(0)), allowMissingColumns=True
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-col("count")).alias("fewer"), value))
    )
    return value_counts.groupBy("field").agg(
        count_rows_where(value.isNull()).alias("n_null"),
        count_rows_where(value == "").alias("n_empty"),
        count(value).alias("n_distinct"),
        count_rows_where(value.contains('"')).alias("n_quoted"),
        count_rows_where(value.contains(APOSTROPHE_ESCAPE)).alias("n_escaped"),
        count_rows_where(~is_ascii(value)).alias("n_non_ascii"),
        F.max(length(value)).alias("max_chars"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["fewer"], lit(0)).alias("top_count"),
    )


def find_sequence_gaps(calls: DataFrame) -> DataFrame:
    """Find ranges of missing serial numbers between incident numbers with the same prefix.

    Serials are first packed into 64-bit bitmaps, which deduplicates them and leaves up to 64x fewer rows to sort.
    """
    serials = calls.filter(is_serial_id()).select(
        id_prefix().alias("prefix"), id_serial().alias("serial")
    )
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("serial") % _BLOCK_SIZE).cast("int")
    )
    block_index = shiftright("serial", _BLOCK_BITS).alias("block")
    blocks = serials.groupBy("prefix", block_index).agg(bit_or(bitmask).alias("bits"))

    block_start = col("block") * _BLOCK_SIZE
    bitmap = col("bits")
    max_serial = block_start + length(F.bin(bitmap)) - 1
    blocks_with_previous = OrderedGroups(serials, ["prefix"], ["block"]).scan(
        blocks, before=lag(max_serial)
    )
    present_serials = F.filter(
        sequence(block_start, max_serial),
        lambda serial: bit_get(bitmap, (serial - block_start).cast("int")) == 1,
    )
    decoded_blocks = blocks_with_previous.select(
        "prefix", array_prepend(present_serials, col("before")).alias("present")
    )

    previous_serial = get("present", col("index") - 1)
    current_serial = col("high")
    return (
        decoded_blocks.select("*", posexplode("present").alias("index", "high"))
        .filter(current_serial - previous_serial > 1)
        .select(
            "prefix",
            (previous_serial + 1).alias("first_missing"),
            (current_serial - 1).alias("last_missing"),
            (current_serial - previous_serial - 1).alias("n_missing"),
        )
    )


def find_id_variants(calls: DataFrame) -> DataFrame:
    """Find calls whose id bypasses exact-key deduplication because of lowercase letters, quotes or spaces.

    ``status`` indicates whether the call with the normalized id (``plain_id``) is identical (``same``),
    different (``differs``) or missing (``only_variant``).
    """
    payload = struct(*(name for name in CALL_FIELDS if name != "id"))
    variants = calls.select(
        "id", normalize_id().alias("plain_id"), payload.alias("variant")
    )
    variants = materialize(variants.filter(col("id") != col("plain_id")))
    canonical_calls = calls.select(col("id").alias("plain_id"), payload.alias("twin"))
    canonical_calls = canonical_calls.join(
        variants.select("plain_id").distinct(), "plain_id", "left_semi"
    )
    canonical_payload = col("twin")
    status = (
        when(canonical_payload.isNull(), "only_variant")
        .when(canonical_payload == col("variant"), "same")
        .otherwise("differs")
    )
    return join_lookup(variants, canonical_calls, ["plain_id"]).select(
        "id", "plain_id", status.alias("status")
    )


def call_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the calls table for missing values, leftover quotes and escapes, length and skew."""
    return profile_fields(read_input(spark, data_dir, "calls"))


def incident_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of incident numbers missing from the calls table, which suggest lost or rejected lines."""
    return find_sequence_gaps(read_input(spark, data_dir, "calls"))


def incident_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that are duplicated because a sender changed the case, quoting or spacing of their id."""
    return find_id_variants(read_input(spark, data_dir, "calls"))


FIELD_PROFILE_SQL = f"""
WITH cells AS (SELECT field, value FROM calls UNPIVOT INCLUDE NULLS (value FOR field IN ({sql.FIELDS}))),
tops AS (
    SELECT field, value AS top_value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) = 1)
SELECT field, count(cells.field) - count(value) AS n_null, count(*) FILTER (value = '') AS n_empty,
       count(DISTINCT value) AS n_distinct, count(*) FILTER (contains(value, '"')) AS n_quoted,
       count(*) FILTER (contains(value, '[esc quote]')) AS n_escaped,
       count(*) FILTER (regexp_matches(value, '[^[:ascii:]]')) AS n_non_ascii, max(length(value))::INT AS max_chars,
       any_value(top_value) AS top_value, coalesce(any_value(n), 0) AS top_count
FROM unnest({list(CALL_FIELDS)}) AS fields (field) LEFT JOIN cells USING (field) LEFT JOIN tops USING (field)
GROUP BY field"""

SEQUENCE_GAPS_SQL = """
WITH numbers AS (
    SELECT DISTINCT regexp_extract(id, '[A-Z]+') AS prefix, try_cast(regexp_extract(id, '[0-9]+') AS BIGINT) AS serial
    FROM calls WHERE regexp_full_match(id, '[A-Z]+[0-9]{1,18}'))
SELECT prefix, serial + 1 AS first_missing, upcoming - 1 AS last_missing, upcoming - serial - 1 AS n_missing
FROM (SELECT *, lead(serial) OVER (PARTITION BY prefix ORDER BY serial) AS upcoming FROM numbers)
WHERE upcoming > serial + 1"""

ID_VARIANTS_SQL = f"""
WITH variants AS (SELECT * REPLACE ({sql.upper("trim(id, chr(34) || ' ')")} AS id), calls.id AS stored FROM calls)
SELECT stored AS id, variants.id AS plain_id,
       CASE WHEN calls.id IS NULL THEN 'only_variant' WHEN {sql.calls_equal("variants", "calls")} THEN 'same'
            ELSE 'differs' END AS status
FROM variants LEFT JOIN calls ON calls.id = variants.id WHERE stored <> variants.id"""
