"""Call type spelling analysis: spelling variants, watch word matches and likely misspellings.

Each job aggregates calls by spelling first, so text matching runs on the much smaller set of distinct spellings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    levenshtein,
    lit,
    sequence,
    struct,
    when,
)

from sirenlake import sql_rules as sql
from sirenlake.functions.text import ascii_lower, clean_type, is_fire, null_to_empty
from sirenlake.operators.keywords import WordList
from sirenlake.operators.skew import join_lookup, with_group_total
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize_with_metrics


def _count_spellings(calls: DataFrame) -> DataFrame:
    return calls.groupBy(null_to_empty("calltype").alias("raw_type")).agg(
        count("*").alias("n_calls")
    )


def describe_spellings(calls: DataFrame) -> DataFrame:
    """Return each raw spelling and its cleansed type, with the call count and Fire flag for both."""
    spellings = _count_spellings(calls).withColumn("clean_type", clean_type("raw_type"))
    return with_group_total(spellings, ["clean_type"], "n_calls", "type_calls").select(
        "raw_type",
        "clean_type",
        "n_calls",
        "type_calls",
        is_fire("raw_type").alias("raw_is_fire"),
        is_fire("clean_type").alias("clean_is_fire"),
        col("raw_type").rlike("(?i)fire").alias("contains_fire"),
    )


def count_words(calls: DataFrame, watch_words: DataFrame) -> DataFrame:
    """Count the calls and distinct type spellings that match each watch word, alongside the total call count."""
    spellings, metrics = materialize_with_metrics(
        _count_spellings(calls), calls=F.sum("n_calls")
    )
    word_list = WordList(watch_words.select("word"))
    matches = (
        word_list.find_in(spellings, "raw_type")
        .groupBy("word")
        .agg(
            F.sum("n_calls").alias("matched_calls"),
            count("*").alias("matched_spellings"),
        )
    )
    words = word_list.words.withColumn(
        "total_calls", lit(metrics["calls"] or 0).cast("bigint")
    )
    return words.join(matches, "word", "left").fillna(0)


def suggest_types(
    calls: DataFrame, support_denominator: int = 500, max_distance: int = 2
) -> DataFrame:
    """Match each rare cleansed type to the nearest common type within ``max_distance`` edits, if any.

    A type is common if it has at least ``1 / support_denominator`` of the calls, so there are at most
    ``support_denominator`` common types. Candidates are blocked by length, so only types of similar length are compared.
    """
    counts = calls.groupBy(clean_type().alias("calltype")).agg(
        count("*").alias("n_calls")
    )
    counts, metrics = materialize_with_metrics(counts, calls=F.sum("n_calls"))
    types = counts.filter(col("calltype") != "").withColumn(
        "folded", ascii_lower("calltype")
    )
    is_common = col("n_calls") * support_denominator >= (metrics["calls"] or 0)
    length = F.length("calltype")

    common_types = types.filter(is_common).select(
        explode(sequence(length - max_distance, length + max_distance)).alias("length"),
        struct("calltype", "n_calls", "folded").alias("common"),
    )
    pairs = join_lookup(
        types.filter(~is_common).withColumn("length", length), common_types, ["length"]
    )
    candidate = struct(
        "distance", -col("common.n_calls"), col("common.calltype").alias("suggestion")
    )
    return (
        pairs.withColumn(
            "distance", levenshtein("folded", "common.folded", max_distance)
        )
        .groupBy("calltype", "n_calls")
        .agg(F.min(when(col("distance") >= 0, candidate)).alias("best"))
        .select("calltype", "n_calls", "best.suggestion", "best.distance")
    )


def call_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw spellings map to each cleansed type, and where cleansing changes the Fire flag."""
    return describe_spellings(read_input(spark, data_dir, "calls"))


def watch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls before and after the whole-word filter, for every word on the watch list."""
    return count_words(
        read_input(spark, data_dir, "calls"), read_input(spark, data_dir, "watch_words")
    )


def match_misspelled_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match rare call types against common ones to find likely misspellings."""
    return suggest_types(read_input(spark, data_dir, "calls"))


TYPE_SPELLINGS_SQL = f"""
WITH spellings AS (
    SELECT coalesce(calltype, '') AS raw_type, {sql.clean_type()} AS clean_type, count(*) AS n_calls
    FROM calls GROUP BY 1, 2)
SELECT *, (sum(n_calls) OVER (PARTITION BY clean_type))::BIGINT AS type_calls,
       {sql.is_fire("raw_type")} AS raw_is_fire, {sql.is_fire("clean_type")} AS clean_is_fire,
       contains({sql.lower("raw_type")}, 'fire') AS contains_fire
FROM spellings"""

WORD_COUNTS_SQL = f"""
SELECT word, (SELECT count(*) FROM calls) AS total_calls, coalesce(sum(n), 0)::BIGINT AS matched_calls,
       count(calltype) AS matched_spellings
FROM (SELECT DISTINCT {sql.lower("word")} AS word FROM watch_words WHERE word <> '')
LEFT JOIN (SELECT calltype, count(*) AS n FROM calls GROUP BY 1) ON {sql.has_watch_word()}
GROUP BY word"""

# DuckDB measures edit distance in bytes, so map each pair's non-ASCII characters to the unused uppercase letters.
TYPE_SUGGESTIONS_SQL = f"""
WITH counts AS (SELECT {sql.clean_type()} AS calltype, count(*) AS n_calls FROM calls GROUP BY 1),
kinds AS (
    SELECT *, {sql.lower("calltype")} AS folded, n_calls * 500 >= (SELECT count(*) FROM calls) AS is_common
    FROM counts WHERE calltype <> ''),
pairs AS (
    SELECT r.calltype, c.calltype AS suggestion, c.n_calls AS weight, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS spare,
           concat(array_to_string(list_distinct(regexp_extract_all(r.folded || c.folded, '[^[:ascii:]]')), '')) AS wide,
           levenshtein(translate(r.folded, wide, spare), translate(c.folded, wide, spare))::INT AS distance
    FROM kinds r JOIN kinds c ON c.is_common AND NOT r.is_common AND abs(length(r.folded) - length(c.folded)) <= 2),
best AS (
    SELECT * FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY calltype ORDER BY distance, weight DESC, suggestion) = 1)
SELECT calltype, n_calls, suggestion, distance FROM kinds LEFT JOIN best USING (calltype) WHERE NOT is_common"""
