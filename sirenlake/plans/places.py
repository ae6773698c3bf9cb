"""Address-level analysis: frequent callers, repeat fires, sessionization and follow-up calls.

Calls can be heavily skewed towards one address, so no job here sorts all of an address's calls in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, struct, when

from sirenlake import sql_rules as sql
from sirenlake.functions.text import clean_type, is_fire
from sirenlake.functions.times import DAY
from sirenlake.operators.ordered import OrderedGroups, lead
from sirenlake.operators.selection import filter_with_place, filter_with_valid_time
from sirenlake.operators.skew import join_large_lookup, with_group_total
from sirenlake.operators.timeline import (
    session_slot,
    with_session_start,
    with_rolling_sum,
)
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize


def find_busiest_places(calls: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the top places by call count, with their Fire call count, distinct type count and most frequent type."""
    place_stats = (
        filter_with_place(calls)
        .groupBy("place", clean_type().alias("calltype"))
        .agg(count("*").alias("type_calls"), count_if(is_fire()).alias("fire_calls"))
        .groupBy("place")
        .agg(
            F.sum("type_calls").alias("n_calls"),
            F.sum("fire_calls").alias("fire_calls"),
            count("*").alias("n_types"),
            F.min(struct(-col("type_calls"), "calltype"))["calltype"].alias("top_type"),
        )
    )
    sort_keys = (desc("n_calls"), "place")
    return (
        place_stats.orderBy(*sort_keys)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*")
    )


def find_repeat_calls(
    calls: DataFrame, days: int = 30, min_calls: int = 3
) -> DataFrame:
    """Return calls whose place has at least ``min_calls`` calls in the trailing ``days``, with that rolling count."""
    valid_calls = materialize(
        filter_with_place(filter_with_valid_time(calls)).select(
            "id", "place", "called_at", "second"
        )
    )
    counts_per_second = valid_calls.groupBy("place", "second").count()
    rolling_counts = with_rolling_sum(
        counts_per_second,
        ["place"],
        col("second"),
        col("count"),
        days * DAY,
        "recent_calls",
    )
    flagged = rolling_counts.filter(col("recent_calls") >= min_calls).drop("count")
    repeat_calls = join_large_lookup(valid_calls, flagged, ["place", "second"], "inner")
    return repeat_calls.select("id", "place", "called_at", "recent_calls")


def sessionize_calls(calls: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Group each place's calls into sessions in which consecutive calls are at most ``gap_seconds`` apart."""
    slot_stats = (
        filter_with_place(filter_with_valid_time(calls))
        .groupBy("place", session_slot(col("called_at"), gap_seconds))
        .agg(
            F.min("called_at").alias("first_at"),
            F.max("called_at").alias("last_at"),
            count("*").alias("n_calls"),
            count_if(is_fire()).alias("fire_calls"),
        )
    )
    return (
        with_session_start(slot_stats, ["place"], gap_seconds)
        .groupBy("place", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("n_calls").alias("n_calls"),
            F.sum("fire_calls").alias("fire_calls"),
        )
    )


def summarize_follow_ups(calls: DataFrame, days: int = 7) -> DataFrame:
    """Compute the follow-up count, rate and median gap for each pair of call types.

    A follow-up is the next call at the same place, provided it occurs within ``days``.
    """
    calls_with_place = filter_with_place(calls)
    valid_calls = filter_with_valid_time(calls_with_place).select(
        "place", "second", "id", clean_type().alias("calltype")
    )
    place_groups = OrderedGroups(calls_with_place, ["place"], ["second", "id"])
    calls_with_next = place_groups.scan(
        valid_calls, next=lead(struct("calltype", "second"))
    )

    # Compute the exact median from a histogram with at most one row per type pair and gap in seconds.
    # Keep calls without a follow-up under a null next type, since they count towards the rate's denominator.
    gap = col("next.second") - col("second")
    is_follow_up = gap <= days * DAY
    histogram = calls_with_next.groupBy(
        col("calltype").alias("first_type"),
        when(is_follow_up, col("next.calltype")).alias("next_type"),
        when(is_follow_up, gap).alias("gap"),
    ).count()
    pair_window = Window.partitionBy("first_type", "next_type")
    midpoint_offset = 2 * F.sum("count").over(pair_window.orderBy("gap")) - F.sum(
        "count"
    ).over(pair_window)
    lower_median = F.min(when(col("past_middle") >= 0, col("gap")))
    upper_median = F.min(when(col("past_middle") > 0, col("gap")))
    pair_stats = (
        histogram.withColumn("past_middle", midpoint_offset)
        .groupBy("first_type", "next_type")
        .agg(
            F.sum("count").alias("n_pairs"),
            ((lower_median + upper_median) / 2).alias("median_seconds"),
        )
    )
    return (
        with_group_total(pair_stats, ["first_type"], "n_pairs", "type_calls")
        .filter(col("next_type").isNotNull())
        .withColumn("rate", col("n_pairs") / col("type_calls"))
        .select("first_type", "next_type", "n_pairs", "rate", "median_seconds")
    )


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 addresses by call count, with their Fire call count and most frequent call type."""
    return find_busiest_places(read_input(spark, data_dir, "calls"))


def repeat_fire_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the third and later Fire calls at an address within 30 days, to detect faulty alarms and repeat fires."""
    return find_repeat_calls(read_input(spark, data_dir, "calls").filter(is_fire()))


def address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each address's calls into episodes using a 30-minute inactivity gap."""
    return sessionize_calls(read_input(spark, data_dir, "calls"))


def follow_up_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and median gap of call type transitions at the same address within a week."""
    return summarize_follow_ups(read_input(spark, data_dir, "calls"))


_VALID_CALLS_CTES = f"{sql.TYPED_CTE}, counted AS (SELECT * FROM typed WHERE place IS NOT NULL AND called_at IS NOT NULL)"

BUSIEST_PLACES_SQL = f"""WITH {sql.TYPED_CTE},
kinds AS (
    SELECT place, calltype, count(*) AS n, count(*) FILTER (is_fire) AS fires
    FROM typed WHERE place IS NOT NULL GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY sum(n) DESC, place))::INT AS position, place, sum(n)::BIGINT AS n_calls,
       sum(fires)::BIGINT AS fire_calls, count(*) AS n_types, first(calltype ORDER BY n DESC, calltype) AS top_type
FROM kinds GROUP BY place QUALIFY position <= 100"""

REPEAT_FIRES_SQL = f"""WITH {_VALID_CALLS_CTES}
SELECT id, place, called_at,
       count(*) OVER (PARTITION BY place ORDER BY called_at RANGE INTERVAL 2591999 SECONDS PRECEDING) AS recent_calls
FROM counted WHERE is_fire QUALIFY recent_calls >= 3"""

EPISODES_SQL = f"""WITH {_VALID_CALLS_CTES},
gaps AS (
    SELECT *, date_diff('second', lag(called_at) OVER (PARTITION BY place ORDER BY called_at), called_at) AS gap
    FROM counted),
numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY place ORDER BY called_at) AS episode FROM gaps)
SELECT place, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS n_calls,
       count(*) FILTER (is_fire) AS fire_calls
FROM numbered GROUP BY place, episode"""

FOLLOW_UPS_SQL = f"""WITH {_VALID_CALLS_CTES},
chained AS (
    SELECT calltype AS first_type, lead(calltype) OVER w AS next_type,
           date_diff('second', called_at, lead(called_at) OVER w) AS gap,
           count(*) OVER (PARTITION BY calltype) AS type_calls
    FROM counted WINDOW w AS (PARTITION BY place ORDER BY called_at, id))
SELECT first_type, next_type, count(*) AS n_pairs, count(*) / any_value(type_calls) AS rate,
       median(gap)::DOUBLE AS median_seconds
FROM chained WHERE gap <= 604800 GROUP BY 1, 2"""
