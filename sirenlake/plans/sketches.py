"""Approximate aggregations using fixed-size sketches, where exact results would need a row per address or message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
)

from sirenlake.functions.times import year_month, to_seconds
from sirenlake.operators.selection import filter_with_place, filter_with_valid_time
from sirenlake.sources.inputs import read_input
from sirenlake.sources.tables import Table
from sirenlake.sources.workspace import resolve_output_folder

# 2**14 registers take 16 KB and give a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Merge per-partition sketches in this many intermediate groups, so no single task has to merge them all.
_MERGE_FAN_IN = 256


def summarize_months(calls: DataFrame) -> DataFrame:
    """Return, per month, the number of calls with a place and a HyperLogLog sketch of those places."""
    by_month = filter_with_place(filter_with_valid_time(calls)).groupBy(
        year_month(col("called_at")).alias("month")
    )
    return by_month.agg(
        count("*").alias("n_calls"), hll_sketch_agg("place", _HLL_BITS).alias("places")
    )


def estimate_distinct_places(summaries: DataFrame) -> DataFrame:
    """Roll up monthly summaries into call counts and estimated distinct places per month, year and ``all``."""
    periods = array("month", substring("month", 1, 4), lit("all"))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            hll_sketch_estimate(hll_union_agg("places")).alias("n_places"),
        )
    )


def estimate_frequent_places(
    calls: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find heavy hitters in one scan: places with at least ``1 / support_denominator`` of the calls.

    Returns every place that meets the threshold and none below half of it. With twenty counters per possible
    result, the frequent-items sketch's error is under 20% of the threshold, so the cutoff is set at 75% of it.
    """
    n_counters = 20 * support_denominator
    merged = (
        filter_with_place(calls)
        .withColumn("merger", spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(place, {n_counters})").alias("sketch"),
            count("*").alias("calls"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("calls").alias("total_calls"),
        )
    )
    top_places = inline(
        expr(f"approx_top_k_estimate(sketch, {2 * support_denominator})")
    ).alias("place", "est_calls")
    return merged.select(top_places, "total_calls").filter(
        col("est_calls") * support_denominator >= 0.75 * col("total_calls")
    )


def estimate_delay_quantiles(feed: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum call-to-write delay in seconds, per arrival day."""
    messages = filter_with_valid_time(
        feed.select("msg_id", "received_at", "calltime")
    ).select("msg_id", "received_at", "second")
    delay = to_seconds(col("received_at")) - col("second")
    quantiles = percentile_approx(delay, list(_QUANTILES.values()), 10_000)
    return (
        messages.distinct()
        .groupBy(col("received_at").cast("date").alias("day"))
        .agg(
            count("*").alias("n_messages"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max(delay).alias("max_delay"),
        )
    )


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct addresses per month, per year and overall."""
    table_path = f"{resolve_output_folder(spark, 'approx_distinct_addresses', output)}/monthly_summaries"
    summary_table = Table(
        spark, table_path, "month string, n_calls bigint, places binary"
    )
    summary_table.replace(summarize_months(read_input(spark, data_dir, "calls")))
    return estimate_distinct_places(summary_table.read())


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses account for at least 0.1% of calls, without counting every address."""
    return estimate_frequent_places(read_input(spark, data_dir, "calls"))


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily feed delay quantiles, to detect backlogs and choose a late-data threshold."""
    return estimate_delay_quantiles(read_input(spark, data_dir, "call_feed"))
