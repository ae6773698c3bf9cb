"""Delivery quality checks: duplicate file deliveries and gaps in the live feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    sha2,
    unhex,
)

from sirenlake import sql_rules as sql
from sirenlake.operators.selection import filter_with_valid_time
from sirenlake.operators.skew import LookupTable
from sirenlake.operators.timeline import session_slot
from sirenlake.plans.parsing import ACCEPTED, parse_stored_lines
from sirenlake.sources.inputs import read_input


def find_duplicate_deliveries(parsed: DataFrame) -> DataFrame:
    """Count each file's distinct accepted lines by the earlier file that first delivered them.

    ``share`` is that count as a fraction of the file's distinct accepted lines. Each line is attributed only to
    its first file, so a line present in every file produces one row per file rather than one per pair of files.
    """
    digest = unhex(sha2("line", 256)).alias("digest")
    line_hashes = (
        parsed.filter(col("outcome") == ACCEPTED).select("file_id", digest).distinct()
    )
    # In both windows, a partition has at most one row per file.
    line_counts = (
        line_hashes.withColumn(
            "first_file_id", F.min("file_id").over(Window.partitionBy("digest"))
        )
        .groupBy("file_id", "first_file_id")
        .agg(count("*").alias("n_lines"))
    )
    share = col("n_lines") / F.sum("n_lines").over(Window.partitionBy("file_id"))
    return line_counts.withColumn("share", share).filter(
        col("first_file_id") < col("file_id")
    )


def find_feed_gaps(feed: DataFrame, min_seconds: int = 1800) -> DataFrame:
    """Return gaps in the feed longer than ``min_seconds``, each with its ``held_messages`` count.

    These are delayed messages: the call was made during the gap, but the message arrived after it.
    A quiet period has none, whereas an outage has many.
    """
    ts = col("received_at")
    # A qualifying gap cannot fit inside a slot, so the window needs only one row per slot regardless of feed volume.
    slots = feed.groupBy(session_slot(ts, min_seconds)).agg(
        F.min(ts).alias("silent_until"), F.max(ts).alias("last_at")
    )
    start = col("silent_from")
    end = col("silent_until")
    gaps = slots.select(
        lag("last_at").over(Window.orderBy(end)).alias("silent_from"), end
    )
    days = explode(sequence(start.cast("date"), end.cast("date")))
    gaps_by_day = LookupTable(
        gaps.filter(end - start > lit(timedelta(seconds=min_seconds))).withColumn(
            "day", days
        ),
        ["day"],
    )

    called_at = col("called_at")
    delayed = (
        gaps_by_day.join(
            filter_with_valid_time(feed).withColumn("day", called_at.cast("date")),
            "inner",
        )
        .filter((start < called_at) & (called_at < end) & (end <= ts))
        .groupBy(start, end)
        .agg(count_distinct("msg_id").alias("held_messages"))
    )
    return (
        gaps_by_day.table.select(start, end)
        .distinct()
        .join(delayed, ["silent_from", "silent_until"], "left")
        .fillna(0)
    )


def resent_call_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that duplicate lines from earlier files, such as after a failed transfer is retried."""
    return find_duplicate_deliveries(
        parse_stored_lines(read_input(spark, data_dir, "call_lines"))
    )


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live feed gaps longer than 30 minutes and the number of messages delayed by each."""
    return find_feed_gaps(read_input(spark, data_dir, "call_feed"))


DUPLICATE_DELIVERIES_SQL = f"""WITH {sql.LINES_CTES},
sightings AS (
    SELECT DISTINCT file_id, line, min(file_id) OVER (PARTITION BY line) AS first_file_id
    FROM call_lines SEMI JOIN accepted USING (file_id, line_no))
SELECT file_id, first_file_id, count(*) AS n_lines, count(*) / sum(count(*)) OVER (PARTITION BY file_id) AS share
FROM sightings GROUP BY 1, 2 QUALIFY first_file_id < file_id"""

FEED_GAPS_SQL = f"""
WITH spells AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until FROM call_feed
    QUALIFY silent_until > silent_from + INTERVAL 30 MINUTES)
SELECT silent_from, silent_until, count(DISTINCT msg_id) AS held_messages
FROM spells LEFT JOIN (SELECT *, {sql.valid_time()} AS t FROM call_feed)
    ON silent_from < t AND t < silent_until AND silent_until <= received_at
GROUP BY 1, 2"""
