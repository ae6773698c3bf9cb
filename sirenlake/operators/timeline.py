"""Rolling sums and sessionization, with window sizes bounded by time range rather than data volume."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from sirenlake.functions.times import time_bucket, to_seconds


def with_rolling_sum(
    counts: DataFrame,
    keys: Sequence[str],
    second: Column,
    weight: Column,
    window_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add the per-key sum of ``weight`` over the trailing ``window_seconds``, including the current row.

    ``counts`` must have one row per key and second. Time is bucketed by the window length. Each weight is
    added in its own bucket and subtracted in the next, so a partition holds at most two buckets of rows and
    needs only running sums, whereas a sliding frame would be recomputed for every row.
    """

    def build_delta(event_time: Column, delta: Column, is_entry: bool) -> Column:
        return struct(
            event_time.alias("_at"),
            delta.alias("_change"),
            lit(is_entry).alias("_enters"),
        )

    deltas = counts.select(
        "*",
        inline(
            array(
                build_delta(second, weight, True),
                build_delta(second + window_seconds, -weight, False),
            )
        ),
    )
    bucket_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_bucket_total = F.sum(when(col("_enters"), 0).otherwise(weight)).over(
        full_bucket_window
    )
    return (
        deltas.withColumn("_block", time_bucket(col("_at"), window_seconds))
        .withColumn(
            output_col, previous_bucket_total + F.sum("_change").over(bucket_window)
        )
        .filter("_enters")
        .select(*counts.columns, output_col)
    )


def session_slot(timestamp: Column, gap_seconds: int) -> Column:
    """Bucket a timestamp by the session gap. Rows with the same key and slot share a session and can be pre-aggregated."""
    return time_bucket(to_seconds(timestamp), gap_seconds)


def with_session_start(
    slots: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add the session's ``started_at`` to ``first_at``/``last_at`` intervals, given one row per key and session slot.

    A row starts a new session if it begins more than ``gap_seconds`` after all earlier rows for its key have ended.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("first_at") <= previous_end + lit(
        timedelta(seconds=gap_seconds)
    )
    session_starts = slots.withColumn(
        "started_at", when(continues_session, None).otherwise(col("first_at"))
    )
    return session_starts.withColumn("started_at", F.max("started_at").over(key_window))
