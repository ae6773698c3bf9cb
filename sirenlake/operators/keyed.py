"""Last-write-wins semantics for rows that share a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from sirenlake.functions.ids import has_id


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols``. Columns in ``totals`` are summed per key.

    Uses an aggregate rather than a window, so each task shuffles only one row even for the hottest key.
    """
    struct_cols = [
        *order_cols,
        *(name for name in df.columns if name not in (*keys, *order_cols, *totals)),
    ]
    sums = (F.sum(name).alias(name) for name in totals)
    latest = df.groupBy(*keys).agg(F.max(struct(*struct_cols)).alias("winner"), *sums)
    return latest.select(
        *(f"winner.{name}" if name in struct_cols else name for name in df.columns)
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the feed message with the highest ``msg_id`` for each incident. Messages without an id are ignored."""
    return get_latest_records(messages.filter(has_id()), ["id"], ["msg_id"])


def with_before_and_after(
    target: DataFrame, updates: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add ``before`` (target row) and ``after`` (incoming row) structs to each update. ``before`` is null for new ids.

    Ids must be unique on both sides. The target is first semi-joined to the updated ids, which Spark does
    without shuffling it when there are few updates.
    """
    row_struct = struct(*(columns or updates.columns))
    matched = target.join(updates.select("id"), "id", "left_semi").select(
        "id", row_struct.alias("before")
    )
    return updates.withColumn("after", row_struct).join(matched, "id", "left")
