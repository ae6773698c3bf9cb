"""Skew-tolerant window functions over groups of any size.

A plain window sorts a whole group in one task. Regular groups still use one, but hot-key groups are
range-partitioned into consecutive slices. Each slice is scanned independently and then corrected using
one-row summaries of the neighbouring slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from sirenlake import settings
from sirenlake.operators.skew import build_hot_key_filter
from sirenlake.sources.workspace import materialize

_SLICE_COLUMN = "_slice"


class Scan(NamedTuple):
    """A window function decomposed into four steps.

    ``inside`` runs over the rows of a slice, ``summary`` aggregates a slice given its sort key, ``carry``
    runs over the summaries of a group, and ``combine`` merges the results of ``inside`` and ``carry``.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _adjacent_row_scan(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> Scan:
    # Wrap the value in a struct to distinguish a null adjacent value from no adjacent row in this slice.
    wrapped = struct(value.alias("value"))
    return Scan(
        inside=lambda window: offset_fn(wrapped).over(window),
        summary=lambda order: boundary_agg(wrapped, order),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def lag(value: Column) -> Scan:
    """Build a scan for the previous row's value, which is null for a group's first row."""
    return _adjacent_row_scan(value, F.lag, max_by)


def lead(value: Column) -> Scan:
    """Build a scan for the next row's value, which is null for a group's last row."""
    return _adjacent_row_scan(value, F.lead, min_by)


def running_max(value: Column) -> Scan:
    """Build a scan for the maximum value up to and including the current row."""
    return Scan(
        inside=lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_rows(window)),
        combine=greatest,
    )


def row_number() -> Scan:
    """Build a scan for the 1-based row number within each group."""
    return Scan(
        inside=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda order: count("*"),
        carry=lambda summary, window: F.sum(summary).over(_preceding_rows(window)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


class OrderedGroups:
    """Rows grouped by ``keys``, which must not be null, and sorted by ``order``, which must have no ties.

    Hot keys are detected once, from ``keys_df``: any DataFrame that is cheap to scan and contains each
    key at least as often as the data that will be scanned.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self._hot = build_hot_key_filter(keys_df, keys)

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        window_cols = {
            name: scan.combine(scan.inside(window), lit(None))
            for name, scan in scans.items()
        }
        if self._hot is None:
            return df.withColumns(window_cols)
        df = materialize(df)
        return (
            df.filter(~self._hot)
            .withColumns(window_cols)
            .unionByName(self._scan_slices(df.filter(self._hot), scans))
        )

    def _scan_slices(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        keys, order = self.keys, self.order
        # Range boundaries are resampled for every query plan, so materialize the slices to keep them stable.
        partitioned = df.repartitionByRange(
            settings.get_shuffle_partitions(df.sparkSession), *keys, *order
        )
        sliced = materialize(
            partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
        )

        summary_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
        carry_struct = struct(
            *(
                scan.carry(col(name), summary_window).alias(name)
                for name, scan in scans.items()
            )
        )
        carries = (
            sliced.groupBy(*keys, _SLICE_COLUMN)
            .agg(
                *(
                    scan.summary(struct(*order)).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(*keys, _SLICE_COLUMN, carry_struct.alias("_carried"))
        )

        slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
        scanned = sliced.withColumns(
            {name: scan.inside(slice_window) for name, scan in scans.items()}
        )
        # The window has already partitioned the rows by slice, so only the carries are shuffled, regardless of their size.
        return (
            scanned.join(carries.hint("shuffle_hash"), [*keys, _SLICE_COLUMN])
            .withColumns(
                {
                    name: scan.combine(col(name), col("_carried")[name])
                    for name, scan in scans.items()
                }
            )
            .drop(_SLICE_COLUMN, "_carried")
        )
