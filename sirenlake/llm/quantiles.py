"""Mergeable quantile sketches stored as DataFrame rows: counts of non-negative values in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Quantile estimates have bounded relative error, and a sketch has at
most a few thousand rows regardless of input size. Merging sums the bucket counts, so sketches from different
sources or days can be merged losslessly and in any order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.01
ZERO_THRESHOLD = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per key as (``bucket``, ``count``) rows. Nulls are ignored; values up to 1e-6 count as zero."""
    bucket = ceil(
        log(greatest(value / ZERO_THRESHOLD, lit(1.0)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """For each key, return the value count ``n`` and one quantile column per named probability in [0, 1]."""
    window = Window.partitionBy(*keys)
    bucket = col("bucket")
    bucket_value = when(
        bucket > 0,
        ZERO_THRESHOLD
        * 2
        / (1 + _BUCKET_GROWTH_FACTOR)
        * F.pow(_BUCKET_GROWTH_FACTOR, bucket),
    ).otherwise(0.0)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    estimates = (
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("n"), *estimates)
    )
