"""Session settings for tuning jobs to the data volume and cluster size."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SMALL_INPUT_BYTES = "spark.sirenlake.smallInputBytes"
MAX_GROUP_ROWS = "spark.sirenlake.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.sirenlake.maxBroadcastBytes"
MAX_SEGMENT_BYTES = "spark.sirenlake.maxSegmentBytes"
COUNT_TYPE = "spark.sirenlake.countType"

_MEBIBYTE = 1024 * 1024


def get_small_input_bytes(spark: SparkSession) -> int:
    """Return the input size up to which skew detection is skipped, since no group can be large enough to matter."""
    return int(spark.conf.get(SMALL_INPUT_BYTES, str(8 * _MEBIBYTE)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in measured uncompressed bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * _MEBIBYTE)))


def get_max_segment_bytes(spark: SparkSession) -> int:
    """Return the size above which reading a JSON document or gzip file is split across tasks."""
    return int(spark.conf.get(MAX_SEGMENT_BYTES, str(32 * _MEBIBYTE)))


def get_count_type(spark: SparkSession) -> str:
    """Return the count table's ``count`` data type: ``int`` by default; set ``bigint`` above two billion calls per type."""
    return spark.conf.get(COUNT_TYPE, "int")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
