"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from sirenlake import settings
from sirenlake.sources.workspace import materialize, materialize_with_metrics

# Expected sample size for a key at the row limit, which keeps its estimated count within about 10%.
_PROBED_ROWS = 400

# The fixed size of a field in a broadcast row.
_FIELD_BYTES = 8


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source files without running a job. Sources of unknown size count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves().distinct()
    return sum(
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )


def has_small_input(df: DataFrame) -> bool:
    """Return whether the source files are small enough to skip skew detection."""
    return estimate_input_bytes(df) <= settings.get_small_input_bytes(df.sparkSession)


def get_task_count(df: DataFrame) -> int:
    """Return the partition count for shuffles Spark cannot coalesce, capped at one per core for small inputs."""
    spark = df.sparkSession
    num_partitions = settings.get_shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if has_small_input(df)
        else num_partitions
    )


def build_hot_key_filter(
    df: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    counts: DataFrame | None = None,
) -> Column | None:
    """Return a predicate matching keys with more than ``limit`` rows, or None if there are no such keys.

    The predicate only selects between two exact strategies for a key, so an estimate is sufficient. It lists
    at most one key per shuffle partition, since any further key is smaller than an average partition.
    If ``counts`` (the key columns and their row ``count``) is provided, ``df`` is not scanned.
    """
    if limit is None and has_small_input(df):
        return None
    spark = df.sparkSession
    limit = limit or settings.get_max_group_rows(spark)
    key_hash = xxhash64(*keys)
    if counts is None:
        fraction = min(1.0, _PROBED_ROWS / limit)
        sample_counts = (
            df.sample(fraction=fraction, seed=0)
            .groupBy(key_hash.alias("digest"))
            .count()
        )
        hot_keys = sample_counts.filter(col("count") > limit * fraction)
    else:
        hot_keys = counts.filter(col("count") > limit).select(
            key_hash.alias("digest"), "count"
        )
    top_keys = hot_keys.orderBy(desc("count")).take(
        settings.get_shuffle_partitions(spark)
    )
    return key_hash.isin([row.digest for row in top_keys]) if top_keys else None


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in a broadcast row."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        payload_bytes = _estimate_value_bytes(
            map_keys(value), keys_type
        ) + _estimate_value_bytes(map_values(value), values_type)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        payload_bytes = aggregate(
            value,
            zero,
            lambda total, item: total
            + _estimate_value_bytes(item, data_type.elementType),
        )
    else:
        return lit(_FIELD_BYTES)
    return coalesce(payload_bytes.cast("bigint"), lit(0)) + _FIELD_BYTES


class LookupTable:
    """A lookup table for skew-aware joins, with one row or a small, bounded number of rows per key.

    The table is materialized once and broadcast only if its estimated size is small. Otherwise it uses a
    shuffle join, with hot keys handled separately. Any ``metrics`` are aggregated during materialization and
    stored in ``measured``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **metrics: Column):
        size_bytes = _estimate_value_bytes(struct(*table.columns), table.schema)
        self.table, self.measured = materialize_with_metrics(
            table, _size=F.sum(size_bytes), **metrics
        )
        self.keys = list(keys)
        size_bytes = self.measured.pop("_size")
        self.is_empty = size_bytes is None
        self.is_small = self.is_empty or size_bytes <= settings.get_max_broadcast_bytes(
            table.sparkSession
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Return the equivalent of ``df.join(table, keys, how)`` for an inner, left, left_semi or left_anti join."""
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        is_hot_key = None if df.isStreaming else build_hot_key_filter(df, self.keys)
        return _skew_join(df, self.table, self.keys, how, is_hot_key)


def _skew_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    is_hot_key: Column | None,
) -> DataFrame:
    """Run a shuffle join, handling hot keys by broadcast, or by salting if their lookup rows are too large."""
    if is_hot_key is None:
        return df.join(table, keys, how)
    if df.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, because hot keys are known by hash"
        )
    hot_lookup = LookupTable(table.filter(is_hot_key), keys)
    if hot_lookup.is_small:
        hot_joined = hot_lookup.join(df.filter(is_hot_key), how)
    else:
        num_salts = lit(settings.get_shuffle_partitions(df.sparkSession))
        salted = df.filter(is_hot_key).withColumn(
            "_salt", pmod(F.hash(struct("*").cast("string")), num_salts)
        )
        replicated = hot_lookup.table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        hot_joined = salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
    return df.filter(~is_hot_key).join(table, keys, how).unionByName(hot_joined)


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a single-use :class:`LookupTable`. Small inputs, such as a micro-batch, use a plain join."""
    if has_small_input(df) and has_small_input(table):
        return df.join(table, list(keys), how)
    return LookupTable(table, keys).join(df, how)


def join_large_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`join_lookup`, for a table that scales with ``df`` and is not worth materializing for a size check."""
    is_hot_key = build_hot_key_filter(df, keys)
    return _skew_join(
        df,
        table if is_hot_key is None else materialize(table),
        list(keys),
        how,
        is_hot_key,
    )


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group sum of ``value_col`` to each row, using a window only if no group can be too large for one."""
    if not has_small_input(df):
        df, metrics = materialize_with_metrics(df, rows=count("*"))
        if metrics["rows"] > settings.get_max_group_rows(df.sparkSession):
            totals = LookupTable(
                df.groupBy(*keys).agg(F.sum(value_col).alias(output_col)), keys
            )
            return totals.join(df).select(*df.columns, output_col)
    return df.withColumn(output_col, F.sum(value_col).over(Window.partitionBy(*keys)))
