"""Test tables and scratch space: atomic writes, idempotent batch retries and safe cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, md5, raise_error, when

from sirenlake.sources.commits import Batch
from sirenlake.sources.tables import KeyedTable, SortedTable, Table
from sirenlake.sources.workspace import materialize, scratch_scope, get_shared_folder
from tests.support import LOW_LIMIT_SETTINGS, rows, create_isolated_session

SCHEMA = "key bigint, n bigint"


def make_key_value_df(spark, keys, value):
    return spark.range(keys.start, keys.stop, 1, 1).select(
        col("id").alias("key"), lit(value).alias("n")
    )


def test_replace_and_truncate_preserve_existing_snapshots(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert rows(table.read()) == []
    table.replace(make_key_value_df(spark, range(2), 1))
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, range(1), 2))
    assert rows(Table(spark, str(tmp_path), SCHEMA).read()) == [(0, 2)]
    table.truncate()
    assert rows(table.read()) == []
    assert rows(snapshot_df) == [(0, 1), (1, 1)]
    assert len(table.unused_paths()) == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(make_key_value_df(spark, range(1), 1))
    failing_expr = when(col("key") < 5, 2).otherwise(raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            make_key_value_df(spark, range(9), 2).withColumn("n", failing_expr)
        )
    assert rows(table.read()) == [(0, 1)]


def test_batch_is_applied_once_per_writer(spark, tmp_path):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], totals=["n"])
        table.upsert(make_key_value_df(spark, range(1), 1), batch)
    assert rows(table.read()) == [(0, 3)]


@pytest.mark.parametrize(("order", "winner"), [((), 3), (("n",), 7)])
@pytest.mark.parametrize("stored", [1, 5000])
def test_upsert_keeps_highest_order_value_or_falls_back_to_latest_write(
    spark, tmp_path, order, winner, stored
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], order)
    table.replace(make_key_value_df(spark, range(stored), 7))
    table.upsert(make_key_value_df(spark, range(-1, 1), 5))
    table.upsert(make_key_value_df(spark, range(1), 3))
    assert rows(table.read()) == [
        (-1, 5),
        (0, winner),
        *((key, 7) for key in range(1, stored)),
    ]


def test_small_upserts_are_compacted_without_rewriting_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.max_parts = 3
    table.replace(make_key_value_df(spark, range(5000), -1))
    base_files = set(table.read().inputFiles())
    for index in range(6):
        table.upsert(make_key_value_df(spark, range(index, index + 2), index))
    assert rows(table.read().filter("n >= 0")) == [
        (key, min(key, 5)) for key in range(7)
    ]
    current_files = set(table.read().inputFiles())
    assert (
        base_files <= current_files
        and len({Path(file).parent for file in current_files}) <= 3
    )


@pytest.mark.parametrize(
    "wanted",
    [range(5, 100_000, 10_000), range(40_000, 42_000)],
    ids=["scattered", "serial"],
)
def test_key_lookup_reads_under_2x_bytes_on_10x_larger_table(spark, tmp_path, wanted):
    # Disable vectored I/O because Hadoop omits those reads from bytesRead.
    low_limit_spark = create_isolated_session(
        spark, LOW_LIMIT_SETTINGS | {"parquet.hadoop.vectored.io.enabled": "false"}
    )

    def get_bytes_read():
        statistics = (
            low_limit_spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    def measure_lookup_bytes(num_rows):
        table = SortedTable(
            low_limit_spark, f"{tmp_path}/{num_rows}", "key string, n bigint", ["key"]
        )
        columns = format_string("K%09d-%s", "id", md5(F.hex("id"))).alias("key"), col(
            "id"
        ).alias("n")
        table.replace(low_limit_spark.range(0, num_rows, 1, 1).select(*columns))
        bytes_before = get_bytes_read()
        matched_df = table.read_keys(
            low_limit_spark.range(wanted.start, wanted.stop, wanted.step).select(
                *columns
            )
        )
        assert rows(matched_df, "n") == [(n,) for n in wanted]
        return get_bytes_read() - bytes_before

    # Both lookups read the same data pages; only the page index grows.
    assert measure_lookup_bytes(1_000_000) < 2 * measure_lookup_bytes(100_000)


def test_register_never_drops_managed_table(spark, tmp_path):
    make_key_value_df(spark, range(1), 1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        Table(spark, str(tmp_path), SCHEMA).register("precious")
    assert rows(spark.table("precious")) == [(0, 1)]


def test_scratch_scope_removes_only_its_own_results(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_data_dir(materialize(spark.range(1)))
    with scratch_scope():
        scoped_dir = get_data_dir(materialize(spark.range(1)))
        assert scoped_dir.exists() and scoped_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
