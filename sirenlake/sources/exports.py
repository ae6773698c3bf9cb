"""Partitioned exports in standard formats, with the number of files per partition scaled to its size."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, replace, struct, url_decode, url_encode

from sirenlake import settings
from sirenlake.functions.records import record_to_call_columns, record_columns
from sirenlake.functions.text import null_to_empty
from sirenlake.operators.skew import estimate_input_bytes
from sirenlake.schema import CALL_FIELDS, LINE_FIELDS, RECORD_SCHEMA
from sirenlake.sources import filesystem
from sirenlake.sources.commits import AtomicExport

# RFC 4180 with LF line endings: embedded quotes are doubled and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MIN_TASK_BYTES, _MAX_TASK_BYTES = 2**21, 2**27


def _get_partition_size_conf(rows: DataFrame) -> dict[str, object]:
    """Return AQE settings that spread the data evenly across tasks while keeping output files reasonably sized."""
    bytes_per_task = estimate_input_bytes(rows) // settings.get_shuffle_partitions(
        rows.sparkSession
    )
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
            max(bytes_per_task, _MIN_TASK_BYTES), _MAX_TASK_BYTES
        ),
        # File creation has a fixed overhead, so keep even small datasets spread across tasks.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }


def write_partitioned(
    rows: DataFrame,
    location: str,
    key: str,
    file_format: str,
    *metrics: Column,
    **options: object,
) -> dict[str, object]:
    """Atomically overwrite an export, partitioned by ``key``, and return any observed ``metrics``.

    Rebalancing writes one file for a small partition and splits a large one across tasks according to its size.
    """
    spark = rows.sparkSession
    observation = Observation()
    rebalanced_df = rows.hint("rebalance", key)
    writer = filesystem.writer(
        rebalanced_df.observe(observation, *metrics) if metrics else rebalanced_df
    )
    with settings.overridden(spark, _get_partition_size_conf(rows)):
        AtomicExport(spark, location).replace(
            writer.partitionBy(key).format(file_format).options(**options).save
        )
    return observation.get if metrics else {}


def read_partitioned(
    spark: SparkSession, location: str, schema: str, file_format: str, **options: object
) -> DataFrame:
    """Read the latest committed export. ``schema`` must include the partition column."""
    with filesystem.batched_listing(spark):
        return spark.read.load(
            AtomicExport(spark, location).folder, file_format, schema, **options
        )


def write_json_lines(calls_df: DataFrame, location: str) -> None:
    """Overwrite an export with the calls as JSON Lines, partitioned by ``call_date``."""
    # Date keys are unvalidated strings, so encode characters that some file systems reject. Valid dates are unchanged.
    partition_key = replace(url_encode("call_date"), lit("%2F"), lit("/"))
    records_df = calls_df.select(*record_columns(), partition_key.alias("call_date"))
    write_partitioned(records_df, location, "call_date", "json", ignoreNullFields=False)


def read_json_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``call_date`` and the call columns from a JSON Lines export."""
    records_df = read_partitioned(
        spark, location, f"{RECORD_SCHEMA}, call_date string", "json", mode="FAILFAST"
    )
    return records_df.select(
        url_decode("call_date").alias("call_date"), *record_to_call_columns(struct("*"))
    )


def write_csv(calls_df: DataFrame, location: str) -> None:
    """Overwrite an export with the calls as gzipped CSV, partitioned by ``month``."""
    export_df = calls_df.select(*LINE_FIELDS, "month")
    write_partitioned(
        export_df,
        location,
        "month",
        "csv",
        **_CSV_DIALECT,
        compression="gzip",
        emptyValue="",
    )


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read ``month`` and the call columns from a CSV export, replacing null call fields with empty strings."""
    schema = ", ".join(f"{name} string" for name in (*LINE_FIELDS, "month"))
    export_df = read_partitioned(
        spark, location, schema, "csv", **_CSV_DIALECT, multiLine=True
    )
    return export_df.select(
        "month", *(null_to_empty(name).alias(name) for name in CALL_FIELDS)
    )
