"""Read input tables from ``<data_dir>/<name>.parquet`` (a file or folder) or from a catalog database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64
from pyspark.sql.types import StructType

from sirenlake.schema import INPUT_SCHEMAS
from sirenlake.sources import filesystem
from sirenlake.sources.commits import Batch, VersionedOutput
from sirenlake.sources.objects import ObjectStore, parse_object_keys

CATALOG_PREFIX = "catalog:"


class ChangedInputError(ValueError):
    """Raised when a resumed job's input differs from that of its first run."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Pass ``catalog:<database>`` as ``data_dir`` to read catalog tables in any format. When ``data_dir`` is a folder,
    the archive may also be stored as raw documents at ``call_archive/<bucket>/<key>``.
    """
    schema = INPUT_SCHEMAS[name]
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}").to(
            StructType.fromDDL(schema)
        )
    if name == "call_archive" and filesystem.exists(spark, f"{data_dir}/{name}"):
        return read_buckets(spark, f"{data_dir}/{name}").to(StructType.fromDDL(schema))
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_buckets(spark: SparkSession, location: str) -> DataFrame:
    """Read a folder of buckets, written by any tool, into the archive columns plus ``name`` and ``size_bytes``."""
    store = ObjectStore(spark, location)
    objects_df = store.read(store.listing().filter(col("name").contains("/")))
    key_parts = parse_object_keys(col("name"), 2)
    archive_df = objects_df.withColumns(
        {
            "bucket": key_parts[0],
            "object_key": key_parts[1],
            "body": col("content").cast("string"),
        }
    )
    return archive_df.drop("segment", "content")


def watch_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream feed messages from Parquet files arriving in a folder."""
    # The default maxFileAge of one week would skip late-arriving files with an old modification time.
    reader = spark.readStream.schema(INPUT_SCHEMAS["call_feed"]).option(
        "maxFileAge", "36500d"
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def ensure_input_unchanged(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Return ``df`` after checking it against the fingerprint in ``folder``, which is recorded on the first run.

    Without this check, a resumed job that skips completed work would silently ignore changes to its input.
    """
    row_hash = xxhash64(
        *(expr for column in df.columns for expr in (isnull(column), col(column)))
    )
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38)"))
    ).first()
    fingerprint = Batch(f"{row_count} rows, digest {hash_sum}", 0)
    commit_log = VersionedOutput(df.sparkSession, f"{folder}/inputs/{name}")
    if not commit_log.version:
        commit_log.mark(fingerprint)
    elif not commit_log.has_applied(fingerprint):
        raise ChangedInputError(
            f"{name} has changed since the job in {folder} began; give it a new output folder"
        )
    return df
