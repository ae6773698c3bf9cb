"""Maintain a verified mirror of buckets written by an external process."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit

from sirenlake.functions.records import remove_line_breaks
from sirenlake.functions.times import start_of_day
from sirenlake.sources.commits import Batch
from sirenlake.sources.inputs import ensure_input_unchanged, read_buckets, read_input
from sirenlake.sources.objects import ObjectStore, as_name
from sirenlake.sources.tables import KeyedTable
from sirenlake.sources.workspace import (
    materialize_with_metrics,
    resolve_output_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

SECOND_DELIVERY_DATE = date(2021, 8, 1)


class BucketMirror:
    """An incremental mirror of a folder of buckets that preserves each object's relative path.

    A hidden ledger table records which run copied each object. The mirrored objects are readable without it.
    """

    _WRITER = "mirror"

    def __init__(self, spark: SparkSession, source: str, location: str):
        self._source = ObjectStore(spark, source)
        self._copies = ObjectStore(spark, location)
        self._ledger = KeyedTable(
            spark, f"{location}/_ledger", "name string, copied_in int", ["name"]
        )

    @property
    def finished_runs(self) -> int:
        """The number of completed runs."""
        return max(self._ledger.last_batch(self._WRITER), 0)

    def run(self) -> int:
        """Copy and verify objects that are missing from the mirror or differ in size, and return their count.

        A retry after an interrupted run reuses its run number and copies only the remaining objects.
        """
        run_number = self.finished_runs + 1
        with scratch_scope():
            pending_objects = self._source.listing().join(
                self._copies.listing(), ["name", "size_bytes"], "left_anti"
            )
            pending_objects, metrics = materialize_with_metrics(
                pending_objects, objects=count("*")
            )
            if metrics["objects"]:
                self._ledger.upsert(
                    pending_objects.withColumn("copied_in", lit(run_number))
                )
                self._copies.copy_from(self._source, pending_objects)
        self._ledger.mark(Batch(self._WRITER, run_number))
        log.info(
            "run %d copied %d objects to %s",
            run_number,
            metrics["objects"],
            self._copies.location,
        )
        return metrics["objects"]

    def read(self) -> DataFrame:
        """Return each mirrored object with the run that copied it, its size and its content without line breaks."""
        mirrored_objects = read_buckets(self._copies.spark, self._copies.location).join(
            self._ledger.read(), "name", "left"
        )
        content = remove_line_breaks("body").alias("content")
        return mirrored_objects.select(
            "bucket", "object_key", "copied_in", "size_bytes", content
        )


def write_buckets(archive: DataFrame, location: str) -> None:
    """Add archived objects to ``location``, writing one folder per bucket and one plain file per object."""
    object_path = concat_ws("/", as_name("bucket"), as_name("object_key"))
    with scratch_scope():
        ObjectStore(archive.sparkSession, location).write(
            archive.select(object_path, "body").toDF("name", "item")
        )


def mirror_archive_buckets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mirror the archive incrementally over two deliveries, sync once more, and return the mirrored objects."""
    folder = resolve_output_folder(spark, "mirror_archive_buckets", output)
    archive = ensure_input_unchanged(
        read_input(spark, data_dir, "call_archive"), folder, "call_archive"
    )
    mirror = BucketMirror(spark, f"{folder}/source", f"{folder}/mirror")
    is_first_delivery = col("stored_at") < start_of_day(SECOND_DELIVERY_DATE)
    for delivery_filter in (is_first_delivery, ~is_first_delivery)[
        mirror.finished_runs :
    ]:
        write_buckets(archive.filter(delivery_filter), f"{folder}/source")
        mirror.run()
    mirror.run()
    return mirror.read()


MIRRORED_OBJECTS_SQL = rf"""
SELECT bucket, object_key, if(stored_at < '{SECOND_DELIVERY_DATE}', 1, 2) AS copied_in, strlen(body) AS size_bytes,
       regexp_replace(body, '[\r\n]', '', 'g') AS content
FROM call_archive"""
