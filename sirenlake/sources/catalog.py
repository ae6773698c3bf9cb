"""Atomically overwrite standard catalog tables in any file format, without deleting existing files."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# The default CSV options lose line breaks, leading and trailing whitespace, and the distinction between empty and null.
_FORMAT_OPTIONS = {
    "csv": {
        "multiLine": "true",
        "escape": '"',
        "lineSep": "\n",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database if it does not exist, by default in the warehouse directory, and return its location."""
    location_clause = "" if location is None else " LOCATION :location"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name){location_clause}",
        args={"name": name, "location": location},
    )
    return spark.catalog.getDatabase(name).locationUri


def get_sibling_folder(spark: SparkSession, table: str, suffix: str) -> str:
    """Return the path ``<table>-<suffix>`` under the location of the table's database."""
    database, _, name = table.rpartition(".")
    database_location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{database_location}/{name.strip('`')}-{suffix}"


def set_table_location(spark: SparkSession, table: str, location: str) -> None:
    """Point a table at a new location and refresh its cached metadata."""
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
        args={"name": table, "location": location},
    )
    spark.catalog.refreshTable(table)


def overwrite_table(df: DataFrame, table: str, storage_format: str = "parquet") -> None:
    """Overwrite a table with ``df``, which may read from that table. ``storage_format`` applies only to new tables.

    The data is written to a new folder using the table's format and options, and the table location is then switched
    to that folder. The previous files are left for a retention policy to clean up.
    """
    spark, write_id = df.sparkSession, uuid4().hex
    catalog = spark.catalog
    location = get_sibling_folder(spark, table, write_id)
    if not catalog.tableExists(table):
        options = _FORMAT_OPTIONS.get(storage_format.lower(), {})
        df.write.saveAsTable(table, storage_format, path=location, **options)
        return
    if any(column.isPartition for column in catalog.listColumns(table)):
        raise ValueError(
            f"{table} is partitioned, so its rows cannot be replaced all at once"
        )

    table_metadata = catalog.getTable(table)
    database = ".".join(f"`{part}`" for part in table_metadata.namespace)
    target_table = f"{database}.`{table_metadata.name}`"
    staging_table = f"{database}.draft_{write_id}"
    spark.sql(
        f"CREATE TABLE {staging_table} LIKE {target_table} LOCATION :location",
        args={"location": location},
    )
    try:
        df.select(*spark.table(table).columns).write.insertInto(staging_table)
    finally:
        # The staging table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE {staging_table}")
    set_table_location(spark, table, location)
