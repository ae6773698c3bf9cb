"""Export the call table in standard formats: JSON Lines, CSV and typed Parquet."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, when

from sirenlake import sql_rules as sql
from sirenlake.functions.lines import decode_field
from sirenlake.functions.points import call_point, has_point
from sirenlake.functions.text import clean_type, is_fire, place
from sirenlake.functions.times import year_month_or_undated, parse_call_time
from sirenlake.plans.documents import select_for_export
from sirenlake.schema import CALL_FIELDS
from sirenlake.sources import exports
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def unescape_calls(calls: DataFrame) -> DataFrame:
    """Decode the quoting and escapes preserved by the load, and add a ``month`` column."""
    decoded = calls.withColumns(
        {name: decode_field(name) for name in CALL_FIELDS if name != "id"}
    )
    return decoded.select(
        year_month_or_undated(parse_call_time()).alias("month"), *CALL_FIELDS
    )


def to_typed_calls(calls: DataFrame) -> DataFrame:
    """Derive each call's place, cleaned type, Fire flag, timestamp and coordinates. Invalid values become null."""
    typed = calls.select(
        "id",
        place().alias("place"),
        clean_type().alias("calltype"),
        is_fire().alias("is_fire"),
        parse_call_time().alias("called_at"),
        when(has_point(), call_point()).alias("point"),
    )
    return typed.select("*", "point.*").drop("point")


def export_fire_json_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the Fire calls as JSON Lines partitioned by date, and read them back."""
    folder = resolve_output_folder(spark, "export_fire_json_lines", output)
    fire_calls, _ = select_for_export(
        read_input(spark, data_dir, "calls"), is_fire(), folder
    )
    exports.write_json_lines(fire_calls, f"{folder}/json_lines")
    return exports.read_json_lines(spark, f"{folder}/json_lines")


def export_call_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all calls as standard gzipped CSV partitioned by month, and read them back."""
    location = f"{resolve_output_folder(spark, 'export_call_files', output)}/csv"
    exports.write_csv(unescape_calls(read_input(spark, data_dir, "calls")), location)
    return exports.read_csv(spark, location)


def write_typed_calls(
    calls: DataFrame, location: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write typed calls partitioned by month and return them with ``invalid_times`` and ``invalid_points`` counts."""
    metric_columns = {"invalid_times": "called_at", "invalid_points": "lat"}
    null_counts = (
        count_if(isnull(column)).alias(name) for name, column in metric_columns.items()
    )
    typed = to_typed_calls(calls).withColumn(
        "month", year_month_or_undated(col("called_at"))
    )
    counts = exports.write_partitioned(
        typed, location, "month", "parquet", *null_counts
    )
    log.info("wrote %s: %s", location, counts)
    written = exports.read_partitioned(
        calls.sparkSession, location, typed.schema.toDDL(), "parquet"
    )
    return written.drop("month"), counts


def build_typed_calls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the all-string call table as a typed table partitioned by month, without dropping any rows."""
    location = (
        f"{resolve_output_folder(spark, 'build_typed_calls', output)}/typed_calls"
    )
    return write_typed_calls(read_input(spark, data_dir, "calls"), location)[0]


FIRE_LINES_SQL = f"""
SELECT calltime[:10] AS call_date, {sql.FIELDS} FROM calls WHERE {sql.is_fire()} AND length(calltime) >= 10"""

UNESCAPED_CALLS_SQL = f"""
WITH restored AS (SELECT id, replace(concat(COLUMNS(* EXCLUDE id), ''), '[esc quote]', '''') FROM calls),
plain AS (
    SELECT id, if(COLUMNS(* EXCLUDE id) LIKE '"%"', replace(COLUMNS(* EXCLUDE id)[2:-2], '""', '"'),
                  COLUMNS(* EXCLUDE id))
    FROM restored)
SELECT coalesce(strftime({sql.valid_time()}, '%Y-%m'), 'undated') AS month, {sql.FIELDS} FROM plain"""

TYPED_CALLS_SQL = f"WITH {sql.TYPED_CTE} SELECT id, place, calltype, is_fire, called_at, lat, lon FROM typed"
