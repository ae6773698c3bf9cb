"""Parse raw lines into call records and build audit reports that account for every line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, size, when

from sirenlake import sql_rules as sql
from sirenlake.functions.lines import call_columns, has_seven_fields_fast, split_fields
from sirenlake.functions.text import APOSTROPHE_ESCAPE
from sirenlake.functions.times import from_seconds
from sirenlake.operators.keyed import get_latest_records
from sirenlake.operators.ordered import OrderedGroups, running_max
from sirenlake.operators.selection import (
    filter_with_valid_time,
    with_materialized_column,
)
from sirenlake.schema import CALL_FIELDS, LINE_FIELDS
from sirenlake.sources.call_files import mark_first_lines
from sirenlake.sources.inputs import read_input
from sirenlake.sources.tables import Table
from sirenlake.sources.workspace import resolve_output_folder

FIRST_LINE = "first_line"
ACCEPTED = "accepted"
TOO_WIDE = "too_wide"
EMPTY_KEY = "empty_key"

# Sort keys for lines stored in a table and lines read from files, respectively.
LINE_ORDER = ("file_id", "line_no")
DELIVERY_ORDER = ("delivery", "line_no")


def _get_position_columns(lines: DataFrame) -> list[str]:
    return [name for name in (*LINE_ORDER, "file", "delivery") if name in lines.columns]


def parse_lines(lines: DataFrame, escape: str = APOSTROPHE_ESCAPE) -> DataFrame:
    """Add ``width``, the seven call columns and an ``outcome`` to lines that have an ``is_first`` column.

    The id is the last field, so a line with too few fields is rejected as having an empty key.
    """
    field_count = size("fields")
    outcome = (
        when(col("is_first"), FIRST_LINE)
        .when(field_count > len(LINE_FIELDS), TOO_WIDE)
        .when(field_count < len(LINE_FIELDS), EMPTY_KEY)
        .otherwise(ACCEPTED)
    )
    parsed_columns = [
        field_count.alias("width"),
        outcome.alias("outcome"),
        *call_columns(col("fields"), escape),
    ]
    return with_materialized_column(lines, "fields", split_fields(col("line"))).select(
        *_get_position_columns(lines), "line", *parsed_columns
    )


def parse_stored_lines(call_lines: DataFrame) -> DataFrame:
    """Apply :func:`parse_lines` to lines stored in a table rather than in files."""
    return parse_lines(mark_first_lines(call_lines))


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the call fields and source position of each accepted line."""
    return parsed.filter(col("outcome") == ACCEPTED).select(
        *CALL_FIELDS, *_get_position_columns(parsed)
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return each rejected raw line with its source position, field count and rejection reason."""
    rejected = parsed.filter(
        ~has_seven_fields_fast(col("line")) & col("outcome").isin(TOO_WIDE, EMPTY_KEY)
    )
    return rejected.select(
        *_get_position_columns(parsed), "line", "width", col("outcome").alias("reason")
    )


def get_latest_lines(parsed: DataFrame) -> DataFrame:
    """Return the latest accepted line for each incident, by ``file_id`` and then ``line_no``."""
    return get_latest_records(get_accepted_lines(parsed), ["id"], LINE_ORDER)


def deduplicate_lines_with_rejects(parsed: DataFrame) -> DataFrame:
    """Return the latest line for each incident, plus every rejected or skipped line with its ``reason``.

    A single aggregation produces both, so the files are read and parsed only once. ``versions`` is the number of
    input lines each row represents.
    """
    is_accepted = col("outcome") == ACCEPTED
    reject_columns = {
        "file": "file",
        "line": "line",
        "width": "width",
        "reason": "outcome",
        "refused_no": "line_no",
    }
    keyed_lines = parsed.select(
        *(when(is_accepted, col(name)).alias(name) for name in CALL_FIELDS),
        *(
            when(~is_accepted, col(source)).alias(name)
            for name, source in reject_columns.items()
        ),
        *DELIVERY_ORDER,
        "file_id",
        lit(1).alias("versions"),
    )
    return get_latest_records(
        keyed_lines, ["id", "file", "refused_no"], DELIVERY_ORDER, ["versions"]
    ).drop("refused_no")


def get_quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of rejected lines in a job's output folder. ``file`` is null for lines read from a table."""
    schema = "file_id bigint, line_no bigint, line string, width int, reason string, file string"
    return Table(spark, f"{folder}/quarantine", schema)


def audit_files(parsed: DataFrame) -> DataFrame:
    """Count each file's read, accepted and rejected lines, distinct ids, and ids not overwritten by a later file.

    ``header_suspect`` flags a file whose skipped first line contains a date, meaning a call was probably dropped.
    """
    outcome = col("outcome")
    outcomes = (ACCEPTED, TOO_WIDE, EMPTY_KEY)
    header_has_date = (outcome == FIRST_LINE) & col("line").rlike(
        "[0-9]{2}/[0-9]{2}/[0-9]{4}"
    )
    id_counts = parsed.groupBy(
        "file_id", when(outcome == ACCEPTED, col("id")).alias("id")
    ).agg(
        count("*").alias("lines_read"),
        *(count_if(outcome == name).alias(name) for name in outcomes),
        bool_or(header_has_date).alias("header_suspect"),
    )
    # Pre-aggregation avoids skew in this window: even an id on a third of all lines has only one row per file.
    latest_file_id = F.max("file_id").over(Window.partitionBy("id"))
    return (
        id_counts.withColumn(
            "survives", col("id").isNotNull() & (col("file_id") == latest_file_id)
        )
        .groupBy("file_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("lines_read", *outcomes)),
            count("id").alias("distinct_ids"),
            count_if("survives").alias("surviving"),
            bool_or("header_suspect").alias("header_suspect"),
        )
    )


def check_time_order(call_lines: DataFrame) -> DataFrame:
    """Report each file's time range, number of late lines (older than a preceding line) and maximum lag."""
    line_times = filter_with_valid_time(
        get_accepted_lines(parse_stored_lines(call_lines))
    ).select(*LINE_ORDER, "second")
    file_groups = OrderedGroups(call_lines, ["file_id"], ["line_no"])
    lag_seconds = col("newest") - col("second")
    return (
        file_groups.scan(line_times, newest=running_max(col("second")))
        .groupBy("file_id")
        .agg(
            count("*").alias("timed_lines"),
            from_seconds(F.min("second")).alias("min_time"),
            from_seconds(F.max("second")).alias("max_time"),
            count_if(lag_seconds > 0).alias("late_lines"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )


def parse_call_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines with at most seven fields into padded records, before any key validation or upsert."""
    parsed = parse_stored_lines(read_input(spark, data_dir, "call_lines"))
    return parsed.filter(col("outcome").isin(ACCEPTED, EMPTY_KEY)).select(
        *LINE_ORDER, "width", *LINE_FIELDS
    )


def quarantine_call_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each rejected line with its source position and reason so the sender can correct it."""
    quarantine = get_quarantine_table(
        spark, resolve_output_folder(spark, "quarantine_call_lines", output)
    )
    rejected = get_rejected_lines(
        parse_stored_lines(read_input(spark, data_dir, "call_lines"))
    )
    quarantine.replace(rejected.withColumn("file", lit(None)))
    return quarantine.read().drop("file")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion outcomes of the lines in each delivered file."""
    return audit_files(parse_stored_lines(read_input(spark, data_dir, "call_lines")))


def file_time_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered file is in chronological order and report the lag of out-of-order lines."""
    return check_time_order(read_input(spark, data_dir, "call_lines"))


PARSED_LINES_SQL = f"WITH {sql.LINES_CTES} SELECT * FROM parsed WHERE width <= 7"

QUARANTINED_LINES_SQL = f"""WITH {sql.LINES_CTES}
SELECT file_id, line_no, line, width, if(width > 7, 'too_wide', 'empty_key') AS reason
FROM parsed JOIN call_lines USING (file_id, line_no) WHERE width <> 7"""

INGEST_AUDIT_SQL = f"""WITH {sql.LINES_CTES}
SELECT file_id, count(*) AS lines_read, count(*) FILTER (p.width = 7) AS accepted,
       count(*) FILTER (p.width > 7) AS too_wide, count(*) FILTER (p.width < 7) AS empty_key,
       count(DISTINCT p.id) FILTER (p.width = 7) AS distinct_ids, count(loaded.id) AS surviving,
       bool_or(p.width IS NULL AND regexp_matches(line, '[0-9][0-9]/[0-9][0-9]/[0-9]{{4}}')) AS header_suspect
FROM call_lines LEFT JOIN parsed p USING (file_id, line_no) LEFT JOIN loaded USING (file_id, line_no)
GROUP BY file_id"""

FILE_TIME_ORDER_SQL = f"""WITH {sql.LINES_CTES},
lags AS (
    SELECT file_id, t, date_diff('second', t, max(t) OVER (PARTITION BY file_id ORDER BY line_no)) AS behind
    FROM (SELECT *, {sql.valid_time()} AS t FROM accepted) WHERE t IS NOT NULL)
SELECT file_id, count(*) AS timed_lines, min(t) AS min_time, max(t) AS max_time,
       count(*) FILTER (behind > 0) AS late_lines, max(behind) AS max_lag_seconds
FROM lags GROUP BY file_id"""
