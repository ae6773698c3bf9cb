"""Track incident changes from the live feed and reconcile the feed with the delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from sirenlake import sql_rules as sql
from sirenlake.functions.ids import has_id
from sirenlake.functions.text import clean_type, null_to_empty
from sirenlake.operators.keyed import get_latest_messages
from sirenlake.operators.ordered import OrderedGroups, lead, row_number, lag
from sirenlake.operators.skew import LookupTable, with_group_total
from sirenlake.plans.parsing import parse_stored_lines, get_latest_lines
from sirenlake.schema import CALL_FIELDS, CALL_SCHEMA, LINE_FIELDS
from sirenlake.sources.inputs import read_input
from sirenlake.sources.tables import Table
from sirenlake.sources.workspace import resolve_output_folder


def build_version_history(calls: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each incident, with versions bounded by ``from_msg_id`` and ``to_msg_id``.

    The stored call is the first version and has a null ``from_msg_id``. No-op updates do not create a version.
    """
    messages = feed.filter(has_id()).select(
        *CALL_FIELDS, col("msg_id").alias("from_msg_id")
    )
    feed_ids = LookupTable(messages.select("id").distinct(), ["id"])
    records = messages.distinct().unionByName(
        feed_ids.join(calls, "left_semi"), allowMissingColumns=True
    )

    incidents = OrderedGroups(messages, ["id"], ["from_msg_id"])
    payload = struct(*CALL_FIELDS)
    changes = incidents.scan(records, earlier=lag(payload)).filter(
        ~payload.eqNullSafe(col("earlier"))
    )
    versions = incidents.scan(
        changes.drop("earlier"),
        version=row_number(),
        to_msg_id=lead(col("from_msg_id")),
    )

    unchanged = feed_ids.join(calls, "left_anti").withColumn("version", lit(1))
    history = versions.unionByName(unchanged, allowMissingColumns=True)
    return history.select(*CALL_FIELDS, "version", "from_msg_id", "to_msg_id")


def count_reclassifications(feed: DataFrame) -> DataFrame:
    """Count incidents by first and last cleaned type, with each pair's ``share`` of the total for its first type."""
    transitions = (
        feed.filter(has_id())
        .groupBy("id")
        .agg(
            clean_type(min_by("calltype", "msg_id")).alias("first_type"),
            clean_type(max_by("calltype", "msg_id")).alias("last_type"),
        )
        .groupBy("first_type", "last_type")
        .agg(count("*").alias("incidents"))
    )
    with_totals = with_group_total(transitions, ["first_type"], "incidents", "entered")
    return with_totals.withColumn("share", col("incidents") / col("entered")).drop(
        "entered"
    )


def reconcile_feed(file_calls: DataFrame, feed_calls: DataFrame) -> DataFrame:
    """Return incidents that are missing from one source or whose ``fields`` differ. Nulls compare as empty strings."""
    call = struct(*(null_to_empty(name).alias(name) for name in LINE_FIELDS))
    joined = file_calls.select("id", call.alias("filed")).join(
        feed_calls.select("id", call.alias("fed")), "id", "full"
    )
    file_call = col("filed")
    feed_call = col("fed")
    status = (
        when(feed_call.isNull(), "only_files")
        .when(file_call.isNull(), "only_feed")
        .otherwise("differs")
    )
    mismatched_fields = concat_ws(
        ",", *(when(file_call[name] != feed_call[name], name) for name in LINE_FIELDS)
    )
    return joined.filter(~file_call.eqNullSafe(feed_call)).select(
        "id",
        status.alias("status"),
        when(file_call != feed_call, mismatched_fields).alias("fields"),
    )


def call_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a history table with every version that the keyed table would overwrite."""
    location = f"{resolve_output_folder(spark, 'call_version_history', output)}/history"
    table = Table(
        spark,
        location,
        f"{CALL_SCHEMA}, version bigint, from_msg_id bigint, to_msg_id bigint",
    )
    table.replace(
        build_version_history(
            read_input(spark, data_dir, "calls"),
            read_input(spark, data_dir, "call_feed"),
        )
    )
    return table.read()


def call_type_reclassifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of final call types for each initial call type."""
    return count_reclassifications(read_input(spark, data_dir, "call_feed"))


def reconcile_feed_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incidents that differ between the live feed and the delivered files."""
    file_calls = get_latest_lines(
        parse_stored_lines(read_input(spark, data_dir, "call_lines"))
    )
    return reconcile_feed(
        file_calls, get_latest_messages(read_input(spark, data_dir, "call_feed"))
    )


VERSION_HISTORY_SQL = f"""WITH {sql.FEED_CTES},
entries AS (SELECT {sql.FIELDS}, msg_id FROM messages UNION ALL SELECT {sql.FIELDS}, NULL FROM calls),
changes AS (
    SELECT * FROM entries
    QUALIFY [{sql.FIELDS}] IS DISTINCT FROM lag([{sql.FIELDS}]) OVER (PARTITION BY id ORDER BY msg_id NULLS FIRST))
SELECT {sql.FIELDS}, row_number() OVER w AS version, msg_id AS from_msg_id, lead(msg_id) OVER w AS to_msg_id
FROM changes WINDOW w AS (PARTITION BY id ORDER BY msg_id NULLS FIRST)"""

RECLASSIFICATIONS_SQL = f"""WITH {sql.FEED_CTES},
ends AS (
    SELECT arg_min({sql.clean_type()}, msg_id) AS first_type, arg_max({sql.clean_type()}, msg_id) AS last_type
    FROM messages GROUP BY id)
SELECT first_type, last_type, count(*) AS incidents, count(*) / sum(count(*)) OVER (PARTITION BY first_type) AS share
FROM ends GROUP BY 1, 2"""

_FIELD_DIFFS_SQL = ", ".join(
    f"if(l.{name} <> coalesce(w.{name}, ''), '{name}', NULL)" for name in LINE_FIELDS
)

FEED_RECONCILIATION_SQL = f"""WITH {sql.LINES_CTES}, {sql.FEED_CTES}
SELECT l.id, 'differs' AS status, concat_ws(',', {_FIELD_DIFFS_SQL}) AS fields
FROM loaded l JOIN winners w ON l.id = w.id WHERE fields <> ''
UNION ALL SELECT id, 'only_files', NULL FROM loaded ANTI JOIN winners USING (id)
UNION ALL SELECT id, 'only_feed', NULL FROM winners ANTI JOIN loaded USING (id)"""
