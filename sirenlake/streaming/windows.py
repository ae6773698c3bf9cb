"""Windowed streaming aggregations: incidents per one-hour sliding window, and incident bursts per address.

Both jobs require the feed in ``received_at`` order. They emit each window or burst as soon as it starts
and update it while it is open, so no flush is needed when the input ends.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    unix_seconds,
    when,
    window,
)

from sirenlake import sql_rules as sql
from sirenlake.functions.ids import has_id
from sirenlake.functions.text import is_fire
from sirenlake.functions.times import (
    HOUR,
    as_instant,
    from_seconds,
    to_seconds,
    parse_call_time,
)
from sirenlake.operators.selection import filter_with_place, with_materialized_column
from sirenlake.operators.skew import join_lookup
from sirenlake.operators.timeline import session_slot, with_session_start
from sirenlake.schema import INPUT_SCHEMAS
from sirenlake.sources.commits import Batch
from sirenlake.sources.inputs import read_input
from sirenlake.sources.tables import KeyedTable, Table
from sirenlake.sources.workspace import materialize_with_metrics, resolve_output_folder
from sirenlake.streaming.replay import replay_feed
from sirenlake.streaming.runtime import (
    StreamJob,
    is_first_occurrence,
    with_batch_time,
    deduplicate_messages,
)

MAX_DELAY_SECONDS = 2 * HOUR
BURST_GAP_SECONDS = 1800


def _with_exclusion_reason(messages: DataFrame) -> DataFrame:
    """Filter to messages with an id, and add ``called_at`` and an exclusion ``reason`` (null if counted)."""
    called_at = col("called_at")
    max_delay = lit(timedelta(seconds=MAX_DELAY_SECONDS))
    reason = (
        when(called_at.isNull(), "untimed")
        .when(col("received_at") > called_at + max_delay, "late")
        .when(col("received_at") < called_at - max_delay, "early")
    )
    return with_materialized_column(
        messages.filter(has_id()), "called_at", parse_call_time()
    ).withColumn("reason", reason)


class CallWindows(StreamJob):
    """Counts distinct incidents and Fire incidents in one-hour call time windows that slide every 15 minutes."""

    name = "call_windows"
    needs_order = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "window_start timestamp_ntz, incidents bigint, fire_incidents bigint"
        sum_columns = ["incidents", "fire_incidents"]
        self.table = KeyedTable(
            spark,
            f"{folder}/call_windows",
            schema,
            ["window_start"],
            totals=sum_columns,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # A counted call time is within the maximum delay of its arrival, so it lags previously seen call times
        # by at most twice that delay. The watermark must cover this lag.
        as_fire = explode(when(is_fire(), lit([False, True])).otherwise(lit([False])))
        return (
            with_batch_time(
                _with_exclusion_reason(stream).filter(col("reason").isNull())
            )
            .select(
                "id",
                "batch_time",
                as_fire.alias("as_fire"),
                as_instant(col("called_at")).alias("instant"),
            )
            .withWatermark("instant", f"{2 * MAX_DELAY_SECONDS + 1} seconds")
            .groupBy(window("instant", "60 minutes", "15 minutes"), "id", "as_fire")
            .agg(is_first_occurrence().alias("is_new"))
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        by_window = batch_df.filter("is_new").groupBy(
            from_seconds(unix_seconds("window.start")).alias("window_start")
        )
        as_fire = col("as_fire")
        deltas = by_window.agg(
            count_if(~as_fire).alias("incidents"),
            count_if(as_fire).alias("fire_incidents"),
        )
        self.table.upsert(deltas, batch)


class ExcludedMessages(StreamJob):
    """Stores the late, early and untimed messages that :class:`CallWindows` excludes, along with the reason."""

    name = "uncounted_messages"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{INPUT_SCHEMAS['call_feed']}, reason string"
        self.table = KeyedTable(
            spark, f"{folder}/uncounted_messages", schema, ["msg_id"]
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.upsert(
            _with_exclusion_reason(batch_df)
            .filter(col("reason").isNotNull())
            .distinct(),
            batch,
        )


class AddressBursts(StreamJob):
    """Sessionizes messages by place with a 30-minute maximum gap, and reports multi-incident sessions as bursts.

    A burst at a busy place may stay open indefinitely. Its incidents are therefore stored in a table, one row
    per open burst and incident, instead of as an unbounded set in a single key's state.
    """

    name = "address_bursts"
    needs_order = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        burst_schema = "place string, started_at timestamp_ntz, ended_at timestamp_ntz, n_messages bigint, incidents bigint"
        self.bursts = KeyedTable(
            spark, f"{folder}/bursts", burst_schema, ["place", "started_at"]
        )
        state_schema = "place string, id string, first_at timestamp_ntz, last_at timestamp_ntz, n_messages bigint"
        self.table = Table(spark, f"{folder}/open_bursts", state_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_messages(
            filter_with_place(stream.filter(has_id())).select(
                "msg_id", "received_at", "id", "place"
            )
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        received_at = col("received_at")
        new_spans = batch_df.select(
            "place",
            "id",
            received_at.alias("first_at"),
            received_at.alias("last_at"),
            lit(1).alias("n_messages"),
        )
        spans = self.table.read().unionByName(new_spans)
        spans, metrics = materialize_with_metrics(
            spans, now=F.max(to_seconds(col("last_at")))
        )
        burst_incidents = self._by_burst(spans)

        bursts = burst_incidents.groupBy("place", "started_at", "ended_at").agg(
            F.sum("n_messages").alias("n_messages"), count("*").alias("incidents")
        )
        self.bursts.upsert(bursts.filter(col("incidents") > 1), batch)
        open_bursts = burst_incidents.filter(
            to_seconds(col("ended_at")) + BURST_GAP_SECONDS >= metrics["now"]
        )
        self.table.replace(
            open_bursts.withColumnsRenamed(
                {"started_at": "first_at", "ended_at": "last_at"}
            ),
            batch,
        )

    @staticmethod
    def _by_burst(spans: DataFrame) -> DataFrame:
        """Sessionize the spans and count messages per burst and incident."""
        spans = spans.withColumn(
            "slot", session_slot(col("first_at"), BURST_GAP_SECONDS)
        )
        slots = spans.groupBy("place", "slot").agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )
        bursts = with_session_start(slots, ["place"], BURST_GAP_SECONDS).select(
            "place",
            "slot",
            "started_at",
            F.max("last_at")
            .over(Window.partitionBy("place", "started_at"))
            .alias("ended_at"),
        )
        by_incident = join_lookup(spans, bursts, ["place", "slot"]).groupBy(
            "place", "started_at", "ended_at", "id"
        )
        return by_incident.agg(F.sum("n_messages").alias("n_messages"))


def stream_call_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the feed's incidents and Fire incidents in one-hour windows that slide every 15 minutes."""
    folder = resolve_output_folder(spark, "stream_call_windows", output)
    job = CallWindows(spark, folder)
    replay_feed(
        read_input(spark, data_dir, "call_feed"),
        folder,
        job,
        ExcludedMessages(spark, folder),
    )
    return job.table.read()


def stream_address_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts in which messages for multiple incidents arrive from one address in quick succession."""
    folder = resolve_output_folder(spark, "stream_address_bursts", output)
    job = AddressBursts(spark, folder)
    replay_feed(read_input(spark, data_dir, "call_feed"), folder, job)
    return job.bursts.read()


CALL_WINDOWS_SQL = f"""WITH {sql.FEED_CTES},
counted AS (
    SELECT id, {sql.is_fire()} AS is_fire, {sql.valid_time()} AS t, unnest([0, 15, 30, 45]) AS back FROM messages
    WHERE received_at BETWEEN t - INTERVAL 2 HOURS AND t + INTERVAL 2 HOURS)
SELECT time_bucket(INTERVAL 15 MINUTES, t) - to_minutes(back) AS window_start, count(DISTINCT id) AS incidents,
       count(DISTINCT id) FILTER (is_fire) AS fire_incidents
FROM counted GROUP BY 1"""

ADDRESS_BURSTS_SQL = f"""WITH {sql.FEED_CTES},
gaps AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY place ORDER BY received_at) + INTERVAL 30 MINUTES AS cut
    FROM (SELECT id, received_at, {sql.PLACE} AS place FROM messages) WHERE place IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (cut) OVER (PARTITION BY place ORDER BY received_at) AS burst FROM gaps)
SELECT place, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_messages,
       count(DISTINCT id) AS incidents
FROM numbered GROUP BY place, burst HAVING incidents > 1"""
