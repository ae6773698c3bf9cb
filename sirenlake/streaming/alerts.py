"""Streaming jobs that append alerts as messages arrive. Both consume the feed in ``received_at`` order."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from sirenlake import settings
from sirenlake import sql_rules as sql
from sirenlake.functions.ids import has_id
from sirenlake.functions.text import is_fire
from sirenlake.functions.times import HOUR, time_bucket, to_seconds
from sirenlake.operators.keywords import WordList
from sirenlake.operators.skew import build_hot_key_filter
from sirenlake.sources.commits import Batch
from sirenlake.sources.inputs import read_input
from sirenlake.sources.tables import Table
from sirenlake.sources.workspace import materialize_with_metrics, resolve_output_folder
from sirenlake.streaming.replay import replay_feed
from sirenlake.streaming.runtime import (
    StreamJob,
    is_first_occurrence,
    with_batch_time,
    deduplicate_messages,
)

UPGRADE_WINDOW_SECONDS = HOUR


class WatchWordAlerts(StreamJob):
    """Emits one alert per incident and topic, for the first message whose call type contains a word of that topic."""

    name = "watch_word_alerts"

    def __init__(self, spark: SparkSession, folder: str, watch_words: DataFrame):
        super().__init__(spark, folder)
        self._words = WordList.by_topic(watch_words)
        schema = "id string, topic string, msg_id bigint, received_at timestamp_ntz, calltype string"
        self.table = Table(spark, f"{folder}/alerts", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        first_message = F.min(struct("received_at", "msg_id", "calltype"))
        matches_df = with_batch_time(
            self._words.find_in(stream_df.filter(has_id()), "calltype")
        )
        return matches_df.groupBy("id", "topic").agg(
            first_message.alias("first"), is_first_occurrence().alias("is_new")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.append(
            batch_df.filter("is_new").select("id", "topic", "first.*"), batch
        )


def find_new_upgrades(messages_df: DataFrame) -> DataFrame:
    """Pair non-Fire messages with later Fire messages within one hour, where at least one of the two ``is_new``.

    Messages are joined on incident and hour bucket. Hot keys are salted to spread their pairs across all tasks:
    each non-Fire message gets one salt value, and each Fire message is replicated for every salt value.
    """
    spark = messages_df.sparkSession
    hourly_df = messages_df.withColumn(
        "hour", time_bucket(to_seconds(col("received_at")), UPGRADE_WINDOW_SECONDS)
    )
    non_fire_df = hourly_df.filter(~col("is_fire"))
    fire_df = hourly_df.filter("is_fire").withColumn(
        "hour", explode(sequence(col("hour") - 1, col("hour") + 1))
    )

    is_hot_key = build_hot_key_filter(
        non_fire_df,
        ["id", "hour"],
        limit=math.isqrt(settings.get_max_group_rows(spark)),
    )
    num_salts = (
        lit(1)
        if is_hot_key is None
        else when(is_hot_key, settings.get_shuffle_partitions(spark)).otherwise(1)
    )
    message = struct("msg_id", "received_at", "calltype", "is_new")
    pairs_df = non_fire_df.select(
        "id",
        "hour",
        pmod(F.hash("msg_id"), num_salts).alias("lane"),
        message.alias("old"),
    ).join(
        fire_df.select(
            "id",
            "hour",
            explode(sequence(lit(0), num_salts - 1)).alias("lane"),
            message.alias("new"),
        ),
        ["id", "hour", "lane"],
    )
    old, new = col("old"), col("new")
    within_window = F.abs(new.received_at - old.received_at) <= lit(
        timedelta(seconds=UPGRADE_WINDOW_SECONDS)
    )
    return pairs_df.filter(
        (old.msg_id < new.msg_id) & (old.is_new | new.is_new) & within_window
    ).select(
        "id",
        old.msg_id.alias("from_msg_id"),
        new.msg_id.alias("to_msg_id"),
        old.calltype.alias("from_type"),
        new.calltype.alias("to_type"),
        greatest(old.received_at, new.received_at).alias("known_at"),
    )


class FireUpgrades(StreamJob):
    """Reports incidents reclassified as Fire calls within an hour. Keeps the last hour of messages as state."""

    name = "fire_upgrades"
    needs_order = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        upgrade_schema = "from_msg_id bigint, to_msg_id bigint, from_type string, to_type string, known_at timestamp_ntz"
        self.upgrades = Table(
            spark, f"{folder}/upgrades", f"id string, {upgrade_schema}"
        )
        state_schema = (
            "id string, msg_id bigint, received_at timestamp_ntz, calltype string"
        )
        self.table = Table(spark, f"{folder}/recent_writes", state_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_messages(
            stream_df.filter(has_id()).select("id", "msg_id", "received_at", "calltype")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        received_seconds = to_seconds(col("received_at"))
        state_df = self.table.read().withColumn("is_new", lit(False))
        messages_df = state_df.unionByName(
            batch_df.withColumn("is_new", lit(True))
        ).withColumn("is_fire", is_fire())
        messages_df, metrics = materialize_with_metrics(
            messages_df, now=F.max(received_seconds)
        )
        self.upgrades.append(find_new_upgrades(messages_df), batch)
        self.table.replace(
            messages_df.filter(
                received_seconds + UPGRADE_WINDOW_SECONDS >= metrics["now"]
            ),
            batch,
        )


def stream_watch_word_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed and return one alert per incident and topic, for the first message with a watch word."""
    folder = resolve_output_folder(spark, "stream_watch_word_alerts", output)
    job = WatchWordAlerts(spark, folder, read_input(spark, data_dir, "watch_words"))
    replay_feed(read_input(spark, data_dir, "call_feed"), folder, job)
    return job.table.read()


def stream_fire_upgrades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed and return the non-Fire incidents that were reclassified as Fire calls within an hour."""
    folder = resolve_output_folder(spark, "stream_fire_upgrades", output)
    job = FireUpgrades(spark, folder)
    replay_feed(read_input(spark, data_dir, "call_feed"), folder, job)
    return job.upgrades.read()


WORD_ALERTS_SQL = f"""WITH {sql.FEED_CTES},
topics AS (
    SELECT DISTINCT calltype, topic
    FROM (SELECT DISTINCT calltype FROM messages)
    JOIN (SELECT * FROM watch_words WHERE topic <> '' AND word <> '') ON {sql.has_watch_word()})
SELECT id, topic, msg_id, received_at, calltype FROM messages JOIN topics USING (calltype)
QUALIFY row_number() OVER (PARTITION BY id, topic ORDER BY received_at, msg_id) = 1"""

FIRE_UPGRADES_SQL = f"""WITH {sql.FEED_CTES}
SELECT a.id, a.msg_id AS from_msg_id, b.msg_id AS to_msg_id, a.calltype AS from_type, b.calltype AS to_type,
       greatest(a.received_at, b.received_at) AS known_at
FROM messages a JOIN messages b ON a.id = b.id AND a.msg_id < b.msg_id
WHERE NOT {sql.is_fire("a.calltype")} AND {sql.is_fire("b.calltype")}
  AND b.received_at BETWEEN a.received_at - INTERVAL 1 HOUR AND a.received_at + INTERVAL 1 HOUR"""
