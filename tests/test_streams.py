"""Test streaming jobs with micro-batch boundaries within bursts, between duplicates and before late updates."""

from datetime import timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from sirenlake.sources.inputs import watch_feed
from sirenlake.streaming.alerts import FireUpgrades, WatchWordAlerts
from sirenlake.streaming.live import LateMessageFilter, run_live_feed
from sirenlake.streaming.runtime import run_streams
from sirenlake.streaming.upserts import CallUpserts, FireDocuments, TypeCounter
from sirenlake.streaming.windows import AddressBursts, CallWindows, ExcludedMessages
from tests.support import (
    BASE_TIME,
    make_arrow_table,
    make_dataframe,
    make_message,
    rows,
)

NULL_KEY_MESSAGE = make_message(2, None, 20)
LATE_FIRE_MESSAGE = make_message(5, "B", 20, calltime="10/01/2022 01:00:00 PM")
UPGRADE_MESSAGE = make_message(7, "A", 50)
BATCHES = [
    [make_message(1, "A", 0, calltype="Aid"), NULL_KEY_MESSAGE, LATE_FIRE_MESSAGE],
    [
        NULL_KEY_MESSAGE,
        LATE_FIRE_MESSAGE,
        make_message(3, "B", 21, calltype="Smoke"),
        UPGRADE_MESSAGE,
    ],
    [
        UPGRADE_MESSAGE,
        make_message(8, "A", 51),
        make_message(9, "B", 600, calltype="Gas", calltime=None),
    ],
]


def timestamp_at_minute(minute):
    return BASE_TIME + timedelta(minutes=minute)


@pytest.fixture(scope="module")
def jobs(spark, tmp_path_factory):
    """Return all feed jobs after processing BATCHES, restarting them per batch so only persisted state carries over."""
    input_dir = tmp_path_factory.mktemp("inbox")
    output_dir = str(tmp_path_factory.mktemp("tables"))
    for batch_index, messages in enumerate(BATCHES):
        pq.write_table(
            make_arrow_table("call_feed", messages),
            input_dir / f"{batch_index}.parquet",
        )
        job_classes = (
            CallUpserts,
            TypeCounter,
            FireDocuments,
            CallWindows,
            ExcludedMessages,
            AddressBursts,
            FireUpgrades,
        )
        stream_jobs = [job_class(spark, output_dir) for job_class in job_classes]
        stream_jobs.append(
            WatchWordAlerts(
                spark,
                output_dir,
                make_dataframe(spark, "watch_words", [{"topic": "t", "word": "fire"}]),
            )
        )
        run_streams(stream_jobs, watch_feed(spark, str(input_dir)))
    return SimpleNamespace(**{job.name: job for job in stream_jobs})


def test_upsert_ignores_stale_out_of_order_update(jobs):
    assert rows(jobs.call_upserts.table.read(), "id", "msg_id") == [("A", 8), ("B", 9)]


def test_redelivered_null_key_message_is_deduplicated(jobs):
    assert rows(jobs.call_upserts.keyless.read(), "msg_id") == [(2,)]


def test_type_count_is_removed_when_all_incidents_are_reclassified(jobs):
    assert rows(jobs.type_counter.counts.read()) == [(1, "Brush Fire"), (1, "Gas")]


def test_document_is_deleted_when_last_call_is_removed(jobs):
    assert rows(jobs.fire_documents.bucket.read_calls(), "call_date", "id") == [
        ("10/05/2022", "A")
    ]


def test_incident_counts_once_per_window_and_as_fire_after_upgrade(jobs):
    first_incident_windows = [
        (timestamp_at_minute(minute), 1, int(minute >= 0))
        for minute in range(-45, 46, 15)
    ]
    expected = [
        (
            start,
            n + (timestamp_at_minute(-30) <= start <= timestamp_at_minute(15)),
            fire_count,
        )
        for start, n, fire_count in first_incident_windows
    ]
    assert rows(jobs.call_windows.table.read()) == expected


def test_messages_excluded_from_windows_are_stored_with_reason(jobs):
    assert rows(jobs.uncounted_messages.table.read(), "msg_id", "reason") == [
        (5, "late"),
        (9, "untimed"),
    ]


def test_burst_spans_batches_and_state_is_evicted_on_close(jobs):
    assert rows(jobs.address_bursts.bursts.read()) == [
        ("1 MILL ST", timestamp_at_minute(0), timestamp_at_minute(51), 5, 2)
    ]
    assert rows(jobs.address_bursts.table.read(), "id", "first_at") == [
        ("B", timestamp_at_minute(600))
    ]


def test_upgrades_are_detected_regardless_of_arrival_order(jobs):
    actual = rows(
        jobs.fire_upgrades.upgrades.read(), "from_msg_id", "to_msg_id", "known_at"
    )
    assert actual == [
        (1, 7, timestamp_at_minute(50)),
        (1, 8, timestamp_at_minute(51)),
        (3, 5, timestamp_at_minute(21)),
    ]
    assert rows(jobs.fire_upgrades.table.read(), "msg_id") == [(9,)]


def test_alerts_are_not_duplicated_or_retracted(jobs):
    assert rows(jobs.watch_word_alerts.table.read(), "id", "msg_id") == [
        ("A", 7),
        ("B", 5),
    ]


def test_out_of_order_messages_are_quarantined_for_order_sensitive_jobs(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    output_dir = f"{tmp_path}/out"
    upserts = CallUpserts(spark, output_dir)
    upgrades = FireUpgrades(spark, output_dir)
    batches = [make_message(2, "A", 600, calltype="Aid")], [
        make_message(1, "B", 0),
        make_message(3, "A", 600),
    ]
    for batch_index, messages in enumerate(batches):
        pq.write_table(
            make_arrow_table("call_feed", messages),
            tmp_path / f"in/{batch_index}.parquet",
        )
        run_live_feed(spark, f"{tmp_path}/in", output_dir, [upserts, upgrades])
    assert rows(LateMessageFilter(spark, output_dir).out_of_order.read(), "msg_id") == [
        (1,)
    ]
    assert rows(upgrades.upgrades.read(), "from_msg_id", "to_msg_id") == [(2, 3)]
    assert rows(upserts.table.read(), "id") == [("A",), ("B",)]
