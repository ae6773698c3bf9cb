"""Tests for the on-disk layout and contents of document buckets and exports."""

import csv
import gzip
import json
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from sirenlake import settings
from sirenlake.functions.text import is_fire
from sirenlake.plans import archive
from sirenlake.plans.documents import (
    export_documents,
    filter_fire_calls,
    refresh_documents,
    refresh_fire_documents,
    get_undated_table,
)
from sirenlake.plans.exports import unescape_calls, write_typed_calls
from sirenlake.plans.mirror import BucketMirror
from sirenlake.schema import LINE_FIELDS
from sirenlake.sources import exports, filesystem, objects
from sirenlake.sources.commits import Batch, AtomicExport
from sirenlake.sources.documents import (
    DocumentBucket,
    MissingDocumentError,
    document_name,
)
from sirenlake.sources.inputs import read_input
from sirenlake.sources.objects import ObjectStore, as_name, parse_object_keys, name_of
from sirenlake.sources.tables import Table
from tests.support import (
    evaluate_expression,
    make_call,
    make_dataframe,
    make_message,
    recorded_stages,
    rows,
    create_isolated_session,
    write_inputs,
)


def format_call_time_on_day(day):
    return f"10/{day:02}/2022 01:00:00 PM"


def create_populated_bucket(spark, bucket_dir, calls):
    bucket = DocumentBucket(spark, str(bucket_dir))
    bucket.replace(filter_fire_calls(make_dataframe(spark, "calls", calls)))
    return bucket


def read_bucket_incidents(bucket_dir):
    """Read a bucket without Spark and map each document's file name to its incident ids."""
    documents = {
        file.name: json.loads(file.read_bytes()) for file in bucket_dir.glob("*.json")
    }
    return {
        name: [record["incidentId"] for record in records]
        for name, records in documents.items()
    }


def test_writes_one_file_per_date_addressable_by_key(spark, tmp_path):
    bucket = create_populated_bucket(
        spark,
        tmp_path,
        [
            make_call("B", address="é"),
            make_call("A"),
            make_call("C", calltime=format_call_time_on_day(6)),
        ],
    )
    bodies = [
        (tmp_path / document_name(key)).read_bytes()
        for key in ("10/05/2022", "10/06/2022")
    ]
    assert read_bucket_incidents(tmp_path) == {
        "10%2F05%2F2022.json": ["A", "B"],
        "10%2F06%2F2022.json": ["C"],
    }
    assert rows(bucket.listing()) == [
        ("10/05/2022", 2, len(bodies[0])),
        ("10/06/2022", 1, len(bodies[1])),
    ]


def test_large_document_is_written_as_one_file_and_read_in_segments(cramped, tmp_path):
    incidents = [f"K{i:02}" for i in range(40)]
    bucket = create_populated_bucket(
        cramped,
        tmp_path,
        [make_call(incident, address=',{"address":') for incident in incidents],
    )
    body = (tmp_path / "10%2F05%2F2022.json").read_text()
    assert read_bucket_incidents(tmp_path) == {"10%2F05%2F2022.json": incidents}
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "10%2F05%2F2022.json",
        "_claims",
        "_index",
    ]
    segments = list(bucket.download(["10/05/2022"]))
    assert len(segments) > 5 and "".join(segments) == body
    assert rows(bucket.listing()) == [("10/05/2022", 40, len(body))]


def test_read_text_opens_only_requested_document_and_strips_line_breaks(
    spark, tmp_path
):
    bucket = create_populated_bucket(
        spark,
        tmp_path,
        [make_call("A"), make_call("B", calltime=format_call_time_on_day(6))],
    )
    document_path = tmp_path / document_name("10/05/2022")
    body = document_path.read_text()
    document_path.write_text(body.replace(",", ",\r\n"))
    (tmp_path / document_name("10/06/2022")).unlink()
    assert rows(bucket.read_text(["10/05/2022"]), "body") == [(body,)]


def test_replace_clears_previous_and_interrupted_runs_and_preserves_unmanaged_files(
    spark, tmp_path, monkeypatch
):
    def fail_before_index_commit(
        spark, location, text, original_publish=filesystem.publish_text
    ):
        if "/_index/" in location:
            raise InterruptedError
        original_publish(spark, location, text)

    (tmp_path / "foreign.json").write_text('[{"incidentId":"X"}]')
    bucket = create_populated_bucket(spark, tmp_path, [make_call("A")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "publish_text", fail_before_index_commit)
        create_populated_bucket(
            spark,
            tmp_path,
            [make_call("A"), make_call("C", calltime=format_call_time_on_day(7))],
        )
    create_populated_bucket(
        spark, tmp_path, [make_call("B", calltime=format_call_time_on_day(6))]
    )

    empty_docs = {document_name(f"10/0{day}/2022"): [] for day in (5, 7)}
    assert (
        read_bucket_incidents(tmp_path)
        == {"foreign.json": ["X"], document_name("10/06/2022"): ["B"]} | empty_docs
    )
    assert rows(bucket.read_calls(), "id") == [("B",)] and rows(
        bucket.listing(), "call_date"
    ) == [("10/06/2022",)]
    with pytest.raises(MissingDocumentError):
        bucket.read_text(["10/05/2022"])
    assert {
        Path(path).name for path in bucket.unused_paths() if path.endswith(".json")
    } == set(empty_docs)


def test_replace_supports_claims_without_row_counts(cramped, tmp_path):
    orphan_name = document_name("10/07/2022")
    Table(cramped, f"{tmp_path}/_claims", "name string").append(
        cramped.range(1).withColumn("name", lit(orphan_name))
    )
    create_populated_bucket(cramped, tmp_path, [make_call("A")])
    assert read_bucket_incidents(tmp_path) == {
        document_name("10/05/2022"): ["A"],
        orphan_name: [],
    }


def test_export_scans_table_once_and_dated_calls_twice(spark, tmp_path):
    session = create_isolated_session(spark, {settings.SMALL_INPUT_BYTES: 0})
    calls = [
        make_call(
            f"K{i}", calltime=format_call_time_on_day(1 + i % 3) if i % 100 else None
        )
        for i in range(1000)
    ]
    calls_df = read_input(session, write_inputs(tmp_path / "in", calls=calls), "calls")
    with recorded_stages(session) as stages:
        export_documents(
            calls_df,
            is_fire(),
            DocumentBucket(session, f"{tmp_path}/bucket"),
            str(tmp_path),
        )
    assert 1000 < sum(stage.inputRecords() for stage in stages) < 3100
    # Writing the undated calls separately must not require a sort.
    assert stages[0].peakExecutionMemory() == 0


def test_skewed_date_is_detected_from_claim_and_written_in_parts(
    cramped, tmp_path, monkeypatch
):
    merged_names = []

    def join_spy(store, parts_df, *args, original_join=ObjectStore._join):
        merged_names.extend(row.name for row in parts_df.collect())
        return original_join(store, parts_df, *args)

    monkeypatch.setattr(ObjectStore, "_join", join_spy)
    create_populated_bucket(
        cramped,
        tmp_path,
        [
            make_call(f"K{i}", calltime=format_call_time_on_day(1 + i // 40))
            for i in range(50)
        ],
    )
    assert len(merged_names) > 1 and set(merged_names) == {document_name("10/01/2022")}


@pytest.mark.parametrize(("filed", "undated"), [(0, 0), (2, 0), (0, 2), (2, 2)])
def test_export_preserves_nulls_and_duplicates_in_dated_and_undated_calls(
    session, tmp_path, filed, undated
):
    calls = [
        make_call("A"),
        make_call(None, address=None),
        make_call("B", calltype=None),
    ] * filed
    calls += [make_call("C", calltime=None), make_call(None, calltime="")] * undated
    bucket = DocumentBucket(session, f"{tmp_path}/bucket")
    counts = export_documents(
        make_dataframe(session, "calls", calls), is_fire(), bucket, str(tmp_path)
    )
    assert counts == {
        "calls": len(calls),
        "matched": 2 * (filed + undated),
        "short_time": 2 * undated,
    }
    assert rows(bucket.read_calls(), "id") == [(None,)] * filed + [("A",)] * filed
    undated_rows = rows(
        get_undated_table(session, str(tmp_path)).read(), "id", "reason"
    )
    assert (
        undated_rows
        == [(None, "short_time")] * undated + [("C", "short_time")] * undated
    )


def test_key_encoding_round_trips_and_avoids_hidden_file_names(spark):
    keys = [
        "10/05/2022",
        "",
        "=",
        "..",
        "_x",
        "a b+c*~%2F",
        "+/+",
        "é😀" * 60,
        "x" * 200,
        "x" * 200 + ".y",
    ]
    assert evaluate_expression(spark, as_name("text"), keys) == {
        key: name_of(key) for key in keys
    }
    assert evaluate_expression(
        spark,
        parse_object_keys(col("text"), 2),
        [f"{name_of(key)}/{name_of(key)}" for key in keys],
    ) == {f"{name_of(key)}/{name_of(key)}": [key, key] for key in keys}
    assert all(
        len(part) < 250 and part[0] not in "._"
        for key in keys
        for part in name_of(key).split("/")
    )


def test_refresh_writes_only_changed_documents(spark, tmp_path):
    calls = [
        make_call(f"K{day}", calltime=format_call_time_on_day(day)) for day in (1, 2, 3)
    ]
    feed = [
        make_message(1, "K1", 0, calltime=format_call_time_on_day(1)),
        make_message(2, "K2", 0, calltime=format_call_time_on_day(2), latitude=None),
        make_message(3, "K3", 0, calltime=format_call_time_on_day(4)),
    ]
    bucket = create_populated_bucket(spark, tmp_path, calls)
    unchanged_path = tmp_path / document_name("10/01/2022")
    original_mtime = unchanged_path.stat().st_mtime_ns
    for _ in range(2):
        report_df = refresh_documents(
            bucket,
            make_dataframe(spark, "calls", calls),
            make_dataframe(spark, "call_feed", feed),
            Batch("a", 0),
        )
        actions = [action for _, action in rows(report_df, "call_date", "action")]
        assert actions == ["unchanged", "rewritten", "deleted", "created"]
    assert unchanged_path.stat().st_mtime_ns == original_mtime
    assert [
        incidents for _, incidents in sorted(read_bucket_incidents(tmp_path).items())
    ] == [["K1"], ["K2"], [], ["K3"]]
    expected = [
        ("10/01/2022", "K1", "31.5"),
        ("10/02/2022", "K2", None),
        ("10/04/2022", "K3", "31.5"),
    ]
    assert rows(bucket.read_calls(), "call_date", "id", "latitude") == expected


def test_refresh_scans_materialized_calls_once_and_shuffles_only_ids_of_non_fire_calls(
    spark, tmp_path
):
    session = create_isolated_session(
        spark,
        {settings.SMALL_INPUT_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1},
    )
    aid_calls = [
        make_call(f"K{i}", calltype="Aid", address=sha256(str(i).encode()).hexdigest())
        for i in range(5000)
    ]
    input_dir = write_inputs(
        tmp_path,
        calls=[make_call("A"), *aid_calls],
        call_feed=[make_message(1, "K1", 0)],
    )
    with recorded_stages(session) as stages:
        assert rows(refresh_fire_documents(session, input_dir)) == [
            ("10/05/2022", 1, 2, "rewritten")
        ]
    assert sum(stage.inputRecords() for stage in stages) // len(aid_calls) == 2
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 20 * len(aid_calls)


def test_refresh_handles_null_ids_duplicate_ids_and_unexported_calls(session, tmp_path):
    calls = [
        *(
            make_call(incident, calltime=format_call_time_on_day(1))
            for incident in (None, None, "", "kept", "kept")
        ),
        *[make_call("twice", calltime=format_call_time_on_day(2))] * 2,
        *[make_call("upgraded", calltype="Aid", calltime=format_call_time_on_day(3))]
        * 2,
        *(
            make_call(incident, calltime=format_call_time_on_day(3))
            for incident in ("A", "B")
        ),
        make_call("undated", calltime=None),
        make_call("untyped", calltype=None),
        make_call("emptied", calltime=format_call_time_on_day(6)),
    ]
    feed = [
        make_message(1, None, 0),
        make_message(2, "", 0),
        *[
            make_message(
                3, "twice", 0, calltime=format_call_time_on_day(2), address=None
            )
        ]
        * 2,
        make_message(4, "upgraded", 0, calltime=format_call_time_on_day(3)),
        make_message(5, "undated", 0, calltime=format_call_time_on_day(4)),
        make_message(6, "untyped", 0, calltime="short"),
        make_message(7, "emptied", 0, calltype=None, calltime=None),
    ]
    report_df = refresh_fire_documents(
        session,
        write_inputs(tmp_path / "in", calls=calls, call_feed=feed),
        str(tmp_path),
    )
    # An upsert is counted once per stored row with the same id, which lowers the pre-refresh counts for days 2 and 3.
    assert rows(report_df) == [
        ("10/01/2022", 5, 5, "unchanged"),
        ("10/02/2022", 1, 1, "rewritten"),
        ("10/03/2022", 1, 3, "rewritten"),
        ("10/04/2022", 0, 1, "created"),
        ("10/06/2022", 1, 0, "deleted"),
    ]
    documents = [
        sorted(incidents, key=str)
        for _, incidents in sorted(read_bucket_incidents(tmp_path / "bucket").items())
    ]
    assert documents == [
        ["", None, None, "kept", "kept"],
        ["twice"],
        ["A", "B", "upgraded"],
        ["undated"],
        [],
    ]


def test_archive_jobs_read_externally_written_files(spark, tmp_path):
    for name, body in {
        "north/10/05/2022": '[{"incidentId":\n"A"}]',
        "north/empty": "",
        "a+b/100%.json": "[]",
    }.items():
        (tmp_path / "call_archive" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "call_archive" / name).write_text(body)
    listing = rows(
        archive.list_archive_documents(spark, str(tmp_path)),
        "bucket",
        "object_key",
        "size_bytes",
    )
    assert listing == [
        ("a+b", "100%.json", 2),
        ("north", "10/05/2022", 21),
        ("north", "empty", 0),
    ]
    assert rows(
        archive.read_archive_records(spark, str(tmp_path)), "object_key", "id"
    ) == [("10/05/2022", "A")]


@pytest.mark.parametrize("pattern", ["bucket/{}", "bucket/year/{}/object"])
def test_bucket_listing_is_distributed_evenly_across_tasks(
    spark, tmp_path, monkeypatch, pattern
):
    names = sorted(map(pattern.format, range(30)))
    for name in (*names, "bucket/_drafts/object", "bucket/.hidden"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    original_run, partition_sizes = objects._run, []

    def run_spy(*args):
        listing_df = original_run(*args)
        partition_sizes.extend(
            rows(
                listing_df.filter("size_bytes = 0")
                .groupBy(spark_partition_id())
                .count(),
                "count",
            )
        )
        return listing_df

    monkeypatch.setattr(objects, "_run", run_spy)
    assert rows(ObjectStore(spark, str(tmp_path)).listing(), "name", "size_bytes") == [
        (name, 0) for name in names
    ]
    assert partition_sizes == [(10,)] * 3
    assert rows(ObjectStore(spark, f"{tmp_path}/missing").listing()) == []


def test_mirror_copies_only_missing_or_incomplete_objects(spark, tmp_path):
    def read_files(dir_name):
        return {
            file.name: file.read_bytes()
            for file in (tmp_path / dir_name / "b").iterdir()
        }

    # Synthetic test data with deliberately corrupted bytes.
    contents = {"one": b"[\r\n]", "two": b"\xff" * 3_000_000, "empty": b""}
    (tmp_path / "source/b").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "source/b" / name).write_bytes(content)
    mirror = BucketMirror(spark, f"{tmp_path}/source", f"{tmp_path}/mirror")
    assert mirror.run() == 3
    (tmp_path / "mirror/b/two").write_bytes(b"cut")
    assert (mirror.run(), mirror.run()) == (1, 0)
    assert read_files("mirror") == read_files("source") == contents
    assert rows(mirror.read(), "object_key", "copied_in") == [
        ("empty", 1),
        ("one", 1),
        ("two", 2),
    ]


@pytest.mark.parametrize(("copies", "expected"), [(0, (0, 0)), (1, (2, 1))])
def test_typed_export_reports_invalid_times_and_points(
    spark, tmp_path, copies, expected
):
    calls = [
        make_call("A"),
        make_call("B", calltime="10/5/22"),
        make_call("C", calltime=None, latitude="0"),
    ] * copies
    _, counts = write_typed_calls(make_dataframe(spark, "calls", calls), str(tmp_path))
    assert (counts["invalid_times"], counts["invalid_points"]) == expected


def test_csv_export_writes_standard_csv_and_replaces_previous_export(spark, tmp_path):
    edge_case_call = make_call(
        "A",
        address='"5 O[esc quote]Hara, ""Rear""\\\n"',
        calltype="a\rb",
        latitude=None,
    )
    for call in (make_call("old", calltime=""), edge_case_call):
        exports.write_csv(
            unescape_calls(make_dataframe(spark, "calls", [call])), str(tmp_path)
        )
    (csv_path,) = Path(AtomicExport(spark, str(tmp_path)).folder).rglob("*.csv.gz")
    with gzip.open(csv_path, "rt", newline="") as csv_file:
        header, values = csv.reader(csv_file)
    assert (csv_path.parent.name, tuple(header)) == ("month=2022-10", LINE_FIELDS)
    assert dict(zip(header, values)) == make_call(
        "A", address='5 O\'Hara, "Rear"\\\n', calltype="a\rb", latitude=""
    )
