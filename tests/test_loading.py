"""Tests for loading call files into tables and documents. The malformed lines are synthetic."""

import gzip
import json

import pytest

from sirenlake import settings
from sirenlake.jobs import JOBS
from sirenlake.plans import archive, type_counts
from sirenlake.plans.batch import run_batch, run_update
from sirenlake.plans.documents import ShortTimeError, get_undated_table
from sirenlake.plans.loading import ResumableLoad, get_call_table, merge_files
from sirenlake.plans.parsing import get_quarantine_table
from sirenlake.sources.call_files import read_call_files, write_call_files
from sirenlake.sources.commits import Batch
from sirenlake.sources.documents import DocumentBucket
from sirenlake.sources.inputs import ChangedInputError
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    CSV_HEADER,
    BASE_TIME,
    assert_matches_sql,
    make_call,
    make_dataframe,
    line,
    make_call_lines,
    make_message,
    rows,
    create_isolated_session,
    write_call_file,
    write_inputs,
)

NUMBERED_LINE_COLUMNS = ("file_id", "line_no", "line", "is_first")

SAMPLE_LINES = [
    line("F1", calltype="Aid Response"),
    line("F2", calltype='"Auto Fire Alarm, 2-Unit"'),
    line("F3", address="5 O'Hara Way", calltime="10/06/2022 02:00:00 AM"),
    "6 Short Rd,Aid Response,10/06/2022 02:10:00 AM,31.5,-46.5",
    line("F5") + ",extra",
    line("F6", calltime="10/6/22") + ",,",
    line("F1", calltype="Firearm"),
    "",
    line("F9", calltype='"-,|"'),
    ",,,,,,",
    ",,,,,,F11",
]


def test_batch_run_accounts_for_every_input_line(spark, tmp_path):
    write_call_file(tmp_path / "in/calls.csv.gz", SAMPLE_LINES)
    tables_dir = f"{tmp_path}/tables"
    bucket = f"{tmp_path}/bucket"
    report = rows(
        run_batch(
            spark, f"{tmp_path}/in", "first_run", bucket, database_location=tables_dir
        )
    )

    def get_section(section):
        return {name: value for kind, name, value in report if kind == section}

    assert get_section("counter") == dict(
        lines_read=12, too_wide=1, empty_key=3, calls=6, fire_calls=3, short_time=1
    )
    assert get_section("call_type") == {
        "": 2,
        "Auto Fire Alarm 2Unit": 1,
        "Brush Fire": 2,
        "Firearm": 1,
    }
    assert spark.table("first_run.call_types").dtypes == [
        ("count", "int"),
        ("calltype", "string"),
    ]
    assert rows(spark.table("first_run.calls").filter("id = 'F3'"), "address") == [
        ("5 O[esc quote]Hara Way",)
    ]
    rejected_rows = rows(
        get_quarantine_table(spark, tables_dir).read(), "line_no", "width", "reason"
    )
    assert rejected_rows == [
        (5, 5, "empty_key"),
        (6, 8, "too_wide"),
        (9, 1, "empty_key"),
        (11, 0, "empty_key"),
    ]
    assert rows(get_undated_table(spark, tables_dir).read(), "id", "reason") == [
        ("F6", "short_time")
    ]

    body = "".join(DocumentBucket(spark, bucket).download(["10/05/2022"]))
    assert [record["callType"] for record in json.loads(body)] == [
        '"Auto Fire Alarm, 2-Unit"'
    ]
    assert get_section("document").keys() == {"10/05/2022", "10/06/2022"}
    assert get_section("document")["10/05/2022"] == len(body)


def test_rerun_overwrites_outputs_and_strict_failure_leaves_bucket_unchanged(
    spark, tmp_path
):
    write_call_file(tmp_path / "first.csv", SAMPLE_LINES)
    write_call_file(
        tmp_path / "second.csv",
        [line("G1", calltype="Gas Leak", calltime="11/11/2022")],
    )
    location = f"{tmp_path}/bucket"
    bucket = DocumentBucket(spark, location)
    run_batch(spark, f"{tmp_path}/first.csv", "rerun", location)
    run_batch(spark, f"{tmp_path}/second.csv", "rerun", location, keyword="gas")
    assert (
        rows(spark.table("rerun.calls"), "id")
        == rows(bucket.read_calls(), "id")
        == [("G1",)]
    )
    assert rows(spark.table("rerun.call_types")) == [(1, "Gas Leak")]
    with pytest.raises(ShortTimeError):
        run_batch(spark, f"{tmp_path}/first.csv", "rerun", location, strict=True)
    assert rows(bucket.read_calls(), "id") == [("G1",)]


def test_line_numbers_follow_file_order_regardless_of_partitioning(spark, tmp_path):
    files = {
        9: [f"a{n}" for n in range(400)],
        10: ["", "b"],
        11: [],
        12: [f"c{n}" for n in range(300)],
    }
    for file_id, lines in files.items():
        write_call_file(
            tmp_path / f"day 1/calls {file_id}.csv{'.gz' if file_id > 10 else ''}",
            lines,
        )
    session = create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": 200})
    assert rows(read_call_files(session, str(tmp_path)), *NUMBERED_LINE_COLUMNS) == [
        (file_id, line_no, text, line_no == 1)
        for file_id, lines in files.items()
        for line_no, text in enumerate([CSV_HEADER, *lines], 1)
    ]


def test_files_are_ordered_by_digits_in_file_name(spark, tmp_path):
    for name in ("calls-2022-09-30.csv", "calls-2022-10-01.csv.gz", "calls.csv"):
        write_call_file(tmp_path / name, [name])
    actual = rows(
        read_call_files(spark, str(tmp_path)).filter("NOT is_first"), "file_id", "line"
    )
    assert actual == [
        (0, "calls.csv"),
        (20220930, "calls-2022-09-30.csv"),
        (20221001, "calls-2022-10-01.csv.gz"),
    ]


def test_deliveries_are_ordered_by_relative_path_and_lines_are_numbered_per_file(
    spark, tmp_path
):
    names = [
        "day9/calls.csv",
        "day10/calls.csv",
        "file_id=-12.csv",
        "file_id=-3.csv",
        "north-7.csv",
        "south-7.csv",
    ]
    names += [
        "20221005-10.csv.gz",
        "20221006-9.csv.gz",
        "20221005123000-000001.csv.gz",
        "20221005123000-000002.csv.gz",
    ]
    for name in names:
        write_call_file(tmp_path / name, [name])
    actual = rows(
        read_call_files(spark, str(tmp_path)).filter("NOT is_first"),
        "delivery",
        "file",
        "line",
        "line_no",
    )
    assert [row[1:] for row in actual] == [(name, name, 2) for name in names]


def test_later_long_file_name_takes_precedence_regardless_of_load_order(
    spark, tmp_path
):
    for file_no, lines in (
        (2, [line("A", calltype="new"), "broken"]),
        (1, ["broken", line("A", calltype="old")]),
    ):
        write_call_file(
            tmp_path / f"in/calls-20221005123000-00000{file_no}.csv.gz", lines
        )
        load = ResumableLoad(spark, f"{tmp_path}/out")
        load.run(f"{tmp_path}/in")
    assert rows(load.calls.read(), "calltype") == [("new",)]
    expected_rejects = [
        ("calls-20221005123000-000001.csv.gz", 2),
        ("calls-20221005123000-000002.csv.gz", 3),
    ]
    assert rows(load.quarantine.read(), "file", "line_no") == expected_rejects


def test_large_delivery_is_written_as_one_gzip_file_in_line_order(cramped, tmp_path):
    files = [f"a{n}" for n in range(25_000)], ["b0", ""]
    lines_df = make_dataframe(cramped, "call_lines", make_call_lines(*files))
    write_call_files(lines_df, str(tmp_path))
    texts = (
        gzip.decompress(file.read_bytes()).decode()
        for file in sorted(tmp_path.iterdir())
    )
    assert tuple(text.splitlines() for text in texts) == files
    assert rows(
        read_call_files(cramped, str(tmp_path)), *NUMBERED_LINE_COLUMNS
    ) == rows(lines_df.selectExpr("*", "line_no = 1"))


def write_two_inputs(base_dir):
    for incident_id in "AB":
        tables = {
            "call_lines": make_call_lines([CSV_HEADER, line(incident_id)]),
            "call_feed": [make_message(1, incident_id, 0)],
        }
        yield write_inputs(
            base_dir / incident_id, calls=[make_call(incident_id * 2)], **tables
        )


@pytest.mark.parametrize(
    "name", ["load_calls", "upsert_call_files", "run_call_batch", "run_call_update"]
)
def test_rerun_with_same_output_dir_reads_new_input(spark, tmp_path, name):
    initial_db_count = len(spark.catalog.listDatabases("calls_*"))
    for inputs in write_two_inputs(tmp_path):
        assert_matches_sql(
            JOBS[name].run(spark, inputs, f"{tmp_path}/out"), inputs, JOBS[name].sql
        )
    assert len(
        spark.catalog.listDatabases("calls_*")
    ) - initial_db_count == name.startswith("run_")


@pytest.mark.parametrize(
    "name", ["resume_call_load", "stream_type_frequency", "refresh_fire_documents"]
)
def test_resumable_job_rejects_changed_input(spark, tmp_path, name):
    original_inputs, changed_inputs = write_two_inputs(tmp_path)
    JOBS[name].run(spark, original_inputs, f"{tmp_path}/out")
    with pytest.raises(ChangedInputError):
        JOBS[name].run(spark, changed_inputs, f"{tmp_path}/out")


def test_catalog_call_table_reflects_later_writes_and_is_readable_by_other_jobs(
    spark, tmp_path
):
    for incident_id in "AB":
        write_call_file(tmp_path / f"{incident_id}.csv.gz", [line(incident_id)])
    run_batch(
        spark,
        f"{tmp_path}/A.csv.gz",
        "standing",
        f"{tmp_path}/bucket",
        database_location=f"{tmp_path}/tables",
    )
    merge_files(spark, f"{tmp_path}/B.csv.gz", f"{tmp_path}/tables")
    get_call_table(spark, f"{tmp_path}/tables").upsert(
        make_dataframe(spark, "calls", [make_call("A", calltype="Aid")])
    )
    assert rows(spark.sql("SELECT id, calltype FROM standing.calls")) == [
        ("A", "Aid"),
        ("B", "Brush Fire"),
    ]
    assert rows(type_counts.call_type_frequency(spark, "catalog:standing")) == [
        ("Aid", 1, 1),
        ("Brush Fire", 1, 1),
    ]


def test_update_preserves_format_and_extra_columns_of_user_created_table(
    spark, tmp_path
):
    existing_df = make_dataframe(spark, "calls", [make_call("A"), make_call("B")])
    existing_df.selectExpr("'north' AS region", "*").write.saveAsTable("theirs", "orc")
    write_call_file(
        tmp_path / "in/1.csv.gz",
        [line("B", calltype="Aid"), line("C", calltime="11/11/2022"), "broken"],
    )
    update_args = (
        "theirs",
        "their_counts",
        "json",
        f"{tmp_path}/in",
        f"{tmp_path}/bucket",
    )
    first, second = (rows(run_update(spark, *update_args)) for _ in range(2))
    assert first == second
    expected = [
        ("A", "Brush Fire", "north"),
        ("B", "Aid", "north"),
        ("C", "Brush Fire", None),
    ]
    assert rows(spark.sql("SELECT id, calltype, region FROM theirs")) == expected
    assert rows(spark.table("their_counts")) == [(1, "Aid"), (2, "Brush Fire")]
    assert all(file.endswith(".orc") for file in spark.table("theirs").inputFiles())


def test_update_of_csv_table_is_lossless(spark, tmp_path):
    job = JOBS["run_call_update"]
    inputs = write_inputs(tmp_path, **generate_edge_case_tables())
    assert_matches_sql(job.run(spark, inputs, storage_format="csv"), inputs, job.sql)


def test_merge_files_is_idempotent(spark, tmp_path):
    existing_calls = [
        make_call("kept", address=None),
        make_call("same"),
        make_call("updated", address=None),
    ]
    get_call_table(spark, str(tmp_path)).seed(
        make_dataframe(spark, "calls", existing_calls)
    )
    write_call_file(
        tmp_path / "in/1.csv.gz",
        [line("inserted"), line("same"), line("updated", address=""), "broken"],
    )
    first, second = (
        rows(merge_files(spark, f"{tmp_path}/in", str(tmp_path))) for _ in range(2)
    )
    assert [row[-1] for row in first] == ["inserted", "kept", "same", "updated"]
    assert [row[-1] for row in second] == ["same", "kept", "same", "same"]
    assert [row[:-1] for row in first] == [row[:-1] for row in second]
    write_call_file(tmp_path / "2.csv.gz", ["also broken"])
    merge_files(spark, f"{tmp_path}/2.csv.gz", str(tmp_path))
    assert rows(
        get_quarantine_table(spark, str(tmp_path)).read(), "file_id", "line"
    ) == [(1, "broken"), (2, "also broken")]


def test_resumed_load_processes_each_file_once_and_late_file_does_not_overwrite(
    spark, tmp_path
):
    def resume_load(**options):
        return ResumableLoad(spark, f"{tmp_path}/out").run(
            f"{tmp_path}/in", files_per_batch=1, **options
        )

    for file_no in (2, 3):
        write_call_file(
            tmp_path / f"in/calls [{file_no}].csv.gz",
            [line("A", calltype=f"v{file_no}"), "broken"],
        )
    assert (resume_load(max_batches=1), resume_load(), resume_load()) == (1, 1, 0)
    write_call_file(tmp_path / "in/calls [1].csv.gz", [line("A", calltype="v1")])
    assert resume_load() == 1
    load = ResumableLoad(spark, f"{tmp_path}/out")
    assert rows(load.calls.read(), "calltype", "versions") == [("v3", 3)]
    assert rows(load.finished_files(), "batch", "file_id") == [(0, 2), (1, 3), (2, 1)]
    assert rows(load.quarantine.read(), "file_id", "line_no") == [(2, 3), (3, 3)]


def test_retried_batch_adjusts_counts_once_and_drops_zero_count_types(spark, tmp_path):
    calls = make_dataframe(
        spark,
        "calls",
        [
            make_call("A", calltype="Aid"),
            make_call("B"),
            make_call("C", calltype="Gas"),
        ],
    )
    table = type_counts.get_count_table(spark, str(tmp_path))
    table.seed(type_counts.count_types(calls))
    for _ in range(2):
        type_counts.adjust_counts(
            table,
            calls,
            make_dataframe(spark, "call_feed", [make_message(1, "A", 0)]),
            Batch("feed", 0),
        )
    ranking = [("Brush Fire", 2, 1), ("Gas", 1, 2)]
    assert type_counts.rank_types(table.read()).collect() == ranking
    assert (
        type_counts.rank_types(table.read(), ascending=True).collect() == ranking[::-1]
    )


def test_int32_count_overflow_fails_unless_count_type_is_bigint(spark, tmp_path):
    def apply_large_delta(session):
        table = type_counts.get_count_table(session, str(tmp_path))
        deltas_df = session.sql(
            "SELECT 'Aid' AS calltype, 3000000000 AS gained, 0 AS lost"
        )
        type_counts.apply_count_deltas(table, deltas_df, Batch("feed", 0))
        return rows(table.read())

    with pytest.raises(Exception, match=settings.COUNT_TYPE):
        apply_large_delta(spark)
    assert apply_large_delta(
        create_isolated_session(spark, {settings.COUNT_TYPE: "bigint"})
    ) == [(3_000_000_000, "Aid")]


def test_restore_is_idempotent_and_quarantines_invalid_records(spark, tmp_path):
    bodies = {
        "whole": '[{"incidentId":"A","address":"stale"},{"incidentId":"B"},{}]',
        "cut": '[{"incidentId":"C"',
    }
    objects = [
        {"bucket": "b", "object_key": key, "stored_at": BASE_TIME, "body": body}
        for key, body in bodies.items()
    ]
    tables_dir = str(tmp_path)
    get_call_table(spark, tables_dir).seed(
        make_dataframe(spark, "calls", [make_call("A")])
    )
    for _ in range(2):
        restored_df = archive.restore_calls(
            make_dataframe(spark, "call_archive", objects), tables_dir
        )
        assert rows(restored_df, "id", "address", "bucket") == [
            ("A", "1 Mill St", None),
            ("B", None, "b"),
        ]
    assert rows(archive.get_unreadable_table(spark, tables_dir).read()) == [
        ("b", "cut", bodies["cut"])
    ]
    assert rows(
        archive.get_missing_id_table(spark, tables_dir).read(), "object_key", "position"
    ) == [("whole", 3)]
