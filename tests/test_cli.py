"""Tests for the CLI, which reuses the test suite's SparkSession."""

import json
import os

import pyarrow.parquet as pq
import pytest

from sirenlake.cli import main
from sirenlake.jobs import JOBS
from sirenlake.plans.type_counts import get_count_table
from sirenlake.sources.commits import AtomicExport
from sirenlake.streaming.upserts import FileLoader
from tests.support import (
    make_arrow_table,
    make_call,
    line,
    make_message,
    rows,
    write_call_file,
    write_inputs,
)


def test_jobs_command_lists_names_and_purposes(capsys):
    main(["jobs"])
    listed_jobs = dict(
        output_line.split(maxsplit=1)
        for output_line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs == {name: job.purpose for name, job in JOBS.items()}


@pytest.mark.usefixtures("spark")
def test_documents_command_reads_batch_output(tmp_path, capsys):
    write_call_file(tmp_path / "in/calls.csv.gz", [line("A")])
    main(["batch", f"{tmp_path}/in", "from_cli", f"{tmp_path}/bucket"])
    assert "lines_read" in capsys.readouterr().out
    main(["documents", f"{tmp_path}/bucket"])
    assert "10/05/2022" in capsys.readouterr().out
    main(["documents", f"{tmp_path}/bucket", "10/05/2022"])
    assert [record["incidentId"] for record in json.loads(capsys.readouterr().out)] == [
        "A"
    ]
    with pytest.raises(SystemExit, match="no document under 10/06/2022"):
        main(["documents", f"{tmp_path}/bucket", "10/06/2022"])


def test_unused_command_lists_only_superseded_writes(spark, tmp_path, capsys):
    export = AtomicExport(spark, f"{tmp_path}/export")
    superseded_path, _ = (export.replace(os.makedirs) for _ in range(2))
    (tmp_path / "foreign/data/precious").mkdir(parents=True)
    for name in ("export", "foreign"):
        main(["unused", f"{tmp_path}/{name}"])
    assert capsys.readouterr().out.split() == [superseded_path]


def test_run_command_writes_tables_and_result_to_given_paths(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", calls=[make_call("A")])
    main(
        [
            "run",
            "call_type_frequency",
            input_dir,
            "--output",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [("Brush Fire", 1, 1)]
    assert rows(get_count_table(spark, f"{tmp_path}/out").read()) == [(1, "Brush Fire")]


@pytest.mark.parametrize("command", ["load", "watch-files"])
def test_loads_files_incrementally(spark, tmp_path, command):
    for file_number in (1, 2):
        write_call_file(tmp_path / f"in/{file_number}.csv.gz", [line("A")])
        main([command, f"{tmp_path}/in", f"{tmp_path}/out"])
    assert rows(
        FileLoader(spark, f"{tmp_path}/out").table.read(), "file_id", "versions"
    ) == [(2, 2)]


def test_watch_feed_command_runs_selected_jobs(spark, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        make_arrow_table("call_feed", [make_message(1, "A", 0)]),
        tmp_path / "in/1.parquet",
    )
    main(["watch-feed", f"{tmp_path}/in", f"{tmp_path}/out", "--jobs", "type_counter"])
    assert rows(get_count_table(spark, f"{tmp_path}/out").read()) == [(1, "Brush Fire")]
