"""Check that jobs return the same results when completed tasks are re-executed."""

import pytest

from sirenlake.jobs import JOBS
from sirenlake.plans.loading import get_call_table, load_files
from tests.support import (
    assert_matches_sql,
    data_dir,
    line,
    losing_shuffles,
    rows,
    write_call_file,
)


def test_load_counts_each_line_once_after_shuffle_loss(spark, tmp_path):
    write_call_file(
        tmp_path / "files" / "1.csv.gz",
        [line("A"), line("A"), "cut", "cut", f"{line('B')},more"],
    )
    write_call_file(tmp_path / "files" / "2.csv.gz", [line("A"), line("C"), "cut"])
    with losing_shuffles(spark) as lost_shuffles:
        counters = load_files(spark, str(tmp_path / "files"), str(tmp_path / "out"))
    assert lost_shuffles and counters == {
        "lines_read": 10,
        "too_wide": 1,
        "empty_key": 3,
    }
    assert rows(get_call_table(spark, str(tmp_path / "out")).read(), "id") == [
        ("A",),
        ("C",),
    ]


@pytest.mark.parametrize("name", ["run_call_batch", "link_duplicate_reports"])
def test_results_are_unchanged_after_shuffle_loss(spark, name):
    job, input_dir = JOBS[name], data_dir("sf0.001")
    with losing_shuffles(spark) as lost_shuffles:
        assert_matches_sql(job.run(spark, input_dir), input_dir, job.sql)
    assert lost_shuffles
