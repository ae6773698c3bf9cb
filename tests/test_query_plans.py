"""Check the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from sirenlake.jobs import JOBS
from sirenlake.operators.skew import LookupTable
from sirenlake.plans.loading import merged_with_files
from sirenlake.plans.parsing import parse_lines, deduplicate_lines_with_rejects
from sirenlake.plans.type_counts import count_types
from sirenlake.sources.call_files import read_call_files
from sirenlake.sources.inputs import read_input
from tests.support import data_dir, line, write_call_file


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("fire_date_key_check", {"id", "calltype", "calltime"}, 0),
        ("audit_archive_documents", {"bucket", "object_key", "body"}, 0),
        ("fire_filter_counts", {"calltype", "calltime"}, 1),
        ("daily_call_volume", {"calltype", "calltime"}, 2),
        ("weekday_hour_profile", {"calltype", "calltime"}, 2),
        ("call_heat_map", {"calltype", "latitude", "longitude"}, 2),
        ("frequent_addresses", {"address", "calltype"}, 2),
        ("address_episodes", {"address", "calltype", "calltime"}, 2),
        ("approx_heavy_addresses", {"address"}, 2),
        ("daily_peak_load", {"calltime"}, 3),
    ],
)
def test_reports_scan_once_prune_columns_and_avoid_python_udfs(
    spark, plan_of, name, columns, shuffles
):
    plan = plan_of(JOBS[name].run(spark, data_dir("sf0.001")))
    assert get_scanned_columns(plan) == [columns]
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_count_types_reads_one_column_and_partially_aggregates_before_single_shuffle(
    spark, plan_of
):
    plan = plan_of(count_types(read_input(spark, data_dir("sf0.001"), "calls")))
    assert get_scanned_columns(plan) == [{"calltype"}]
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_count" in plan


def test_deduplication_parses_lines_once_and_partially_aggregates_before_shuffle(
    spark, plan_of, tmp_path
):
    write_call_file(tmp_path / "1.csv.gz", [line("A")])
    plan = plan_of(
        deduplicate_lines_with_rejects(
            parse_lines(read_call_files(spark, str(tmp_path)))
        )
    )
    assert (
        count_plan_nodes(plan, "Scan")
        == count_plan_nodes(plan, "Scan text")
        == count_plan_nodes(plan, "Exchange")
        == 1
    )
    assert plan.count("regexp_extract_all") == 1
    assert "partial_max" in plan and count_plan_nodes(plan, "Window") == 0


def test_merge_scans_and_joins_target_table_once(spark, plan_of, tmp_path):
    write_call_file(tmp_path / "in/1.csv.gz", [line("A")])
    with merged_with_files(
        read_input(spark, data_dir("sf0.001"), "calls"), f"{tmp_path}/in", str(tmp_path)
    ) as merged_df:
        plan = plan_of(merged_df)
    assert (
        count_plan_nodes(plan, "Scan") == 2 and count_plan_nodes(plan, r"\w+Join") == 1
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, cramped, plan_of):
    def count_broadcasts(session):
        return count_plan_nodes(
            plan_of(LookupTable(session.range(10), ["id"]).join(session.range(10))),
            "BroadcastExchange",
        )

    assert (count_broadcasts(spark), count_broadcasts(cramped)) == (1, 0)
