"""Test reports against hand-computed results, using synthetic calls on both sides of each threshold."""

from datetime import date, datetime, timedelta

import pytest

from sirenlake.jobs import JOBS
from sirenlake.plans.open_data import publish_counts, get_release_table
from tests.support import (
    CSV_HEADER,
    BASE_TIME,
    make_call,
    format_call_time,
    make_dataframe,
    line,
    make_call_lines,
    make_message,
    rows,
    write_inputs,
)

SECONDS_PER_DAY = 86_400
MILL_ST_ADDRESS = "1 MILL ST"


def timestamp_at_second(second: int) -> datetime:
    return BASE_TIME + timedelta(seconds=second)


def make_calls_at(*seconds: int, **fields) -> list[dict]:
    return [
        make_call(
            None, calltime=format_call_time(timestamp_at_second(second)), **fields
        )
        for second in seconds
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given tables, assigning K00, K01, etc. to calls without an ID."""

    def run_report(job_name: str, *columns: str, calls=(), **tables) -> list[tuple]:
        calls_with_ids = [
            row | {"id": row["id"] or f"K{index:02}"} for index, row in enumerate(calls)
        ]
        return rows(
            JOBS[job_name].run(
                spark, write_inputs(tmp_path, calls=calls_with_ids, **tables)
            ),
            *columns,
        )

    return run_report


def test_episode_splits_when_gap_exceeds_1800_seconds(report):
    calls = make_calls_at(0, 0, 3601) + make_calls_at(
        1800, address=" 1  mill st", calltype="Aid"
    )
    assert report("address_episodes", calls=calls) == [
        (MILL_ST_ADDRESS, timestamp_at_second(0), timestamp_at_second(1800), 3, 2),
        (MILL_ST_ADDRESS, timestamp_at_second(3601), timestamp_at_second(3601), 1, 1),
    ]


def test_repeat_fire_lookback_excludes_calls_exactly_30_days_old(report):
    calls = make_calls_at(0, 1, 30 * SECONDS_PER_DAY) + make_calls_at(
        1, 1, 30 * SECONDS_PER_DAY, address="2 Oak Av"
    )
    assert report("repeat_fire_calls", calls=calls) == [
        ("K05", "2 OAK AV", timestamp_at_second(30 * SECONDS_PER_DAY), 3)
    ]


def test_follow_ups_are_within_one_week_and_break_ties_by_id(report):
    calls = make_calls_at(0, 14 * SECONDS_PER_DAY + 1, calltype="Aid") + make_calls_at(
        7 * SECONDS_PER_DAY, 14 * SECONDS_PER_DAY + 1, calltype="G-as"
    )
    assert report("follow_up_call_types", calls=calls) == [
        ("Aid", "Gas", 2, 1.0, 3.5 * SECONDS_PER_DAY)
    ]


def test_address_and_top_type_rankings_break_ties_by_code_point(report):
    calls = [
        make_call(None, address=address, calltype=call_type)
        for address in ("😀", "～", "z")
        for call_type in ("aid", "Fire")
    ]
    expected = [
        (position, address, 2, 1, 2, "Fire")
        for position, address in enumerate(("Z", "～", "😀"), 1)
    ]
    assert report("frequent_addresses", calls=calls) == expected


def test_weekly_average_includes_days_without_calls(report):
    actual = report(
        "daily_call_volume",
        calls=make_calls_at(0, 7 * SECONDS_PER_DAY)
        + make_calls_at(0, 0, 0, calltype="Aid"),
    )
    assert actual[:2] == [
        (date(2022, 10, 5), 4, 1, 0.25, 4.0),
        (date(2022, 10, 6), 0, 0, None, 2.0),
    ]
    assert [row[-1] for row in actual[6:]] == [4 / 7, 1 / 7]


def test_surge_requires_28_days_of_history_and_at_least_three_times_baseline(report):
    calls = make_calls_at(
        *[27 * SECONDS_PER_DAY] * 5, calltype="Early"
    ) + make_calls_at(*[28 * SECONDS_PER_DAY] * 4, calltype="Few")
    for call_type, prior_count in (("Exact", 56), ("Short", 57)):
        calls += make_calls_at(
            *[0] * prior_count, *[28 * SECONDS_PER_DAY] * 6, calltype=call_type
        )
    assert report("call_surge_days", calls=calls) == [
        ("Exact", date(2022, 11, 2), 6, 2.0)
    ]


def test_peak_hour_window_spans_midnight_and_is_end_exclusive(report):
    day_end_offset = 12 * 3600 - 1
    expected = [
        (date(2022, 10, 5), timestamp_at_second(day_end_offset), 2, 3),
        (date(2022, 10, 6), timestamp_at_second(day_end_offset + 3599), 2, 2),
    ]
    assert (
        report(
            "daily_peak_load",
            calls=make_calls_at(
                0, 3600, day_end_offset, day_end_offset + 3599, day_end_offset + 3600
            ),
        )
        == expected
    )


def test_midnight_is_hour_0_and_sunday_is_day_7(report):
    expected = [
        ("Brush Fire", 3, 0, 1, 0.25),
        ("Brush Fire", 3, 12, 2, 0.5),
        ("Brush Fire", 7, 12, 1, 0.25),
    ]
    assert (
        report(
            "weekday_hour_profile",
            calls=make_calls_at(-12 * 3600, 0, 3599, 4 * SECONDS_PER_DAY),
        )
        == expected
    )


def test_rollup_counts_distinct_addresses_per_period(report):
    actual = report(
        "call_type_rollup",
        calls=[make_call(None), make_call(None, calltype=None, calltime="soon")],
    )
    assert [row for row in actual if row[0] == "all"] == [
        ("all", "total", "", 2, 1, 1),
        ("all", "type", "", 1, 0, 1),
        ("all", "type", "Brush Fire", 1, 1, 1),
    ]
    assert [row[0] for row in actual if row[1] == "total"] == [
        "2022",
        "2022-10",
        "all",
        "undated",
    ]


def test_monthly_top_types_distinguish_empty_prior_month_from_missing_type(report):
    calls = [
        row
        for call_type in "abcdefghijZ"
        for row in make_calls_at(0, calltype=call_type)
    ] + make_calls_at(-10 * SECONDS_PER_DAY, calltype="a")
    actual = report(
        "monthly_top_types",
        "month",
        "position",
        "calltype",
        "prior_month_calls",
        calls=calls,
    )
    assert actual[:3] == [
        ("2022-09", 1, "a", None),
        ("2022-10", 1, "Z", 0),
        ("2022-10", 2, "a", 1),
    ]
    assert actual[-1] == ("2022-10", 10, "i", 0)


def test_field_profile_counts_code_points_and_handles_all_null_column(report):
    calls = [
        make_call(None, address=address, latitude=None)
        for address in (None, "", "é" * 12, '"[esc quote]')
    ]
    stats_by_field = {
        field: values for field, *values in report("call_field_profile", calls=calls)
    }
    assert stats_by_field["address"] == [1, 1, 3, 1, 1, 1, 12, "", 1]
    assert stats_by_field["latitude"] == [4, 0, 0, 0, 0, 0, None, None, 0]


def test_sequence_gaps_use_canonical_ids_within_each_prefix(report):
    calls = [
        make_call(incident_id)
        for incident_id in ("K7", "K007", "K8", "k9", "K10 ", "K12", "L1", "L3")
    ]
    assert report("incident_number_gaps", calls=calls) == [
        ("K", 9, 11, 3),
        ("L", 2, 2, 1),
    ]


def test_id_variants_are_compared_with_canonical_record(report):
    calls = [
        make_call("K1"),
        make_call("k1"),
        make_call('"K1"', address=None),
        make_call("K2 "),
    ]
    expected = [
        ('"K1"', "K1", "differs"),
        ("K2 ", "K2", "only_variant"),
        ("k1", "K1", "same"),
    ]
    assert report("incident_id_variants", calls=calls) == expected


def test_version_history_records_reverts_and_ignores_duplicates(report):
    shared_fields = {"calltime": make_call("A")["calltime"]}
    feed = [
        make_message(1, "A", 9, **shared_fields),
        make_message(2, "A", 5, latitude=None, **shared_fields),
        *[make_message(3, "A", 0, **shared_fields)] * 2,
    ]
    actual = report(
        "call_version_history",
        "version",
        "from_msg_id",
        "to_msg_id",
        calls=[make_call("A")],
        call_feed=feed,
    )
    assert actual == [(1, None, 2), (2, 2, 3), (3, 3, None)]


def test_reclassifications_use_message_id_order(report):
    feed = [
        make_message(2, "A", 0),
        make_message(1, "A", 9, calltype="A-id"),
        make_message(3, "B", 0, calltype="Aid"),
    ]
    expected = [("Aid", "Aid", 1, 0.5), ("Aid", "Brush Fire", 1, 0.5)]
    assert (
        report("call_type_reclassifications", call_feed=[*feed, make_message(4, "", 0)])
        == expected
    )


def test_reconciliation_treats_null_and_empty_as_equal(report):
    call_lines = make_call_lines(
        [
            CSV_HEADER,
            line("A", address="", calltime=format_call_time(BASE_TIME)),
            line("B", latitude="32"),
            line("C"),
        ]
    )
    feed = [
        make_message(1, "A", 0, address=None),
        make_message(2, "B", 0),
        make_message(3, "D", 0),
    ]
    expected = [
        ("B", "differs", "calltime,latitude"),
        ("C", "only_files", None),
        ("D", "only_feed", None),
    ]
    assert (
        report("reconcile_feed_with_files", call_lines=call_lines, call_feed=feed)
        == expected
    )


def test_cleansing_can_add_or_remove_fire_keyword_match(report):
    calls = [
        make_call(None, calltype=call_type)
        for call_type in ("Fi-re", "Fire", "Car-Fire")
    ]
    assert report("call_type_spellings", calls=calls) == [
        ("Car-Fire", "CarFire", 1, 1, True, False, True),
        ("Fi-re", "Fire", 1, 2, False, True, False),
        ("Fire", "Fire", 1, 2, True, True, True),
    ]


def test_watch_word_punctuation_is_matched_literally(report):
    calls = [
        make_call(None, calltype=call_type)
        for call_type in ("C.O. Alarm", "c.o. alarm", "CxOx Alarm", None)
    ]
    words = [{"word": word} for word in ("C.O.", "c.o.", "zebra", "", None)]
    assert report("watch_word_counts", calls=calls, watch_words=words) == [
        ("c.o.", 4, 2, 2),
        ("zebra", 4, 0, 0),
    ]


def test_type_with_one_in_500_calls_is_suggested_within_edit_distance_two(report):
    counts = {"Smoke": 995, "Stoke": 2, "SMOK": 1, "Stokers": 1, "Smokiest": 1}
    calls = [
        make_call(f"{call_type}{index}", calltype=call_type)
        for call_type, count in counts.items()
        for index in range(count)
    ]
    expected = [
        ("SMOK", 1, "Smoke", 1),
        ("Smokiest", 1, None, None),
        ("Stokers", 1, "Stoke", 2),
    ]
    assert report("match_misspelled_types", calls=calls) == expected


def test_resent_line_is_attributed_to_earliest_file(report):
    call_lines = make_call_lines(
        *(
            [CSV_HEADER, *map(line, incident_ids)]
            for incident_ids in ("AB", "AABCD", "AC")
        )
    )
    assert report("resent_call_files", call_lines=call_lines) == [
        (2, 1, 2, 0.5),
        (3, 1, 1, 0.5),
        (3, 2, 1, 0.5),
    ]


def test_feed_gaps_over_30_minutes_are_reported_with_delayed_call_count(report):
    delayed_message = make_message(
        4, "D", 90, calltime=format_call_time(timestamp_at_second(2000))
    )
    feed = [
        make_message(1, "A", 0),
        make_message(2, "B", 30),
        make_message(3, "C", 60.5),
        delayed_message,
        delayed_message,
    ]
    assert report("feed_silences", call_feed=feed) == [
        (timestamp_at_second(1800), timestamp_at_second(3630), 1)
    ]


def test_fire_filter_counts_match_dry_run_output(report):
    calls = [
        make_call("A"),
        make_call("B", calltime="10/5/22"),
        make_call("C", calltype="Firearm"),
        make_call("D", calltime=None),
    ]
    assert report("fire_filter_counts", calls=calls) == [(4, 3, 2)]
    assert report("fire_call_records", "call_date", "incidentId", calls=calls) == [
        ("10/05/2022", "A")
    ]


def test_reverse_geocoding_breaks_distance_ties_by_call_count(report):
    calls_with_address = [
        make_call(None, address="A", longitude="-46.6"),
        *[make_call(None, address="b", longitude="-46.4")] * 2,
    ]
    calls_without_address = [
        make_call("X", address=" "),
        make_call("Y", address=None, longitude="-46.60"),
        make_call("Z", address="", latitude=""),
    ]
    assert report(
        "reverse_geocode_calls", calls=calls_with_address + calls_without_address
    ) == [("X", "B", 9481), ("Y", "A", 0)]
    assert report("reverse_geocode_calls", calls=calls_without_address) == [
        ("X", None, None),
        ("Y", None, None),
    ]


def test_open_data_groups_are_generalized_until_they_have_five_distinct_addresses(
    spark, tmp_path
):
    def make_five_calls(call_type, **last_overrides):
        return [
            make_call(f"{call_type}{n}", calltype=call_type, address=f"{n} Mill St")
            | (last_overrides if n == 4 else {})
            for n in range(5)
        ]

    calls = (
        make_five_calls("month")
        + make_five_calls(
            "year",
            calltime=format_call_time(timestamp_at_second(-40 * SECONDS_PER_DAY)),
        )
        + make_five_calls("area", latitude="31.59")
    )
    calls += (
        make_five_calls("few", address="0 MILL ST")
        + make_five_calls("far", latitude="31.6")
        + make_five_calls("untimed", calltime=None)
    )
    release_table = get_release_table(spark, str(tmp_path))
    counts = publish_counts(make_dataframe(spark, "calls", calls), release_table)
    assert counts == {"cell_month": 5, "cell_year": 5, "area_year": 5, "withheld": 15}
    assert rows(release_table.read()) == [
        (10, 315, -465, "2022", "area", 5),
        (100, 3150, -4650, "2022", "year", 5),
        (100, 3150, -4650, "2022-10", "month", 5),
    ]
