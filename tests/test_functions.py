"""Tests for column functions, checked against examples or pure Python reference implementations."""

import json
from datetime import date, datetime
from itertools import product

from pyspark.sql.functions import col, lit, size

from sirenlake.functions import addresses, ids, lines, points, records, text, times
from tests.support import evaluate_expression, make_call, make_dataframe, rows


def assert_evaluates_to(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def split_line_reference(line):
    split_positions = [
        i for i, char in enumerate(line) if char == "," and line[i:].count('"') % 2 == 0
    ]
    fields = [
        line[start + 1 : end]
        for start, end in zip([-1, *split_positions], [*split_positions, len(line)])
    ]
    while line and fields and not fields[-1]:
        fields.pop()
    return fields


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_split_fields_matches_reference_on_all_short_lines(spark):
    expected = {
        line: split_line_reference(line) for line in generate_all_strings('a,"', 8)
    }
    assert_evaluates_to(spark, lines.split_fields(col("text")), expected)


def test_split_fields_handles_megabyte_line(spark):
    long_lines = ['"a,b",' * 200_000 + "z", '"' + '""x' * 300_000 + ",z"]
    assert list(
        evaluate_expression(
            spark, size(lines.split_fields(col("text"))), long_lines
        ).values()
    ) == [200_001, 2]


def test_fast_check_accepts_only_seven_field_lines(spark):
    results = evaluate_expression(
        spark, lines.has_seven_fields_fast(col("text")), generate_all_strings('a,"', 10)
    )
    assert {
        len(split_line_reference(line))
        for line, is_complete in results.items()
        if is_complete
    } == {7}


def test_decode_field_unquotes_and_unescapes(spark):
    expected = {
        None: "",
        '"': '"',
        '""': "",
        '"a ""b"""': 'a "b"',
        ' "a"': ' "a"',
        "O[esc quote]Hara": "O'Hara",
    }
    assert_evaluates_to(spark, lines.decode_field("text"), expected)


def test_is_fire_matches_whole_word_ignoring_ascii_case(spark):
    matches = [
        "Fire",
        "FIRE!",
        "car fire",
        "Wires-Fire|Down",
        '"Fire, Car"',
        "two\nfire\nlines",
        "Firearm fire",
    ]
    non_matches = [
        None,
        "",
        "Firearm",
        "eFire",
        "Fire_1",
        "Fire2",
        "éFire",
        "𝐀Fire",
        "Fi-re",
        "FİRE",
    ]
    assert_evaluates_to(
        spark,
        text.is_fire("text"),
        dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False),
    )


def test_has_word_matches_punctuation_literally(spark):
    assert_evaluates_to(
        spark,
        text.has_word("text", lit("C.O.")),
        {"c.o. alarm": True, "CxOx": False, "C.O.2": False},
    )


def test_clean_type_removes_only_quotes_hyphens_commas_and_pipes(spark):
    assert_evaluates_to(
        spark,
        text.clean_type("text"),
        {None: "", '"-,|"': "", ' Aid - "2|x" ': " Aid  2x ", "a–b": "a–b"},
    )


def test_place_normalizes_only_ascii_case_and_spaces(spark):
    expected = {
        None: None,
        "  ": None,
        " 1  mill st ": "1 MILL ST",
        "straße é": "STRAßE é",
        "\ta": "\tA",
    }
    assert_evaluates_to(spark, text.place("text"), expected)


def test_parse_call_time_is_strict_and_timezone_naive(spark):
    valid = {
        "01/01/2000 12:00:00 AM": datetime(2000, 1, 1),
        "02/29/2024 12:30:59 PM": datetime(2024, 2, 29, 12, 30, 59),
        "03/13/2022 02:30:00 AM": datetime(2022, 3, 13, 2, 30),
    }
    invalid = [
        None,
        "02/29/2023 01:00:00 AM",
        "1/01/2022 01:00:00 AM",
        "01/01/2022 00:00:00 AM",
    ]
    invalid += [
        "13/01/2022 01:00:00 AM",
        "01/01/2100 01:00:00 AM",
        "01/01/2022 01:00:00 AM\n",
    ]
    assert_evaluates_to(
        spark, times.parse_call_time("text"), valid | dict.fromkeys(invalid)
    )
    assert_evaluates_to(
        spark,
        times.from_seconds(times.to_seconds(times.parse_call_time("text"))),
        valid,
    )


def test_parses_alternative_date_and_time_formats(spark):
    date_variants = ["1/2/22", " 01/02/2022 x", '"1/2/2022"', "2022-01-02T03:04:05"]
    invalid_dates = [None, "", "02/30/2022", "00/00/2021", "1/2/1999", "1/2/202"]
    expected = dict.fromkeys(date_variants, date(2022, 1, 2)) | dict.fromkeys(
        invalid_dates
    )
    assert_evaluates_to(spark, times.parse_date_lenient("text"), expected)
    seconds = {
        "x 12:00:01 AM": 1,
        "x 1:00 pm": 46_800,
        "xT13:00:00": 46_800,
        "x 13:00:00 PM": None,
        "x 1:00:60": None,
    }
    assert_evaluates_to(spark, times.parse_second_of_day("text"), seconds)


def test_time_bucket_rounds_down_before_and_after_epoch(spark):
    expected = {"-11": -2, "-10": -1, "-1": -1, "0": 0, "19": 1}
    assert_evaluates_to(
        spark, times.time_bucket(col("text").cast("bigint"), 10), expected
    )


def test_valid_points_are_plain_decimals_within_service_area(spark):
    valid = ["30", "40", "40.0", "39.999999999999999"]
    invalid = [None, "40.01", "29.9", "31.", "+31", "3e1", "NaN"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_evaluates_to(spark, points.is_valid_point(col("text"), lit("-50")), expected)
    assert_evaluates_to(
        spark,
        points.parse_location_point("text"),
        {"(31.5, -46)": (31.5, -46.0), "(31.5,-46)": None, "": None},
    )


def test_grid_cell_lower_bound_is_inclusive(spark):
    calls_df = make_dataframe(
        spark, "calls", [make_call("A", latitude="32.300", longitude="-32.2001")]
    )
    assert rows(calls_df.select(*points.grid_cell(1000))) == [(32300, -32201)]


def test_offset_id_preserves_zero_padding(spark):
    calls_df = make_dataframe(
        spark, "calls", [make_call(incident) for incident in ("K009", "K99", "k1")]
    )
    assert rows(calls_df.select("id", ids.offset_id(lit(1)))) == [
        ("K009", "K010"),
        ("K99", "K100"),
        ("k1", None),
    ]


def test_fuzzy_match_keys_overlap_iff_single_deletion_variants_overlap(spark):
    def get_deletion_variants(word):
        return {word, *(word[:i] + word[i + 1 :] for i in range(len(word)))}

    keys = evaluate_expression(
        spark, addresses.fuzzy_match_keys("text"), generate_all_strings("AB😀", 4)
    )
    for a, b in product(keys, repeat=2):
        assert set(keys[a]).isdisjoint(keys[b]) == get_deletion_variants(a).isdisjoint(
            get_deletion_variants(b)
        )


def test_fuzzy_match_keys_handles_megabyte_string(spark):
    left_keys, right_keys = evaluate_expression(
        spark,
        addresses.fuzzy_match_keys("text"),
        ["AB" * 500_000 + suffix for suffix in ("CD", "DC")],
    ).values()
    assert not set(left_keys).isdisjoint(right_keys)


def test_record_json_is_compact_with_nulls_and_minimal_escapes(spark):
    calls_df = make_dataframe(
        spark,
        "calls",
        [
            make_call(
                "A", address='é😀/"\\\n\x01', latitude=None, longitude="", location="x"
            )
        ],
    )
    assert calls_df.select(records.record_json()).first()[0] == (
        '{"address":"é😀/\\"\\\\\\n\\u0001","callType":"Brush Fire","dateTime":"10/05/2022 01:00:00 PM",'
        '"latitude":null,"longitude":"","reportLocation":"x","incidentId":"A"}'
    )


def parses_as_document(body):
    try:
        parsed = json.loads(body, object_pairs_hook=tuple)
    except ValueError:
        return False
    return isinstance(parsed, list) and all(
        isinstance(record, tuple)
        and all(isinstance(value, str | None) for _, value in record)
        for record in parsed
    )


def test_is_valid_document_matches_json_parser_on_single_character_edits(spark):
    # The document bodies are synthetic and deliberately corrupted.
    valid = '[{"a":"b\\n\\u00e9", "c":null},{}]'
    edits = ["", *'[]{},:"\\ \t1x']
    bodies = {
        valid[:i] + edit + valid[i + skip :]
        for i in range(len(valid) + 1)
        for edit in edits
        for skip in (0, 1)
    }
    assert_evaluates_to(
        spark,
        records.is_valid_document(col("text")),
        {body: parses_as_document(body) for body in bodies},
    )


def test_is_valid_document_handles_multi_megabyte_body(spark):
    body = json.dumps([{"address": "\n" * 500_000}] + [{"incidentId": "A"}] * 200_000)
    assert list(
        evaluate_expression(
            spark, records.is_valid_document(col("text")), [body, body[:-1]]
        ).values()
    ) == [True, False]
