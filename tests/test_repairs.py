"""Check that salvage and repair recover deliberately corrupted synthetic calls."""

from datetime import timedelta

from sirenlake.functions.addresses import clean_address, standardize_address
from sirenlake.plans.addresses import standardize
from sirenlake.plans.parsing import parse_stored_lines
from sirenlake.plans.repairs import repair_times
from sirenlake.plans.salvage import recover_rejected_lines
from sirenlake.schema import CALL_FIELDS
from tests.support import (
    CSV_HEADER,
    BASE_TIME,
    evaluate_expression,
    make_call,
    format_call_time,
    make_dataframe,
    line,
    make_call_lines,
    rows,
)


def salvage_lines(spark, *lines):
    return recover_rejected_lines(
        parse_stored_lines(
            make_dataframe(spark, "call_lines", make_call_lines([CSV_HEADER, *lines]))
        )
    )


def test_recovers_calls_from_malformed_lines(spark):
    cases = [
        (
            line("K1", address="1 Mill St, Rear"),
            make_call("K1", address="1 Mill St, Rear"),
            "stray_comma",
        ),
        (
            line("K2", calltype="Fall, No Injury"),
            make_call("K2", calltype="Fall, No Injury"),
            "stray_comma",
        ),
        (
            line("K3", calltype='2" Hose'),
            make_call("K3", calltype='2" Hose'),
            "lone_quote",
        ),
        (
            line("K4").replace(",", ";").replace("; ", ", "),
            make_call("K4"),
            "other_separator",
        ),
        (
            line("K5").replace(",", "\t").replace("\t ", ", "),
            make_call("K5"),
            "other_separator",
        ),
        (
            line("K6", address="O'Hara Wy") + ",x",
            make_call("K6", address="O[esc quote]Hara Wy"),
            "extra_fields",
        ),
    ]
    result = salvage_lines(spark, line("K0"), *(text for text, _, _ in cases))
    expected = [(*call.values(), faults, "recovered") for _, call, faults in cases]
    assert rows(result, *CALL_FIELDS, "faults", "status") == expected


def test_multiple_unquoted_commas_are_ambiguous_unless_call_type_is_known(spark):
    malformed_lines = [
        line("K1", address="1 Mill St, Rear", calltype=name)
        for name in ("Fall,No Injury", "A,B")
    ]
    result = salvage_lines(
        spark, line("K9", calltype='"Fall,No Injury"'), *malformed_lines
    )
    assert rows(result, "address", "calltype", "status") == [
        ("1 Mill St, Rear", "Fall,No Injury", "recovered"),
        ("1 Mill St, Rear,A", "B", "ambiguous"),
    ]


def test_extracts_address_from_surrounding_notes(spark):
    cases = {
        "Unit 4, 12 Mill St": "12 MILL ST",
        "Unit 4, 99 Oak Av": "99 OAK AV",
        "2nd floor; 99 Oak Av": "99 OAK AV",
        "12, Mill St": "12 MILL ST",
        "(rear) 12 Mill St": "12 MILL ST",
        "12 Mill St - ask for Sam & Al": "12 MILL ST",
        "12 1/2 Mill St": "12 1/2 MILL ST",
        "Route 5/9 Mile Rd, 2 cars": "9 MILE RD / RTE 5",
        "Town hall, back door": "TOWN HALL, BACK DOOR",
    }
    assert (
        evaluate_expression(spark, standardize_address(clean_address("text")), cases)
        == cases
    )


def test_recovers_address_with_thousands_of_commas_intact(spark):
    address = "1 Mill St" + ", then left" * 50_000
    assert rows(
        salvage_lines(spark, line("K1", address=address)), "address", "calltype"
    ) == [(address, "Brush Fire")]


def test_missing_id_is_inferred_only_from_sequence_or_duplicate(spark):
    def make_line(number):
        return line(f"K{number:03}", address=f"{number} Mill St")

    def make_truncated(number):
        return make_line(number)[:-10]

    conflicting_line = line("K031", address="9 Other Rd")
    result = salvage_lines(
        spark,
        make_line(9),
        make_truncated(10),
        make_line(11),
        make_truncated(9),
        make_line(20),
        make_truncated(21),
        make_line(30),
        make_truncated(31),
        make_line(32),
        conflicting_line,
        "",
    )
    assert rows(result, "line_no", "status", "id", "id_source", "location") == [
        (3, "recovered", "K010", "sequence", "(31.5, -46.5)"),
        (5, "recovered", "K009", "copy", "(31.5, -46.5)"),
        (7, "no_id", None, None, "(31.5, -46.5)"),
        (9, "no_id", None, None, "(31.5, -46.5)"),
        (12, "unreadable", None, None, None),
    ]


def test_standardize_merges_spelling_variants_but_not_neighbouring_addresses(spark):
    spellings = {
        "12 MILLBROOK ST": [
            *["12 Millbrook St"] * 9,
            *(
                " 12  millbrook\tSTREET",
                '"12 Millbrook St, Unit 4"',
                "12 Millbrook St. #4",
                "12 Millbrook St (rear)",
            ),
            *(
                "50[esc quote] N of 12 Millbrook St",
                "12 Milbrook St",
                "12 Millborok St",
                "12 MillbrookSt",
            ),
        ],
        "14 MILLBROOK ST": ["14 Millbrook St"],
        "21 MILLBROOK ST": ["21 Millbrook St"],
        "12 MILLBROOK AV": ["12 Millbrook Avenue"],
        "12 HILLBROOK ST": ["12 Hillbrook St"] * 9,
        "ELM RD / RTE 5": ["Elm Rd / Route 5", "Route 5 & Elm Road"],
        None: ["", "  "],
    }
    calls = [
        make_call(
            f"{group_no}-{variant_no}",
            address=address,
            location=f"(31.50{group_no}, -46.55)",
        )
        for group_no, addresses in enumerate(spellings.values())
        for variant_no, address in enumerate(addresses)
    ]
    result = standardize(
        make_dataframe(spark, "calls", [*calls, make_call("X", address=None)])
    )
    assert rows(result, "address", "standard_address", "n_calls") == sorted(
        (address, standard_address, addresses.count(address))
        for standard_address, addresses in spellings.items()
        for address in set(addresses)
    )


def test_repairs_timestamps_from_alternate_formats_and_adjacent_calls(spark):
    times = {number: BASE_TIME + timedelta(minutes=10 * number) for number in range(12)}
    corrupted_times = {
        1: times[1].isoformat(),
        3: "10/5/2022 12:30:00 PM +0000",
        5: None,
        7: "10/5/22",
        9: "10/04/2022",
    }
    calls = [
        make_call(f"K{n:02}", calltime=corrupted_times.get(n, format_call_time(time)))
        for n, time in times.items()
    ]
    result = repair_times(
        make_dataframe(
            spark, "calls", [*calls, make_call("unnumbered", calltime="soon")]
        )
    )
    assert rows(result, "id", "called_at", "source") == [
        ("K01", times[1], "text"),
        ("K03", times[3], "text"),
        ("K05", times[5], "sequence"),
        ("K07", times[7], "sequence"),
        ("K09", BASE_TIME - timedelta(hours=36), "date"),
        ("unnumbered", None, "none"),
    ]
