"""Small input tables in which nearly every row is an edge case. All text is synthetic.

The data is skewed: a third of the calls share one address and location, a third of the lines one file, and a third of the
lines and messages one incident. Timestamps fall within a second of a ten-minute grid to produce many ties and boundary values.
"""

import json
from datetime import datetime, timedelta
from random import Random

from sirenlake.schema import LINE_FIELDS, RECORD_FIELDS
from tests.support import CSV_HEADER, make_call, format_call_time

_ADDRESSES = (
    *(
        None,
        "",
        "   ",
        " 1  mill st ",
        "2 Öl Rd",
        "2 öl Rd",
        "Straße 3",
        "A\tB",
        "A B",
        "😀 Sq",
        "～ Sq",
    ),
    *(
        '"4 Elm St, Unit 2"',
        '"',
        '""',
        '"say ""hi"""',
        "5 O[esc quote]Hara Wy",
        "6 D'Arcy Ln",
        "back\\slash\\",
        "#7",
    ),
    *(
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "nul\x00",
        "\x1f\x7f ",
        "﻿marked",
        "null",
        "note " * 700,
    ),
)
_TYPES = (
    *(
        None,
        "",
        '"-,|"',
        "Aid",
        "aid",
        "Aid ",
        "A-id",
        "Brush Fir",
        "Brsuh Fire",
        "Brüsh Fire",
        "FIRE!",
        "Fi-re",
    ),
    *(
        "Firearm",
        "Fire_Panel",
        "éFire",
        "Fire٣",
        "𝐀Fire",
        "Fire😀",
        "FİRE",
        "Wires-Fire|Down",
        '"Fire Alarm, 2-Unit"',
    ),
    *(
        "gas\nfire",
        "C.O. Alarm",
        "CxOx Alarm",
        "Crash 10+ Cars",
        "Crash 110+",
        "Gas Leak",
        "gas  leak",
        "a + b",
    ),
)
_TIMES = (
    *(
        None,
        "",
        "1/2/22",
        "10/05/2022",
        "1/2/2022 3:04:05 PM",
        "2022-10-05T13:00:00",
        " 10/05/2022 01:00:00 PM",
    ),
    *(
        "02/29/2022 01:00:00 PM",
        "10/05/2022 00:30:00 AM",
        "10/05/2022 01:00:60 PM",
        "10/05/1999 01:00:00 PM",
    ),
    *(
        "10/05/2022 01:00:00 pm",
        "10/05/2022 01:00:00 PM\n",
        "10/05/2022 01:00:00 PM +0000",
        "١٠/05/2022 01:00:00 PM",
    ),
    *(
        "../../../x",
        "a=b/c%2Fd:+",
        " " * 10,
        "*?[]{}\\^#!",
        "😀" * 10,
        "_hidden.tmp",
        "0000000012",
        "line\nbreak",
    ),
)
_POINTS = (
    *(
        (None, None),
        ("", ""),
        ("0", "0"),
        ("NaN", "n/a"),
        ("-46.5", "31.5"),
        ("31.5", "46.5"),
        ("31.5 ", "-46.5"),
    ),
    *(
        ("30", "-50"),
        ("40.000", "-30.0"),
        ("40.000000000000001", "-46"),
        ("31.", "-46.5"),
        ("3.15e1", "-46.5"),
    ),
    *(
        ("31.001", "-46.001"),
        ("31.002", "-46.002"),
        ("31.0010", "-46.003"),
        ("32.300", "-32.300"),
    ),
)
_MALFORMED_BODIES = (
    *(
        "",
        "null",
        "{}",
        '{"incidentId":"K1"}',
        '[{"incidentId":"K1"',
        "[null]",
        "[[]]",
        '["K1"]',
        "[] []",
    ),
    *(
        '[{"incidentId":7}]',
        '[{"extra":{"a":"b"}}]',
        '[{"address":true}]',
        "[{'incidentId':'K1'}]",
    ),
)
_VALID_BODIES = (
    *(
        "[]",
        " [ {} ,\t{} ] ",
        '[{"incidentId":"K1","incidentId":"K2"}]',
        '[{"IncidentId":"K3","extra":null}]',
    ),
    *(
        '[{"incid\r\nentId":"K\n4","address":"\\u00e9\\/\\n"}]',
        '[{"incidentId":"K5","address":"a","address":null}]',
    ),
)
_WATCHLIST_KEYWORDS = (
    *(
        ("fire", "Fire"),
        ("fire", "FIRE"),
        ("fire", "brush"),
        ("Fire", "fire"),
        ("gas", "C.O."),
        ("gas", "gas leak"),
    ),
    *(
        ("big", "10+"),
        ("sign", "+"),
        ("space", "Aid "),
        ("none", "zebra"),
        (None, "aid"),
        ("", "alarm"),
        ("x", None),
    ),
    *(("x", ""), ("accent", "BRÜSH"), ("accent", "éfire"), ("pattern", "\\E.*")),
)
# In the tests' time zone, DST skips an hour on the second of these dates and repeats one on the last.
_BASE_DATES = tuple(
    map(
        datetime.fromisoformat,
        ("2021-09-30", "2022-03-13", "2022-04-12", "2022-09-01", "2022-11-06"),
    )
)


def _generate_timestamp(rng: Random) -> datetime:
    return rng.choice(_BASE_DATES) + timedelta(
        minutes=10 * rng.randint(-12, 24), seconds=rng.choice((0, 0, 0, 1))
    )


def _generate_call(
    rng: Random, incident_id: str | None, timestamp: datetime | None = None
) -> dict:
    is_hotspot = rng.random() < 1 / 3
    hotspot_coords = (
        f"{31.5 + rng.randint(0, 6) / 2000:.4f}",
        f"{-46.5 + rng.randint(0, 6) / 2000:.4f}",
    )
    latitude, longitude = hotspot_coords if is_hotspot else rng.choice(_POINTS)
    return make_call(
        incident_id,
        address="1 Mill St" if is_hotspot else rng.choice(_ADDRESSES),
        calltype="Brush Fire" if rng.random() < 0.4 else rng.choice(_TYPES),
        calltime=(
            format_call_time(timestamp or _generate_timestamp(rng))
            if rng.random() < 0.8
            else rng.choice(_TIMES)
        ),
        latitude=latitude,
        longitude=longitude,
        location=rng.choice(
            (
                None,
                "",
                "(31.25, -46.25)",
                "(31.25,-46.25)",
                f"({latitude}, {longitude})",
            )
        ),
    )


def _generate_incident_id(rng: Random) -> str | None:
    return rng.choice(
        (
            "K7",
            f"K{rng.randint(0, 900)}",
            rng.choice((None, "", "k7", "K7 ", "K8", "N'1")),
        )
    )


def _generate_calls(rng: Random) -> list[dict]:
    edge_case_ids = (
        "K007",
        "k7",
        '"K7"',
        "K7 ",
        " z1 ",
        "K",
        "7",
        "KA63",
        "KA64",
        "KA128",
    )
    edge_case_ids += ("L0", "L" + "9" * 18, "L" + "9" * 19)
    incident_ids = sorted(
        {
            "K7",
            *edge_case_ids,
            *(f"K{serial}" for serial in rng.sample(range(800), 620)),
        }
    )
    rare_types = (
        "Brush Fyre",
        "BRUSH FIRES",
        "Brush Fi😀e",
        "Ai",
        "Aidd",
        "Nothing alike",
    )
    rare_calls = [
        make_call(f"R{i}", calltype=calltype) for i, calltype in enumerate(rare_types)
    ]
    return [
        *(_generate_call(rng, incident_id) for incident_id in incident_ids),
        *rare_calls,
        rare_calls[0] | {"id": "r0"},
    ]


def _generate_csv_line(rng: Random) -> str:
    fields = _generate_call(rng, _generate_incident_id(rng))
    fields["location"] = f'"{fields["location"]}"'
    line = (
        ",".join(fields[name] or "" for name in LINE_FIELDS)
        .replace("\n", "")
        .replace("\r", "")
    )
    malformed_lines = (
        "",
        ",,,",
        " ",
        CSV_HEADER,
        line + ",,",
        line + ", ",
        line + ",x",
        '"' + line,
        line[: rng.randint(1, 60)],
    )
    return line if rng.random() < 0.7 else rng.choice(malformed_lines)


def _generate_call_lines(rng: Random) -> list[dict]:
    line_counts = {-3: 20, 2: 1, 9: 60, 10: 100, 11: 60, 3_000_000_000: 40}
    files = {
        file_id: [_generate_csv_line(rng) for _ in range(n_lines)]
        for file_id, n_lines in line_counts.items()
    }
    files[12] = [CSV_HEADER, *files[11][:30]]
    lines = [
        {"file_id": file_id, "line_no": 3 * position - 5, "line": line}
        for file_id, file_lines in files.items()
        for position, line in enumerate(file_lines)
    ]
    return rng.sample(lines, len(lines))


def _generate_call_feed(rng: Random, calls: list[dict]) -> list[dict]:
    messages = []
    for msg_id in rng.sample(range(-50, 5000), 300):
        timestamp = _generate_timestamp(rng)
        delay = timedelta(
            seconds=rng.choice(
                (0, 0, 600, 7200, 7200.000001, -7200, -7201, 0.5, 200_000)
            )
        )
        duplicate = rng.choice(messages[-3:] + calls[:3])
        payload = (
            duplicate
            if rng.random() < 0.15
            else _generate_call(rng, _generate_incident_id(rng), timestamp)
        )
        messages.append(payload | {"msg_id": msg_id, "received_at": timestamp + delay})
    sentinel_timestamps = (
        datetime(1900, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500),
        datetime(1970, 1, 1),
    )
    for i, timestamp in enumerate((*sentinel_timestamps, datetime(2200, 1, 1)) * 3):
        payload = make_call(f"U{i // 8}", calltype="Aid" if i < 4 else "Fire")
        messages.append(payload | {"msg_id": 2**62 + i, "received_at": timestamp})
    return messages + rng.sample(messages, 30)


def _generate_call_archive(rng: Random, calls: list[dict]) -> list[dict]:
    def generate_body() -> str:
        archived_calls = [
            _generate_call(rng, _generate_incident_id(rng)) for _ in range(4)
        ] + rng.sample(calls, 2)
        records = [
            {field: call[column] for column, field in RECORD_FIELDS.items()}
            for call in archived_calls
        ]
        return json.dumps(
            records, ensure_ascii=rng.random() < 0.5, indent=rng.choice((None, 1))
        )

    keys = (*(f"{day:%m/%d/%Y}" for day in _BASE_DATES), "2022-10-05", "", "1/2/22")
    objects = [
        (bucket, key, generate_body())
        for bucket in ("a", "A", "😀", "～")
        for key in keys
    ]
    objects += [
        ("odd", f"key {i}", body)
        for i, body in enumerate(_MALFORMED_BODIES + _VALID_BODIES)
    ]
    return [
        {
            "bucket": bucket,
            "object_key": key,
            "stored_at": rng.choice(_BASE_DATES[:2]),
            "body": body,
        }
        for bucket, key, body in objects
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    calls = _generate_calls(rng)
    existing_counts = {
        "": 1,
        "Aid": None,
        "A-id": 5,
        "Brush Fire": 2**31 - 1,
        "Gone": 4,
        "Unknown": None,
    }
    return {
        "calls": calls,
        "call_lines": _generate_call_lines(rng),
        "call_feed": _generate_call_feed(rng, calls),
        "call_archive": _generate_call_archive(rng, calls),
        "type_counts": [
            {"calltype": calltype, "count": count}
            for calltype, count in existing_counts.items()
        ],
        "watch_words": [
            {"topic": topic, "word": word} for topic, word in _WATCHLIST_KEYWORDS * 2
        ],
    }
