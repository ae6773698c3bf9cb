"""Reference implementations of the shared business rules in DuckDB SQL.

Most jobs have an accompanying ``*_SQL`` constant that defines their expected result in plain SQL, ignoring
scalability. The tests compare each job with its reference query. This module holds the fragments they share.
"""

from string import ascii_lowercase, ascii_uppercase

from sirenlake.schema import CALL_FIELDS, RECORD_FIELDS

FIELDS = ", ".join(CALL_FIELDS)

_WORD_BOUNDARY = r"[^\p{L}\p{Nd}_]"


def qualify_fields(table: str) -> str:
    """Return the call columns qualified with a table name, for use in joins."""
    return ", ".join(f"{table}.{name}" for name in CALL_FIELDS)


def calls_equal(left: str, right: str) -> str:
    """Return a null-safe equality predicate over all call columns of two tables."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in CALL_FIELDS
    )


def lower(text: str) -> str:
    """Return an expression that lowercases ASCII letters only."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def upper(text: str) -> str:
    """Return an expression that uppercases ASCII letters only."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def has_word(text: str, word: str) -> str:
    """Return a predicate for a whole-word match, ignoring ASCII case."""
    pattern = f"'(^|{_WORD_BOUNDARY})' || regexp_escape({lower(word)}) || '($|{_WORD_BOUNDARY})'"
    return f"coalesce(regexp_matches({lower(text)}, {pattern}), false)"


def is_fire(calltype: str = "calltype") -> str:
    """Return a predicate for call types that contain the word "fire"."""
    return has_word(calltype, "'fire'")


def has_watch_word() -> str:
    """Return a whole-word join condition, with a substring prefilter that skips the regex for most pairs."""
    return f"CASE WHEN contains({lower('calltype')}, {lower('word')}) THEN {has_word('calltype', 'word')} END"


def clean_type(calltype: str = "calltype") -> str:
    """Return an expression for the cleansed call type."""
    return f"""translate(coalesce({calltype}, ''), '"-|,', '')"""


def valid_time(calltime: str = "calltime") -> str:
    """Return an expression that parses the call time, or yields null if it is invalid."""
    pattern = "[0-9]{2}/[0-9]{2}/20[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M"
    return f"if(regexp_full_match({calltime}, '{pattern}'), try_strptime({calltime}, '%m/%d/%Y %I:%M:%S %p'), NULL)"


def is_point(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Return a predicate that checks that the coordinate strings are well formed and in range."""
    pattern = "-?[0-9]{2}([.][0-9]{1,15})?"
    return f"""coalesce(regexp_full_match({latitude}, '{pattern}') AND regexp_full_match({longitude}, '{pattern}')
        AND try_cast({latitude} AS DECIMAL(25, 15)) BETWEEN 30 AND 40
        AND try_cast({longitude} AS DECIMAL(25, 15)) BETWEEN -50 AND -30, false)"""


def metres(left: str, right: str) -> str:
    """Return an expression for the haversine distance in metres between the rows of two tables."""
    return f"""2 * 6371000 * asin(sqrt(pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat)) * pow(sin(radians({right}.lon - {left}.lon) / 2), 2)))"""


_SINGLE_SPACED = "trim(regexp_replace(address, ' +', ' ', 'g'), ' ')"
PLACE = f"nullif({upper(_SINGLE_SPACED)}, '')"

_RECORD = ", ".join(f"'{field}', {column}" for column, field in RECORD_FIELDS.items())

# The size of a call within its JSON document: the serialized record plus one comma or bracket.
RECORD_BYTES = f"(strlen(json_object({_RECORD})::VARCHAR) + 1)"

# typed: every call with its derived columns.
TYPED_CTE = f"""typed AS (
    SELECT id, {PLACE} AS place, {clean_type()} AS calltype, {is_fire("calls.calltype")} AS is_fire,
           {valid_time()} AS called_at,
           CASE WHEN {is_point()} THEN latitude::DOUBLE END AS lat,
           CASE WHEN {is_point()} THEN longitude::DOUBLE END AS lon,
           CASE WHEN {is_point()} THEN latitude::DECIMAL(25, 15) END AS exact_lat,
           CASE WHEN {is_point()} THEN longitude::DECIMAL(25, 15) END AS exact_lon
    FROM calls)"""

# parsed: every line except each file's header; accepted: lines with seven fields; loaded: the latest row per id.
LINES_CTES = """first_lines AS (
    SELECT * FROM call_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)),
pieces AS (
    SELECT file_id, line_no, line = '' AS blank, unnest(string_split(line, ',')) AS piece,
           generate_subscripts(string_split(line, ','), 1) AS n
    FROM call_lines ANTI JOIN first_lines USING (file_id, line_no)),
openers AS (
    SELECT *, n = 1 OR sum(length(piece) - length(replace(piece, '"', '')))
                       OVER (PARTITION BY file_id, line_no ORDER BY n DESC) % 2 = 0 AS opens
    FROM pieces),
line_fields AS (
    SELECT file_id, line_no, blank, field, replace(string_agg(piece, ',' ORDER BY n), '''', '[esc quote]') AS value
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY file_id, line_no ORDER BY n) AS field FROM openers)
    GROUP BY ALL),
split AS (
    SELECT file_id, line_no, coalesce(max(field) FILTER (value <> '' OR blank), 0)::INT AS width,
           list(value ORDER BY field) || ['', '', '', '', '', ''] AS f
    FROM line_fields GROUP BY ALL),
parsed AS (
    SELECT file_id, line_no, width, f[1] AS address, f[2] AS calltype, f[3] AS calltime, f[4] AS latitude,
           f[5] AS longitude, replace(f[6], '"', '') AS location, f[7] AS id
    FROM split),
accepted AS (SELECT * FROM parsed WHERE width = 7),
loaded AS (
    SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1)"""

# messages: deduplicated feed messages that have an id; winners: the latest message per id.
FEED_CTES = """messages AS (SELECT DISTINCT * FROM call_feed WHERE id <> ''),
winners AS (SELECT * FROM messages QUALIFY msg_id = max(msg_id) OVER (PARTITION BY id))"""

# merged: the call table after the feed has been upserted into it.
MERGED_CTES = f"""{FEED_CTES},
merged AS (
    SELECT {FIELDS}, msg_id FROM winners
    UNION ALL SELECT {FIELDS}, NULL FROM calls ANTI JOIN winners USING (id))"""

_RECORD_VALUES = ", ".join(
    f"json_extract_string(record, '$.*')[-list_position(list_reverse(json_keys(record)), '{field}')] AS {column}"
    for column, field in RECORD_FIELDS.items()
)

# objects: the archive with a readable flag; records: the records in readable objects; newest: the latest per id.
ARCHIVE_CTES = rf"""objects AS (
    SELECT *, coalesce(json_type(doc) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
        AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$[*].*')), false) AS readable
    FROM (SELECT *, try_cast(regexp_replace(body, '[\r\n]', '', 'g') AS JSON) AS doc FROM call_archive)),
records AS (
    SELECT bucket, object_key, stored_at, position::INT AS position, {_RECORD_VALUES}
    FROM (SELECT bucket, object_key, stored_at, unnest(json_extract(doc, '$[*]')) AS record,
                 generate_subscripts(json_extract(doc, '$[*]'), 1) AS position
          FROM objects WHERE readable)),
newest AS (
    SELECT * FROM records WHERE id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY stored_at DESC, bucket DESC, object_key DESC, position DESC) = 1)"""
