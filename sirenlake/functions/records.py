"""Serialize calls to JSON records and parse JSON documents into calls."""

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, replace, struct, to_json

from sirenlake.schema import CALL_FIELDS, RECORD_FIELDS, RECORD_SCHEMA

# Spark's JSON reader accepts a top-level object, numbers in string fields and trailing content. Arrays of
# flat objects form a regular language, so one linear-time regex does strict validation before parsing.
_SPACE = r"[ \t]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_MEMBER = rf"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|null){_SPACE}"
_OBJECT = rf"\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?+\}}{_SPACE}"
_DOCUMENT = rf"\A{_SPACE}\[{_SPACE}(?:{_OBJECT}(?:,{_SPACE}{_OBJECT})*+)?+\]{_SPACE}\z"


def record_columns() -> list[Column]:
    """Return the call columns aliased to their record field names, in record schema order."""
    return [col(column).alias(field) for column, field in RECORD_FIELDS.items()]


def record_json() -> Column:
    """Serialize a call as a compact JSON object, including null fields."""
    return to_json(struct(*record_columns()), {"ignoreNullFields": "false"})


def record_to_call_columns(record: Column) -> list[Column]:
    """Return the fields of a record struct aliased to their call table column names."""
    return [record[RECORD_FIELDS[column]].alias(column) for column in CALL_FIELDS]


def remove_line_breaks(text: Column | str) -> Column:
    """Remove all CR and LF characters, as is done when reading documents."""
    return replace(replace(text, lit("\r")), lit("\n"))


def is_valid_document(text: Column) -> Column:
    """Return whether single-line text is one strict JSON array of objects with string or null values."""
    return text.rlike(_DOCUMENT)


def parse_records(document: Column) -> Column:
    """Parse a document's records. Missing fields are null, unknown fields ignored, and the last duplicate key wins."""
    return from_json(document, f"array<struct<{RECORD_SCHEMA}>>")
