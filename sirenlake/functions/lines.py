"""Parsing for the CSV dialect used by call files.

A comma is a field delimiter when an even number of double quotes follows it on the line. Quotes
are preserved and fields are not trimmed, so Spark's CSV reader cannot be used for these files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    substring,
    when,
)

from sirenlake.functions.text import APOSTROPHE_ESCAPE, null_to_empty
from sirenlake.schema import LINE_FIELDS

# Possessive groups let the split run in linear time and constant stack space for any line length.
_PAIRED_QUOTES = r'(?>[^,"]*)(?:"[^"]*"[^,"]*)*+'
# With an odd number of quotes, everything up to the first one belongs to the first field.
_UNPAIRED_QUOTE = r'\A(?>[^"]*)"(?=(?>[^"]*)(?:"[^"]*"[^"]*)*+\z)'
_FIELD = rf"((?:{_UNPAIRED_QUOTE})?+{_PAIRED_QUOTES}),"


def split_fields(line: Column) -> Column:
    """Split a line into fields, dropping trailing empty fields.

    An empty line yields one field; a line containing only commas yields none.
    """
    terminated = concat(
        when(line.endswith(","), rtrim(line, lit(","))).otherwise(line), lit(",")
    )
    only_commas = line.startswith(",") & (terminated == ",")
    fields = regexp_extract_all(terminated, lit(_FIELD))
    return when(only_commas, array().cast("array<string>")).otherwise(fields)


def has_seven_fields_fast(line: Column) -> Column:
    """Check for exactly seven fields at a third of the cost of a split; no false positives, rare false negatives."""
    return line.rlike(rf'\A(?:{_PAIRED_QUOTES},){{{len(LINE_FIELDS) - 1}}}[^,"]++\z')


def encode_field(name: str, value: Column, escape: str = APOSTROPHE_ESCAPE) -> Column:
    """Encode a field for the call table: escape apostrophes and, for ``location``, remove double quotes."""
    if name == "location":
        value = replace(value, lit('"'))
    return replace(value, lit("'"), lit(escape)).alias(name)


def call_columns(fields: Column, escape: str = APOSTROPHE_ESCAPE) -> list[Column]:
    """Return the seven encoded call columns of a split line, filling missing fields with empty strings."""
    return [
        encode_field(name, null_to_empty(get(fields, index)), escape)
        for index, name in enumerate(LINE_FIELDS)
    ]


def decode_field(value: Column | str, escape: str = APOSTROPHE_ESCAPE) -> Column:
    """Decode a stored field: unescape apostrophes, remove CSV quoting and convert null to an empty string."""
    unescaped = replace(null_to_empty(value), lit(escape), lit("'"))
    is_quoted = unescaped.startswith('"') & unescaped.endswith('"') & (unescaped != '"')
    unquoted = substring(unescaped, 2, length(unescaped) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(unescaped)
