"""Incident ids: an uppercase dispatch centre prefix followed by a serial number that increases over time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
)

from sirenlake.functions.text import ascii_upper

_SERIAL_ID_PATTERN = r"\A([A-Z]+)([0-9]{1,18})\z"


def has_id() -> Column:
    """Return whether the row has a non-empty incident id; never null."""
    return col("id").isNotNull() & (col("id") != "")


def is_serial_id() -> Column:
    """Return whether the id consists of exactly a prefix and a serial number."""
    return col("id").rlike(_SERIAL_ID_PATTERN)


def id_prefix() -> Column:
    """Extract the letter prefix of a serial id, or an empty string for other id formats."""
    return regexp_extract("id", _SERIAL_ID_PATTERN, 1)


def id_serial() -> Column:
    """Extract the numeric part of a serial id as a bigint, or null for other id formats."""
    return regexp_extract("id", _SERIAL_ID_PATTERN, 2).try_cast("bigint")


def offset_id(offset: Column) -> Column:
    """Add ``offset`` to the id's serial number, preserving prefix and zero padding; null for non-serial ids."""
    digits = (id_serial() + offset).cast("string")
    width = greatest(length("id") - length(id_prefix()), length(digits))
    return concat(id_prefix(), lpad(digits, width, "0"))


def normalize_id() -> Column:
    """Uppercase the id and strip the surrounding quotes and spaces added upstream."""
    return ascii_upper(btrim("id", lit('" ')))
