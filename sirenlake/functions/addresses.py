"""Address cleaning, standardization and fuzzy matching."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    create_map,
    get,
    lit,
    pandas_udf,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
)

from sirenlake.functions.lines import decode_field

# Street types and compass directions -> their standard abbreviations.
ABBREVIATIONS = {
    "AVE": "AV",
    "AVENUE": "AV",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COMMONS": "CMNS",
    "COURT": "CT",
    "DRIVE": "DR",
    "EAST": "E",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "NORTH": "N",
    "NORTHEAST": "NE",
    "NORTHWEST": "NW",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "ROUTE": "RTE",
    "SOUTH": "S",
    "SOUTHEAST": "SE",
    "SOUTHWEST": "SW",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "WAY": "WY",
    "WEST": "W",
}

_PART_DELIMITER = r" ?[,;\\()] ?| - "
_LONE_HOUSE_NUMBER = r"(?<=\A|[,;)] ?)([0-9]+[A-Z]?) ?, ?(?=[^ ,])"
_UNIT = r" (?:(?:UNIT|APT|APARTMENT|SUITE|STE|FLAT) #?|# ?)(?:[A-Z]?[0-9][0-9A-Z-]*|[A-Z])\z"
_OFFSET = r"\A[0-9]+ ?(?:'|FT|FEET) [NSEW]{1,2} OF "
# The slash in a fractional house number such as 12 1/2 is not an intersection separator.
_INTERSECTION_SEPARATOR = (
    r" ?(?:[&@]|(?<!\A[0-9]{1,6} [0-9])/|/(?![0-9] )) ?| AND | AT "
)
_STREET_TYPES = "|".join(
    word for pair in ABBREVIATIONS.items() if pair[1].strip("NSEW") for word in pair
)
# Patterns that identify the address part of a string, most reliable first.
_ADDRESS_PATTERNS = (
    rf"\A[0-9].* (?:{_STREET_TYPES})\b|\b(?:{_STREET_TYPES})(?: [0-9NSEW]+)?(?:{_INTERSECTION_SEPARATOR})",
    r"\A[0-9]+[A-Z]? ?\p{L}|[^ ] ?[/&@] ?[^ ]",
    rf"\b(?:{_STREET_TYPES})\b",
)
_HASH_BASE = 1_000_000_007


def clean_address(address: Column | str) -> Column:
    """Uppercase an address, collapse whitespace, and strip notes, units and offsets such as ``50' N of``.

    Splits the text on delimiters such as commas and parentheses and keeps the first part that matches an address
    pattern, at any position. Falls back to the whole text if no part matches.
    """
    normalized = trim(
        regexp_replace(
            upper(translate(decode_field(address), '".', "")), r"[\s\p{Z}]+", " "
        )
    )
    parts = split(
        regexp_replace(normalized, _LONE_HOUSE_NUMBER, "$1 "), _PART_DELIMITER
    )

    def find_match(pattern: str) -> Column:
        return get(F.filter(parts, lambda part: part.rlike(pattern)), 0)

    return regexp_replace(
        coalesce(*map(find_match, _ADDRESS_PATTERNS), normalized),
        f"{_OFFSET}|{_UNIT}",
        "",
    )


def standardize_address(address: Column | str) -> Column:
    """Abbreviate street types and directions in a cleaned address, and sort the streets of an intersection."""
    lookup = create_map(*(lit(word) for pair in ABBREVIATIONS.items() for word in pair))

    def abbreviate(street: Column) -> Column:
        words = transform(
            split(street, " "),
            lambda word: coalesce(try_element_at(lookup, word), word),
        )
        return array_join(words, " ")

    return array_join(
        sort_array(transform(split(address, _INTERSECTION_SEPARATOR), abbreviate)),
        " / ",
    )


def fuzzy_match_keys(text: Column | str) -> Column:
    """Return hashes of a string and all of its single-character deletions.

    Two strings share a key if they differ by one deletion, insertion, substitution or adjacent transposition. With a
    polynomial hash, two prefix sums yield all keys; built-in functions would rehash the string once per character.
    """

    def hash_deletions(value: str) -> np.ndarray:
        code_points = np.frombuffer(f"{value}\0".encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        powers = np.full(len(code_points) + 1, _HASH_BASE, np.int64).cumprod()
        terms = code_points * powers[1:]
        shifted_terms = code_points * powers[:-1]
        return np.unique(
            terms.cumsum() - terms + shifted_terms.sum() - shifted_terms.cumsum()
        )

    @pandas_udf("array<bigint>")
    def hash_deletions_udf(values: pd.Series) -> pd.Series:
        return values.map(hash_deletions)

    return hash_deletions_udf(text)
