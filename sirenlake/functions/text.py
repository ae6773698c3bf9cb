"""String helpers: ASCII case conversion, whole-word matching, and call type and address normalization."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    translate,
    trim,
    when,
)

FIRE = "Fire"

# Escape sequence for apostrophes in stored calls.
APOSTROPHE_ESCAPE = "[esc quote]"

# Characters removed when cleaning a call type.
TYPE_STRIP_CHARS = '"-|,'

# Unicode letters, digits and underscore, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{Nd}_"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_ascii(text: Column | str) -> Column:
    """Return whether the text contains only ASCII characters."""
    return octet_length(text) == length(text)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase a-z, leaving other characters unchanged. ``upper`` is much faster, but only equivalent for ASCII."""
    return when(is_ascii(text), F.upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving other characters unchanged."""
    return when(is_ascii(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def has_odd_quotes(text: Column | str) -> Column:
    """Return whether the text contains an odd number of double quotes."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def has_word(text: Column | str, word: Column) -> Column:
    """Return whether the text contains a literal whole-word match for ``word``, ignoring ASCII case.

    Null text contains no words. A substring prefilter skips the regex for most rows.
    """
    escaped = regexp_replace(word, r"\p{Punct}", r"\\$0")
    # Consume the leading boundary: a lookbehind would see half a surrogate pair for letters above U+FFFF.
    pattern = concat(
        lit(rf"(?:\A|[^{WORD_CHARACTERS}])(?i:"),
        escaped,
        lit(f")(?![{WORD_CHARACTERS}])"),
    )
    text = null_to_empty(text)
    return ascii_lower(text).contains(ascii_lower(word)) & rlike(text, pattern)


def is_fire(calltype: Column | str = "calltype") -> Column:
    """Return whether a raw call type contains the whole word Fire: ``Pole-Fire`` matches, ``Firearm`` does not."""
    return has_word(calltype, lit(FIRE))


def clean_type(calltype: Column | str = "calltype") -> Column:
    """Remove double quotes, hyphens, pipes and commas from a call type; null becomes an empty string."""
    return reduce(replace, map(lit, TYPE_STRIP_CHARS), null_to_empty(calltype))


def place(address: Column | str = "address") -> Column:
    """Normalize an address to ASCII uppercase with spaces trimmed and collapsed; null if blank."""
    trimmed = trim(address)
    upper = ascii_upper(trimmed)
    return when(trimmed.contains("  "), regexp_replace(upper, " {2,}", " ")).when(
        trimmed != "", upper
    )


def has_place(address: Column | str = "address") -> Column:
    """Return whether :func:`place` is non-null, at a fraction of the cost of computing it."""
    return trim(null_to_empty(address)) != ""
