"""Whole-word matching against a keyword list of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substring,
)

from sirenlake.functions.text import WORD_CHARACTERS, ascii_lower, has_word
from sirenlake.operators.skew import LookupTable

_RUN = f"[{WORD_CHARACTERS}]+"
_TOKEN = f"{_RUN}|[^{WORD_CHARACTERS}]"


class WordList:
    """Keywords and phrases to match, built from a DataFrame with a ``word`` column and optional extra columns.

    Null and empty words are dropped, and the rest are ASCII-lowercased and deduplicated. A text can only
    contain a phrase if it contains the phrase's first token, so the search is an equi-join on that token and
    the full match is evaluated only on the resulting candidates.
    """

    def __init__(self, words: DataFrame):
        distinct_words = (
            words.filter(col("word") != "")
            .withColumn("word", ascii_lower("word"))
            .distinct()
        )
        first_word_token = nullif(regexp_extract("word", _RUN, 0), lit(""))
        # For a keyword made up only of word characters, a token match is already a full match.
        index_cols = {
            "_token": coalesce(first_word_token, substring("word", 1, 1)),
            "_is_run": first_word_token == col("word"),
        }
        self._by_token = LookupTable(distinct_words.withColumns(index_cols), ["_token"])
        self.words = self._by_token.table.drop(*index_cols)

    @classmethod
    def by_topic(cls, watch_words: DataFrame) -> "WordList":
        """Build a word list from the watch list rows that have a topic."""
        return cls(watch_words.filter(col("topic") != "").select("topic", "word"))

    def find_in(self, df: DataFrame, text_col: str) -> DataFrame:
        """Join each input row to every list entry whose word occurs in ``text_col``. Supports streaming DataFrames."""
        tokens = array_distinct(
            regexp_extract_all(ascii_lower(text_col), lit(_TOKEN), 0)
        )
        candidates = self._by_token.join(
            df.withColumn("_token", explode(tokens)), "inner"
        )
        return candidates.filter(col("_is_run") | has_word(text_col, col("word"))).drop(
            "_token", "_is_run"
        )
