"""Common filters that select the input calls for jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from sirenlake.functions.points import call_point, has_point
from sirenlake.functions.text import has_place, place
from sirenlake.functions.times import date_key, to_seconds, parse_call_time


def with_materialized_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating its expression.

    The optimizer inlines a projected expression into every filter that references it, but does not inline
    through a generator.
    """
    return df.withColumn(output_col, explode(array(expr)))


def filter_with_valid_time(calls: DataFrame) -> DataFrame:
    """Keep calls with a valid timestamp, adding ``called_at`` and ``second`` (epoch seconds)."""
    called_at = col("called_at")
    valid_calls = with_materialized_column(
        calls, "called_at", parse_call_time()
    ).filter(called_at.isNotNull())
    return valid_calls.withColumn("second", to_seconds(called_at))


def filter_with_place(calls: DataFrame) -> DataFrame:
    """Keep calls that have a place, adding the ``place`` column."""
    return calls.filter(has_place()).withColumn("place", place())


def filter_with_valid_point(calls: DataFrame) -> DataFrame:
    """Keep calls with valid coordinates, adding ``lat`` and ``lon``."""
    point = call_point()
    return calls.filter(has_point()).withColumns(
        {"lat": point["lat"], "lon": point["lon"]}
    )


def filter_with_call_date(
    calls: DataFrame, date_expr: Column | None = None
) -> DataFrame:
    """Add ``call_date`` from a string expression (the date key by default) and drop calls where it is null."""
    calls_with_date = calls.withColumn(
        "call_date", date_key() if date_expr is None else date_expr
    )
    return calls_with_date.filter(col("call_date").isNotNull())
