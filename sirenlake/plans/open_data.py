"""Publish call counts as open data, generalized so that no row identifies a small set of addresses."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    struct,
    substring,
    when,
)

from sirenlake import sql_rules as sql
from sirenlake.functions.points import has_point, grid_cell
from sirenlake.functions.text import clean_type, place
from sirenlake.functions.times import year_month, parse_call_time
from sirenlake.operators.skew import LookupTable
from sirenlake.sources.inputs import read_input
from sirenlake.sources.tables import Table
from sirenlake.sources.workspace import (
    materialize_with_metrics,
    resolve_output_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

MIN_PLACES = 5
SUPPRESSED = "withheld"

# Ordered finest to coarsest. Each value is (cells per degree, length of the ``yyyy-MM`` prefix used as the period).
GENERALIZATION_LEVELS = {
    "cell_month": (100, 7),
    "cell_year": (100, 4),
    "area_year": (10, 4),
}

_GROUP_COLUMNS = ["cell_y", "cell_x", "period", "calltype"]


def get_release_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of published counts in a job's output folder."""
    schema = "per_degree int, cell_y int, cell_x int, period string, calltype string, n_calls bigint"
    return Table(spark, f"{folder}/open_call_counts", schema)


def _generalize_columns(
    from_per_degree: int, to_per_degree: int, period_length: int
) -> dict[str, Column]:
    cell_columns = {
        axis: floor(col(axis) * to_per_degree / from_per_degree).cast("int")
        for axis in ("cell_y", "cell_x")
    }
    return cell_columns | {"period": substring("period", 1, period_length)}


def publish_counts(
    calls: DataFrame, release_table: Table, min_places: int = MIN_PLACES
) -> dict[str, int]:
    """Overwrite the release table with call counts per cell, period and call type.

    Groups with fewer than ``min_places`` distinct places roll up to the next generalization level. Calls remaining
    after the last level, and calls without a place, time or coordinates, are suppressed. Returns the number of calls
    released at each level, with the suppressed count under ``withheld``.
    """
    current_per_degree = max(
        per_degree for per_degree, _ in GENERALIZATION_LEVELS.values()
    )
    n_calls = F.sum("n_calls").alias("n_calls")
    cell = when(has_point(), struct(*grid_cell(current_per_degree))).alias("cell")
    base_keys = (
        cell,
        year_month(parse_call_time()).alias("period"),
        clean_type().alias("calltype"),
        place().alias("place"),
    )
    with scratch_scope():
        # Pre-aggregate to limit skew: a high-volume place becomes one row per month and call type.
        place_counts, metrics = materialize_with_metrics(
            calls.groupBy(*base_keys).agg(count("*").alias("n_calls")), calls=n_calls
        )
        remaining, released_dfs, counts = (
            place_counts.select("*", "cell.*").drop("cell").dropna(),
            [],
            {},
        )
        for level, (per_degree, period_length) in GENERALIZATION_LEVELS.items():
            remaining, current_per_degree = (
                remaining.withColumns(
                    _generalize_columns(current_per_degree, per_degree, period_length)
                ),
                per_degree,
            )
            groups = remaining.groupBy(*_GROUP_COLUMNS).agg(
                n_calls, count_distinct("place").alias("places")
            )
            publishable = LookupTable(
                groups.filter(col("places") >= min_places),
                _GROUP_COLUMNS,
                calls=n_calls,
            )
            released_dfs.append(
                publishable.table.withColumn("per_degree", lit(per_degree))
            )
            remaining, counts[level] = (
                publishable.join(remaining, "left_anti"),
                publishable.measured["calls"] or 0,
            )
        release_table.replace(reduce(DataFrame.unionByName, released_dfs))
    counts[SUPPRESSED] = (metrics["calls"] or 0) - sum(counts.values())
    log.info("calls in %s: %s", release_table.location, counts)
    return counts


def publish_open_call_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish call counts as open data, generalizing location and time so each row covers at least five addresses."""
    release_table = get_release_table(
        spark, resolve_output_folder(spark, "publish_open_call_counts", output)
    )
    publish_counts(read_input(spark, data_dir, "calls"), release_table)
    return release_table.read()


def _build_level_sql(calls: str, per_degree: int, period_format: str) -> str:
    return f"""SELECT *, count(DISTINCT place) OVER (PARTITION BY cell_y, cell_x, period, calltype) >= 5 AS released
    FROM (SELECT place, calltype, called_at, exact_lat, exact_lon, {per_degree} AS per_degree,
                 floor(exact_lat * {per_degree})::INT AS cell_y, floor(exact_lon * {per_degree})::INT AS cell_x,
                 strftime(called_at, '{period_format}') AS period FROM {calls})"""


OPEN_COUNTS_SQL = f"""WITH {sql.TYPED_CTE},
complete AS (SELECT * FROM typed WHERE place IS NOT NULL AND called_at IS NOT NULL AND lat IS NOT NULL),
months AS ({_build_level_sql("complete", 100, "%Y-%m")}),
years AS ({_build_level_sql("months WHERE NOT released", 100, "%Y")}),
areas AS ({_build_level_sql("years WHERE NOT released", 10, "%Y")})
SELECT per_degree, cell_y, cell_x, period, calltype, count(*) AS n_calls
FROM (FROM months UNION ALL FROM years UNION ALL FROM areas) WHERE released GROUP BY ALL"""
