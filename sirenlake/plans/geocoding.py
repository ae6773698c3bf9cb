"""Reverse geocode calls that have coordinates but no address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from sirenlake import sql_rules as sql
from sirenlake.functions.points import parse_decimal_degrees
from sirenlake.functions.text import has_place
from sirenlake.operators.nearest import POINT, find_nearest_sites
from sirenlake.operators.selection import filter_with_valid_point, filter_with_place
from sirenlake.operators.skew import join_large_lookup
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize

TIE_TOLERANCE_METRES = 0.001


def find_nearest_places(calls: DataFrame) -> DataFrame:
    """Find the nearest known ``place`` and its distance in ``metres`` for each call with coordinates but no place.

    Candidate sites come from calls that have both. Ties within a millimetre are broken by highest call count,
    then by place name. Both columns are null if there are no candidate sites.
    """
    exact_coords = (
        parse_decimal_degrees(col(axis)) for axis in ("latitude", "longitude")
    )
    sites = (
        filter_with_place(filter_with_valid_point(calls))
        .groupBy(*POINT, "place", *exact_coords)
        .count()
    )
    top_places = materialize(
        sites.groupBy(*POINT).agg(F.min(struct(-col("count"), "place")).alias("best"))
    )
    missing_place = materialize(
        filter_with_valid_point(calls.filter(~has_place())).select("id", *POINT)
    )

    nearest_sites = find_nearest_sites(
        missing_place.select(*POINT).distinct(), top_places, TIE_TOLERANCE_METRES
    )
    candidates = join_large_lookup(
        nearest_sites, top_places.select(struct(*POINT).alias("site"), "best"), ["site"]
    )
    matches = candidates.groupBy(*POINT, "metres").agg(
        F.min("best")["place"].alias("place")
    )
    return join_large_lookup(missing_place, matches, POINT).select(
        "id", "place", F.round("metres").cast("bigint").alias("metres")
    )


def reverse_geocode_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest address from other calls, and its distance, for each call with coordinates but no address."""
    return find_nearest_places(read_input(spark, data_dir, "calls"))


NEAREST_PLACES_SQL = f"""WITH {sql.TYPED_CTE},
sites AS (
    SELECT place, lat, lon, count(*) AS n FROM typed WHERE place IS NOT NULL AND lat IS NOT NULL
    GROUP BY place, lat, lon, exact_lat, exact_lon),
pairs AS (
    SELECT c.id, s.place, n, {sql.metres("c", "s")} AS distance FROM typed c LEFT JOIN sites s ON true
    WHERE c.place IS NULL AND c.lat IS NOT NULL
    QUALIFY distance IS NULL OR distance <= min(distance) OVER (PARTITION BY c.id) + {TIE_TOLERANCE_METRES})
SELECT id, first(place ORDER BY n DESC, place) AS place, round(min(distance))::BIGINT AS metres
FROM pairs GROUP BY id"""
