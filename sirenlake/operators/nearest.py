"""Exact nearest-neighbour search from many query points to sites, with no distance limit and no cross join.

Sites are indexed in a hierarchical grid of boxes. At each level, a query point prunes the boxes that cannot contain
anything closer than its best site so far, and the few that remain are expanded at the next level. A box with few
sites expands directly into those sites.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from sirenlake.functions.points import chord_to_arc, chord_distance, to_cartesian
from sirenlake.operators.skew import LookupTable, join_lookup
from sirenlake.sources.workspace import materialize, materialize_with_metrics

POINT = ("lat", "lon")

# Side length of a top-level box in degrees, and the number of subdivisions per side. Powers of two nest exactly.
_TOP_DEGREES, _CUTS = 2.0, 8
# Safety margin so that floating-point error never prunes a box.
_MARGIN_METRES = 1e-7


def _cartesian_array(lat: Column, lon: Column) -> Column:
    return array(*to_cartesian(lat, lon))


def _distance_metres(point_a: Column, point_b: Column) -> Column:
    return chord_to_arc(
        chord_distance(
            *([point[axis] for axis in range(3)] for point in (point_a, point_b))
        )
    )


def _children(sites: DataFrame, capacity: int) -> DataFrame:
    """Return the children of each ``box`` as bounding spheres (``centre``, ``radius``) with a sample ``site``.

    The radius is null for a child with a single site.
    """
    south = F.min("lat")
    north = F.max("lat")
    west = F.min("lon")
    east = F.max("lon")
    centre = _cartesian_array((south + north) / 2, (west + east) / 2)
    radius = (
        greatest(
            *(
                _distance_metres(centre, _cartesian_array(lat, west))
                for lat in (south, north)
            )
        )
        + _MARGIN_METRES
    )
    sites_with_counts = join_lookup(sites, sites.groupBy("box").count(), ["box"])
    leaf_key = when(col("count") <= capacity, struct(*POINT))
    bounding_spheres = sites_with_counts.groupBy(
        "box", "child", leaf_key.alias("own")
    ).agg(
        F.min(struct(*POINT)).alias("site"),
        centre.alias("centre"),
        when(F.count("*") > 1, radius).alias("radius"),
    )
    return bounding_spheres.drop("own").withColumn(
        "sample", _cartesian_array(col("site.lat"), col("site.lon"))
    )


def find_nearest_sites(
    query_points: DataFrame,
    sites: DataFrame,
    tolerance: float = 0.0,
    capacity: int = 128,
) -> DataFrame:
    """For each query point, return every ``site`` within ``tolerance`` metres of the minimum distance, ``metres``.

    Both inputs must be unique on ``lat`` and ``lon`` and lie away from the poles and the date line. The result is
    empty if there are no sites. ``capacity`` is the site count above which a box is subdivided; it does not affect
    the result.
    """
    root = struct(lit(0.0).alias("y"), lit(0.0).alias("x")).alias("box")
    sites = sites.select(*POINT, root)
    frontier = query_points.select(
        *POINT, _cartesian_array(*map(col, POINT)).alias("position"), root
    )
    position = col("position")
    leaf_candidates = None
    for level in count():
        side_degrees = _TOP_DEGREES / _CUTS**level
        y, x = (col(axis) - pmod(axis, lit(side_degrees)) for axis in POINT)
        sites = sites.withColumn("child", struct(y.alias("y"), x.alias("x")))
        sample_distance = _distance_metres(position, col("sample"))
        expanded = LookupTable(_children(sites, capacity), ["box"]).join(
            frontier, "inner"
        )
        expanded = expanded.select(
            *POINT,
            "position",
            "site",
            when(isnotnull("radius"), col("child")).alias("box"),
            sample_distance.alias("to_sample"),
            coalesce(
                _distance_metres(position, col("centre")) - col("radius"),
                sample_distance,
            ).alias("at_least"),
        )
        with_min_distance = (
            expanded
            if leaf_candidates is None
            else expanded.unionByName(leaf_candidates.drop("metres"))
        ).withColumn("metres", F.min("to_sample").over(Window.partitionBy(*POINT)))
        candidates, metrics = materialize_with_metrics(
            with_min_distance.filter(col("at_least") <= col("metres") + tolerance),
            boxes=F.count("box"),
        )
        if not metrics["boxes"]:
            return candidates.select(*POINT, "site", "metres")
        leaf_candidates = candidates.filter(isnull("box"))
        frontier = candidates.filter(isnotnull("box")).select(*POINT, "position", "box")
        child_sites = sites.select(*POINT, col("child").alias("box"))
        sites = materialize(
            join_lookup(
                child_sites, frontier.select("box").distinct(), ["box"], "left_semi"
            )
        )
