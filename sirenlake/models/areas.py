"""Spatial clustering: standby post placement and area segmentation by call type."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    desc,
    element_at,
    explode,
    least,
    lit,
    when,
    width_bucket,
)

from sirenlake.functions.points import has_point, grid_cell
from sirenlake.functions.text import clean_type
from sirenlake.models.kmeans import WeightedKMeans, assign_clusters
from sirenlake.operators.selection import filter_with_valid_point
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize, materialize_with_metrics

_OUTLINE_CELLS = 500
_OUTLINE_PIECES = 20_000


def locate_standby_posts(calls: DataFrame, n_posts: int = 12) -> DataFrame:
    """Place posts to approximately minimise each call's squared distance to its nearest post, in planar degrees.

    The total cost is no higher than that of the cell centroids of a square grid with at most ``n_posts`` cells.
    """
    point_counts = (
        filter_with_valid_point(calls)
        .groupBy("lat", "lon")
        .agg(count("*").alias("weight"))
    )
    extent = {axis: array(F.min(axis), F.max(axis)) for axis in ("lat", "lon")}
    points, metrics = materialize_with_metrics(
        point_counts.withColumn("features", array("lat", "lon")),
        calls=F.sum("weight"),
        **extent,
    )

    def grid_key(cells_per_axis: int) -> Column:
        def cell_index(axis: str) -> Column:
            low, high = (lit(bound).cast("double") for bound in metrics[axis])
            return least(
                width_bucket(axis, low, high, cells_per_axis), lit(cells_per_axis)
            )

        return array(cell_index("lat"), cell_index("lon"))

    weight = col("weight")
    centroid = array(
        *(F.sum(weight * col(axis)) / F.sum(weight) for axis in ("lat", "lon"))
    )
    # MLlib ignores weights when sampling initial centres, so split heavy cells into rows of similar weight.
    coarse_points = materialize(
        points.groupBy(grid_key(_OUTLINE_CELLS))
        .agg(centroid.alias("features"), F.sum(weight).alias("weight"))
        .withColumn(
            "pieces", ceil(weight / metrics["calls"] * _OUTLINE_PIECES).cast("int")
        )
        .withColumns(
            {
                "weight": weight / col("pieces"),
                "features": array_repeat("features", "pieces"),
            }
        )
        .withColumn("features", explode("features"))
    )
    centres = WeightedKMeans(points, n_posts, dimensions=2).centres(
        grid_key(math.isqrt(n_posts)), coarse_points
    )

    position = element_at(lit(centres).cast("array<array<double>>"), col("post"))
    return (
        assign_clusters(points, centres)
        .groupBy(col("cluster").alias("post"))
        .agg(
            F.sum(weight).alias("n_calls"),
            F.sum(weight * col("distance")).alias("cost"),
        )
        .select(
            "post",
            position[0].alias("lat"),
            position[1].alias("lon"),
            "n_calls",
            "cost",
        )
    )


def area_profiles(
    calls: DataFrame, n_clusters: int = 4, n_top_types: int = 10, min_calls: int = 20
) -> DataFrame:
    """Cluster 0.01-degree grid cells by their shares of the most frequent call types.

    The clustering cost is no higher than that of splitting the cells at the top type's mean share.
    """
    counts = materialize(
        calls.filter(has_point())
        .groupBy(*grid_cell(100), clean_type().alias("calltype"))
        .count()
    )
    ranked_types = (
        counts.groupBy("calltype")
        .agg(F.sum("count").alias("calls"))
        .orderBy(desc("calls"), "calltype")
    )
    top_types = [row.calltype for row in ranked_types.take(n_top_types)] or [""]

    n_calls = F.sum("count")
    shares = (
        F.sum(when(col("calltype") == call_type, col("count")).otherwise(0)) / n_calls
        for call_type in top_types
    )
    cells = counts.groupBy("cell_y", "cell_x").agg(
        n_calls.alias("n_calls"), array(*shares).alias("features")
    )
    cells = cells.filter(col("n_calls") >= min_calls).withColumn("weight", lit(1))
    top_share = col("features")[0]
    cells, metrics = materialize_with_metrics(cells, top_share=avg(top_share))

    centres = WeightedKMeans(
        cells, n_clusters, len(top_types), max_misplaced=0.03
    ).centres(top_share > metrics["top_share"])
    return assign_clusters(cells, centres).select(
        "cell_y", "cell_x", "n_calls", "cluster"
    )


def place_standby_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose twelve crew standby positions close to the call locations."""
    return locate_standby_posts(read_input(spark, data_dir, "calls"))


def cluster_area_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells into four clusters by their call type distribution."""
    return area_profiles(read_input(spark, data_dir, "calls"))
