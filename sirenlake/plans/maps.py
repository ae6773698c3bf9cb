"""Geospatial call analysis: heat maps, calls near fires, duplicate reports and high-density zones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    struct,
)

from sirenlake import sql_rules as sql
from sirenlake.functions.points import has_point, grid_cell
from sirenlake.functions.text import is_fire
from sirenlake.operators.components import connected_components
from sirenlake.operators.proximity import (
    NEIGHBOUR_COLUMNS,
    SITE_COLUMNS,
    ProximitySearch,
)
from sirenlake.operators.selection import (
    filter_with_valid_point,
    filter_with_valid_time,
)
from sirenlake.operators.skew import LookupTable, join_large_lookup, join_lookup
from sirenlake.sources.inputs import read_input
from sirenlake.sources.workspace import materialize

CELLS_PER_DEGREE = (10, 100, 1000)
FIRE_IMPACT = ProximitySearch(metres=250, seconds=1800)
SAME_FIRE = ProximitySearch(metres=150, seconds=600)

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _encode_node_id(*coordinates: Column) -> Column:
    """Encode grid coordinates as a single integer. The service area must span fewer than 2**19 cells per axis."""
    node_id = coordinates[0].cast("bigint")
    for coordinate in coordinates[1:]:
        node_id = node_id * 2**19 + coordinate
    return node_id


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = LookupTable(connected_components(edges), ["node"]).join(df)
    return labelled.withColumn("component", coalesce("component", "node"))


def build_heat_map(calls: DataFrame) -> DataFrame:
    """Count calls and Fire calls per grid cell at each zoom level, rolling up from the finest level."""
    max_per_degree = max(CELLS_PER_DEGREE)

    def rescale_axis(axis: str) -> Column:
        return (
            floor(col(axis) * col("per_degree") / max_per_degree)
            .cast("int")
            .alias(axis)
        )

    return (
        calls.filter(has_point())
        .groupBy(*grid_cell(max_per_degree))
        .agg(count("*").alias("n_calls"), count_if(is_fire()).alias("fire_calls"))
        .withColumn("per_degree", explode(lit(list(CELLS_PER_DEGREE))))
        .groupBy("per_degree", rescale_axis("cell_y"), rescale_axis("cell_x"))
        .agg(F.sum("n_calls").alias("n_calls"), F.sum("fire_calls").alias("fire_calls"))
    )


def count_near_fires(
    calls: DataFrame, proximity: ProximitySearch = FIRE_IMPACT
) -> DataFrame:
    """For each Fire call, count the other calls and other Fire calls that follow within the ``proximity`` limits."""
    valid_calls = materialize(
        filter_with_valid_time(filter_with_valid_point(calls)).select(
            "id", *SITE_COLUMNS, is_fire().alias("is_fire")
        )
    )
    sites = materialize(
        valid_calls.groupBy(*SITE_COLUMNS).agg(
            count("*").alias("calls"), count_if("is_fire").alias("fires")
        )
    )
    # Each site matches itself, so subtract one to exclude the Fire call from its own counts.
    nearby_counts = (
        proximity.search(sites.filter(col("fires") > 0), sites, ["calls", "fires"])
        .groupBy(*SITE_COLUMNS)
        .agg(
            (F.sum("calls") - 1).alias("near_calls"),
            (F.sum("fires") - 1).alias("near_fire_calls"),
        )
    )
    return join_large_lookup(
        valid_calls.filter("is_fire"), nearby_counts, SITE_COLUMNS
    ).select("id", "near_calls", "near_fire_calls")


def link_reports(calls: DataFrame, proximity: ProximitySearch = SAME_FIRE) -> DataFrame:
    """Cluster calls into events by transitively linking those within the ``proximity`` limits of each other.

    Each graph node is a space-time cell small enough that its calls form a clique, so a burst of calls
    adds a few edges rather than one per pair. The event id is the id of the event's earliest call.
    """

    def get_node_id(site_columns: tuple[str, ...]) -> Column:
        clique = proximity.clique(*map(col, site_columns))
        return _encode_node_id(clique["slot"], clique["y"], clique["x"])

    reports = materialize(
        filter_with_valid_time(filter_with_valid_point(calls)).select(
            "id", *SITE_COLUMNS, get_node_id(SITE_COLUMNS).alias("node")
        )
    )
    sites = materialize(reports.select(*SITE_COLUMNS).distinct())
    edges = proximity.witnesses(sites).select(
        get_node_id(SITE_COLUMNS).alias("src"),
        get_node_id(NEIGHBOUR_COLUMNS).alias("dst"),
    )
    linked_reports = _with_component(reports, edges)
    events = linked_reports.groupBy("component").agg(
        F.min(struct("second", "id"))["id"].alias("event_id"),
        count("*").alias("event_calls"),
    )
    return join_lookup(
        linked_reports, events.filter(col("event_calls") > 1), ["component"]
    ).select(
        "id",
        coalesce("event_id", "id").alias("event_id"),
        coalesce("event_calls", lit(1)).alias("event_calls"),
    )


def find_dense_zones(
    calls: DataFrame, per_degree: int = 1000, min_calls: int = 3
) -> DataFrame:
    """Find grid cells with at least ``min_calls`` Fire calls and group adjacent cells into zones."""
    cell_y, cell_x = col("cell_y"), col("cell_x")
    dense_cells = materialize(
        calls.filter(is_fire() & has_point())
        .groupBy(*grid_cell(per_degree))
        .agg(count("*").alias("fire_calls"))
        .filter(col("fire_calls") >= min_calls)
        .withColumn("node", _encode_node_id(cell_y, cell_x))
    )
    neighbour_ids = array(
        *(_encode_node_id(cell_y + dy, cell_x + dx) for dy, dx in _NEIGHBOUR_OFFSETS)
    )
    edges = dense_cells.select(
        col("node").alias("src"), explode(neighbour_ids).alias("dst")
    )
    labelled_cells = _with_component(
        dense_cells,
        edges.join(dense_cells.select(col("node").alias("dst")), "dst", "left_semi"),
    )
    zones = labelled_cells.groupBy("component").agg(
        min_by(cell_y, "node").alias("zone_y"),
        min_by(cell_x, "node").alias("zone_x"),
        count("*").alias("zone_cells"),
        F.sum("fire_calls").alias("zone_fire_calls"),
    )
    return join_lookup(labelled_cells, zones, ["component"]).drop("component", "node")


def call_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and Fire calls per grid cell at three zoom levels."""
    return build_heat_map(read_input(spark, data_dir, "calls"))


def calls_near_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each Fire call's impact by counting the calls within 250 metres in the next 30 minutes."""
    return count_near_fires(read_input(spark, data_dir, "calls"))


def link_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Fire calls into events by transitively linking those at most 150 metres and 10 minutes apart."""
    return link_reports(read_input(spark, data_dir, "calls").filter(is_fire()))


def fire_density_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous zones with a high density of Fire calls to support fire prevention."""
    return find_dense_zones(read_input(spark, data_dir, "calls"))


HEAT_MAP_SQL = f"""WITH {sql.TYPED_CTE}
SELECT per_degree, floor(exact_lat * per_degree)::INT AS cell_y, floor(exact_lon * per_degree)::INT AS cell_x,
       count(*) AS n_calls, count(*) FILTER (is_fire) AS fire_calls
FROM (SELECT *, unnest([10, 100, 1000]) AS per_degree FROM typed WHERE lat IS NOT NULL) GROUP BY 1, 2, 3"""

_GEOLOCATED_CTES = f"""{sql.TYPED_CTE},
sited AS (SELECT *, epoch(called_at)::BIGINT AS t FROM typed WHERE lat IS NOT NULL AND called_at IS NOT NULL),
probes AS (SELECT *, unnest([t // 1800 - 1, t // 1800, t // 1800 + 1]) AS half_hour FROM sited WHERE is_fire)"""

NEAR_FIRES_SQL = f"""WITH {_GEOLOCATED_CTES}
SELECT f.id, count(*) - 1 AS near_calls, count(*) FILTER (c.is_fire) - 1 AS near_fire_calls
FROM probes f JOIN sited c ON c.t // 1800 = f.half_hour
WHERE c.t - f.t BETWEEN 0 AND 1800 AND {sql.metres("f", "c")} <= 250 GROUP BY f.id"""

LINKED_REPORTS_SQL = f"""WITH RECURSIVE {_GEOLOCATED_CTES},
links AS (
    SELECT a.id AS src, b.id AS dst FROM probes a JOIN sited b ON b.t // 1800 = a.half_hour
    WHERE b.is_fire AND abs(a.t - b.t) <= 600 AND {sql.metres("a", "b")} <= 150),
reached AS (SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reached r JOIN links l ON l.src = r.dst)
SELECT src AS id, first(dst ORDER BY t, dst) AS event_id, count(*) AS event_calls
FROM reached JOIN sited ON sited.id = dst GROUP BY src"""

DENSE_ZONES_SQL = f"""WITH RECURSIVE {sql.TYPED_CTE},
cells AS (
    SELECT floor(exact_lat * 1000)::INT AS y, floor(exact_lon * 1000)::INT AS x, count(*) AS n
    FROM typed WHERE is_fire AND lat IS NOT NULL GROUP BY 1, 2 HAVING n >= 3),
links AS (
    SELECT a.y AS from_y, a.x AS from_x, b.* FROM cells a JOIN cells b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1),
reached AS (
    SELECT y AS cell_y, x AS cell_x, n AS fire_calls, y, x, n FROM cells
    UNION SELECT cell_y, cell_x, fire_calls, l.y, l.x, l.n FROM reached r JOIN links l ON from_y = r.y AND from_x = r.x)
SELECT cell_y, cell_x, fire_calls, first(y ORDER BY y, x) AS zone_y, first(x ORDER BY y, x) AS zone_x,
       count(*) AS zone_cells, sum(n)::BIGINT AS zone_fire_calls
FROM reached GROUP BY 1, 2, 3"""
