"""Exact spatiotemporal range search that avoids generating all pairs in dense areas.

Space is partitioned into tiles a few radii wide, and time into slots the length of the search window. A probe
is compared with individual sites only in sparse boxes. Dense boxes are subdivided: child boxes fully in
range are aggregated using running totals, those fully out of range are pruned, and only those that
intersect the search boundary are processed at the next level.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    when,
)

from sirenlake.functions.points import (
    EARTH_RADIUS_METRES,
    chord_distance,
    arc_to_chord,
    to_cartesian,
)
from sirenlake.functions.times import time_bucket
from sirenlake.operators.skew import (
    LookupTable,
    build_hot_key_filter,
    join_large_lookup,
    join_lookup,
    get_task_count,
)
from sirenlake.sources.workspace import materialize

SITE_COLUMNS = ("lat", "lon", "second")
NEIGHBOUR_COLUMNS = ("near_lat", "near_lon", "near_second")

# Subdivisions per side for a tile and for any smaller box. Powers of two nest exactly in floating point.
_TILE_CUTS, _BOX_CUTS = 8, 4
# At this level, the box width approaches the limit of double precision.
_MAX_LEVEL = 17
# A box this close to the search boundary counts as partially covered, so rounding cannot misclassify a whole box.
_MARGIN_METRES = 1e-7
_PROBES_PER_BATCH = 32

_FROM = ("from_x", "from_y", "from_z")
_TO = ("to_x", "to_y", "to_z")


def _with_cartesian_coordinates(
    df: DataFrame, output_cols: Sequence[str], lat: Column, lon: Column
) -> DataFrame:
    """Add Cartesian coordinates. Call before a join to compute them once per row rather than once per pair."""
    return df.withColumns(dict(zip(output_cols, to_cartesian(lat, lon))))


def _chord() -> Column:
    return chord_distance(map(col, _FROM), map(col, _TO))


@dataclass(frozen=True)
class ProximitySearch:
    """Find sites at most ``metres`` away and 0 to ``seconds`` later. Not valid near the poles or the date line.

    A tile is subdivided if it has more than ``tile_capacity`` sites. Subdividing a smaller box saves fewer
    comparisons, so it has its own threshold, ``box_capacity``. Neither threshold affects the result.
    """

    metres: float
    seconds: int
    tile_capacity: int = 64
    box_capacity: int = 1024

    def clique(self, lat: Column, lon: Column, second: Column) -> Column:
        """Return the ``struct<slot, y, x>`` key of a box small enough that all its sites are in range of each other."""
        return self._box(lat, lon, second, 1)

    def search(
        self, probes: DataFrame, sites: DataFrame, weight_cols: Sequence[str]
    ) -> DataFrame:
        """Return the sites in range of each probe, including any at the probe's own position.

        Probes and sites must be unique by ``lat``, ``lon`` and ``second``, and the first weight column must be
        positive. Each result row contains a probe and the summed weights of one or more sites from one clique;
        ``near_lat``, ``near_lon`` and ``near_second`` lie in that clique. No site is counted twice for a probe.
        """
        return self._search(probes, sites, weight_cols, needs_all=True)

    def witnesses(self, sites: DataFrame) -> DataFrame:
        """Return at least one :meth:`search` row for each pair of cliques with sites in range of each other.

        Once two cliques are linked, their remaining sites are skipped, which avoids most comparisons in dense areas.
        """
        return self._search(
            sites, sites.withColumn("one", lit(1)), ["one"], needs_all=False
        ).drop("one")

    def _search(
        self,
        probes: DataFrame,
        sites: DataFrame,
        weight_cols: Sequence[str],
        needs_all: bool,
    ) -> DataFrame:
        neighbour_cols = [col(name) for name in NEIGHBOUR_COLUMNS]
        sites = (
            sites.select(*SITE_COLUMNS, *weight_cols)
            .toDF(*NEIGHBOUR_COLUMNS, *weight_cols)
            .withColumn("box", self._box(*neighbour_cols, 0))
        )
        probes = self._to_tiles(probes)
        matches = []
        for level in range(1, _MAX_LEVEL + 1):
            sites = sites.withColumn("child", self._box(*neighbour_cols, level))
            capacity = self.tile_capacity if level == 1 else self.box_capacity
            children = LookupTable(self._children_of_crowded(sites, capacity), ["box"])
            compare = self._compare if level == 1 else self._compare_in_bulk
            if children.is_empty:
                break
            dense_boxes = LookupTable(children.table.select("box").distinct(), ["box"])
            matches.append(
                compare(probes, dense_boxes.join(sites, "left_anti"), weight_cols)
            )

            candidates = materialize(
                self._meet(dense_boxes.join(probes, "left_semi"), children)
            )
            sites = materialize(
                dense_boxes.join(sites, "left_semi").select(
                    *NEIGHBOUR_COLUMNS, *weight_cols, col("child").alias("box")
                )
            )
            covered = self._box_totals(candidates.filter("covered"), sites, weight_cols)
            partially_covered = candidates.filter(~col("covered"))
            if not needs_all:
                covered, partially_covered = self._one_per_link(
                    covered, partially_covered
                )
            matches.append(covered)
            probes = partially_covered.select(*SITE_COLUMNS, "box")
            sites = join_lookup(
                sites, probes.select("box").distinct(), ["box"], "left_semi"
            )
        matches.append(compare(probes, sites, weight_cols))
        return reduce(DataFrame.unionByName, matches)

    def _one_per_link(
        self, covered: DataFrame, partially_covered: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return one fully covered box per clique pair, and the partially covered boxes of pairs not yet linked."""
        probe_clique = self.clique(*map(col, SITE_COLUMNS))
        by_link = covered.groupBy(
            probe_clique.alias("own"),
            self.clique(*map(col, NEIGHBOUR_COLUMNS)).alias("other"),
        )
        links = LookupTable(
            by_link.agg(F.min(struct(*covered.columns)).alias("witness")),
            ["own", "other"],
        )
        neighbour_clique = self.clique(
            col("south"), col("west"), col("box.slot") * self.seconds
        )
        cross_clique_pairs = partially_covered.withColumns(
            {"own": probe_clique, "other": neighbour_clique}
        ).filter(col("own") != col("other"))
        return links.table.select("witness.*"), materialize(
            links.join(cross_clique_pairs, "left_anti")
        )

    @property
    def _degrees(self) -> float:
        return math.degrees(self.metres / EARTH_RADIUS_METRES)

    def _cell(self, degrees: Column, level: int) -> Column:
        """Return a coordinate's cell index. A level 1 cell is 0.7 radii wide, so its diagonal is just under one radius."""
        zoom = float(_BOX_CUTS) ** (level - 1) if level else 1 / _TILE_CUTS
        return floor(degrees / (0.7 * self._degrees) * zoom)

    def _box(self, lat: Column, lon: Column, second: Column, level: int) -> Column:
        slot = time_bucket(second, self.seconds)
        return struct(
            slot.alias("slot"),
            self._cell(lat, level).alias("y"),
            self._cell(lon, level).alias("x"),
        )

    def _to_tiles(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into one row per top-level box that its search range overlaps."""

        def explode_cells(centre: Column, radius: Column) -> Column:
            return explode(
                sequence(self._cell(centre - radius, 0), self._cell(centre + radius, 0))
            )

        lat_radius = lit(self._degrees * 1.001)
        lon_radius = lat_radius / cos(radians(F.abs("lat") + lat_radius))
        slot = time_bucket(col("second"), self.seconds)
        return (
            probes.select(
                *SITE_COLUMNS, explode_cells(col("lat"), lat_radius).alias("y")
            )
            .withColumn("x", explode_cells(col("lon"), lon_radius))
            .withColumn("slot", explode(array(slot, slot + 1)))
            .select(*SITE_COLUMNS, struct("slot", "y", "x").alias("box"))
        )

    @staticmethod
    def _children_of_crowded(sites: DataFrame, capacity: int) -> DataFrame:
        """Compute a bounding sphere for the sites in each child of every box that exceeds ``capacity``."""
        children = sites.groupBy("box", "child").agg(
            count("*").alias("sites"),
            F.min("near_lat").alias("south"),
            F.max("near_lat").alias("north"),
            F.min("near_lon").alias("west"),
            F.max("near_lon").alias("east"),
        )
        with_parent_counts = children.withColumn(
            "sites", F.sum("sites").over(Window.partitionBy("box"))
        )
        south, north, west, east = map(col, ("south", "north", "west", "east"))
        centres = _with_cartesian_coordinates(
            with_parent_counts.filter(col("sites") > capacity),
            _TO,
            (south + north) / 2,
            (west + east) / 2,
        )
        radius = greatest(
            *(
                chord_distance(map(col, _TO), to_cartesian(lat, west))
                for lat in (south, north)
            )
        )
        return centres.select(
            "box",
            "child",
            "south",
            "west",
            *_TO,
            (radius + _MARGIN_METRES).alias("radius"),
        )

    def _compare(
        self, probes: DataFrame, sites: DataFrame, weight_cols: Sequence[str]
    ) -> DataFrame:
        """Join probes to the sites of sparse boxes and filter the pairs by distance and time."""
        targets = _with_cartesian_coordinates(
            sites.select("box", *NEIGHBOUR_COLUMNS, *weight_cols),
            _TO,
            col("near_lat"),
            col("near_lon"),
        )
        pairs = join_large_lookup(
            _with_cartesian_coordinates(probes, _FROM, col("lat"), col("lon")),
            targets,
            ["box"],
            "inner",
        )
        in_time_range = (col("near_second") - col("second")).between(0, self.seconds)
        return pairs.filter(
            in_time_range & (_chord() <= arc_to_chord(self.metres))
        ).select(*SITE_COLUMNS, *NEIGHBOUR_COLUMNS, *weight_cols)

    def _compare_in_bulk(
        self, probes: DataFrame, sites: DataFrame, weight_cols: Sequence[str]
    ) -> DataFrame:
        """Run a vectorized :meth:`_compare` for dense areas, returning one row per probe and box instead of per pair.

        Each task reads a box's sites before its probes. Boxes with many probes are salted and their sites replicated.
        """
        num_tasks = get_task_count(probes)
        is_hot_key = build_hot_key_filter(probes, ["box"])
        num_salts = (
            lit(1) if is_hot_key is None else when(is_hot_key, num_tasks).otherwise(1)
        )
        replicated_sites = sites.select(
            "box",
            *NEIGHBOUR_COLUMNS,
            *weight_cols,
            explode(sequence(lit(0), num_salts - 1)),
        )
        salted_probes = probes.select(
            "box",
            *SITE_COLUMNS,
            *(lit(0) for _ in weight_cols),
            pmod(F.hash(*SITE_COLUMNS), num_salts),
        )
        combined = (
            replicated_sites.union(salted_probes)
            .toDF("box", *SITE_COLUMNS, *weight_cols, "lane")
            .select("*", "box.*")
            .drop("box")
        )
        group_cols = ["slot", "y", "x", "lane"]
        max_chord = arc_to_chord(self.metres)
        window_seconds = self.seconds
        sorted_df = combined.repartition(num_tasks, *group_cols).sortWithinPartitions(
            *group_cols, desc(weight_cols[0])
        )
        output_cols = [*SITE_COLUMNS, *NEIGHBOUR_COLUMNS, *weight_cols]

        def sum_weights_in_range(
            probe_batch: pa.RecordBatch, site_batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            probe_coords, site_coords = (
                np.array([batch[name] for name in ("second", *_TO)])
                for batch in (probe_batch, site_batch)
            )
            site_weights = np.array([site_batch[name] for name in weight_cols], float)
            totals = []
            for offset in range(0, len(probe_batch), _PROBES_PER_BATCH):
                dt, dx, dy, dz = (
                    site_coords[:, np.newaxis]
                    - probe_coords[:, offset : offset + _PROBES_PER_BATCH, np.newaxis]
                )
                totals.append(
                    site_weights
                    @ (
                        (dt >= 0)
                        & (dt <= window_seconds)
                        & (np.sqrt(dx * dx + dy * dy + dz * dz) <= max_chord)
                    ).T
                )
            totals = np.hstack(totals).astype(np.int64)
            representative_site = site_batch.select(list(SITE_COLUMNS)).take(
                np.zeros(len(probe_batch), int)
            )
            columns = [
                *probe_batch.select(list(SITE_COLUMNS)).columns,
                *representative_site.columns,
                *totals,
            ]
            return pa.record_batch(columns, output_cols).filter(totals[0] > 0)

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_key = site_batch = None
            for batch in filter(len, batches):
                keys = np.array([batch[name] for name in group_cols])
                results = []
                for start, stop in pairwise(
                    [0, *np.flatnonzero(np.diff(keys).any(axis=0)) + 1, len(batch)]
                ):
                    group = batch[start:stop]
                    key = tuple(keys[:, start])
                    num_sites = np.count_nonzero(group[weight_cols[0]])
                    current_key, site_batch = key, (
                        pa.concat_batches([site_batch, group[:num_sites]])
                        if key == current_key
                        else group[:num_sites]
                    )
                    if len(site_batch) and num_sites < len(group):
                        results.append(
                            sum_weights_in_range(group[num_sites:], site_batch)
                        )
                if results:
                    yield pa.concat_batches(results)

        schema = ", ".join(
            f"{name} {'double' if name.endswith(('lat', 'lon')) else 'bigint'}"
            for name in output_cols
        )
        return _with_cartesian_coordinates(
            sorted_df, _TO, col("lat"), col("lon")
        ).mapInArrow(compare_partition, schema)

    def _meet(self, probes: DataFrame, children: LookupTable) -> DataFrame:
        """Join each probe to the child boxes that its search circle intersects, and flag the fully covered ones."""
        # Repartition first: a dense area's probes may all come from one file, and each fans out to dozens of rows.
        repartitioned = probes.repartition(get_task_count(probes), *SITE_COLUMNS)
        pairs = children.join(
            _with_cartesian_coordinates(repartitioned, _FROM, col("lat"), col("lon")),
            "inner",
        )
        boundary_distance = arc_to_chord(self.metres) - _chord()
        radius = col("radius")
        return pairs.filter(boundary_distance >= -radius).select(
            *SITE_COLUMNS,
            col("child").alias("box"),
            "south",
            "west",
            (boundary_distance >= radius).alias("covered"),
        )

    def _box_totals(
        self, covered: DataFrame, sites: DataFrame, weight_cols: Sequence[str]
    ) -> DataFrame:
        """Sum the weights of each fully covered box within its probe's time range.

        The range covers the end of the probe's slot and the start of the next, so one running total per
        box and second is sufficient. Each window partition has at most two rows per second of its slot.
        """
        slot_start = col("box.slot") * self.seconds
        is_probe_slot = slot_start <= col("second")
        queries = covered.withColumn(
            "edge", col("second") + when(is_probe_slot, -1).otherwise(self.seconds)
        )

        per_second = sites.groupBy("box", col("near_second").alias("edge")).agg(
            *(F.sum(w).alias(w) for w in weight_cols)
        )
        timeline = per_second.unionByName(
            queries.select("box", "edge").distinct(), allowMissingColumns=True
        )

        def sum_weights(window: WindowSpec) -> Column:
            return struct(
                *(coalesce(F.sum(w).over(window), lit(0)).alias(w) for w in weight_cols)
            )

        box_window = Window.partitionBy("box")
        running_totals = (
            timeline.withColumns(
                {
                    "to_edge": sum_weights(box_window.orderBy("edge")),
                    "in_slot": sum_weights(box_window),
                }
            )
            .filter(col(weight_cols[0]).isNull())
            .select("box", "edge", "to_edge", "in_slot")
        )
        prefix_sum = col("to_edge")
        slot_total = col("in_slot")
        range_totals = (
            when(is_probe_slot, slot_total[w] - prefix_sum[w]).otherwise(prefix_sum[w])
            for w in weight_cols
        )
        result = join_large_lookup(queries, running_totals, ["box", "edge"]).select(
            *SITE_COLUMNS, "south", "west", slot_start, *range_totals
        )
        return result.toDF(*SITE_COLUMNS, *NEIGHBOUR_COLUMNS, *weight_cols).filter(
            col(weight_cols[0]) > 0
        )
