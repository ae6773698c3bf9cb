"""Connected components for graphs of any size, diameter and degree.

Each task finds the local components of its edge partition, every node joins the local component whose root has
the lowest hash, and the contracted graph of those roots is solved recursively. This is randomised contraction
(Boegeholz, Brand and Todor, 2020), which needs a logarithmic number of passes; when adjacent nodes
have nearby ids, as grid cells do, two or three are enough.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from sirenlake import settings
from sirenlake.operators.skew import LookupTable, join_lookup
from sirenlake.sources.workspace import materialize, materialize_with_metrics


def _local_forests(edges: DataFrame, seed: int) -> DataFrame:
    """For each partition, return every ``node`` with the ``root`` of its local component and that root's ``rank``."""

    def find_local_components(batches):
        frames = list(batches)
        if not frames:
            return
        ranked_nodes, endpoint_indices = np.unique(
            pd.concat(frames).to_numpy().reshape(-1, 2), axis=0, return_inverse=True
        )
        left, right = endpoint_indices.reshape(-1, 2).T
        root = np.arange(len(ranked_nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame(
            {
                "node": ranked_nodes[:, 1],
                "root": ranked_nodes[root, 1],
                "rank": ranked_nodes[root, 0],
            }
        )

    ranks = {
        endpoint: xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    }
    ranked_edges = edges.select(ranks["src"], "src", ranks["dst"], "dst")
    return ranked_edges.mapInPandas(
        find_local_components, "node bigint, root bigint, rank bigint"
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges with integer ``src`` and ``dst`` columns.

    A component is identified by one of its node ids. Nodes that have only self-loops are omitted.
    """
    canonical_edges = edges.where(col("src") != col("dst")).select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    canonical_edges, metrics = materialize_with_metrics(
        canonical_edges.distinct(), edges=count("*")
    )
    n_partitions = max(
        1, math.ceil(metrics["edges"] / settings.get_max_group_rows(edges.sparkSession))
    )
    forests = _local_forests(
        canonical_edges.repartitionByRange(n_partitions, "src", "dst"), seed
    )
    if n_partitions == 1:
        return forests.select("node", col("root").alias("component"))

    forests = materialize(forests)
    parents = LookupTable(
        forests.groupBy("node").agg(min_by("root", "rank").alias("parent")), ["node"]
    )
    src_relabelled = (
        parents.join(forests)
        .select(col("parent").alias("src"), col("root").alias("node"))
        .distinct()
    )
    contracted_edges = parents.join(materialize(src_relabelled)).select(
        "src", col("parent").alias("dst")
    )

    parent_components = connected_components(
        contracted_edges, seed + 1
    ).withColumnRenamed("node", "parent")
    return join_lookup(parents.table, parent_components, ["parent"]).select(
        "node", coalesce("component", "parent").alias("component")
    )
