"""Connected components of a graph with spatially local edges, such as geographic neighbours."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component`` (its smallest node id).

    Union-find first runs on each ``tile`` of edges independently. A single task then merges the
    components that share a node on a tile border; the number of these links is bounded by the
    length of the borders. Two passes are therefore enough, regardless of the graph's diameter.
    """
    local_roots = materialize(
        edges.groupBy("tile").applyInArrow(_union_find, "node long, root long")
    )
    merged_roots = (
        local_roots.select(
            F.col("root").alias("a"),
            F.min("root").over(Window.partitionBy("node")).alias("b"),
        )
        .filter(F.col("a") != F.col("b"))
        .groupBy()
        .applyInArrow(_union_find, "node long, root long")
        .toDF("root", "merged_root")
    )
    return (
        local_roots.join(merged_roots, "root", "left")
        .select("node", F.coalesce("merged_root", "root").alias("component"))
        .distinct()
    )


def _union_find(edges: pa.Table) -> pa.Table:
    """Map each node to its component's smallest node using union-find with path compression."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    a, b = np.split(indices, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "root": nodes[root]})
