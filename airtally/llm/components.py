"""Distributed connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each node's minimum
neighbour is computed with a partial aggregation and propagated with a join whose skewed partitions
Spark can split, so no task has to hold all edges of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import look_up
from airtally.workspace import materialize_table


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``pairs_df`` has two node id columns, treated as undirected edges. Self-loops and duplicate
    edges are ignored.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges_df = materialize_table(
        edges_df.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(edges_df):
        edges_df = materialize_table(
            _small_star(materialize_table(_large_star(edges_df)))
        )
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = look_up(edges_df, min_neighbours_df, "root", how="left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = look_up(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_greater", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("edges"), F.max("is_greater").alias("low")
    )
    return degrees_df.filter((F.col("low") == 1) & (F.col("edges") > 1)).count() == 0
