"""Approximate nearest neighbour search over sets by Jaccard similarity."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.operators.cooccurrence import build_incidence_matrix
from airtally.operators.ordering import ntile_from_position, with_position

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_ORDERINGS = 6
BLOCK_SIZE = 512


def find_nearest_sets(
    sets: DataFrame,
    k: int,
    num_orderings: int = NUM_ORDERINGS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find up to ``k`` neighbours with similar ``items`` per ``owner``, ranked by ``position``.

    Sorting by MinHash signature places similar sets close together. The sorted list is split into
    equal-sized blocks, each searched exhaustively with one matrix product, and the best matches
    across ``num_orderings`` orderings are kept. Unlike hash buckets, blocks do not grow when many
    sets are identical, so the cost is linear. Each reported ``similarity`` is exact.
    """
    signature = F.sort_array(
        F.transform("items", lambda item: F.hash(item, "ordering"))
    )
    replicated = sets.withColumn(
        "ordering", F.explode(F.sequence(F.lit(0), F.lit(num_orderings - 1)))
    )
    ranked, num_rows = with_position(
        replicated.withColumn("signature", signature), "ordering", "signature", "owner"
    )
    num_owners = num_rows // num_orderings
    position_in_ordering = (
        F.col("position") - F.col("ordering").cast("long") * num_owners
    )
    block = ntile_from_position(
        position_in_ordering, num_owners, max(math.ceil(num_owners / block_size), 1)
    )

    def search_block(block_table: pa.Table) -> pa.Table:
        return _find_nearest_in_block(block_table, k)

    similarity_window = Window.partitionBy("owner").orderBy(
        F.desc("similarity"), "neighbour"
    )
    return (
        ranked.select("ordering", block.alias("block"), "owner", "items")
        .groupBy("ordering", "block")
        .applyInArrow(search_block, "owner string, neighbour string, similarity double")
        .withColumn("position", F.dense_rank().over(similarity_window))
        .filter(F.col("position") <= k)
        .distinct()
    )


def _find_nearest_in_block(block_table: pa.Table, k: int) -> pa.Table:
    block_table = block_table.sort_by("owner")
    matrix, _ = build_incidence_matrix(block_table["items"].combine_chunks())
    intersection_sizes = (matrix @ matrix.T).astype(np.float64)
    set_sizes = intersection_sizes.diagonal()
    similarity = intersection_sizes / (
        set_sizes[:, None] + set_sizes - intersection_sizes
    )
    np.fill_diagonal(similarity, 0)
    top_k = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    owner_idx, rank_idx = np.nonzero(np.take_along_axis(similarity, top_k, axis=1))
    neighbour_idx = top_k[owner_idx, rank_idx]
    return pa.table(
        {
            "owner": block_table["owner"].take(owner_idx),
            "neighbour": block_table["owner"].take(neighbour_idx),
            "similarity": similarity[owner_idx, neighbour_idx],
        }
    )
