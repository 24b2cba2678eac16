"""Itemset support counts, computed without enumerating each basket's item combinations.

Each Arrow batch of baskets is converted to a binary incidence matrix ``M``, and ``M.T @ M`` counts
all pairs in the batch at once. Each batch emits one row per itemset it contains, and Spark sums
these partial counts.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEM_COLUMNS = ("a", "b", "c")
# Batches with more distinct items than this are split in half to bound the matrix size.
_ITEMS_PER_BATCH = 2048


def count_itemsets(
    baskets: DataFrame, items_col: str, with_triples: bool = False
) -> DataFrame:
    """Count the ``baskets`` that contain each itemset ``a`` < ``b`` < ``c``.

    ``items_col`` must be an array of distinct, non-null strings. Smaller itemsets are padded with
    nulls. The result includes single items and the empty itemset, which counts all baskets.
    """

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch(batch.column(0), with_triples)

    return (
        baskets.select(items_col)
        .mapInArrow(count_batches, "a string, b string, c string, baskets long")
        .groupBy(*_ITEM_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )


def build_incidence_matrix(baskets: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the binary basket-by-item matrix and its column labels, sorted ascending."""
    encoded = baskets.flatten().dictionary_encode()
    item_names = encoded.dictionary.sort()
    code_to_column = np.argsort(
        np.argsort(encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    row_indices = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
    matrix = np.zeros((len(baskets), len(item_names)), dtype=np.float32)
    matrix[row_indices, code_to_column[encoded.indices.to_numpy()]] = 1
    return matrix, item_names


def _count_batch(baskets: pa.ListArray, with_triples: bool) -> Iterator[pa.RecordBatch]:
    if len(baskets) > 1 and len(baskets.flatten().unique()) > _ITEMS_PER_BATCH:
        midpoint = len(baskets) // 2
        yield from _count_batch(baskets[:midpoint], with_triples)
        yield from _count_batch(baskets[midpoint:], with_triples)
        return
    matrix, item_names = build_incidence_matrix(baskets)

    def to_record_batch(
        counts: np.ndarray, *item_indices: np.ndarray
    ) -> pa.RecordBatch:
        padding = [pa.nulls(len(counts), item_names.type)] * (
            len(_ITEM_COLUMNS) - len(item_indices)
        )
        columns = [
            *map(item_names.take, item_indices),
            *padding,
            pa.array(counts.astype(np.int64)),
        ]
        return pa.record_batch(columns, names=[*_ITEM_COLUMNS, "baskets"])

    yield to_record_batch(np.array([len(baskets)]))
    yield to_record_batch(matrix.sum(axis=0), np.arange(len(item_names)))
    yield to_record_batch(*_count_pairs(matrix))
    if with_triples:
        for first in range(len(item_names) - 2):
            offset = first + 1
            counts, second, third = _count_pairs(matrix[matrix[:, first] > 0, offset:])
            yield to_record_batch(
                counts, np.full(len(counts), first), second + offset, third + offset
            )


def _count_pairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pair_counts = np.triu(matrix.T @ matrix, k=1)
    left, right = np.nonzero(pair_counts)
    return pair_counts[left, right], left, right
