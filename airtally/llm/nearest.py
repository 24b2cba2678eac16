"""Approximate nearest neighbour search by inner product, using sharded LSH forests.

Each vector is indexed in one bounded-size shard. Queries are replicated to all shards in
bounded-size blocks, and the per-shard results are merged into a top k for each query. Rows are
hash-partitioned by ID, so even a vector shared by a third of all rows causes no skew.

Shards are queried in waves of increasing size. A query's k-th best score so far becomes the
``floor`` (minimum score) for the next wave, whose shards prune anything below it. Each query
therefore gets a few dozen results per wave rather than per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.columns import distribute_package
from airtally.llm.prefix_forest import RecallTarget, PrefixForest
from airtally.workspace import materialize_table

# Each block rebuilds the shard's forest, which is not worthwhile for fewer queries than this.
_MIN_QUERIES_PER_BLOCK = 128
# Task memory per vector per tree: the label, the row index and the node.
_BYTES_PER_LABEL = 20
# Each wave multiplies the total number of shards queried by this factor.
_WAVE_GROWTH_FACTOR = 4
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class ForestSearchConfig:
    """Settings for finding ``count`` neighbours with a recall of roughly ``recall`` or better.

    More ``trees`` use more memory but leave fewer candidates to score. ``task_bytes`` limits the
    size of both a shard's forest and a block of queries.
    """

    count: int = 20
    recall: float = 0.95
    trees: int = 128
    task_bytes: int = 96 * 1024**2

    def assured_per_shard(self, num_shards: int) -> int:
        """Return the 99th percentile of a true neighbour's rank within its own shard."""
        num_others = self.count - 1
        shard_prob = 1 / num_shards
        cumulative_prob = 0.0
        for num_ahead in range(num_others if num_shards > 1 else 0):
            log_comb = math.log(math.comb(num_others, num_ahead))
            cumulative_prob += math.exp(
                log_comb
                - num_ahead * math.log(num_shards - 1)
                + num_others * math.log1p(-shard_prob)
            )
            if cumulative_prob >= 0.99:
                return num_ahead + 1
        return self.count


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact inner product as ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are not read. A query's candidates
    are all vectors of the same dimension, excluding the one with its own ID. If there are fewer than
    ``config.count``, all are returned; empty input returns an empty result. Ties go to the smaller
    ID. A row is ignored if its ID or vector is null, or if the vector is empty, all zeros, or has a
    null or non-finite component. Rows with the same ID are deduplicated to the greatest vector.
    """
    distribute_package(vectors.sparkSession)
    df = _filter_valid_vectors(vectors, is_query=False).union(
        _filter_valid_vectors(queries, is_query=True)
    )
    df = materialize_table(df)
    grid = _Grid.of(df, config)
    first_wave, *later_waves = grid.waves()
    results = _query_shards(
        df.withColumn("floor", F.lit(-math.inf)), grid, first_wave, config
    )
    for wave in later_waves:
        top_k = materialize_table(_rank_top_k(results, config.count))
        floors = top_k.filter(F.col("rank") == config.count).select("query_id", "score")
        wave_queries = df.filter("is_query").join(
            floors.toDF("vec_id", "floor"), "vec_id", "left"
        )
        wave_input = wave_queries.unionByName(
            df.filter(~F.col("is_query")), allowMissingColumns=True
        )
        results = _query_shards(wave_input, grid, wave, config).unionByName(
            top_k.drop("rank")
        )
    return _rank_top_k(results, config.count)


@dataclass(frozen=True)
class _Grid:
    """Partitioning of the search: each task handles one vector shard and one query block."""

    shards: int
    blocks: int

    @classmethod
    def of(cls, df: DataFrame, config: ForestSearchConfig) -> "_Grid":
        is_query = F.col("is_query")
        embedding_bytes = 8 * F.size("embedding").cast("long")
        forest_bytes, query_bytes, query_count = df.agg(
            F.sum(F.when(~is_query, embedding_bytes + _BYTES_PER_LABEL * config.trees)),
            F.sum(F.when(is_query, embedding_bytes + 24 * config.count)),
            F.count_if(is_query),
        ).first()
        num_shards = (forest_bytes or 0) // config.task_bytes + 1
        cores_per_shard = math.ceil(
            df.sparkSession.sparkContext.defaultParallelism / num_shards
        )
        num_blocks = max(
            (query_bytes or 0) // config.task_bytes + 1,
            min(cores_per_shard, query_count // _MIN_QUERIES_PER_BLOCK),
        )
        return cls(num_shards, num_blocks)

    def waves(self) -> Iterator[range]:
        """Yield geometrically growing ranges that together cover all shards."""
        start, stop = 0, _WAVE_GROWTH_FACTOR
        while start < self.shards:
            yield range(start, min(stop, self.shards))
            start, stop = stop, stop * _WAVE_GROWTH_FACTOR


def _query_shards(
    df: DataFrame, grid: _Grid, wave: range, config: ForestSearchConfig
) -> DataFrame:
    """Search the shards in ``wave`` for matches that score at least each query's ``floor``."""
    is_query = F.col("is_query")
    assured_rank = config.assured_per_shard(grid.shards)

    def assign_partitions(
        num_partitions: int, replicate: Column, targets: range
    ) -> Column:
        hashed_partition = F.array(F.pmod(F.xxhash64("vec_id"), num_partitions))
        all_targets = F.sequence(F.lit(targets[0]), F.lit(targets[-1]))
        return F.explode(F.when(replicate, all_targets).otherwise(hashed_partition))

    def search_shard(table: pa.Table) -> pa.Table:
        return _search_shard(table, config, assured_rank)

    return (
        df.withColumn("shard", assign_partitions(grid.shards, is_query, wave))
        .filter(F.col("shard").between(wave[0], wave[-1]))
        .withColumn(
            "block", assign_partitions(grid.blocks, ~is_query, range(grid.blocks))
        )
        .groupBy("length", "shard", "block")
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )


def _rank_top_k(results: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return results.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumns({"length": F.size("embedding"), "is_query": F.lit(is_query)})
    )


def _search_shard(
    table: pa.Table, config: ForestSearchConfig, assured_rank: int
) -> pa.Table:
    """Index the vectors in ``table`` and return the top matches for each of its queries."""
    vec_ids, vectors = _to_ids_and_matrix(
        table.filter(pc.invert(table["is_query"])).sort_by("vec_id")
    )
    query_table = table.filter(table["is_query"])
    query_ids, queries = _to_ids_and_matrix(query_table)
    if not len(vec_ids) or not len(query_ids):
        return _RESULT_SCHEMA.empty_table()
    forest = PrefixForest(vectors, config.trees)
    excluded_rows = pc.index_in(query_ids, pa.array(vec_ids)).fill_null(-1).to_numpy()
    target = RecallTarget(config.count, assured_rank, config.recall)
    floors = query_table["floor"].fill_null(-math.inf).to_numpy()
    rows, scores = zip(*forest.search(queries, excluded_rows, target, floors))
    result_query_ids = np.repeat(query_ids, [len(matches) for matches in rows])
    return pa.table(
        [result_query_ids, vec_ids[np.concatenate(rows)], np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), components.reshape(max(len(table), 1), -1)
