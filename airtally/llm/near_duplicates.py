"""Near-duplicate detection using HyperMinHash candidates verified against full shingle sets.

1. Sketch every text in one pass. Texts with identical shingle sets are linked immediately, and only
   the one with the smallest ID continues to the next step.
2. Texts that share an LSH band are candidates. Buckets with nearly the same members are merged into
   a *pool*, so each text is fetched once rather than once per band.
3. Partition each pool into bounded-size blocks. One task clusters each block and returns one row per
   text, never one per pair. A few *anchors* are replicated to all blocks of a pool to connect them.
4. In a multi-block pool, texts outside the largest cluster may still have links to other blocks.
   Compare them, block by block, with all texts whose shingle count makes a link possible.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.arrays import to_list_array, offsets_to_row_indices
from airtally.llm.block_links import cluster_block
from airtally.llm.columns import (
    apply_arrow_kernel,
    unique_column_name,
    iter_batch_slices,
    sanitize_text,
    expand_struct,
)
from airtally.llm.components import connected_components
from airtally.llm.hyperminhash import (
    ShingleSets,
    compute_band_keys,
    choose_band_params,
    compute_registers,
)
from airtally.operators.joins import look_up
from airtally.workspace import materialize_table

# One in this many texts in a block is an anchor.
_TEXTS_PER_ANCHOR = 16
# Shingle set sizes within a size class differ by at most this factor.
_SIZE_CLASS_RATIO = 1.01
_MEMBER_COLUMNS = ("pool", "doc_id", "text_hash")


@dataclass(frozen=True)
class SimilarityRule:
    """Link texts whose Jaccard similarity over ``shingle_words``-word shingles reaches ``percent``.

    ``block_texts`` and ``block_bytes`` control the work per task and do not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    block_texts: int = 512
    block_bytes: int = 4 * 1024**2


def find_near_duplicate_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    that document is kept. The threshold is inclusive: a pair at exactly ``rule.percent`` has a false
    negative rate of about 1 in 100,000, and more similar pairs are missed far less often.

    Null, empty and blank texts have no shingles and are never linked. Rows with a null ``doc_id``
    are not linked either; they are kept, with a null component. Rows sharing a ``doc_id`` count as
    one document with the union of their links. Empty input returns an empty result, and other
    columns are not read.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    sketches = materialize_table(_compute_sketches(texts, rule))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_links, unique_sketches = _deduplicate_identical_sets(valid_sketches)
    links = _link_within_pools(
        _join_member_texts(_build_candidate_pools(unique_sketches), texts, rule), rule
    )
    roots = connected_components(exact_links.union(links)).withColumnRenamed(
        "node", "doc_id"
    )
    return _join_large(sketches, roots, "doc_id", how="left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all their columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated to a single row.
    """
    dropped_ids = (
        find_near_duplicate_groups(documents, rule)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    temp_col = unique_column_name(documents, "repeat")
    dedup_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    is_dropped = F.col("doc_id") == F.col(temp_col)
    kept_df = documents.join(
        dropped_ids.toDF(temp_col).hint("merge"), is_dropped, "left_anti"
    )
    return (
        kept_df.withColumn(temp_col, F.row_number().over(dedup_window))
        .filter(f"{temp_col} = 1")
        .drop(temp_col)
    )


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    num_bands, band_width = choose_band_params(rule.percent / 100)

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles = ShingleSets.of(batch, rule.shingle_words)
        band_keys = compute_band_keys(
            compute_registers(shingles), num_bands, band_width
        )
        fields = {
            "n_shingles": shingles.sizes,
            "set_hash": [
                *map(
                    xxhash.xxh3_128_digest,
                    np.split(shingles.hashes, shingles.offsets[1:-1]),
                )
            ],
            "bands": to_list_array(
                band_keys.ravel(), np.arange(len(batch) + 1) * num_bands
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "n_shingles long, set_hash binary, bands array<long>"
    sketch_col = apply_arrow_kernel(
        texts.sparkSession, sketch_batch, F.col("text"), schema
    )
    return expand_struct(texts, sketch_col).drop("text")


def _deduplicate_identical_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return links from duplicates to the smallest ID with the same set, and the other sketches."""
    duplicate_sets = (
        sketches.groupBy("set_hash")
        .agg(F.min("doc_id").alias("root"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    with_roots = _join_large(
        sketches, materialize_table(duplicate_sets), "set_hash", how="left"
    )
    is_duplicate = F.coalesce(F.col("root") < F.col("doc_id"), F.lit(False))
    return with_roots.filter(is_duplicate).select("doc_id", "root"), with_roots.filter(
        ~is_duplicate
    )


def _build_candidate_pools(sketches: DataFrame) -> DataFrame:
    """Return ``pool`` and ``doc_id`` rows such that documents sharing a band also share a pool.

    A pool's ID is the smallest ``doc_id`` within two hops of a bucket. Two hops are enough to merge
    the buckets of one duplicate group, but too few for random collisions to form long chains.
    """
    buckets = sketches.select("doc_id", F.explode("bands").alias("band"))
    shared_buckets = (
        buckets.groupBy("band")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    neighbours = materialize_table(
        _join_large(buckets, shared_buckets, "band")
        .groupBy("doc_id")
        .agg(F.min("first").alias("first"), F.collect_set("band").alias("bands"))
    ).select("doc_id", "first", F.explode("bands").alias("band"))
    pool_ids = neighbours.groupBy("band").agg(F.min("first").alias("pool"))
    return look_up(neighbours, pool_ids, "band").select("pool", "doc_id").distinct()


def _join_member_texts(
    pools: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Join pool members to their ``text`` and add ``load``, the fraction of a block it occupies."""
    non_blank_texts = texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    members = _join_large(non_blank_texts, pools, "doc_id").distinct()
    load = F.greatest(
        F.octet_length("text") / rule.block_bytes, F.lit(1 / rule.block_texts)
    )
    return materialize_table(
        members.withColumns({"text_hash": F.xxhash64("text"), "load": load})
    )


def _link_within_pools(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return links from ``doc_id`` to ``root`` that connect the near-duplicates in each pool."""
    large_pools = materialize_table(
        members.groupBy("pool")
        .agg(_num_blocks().alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_anchor = F.pmod("text_hash", num_blocks * _TEXTS_PER_ANCHOR) == 0
    partitioned = (
        look_up(members, large_pools, "pool", how="left")
        .withColumns(
            {"anchor": is_anchor, "visitor": F.lit(True), "resident": F.lit(True)}
        )
        .withColumn("block", F.explode(_target_blocks(num_blocks, is_anchor)))
    )
    clustered = materialize_table(_link_within_blocks(partitioned, ["block"], rule))
    links = clustered.select("doc_id", "root")
    if large_pools.isEmpty():
        return links
    members, clustered = (
        look_up(df, large_pools, "pool", how="semi") for df in (members, clustered)
    )
    return links.union(
        _link_across_blocks(members, clustered, rule).select("doc_id", "root")
    )


def _link_across_blocks(
    members: DataFrame, clustered: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compare each text outside its pool's largest cluster with all texts it could match.

    Shingles unique to one text lower its similarity in every pair. They bound the size of a possible
    match, which rules out any match for most texts outside the largest cluster. The ``visitor`` and
    ``resident`` columns mark the probe side and the build side of the comparison.
    """
    largest_clusters = clustered.groupBy("pool", "root").count().groupBy("pool")
    largest_clusters = largest_clusters.agg(
        F.max_by("root", F.struct("count", "root")).alias("largest")
    )
    unique_counts = _count_unique_shingles(members, rule)
    size = F.col("n_shingles")
    max_overlap = size - F.coalesce("private", F.lit(0))
    candidates = materialize_table(
        look_up(
            look_up(clustered, largest_clusters, "pool"),
            unique_counts,
            "doc_id",
            "text_hash",
            how="left",
        )
        .withColumn("least", F.ceil(size * rule.percent / 100))
        .withColumn(
            "most", F.floor(max_overlap * (100 + rule.percent) / rule.percent) - size
        )
        .filter(F.col("least") <= F.col("most"))
    )
    build_side = candidates.withColumn("size_class", _size_class("n_shingles"))
    probe_side = candidates.filter(F.col("root") != F.col("largest")).withColumn(
        "size_class", F.explode(F.sequence(_size_class("least"), _size_class("most")))
    )
    both_sides = build_side.withColumn("visitor", F.lit(False)).unionByName(
        probe_side.withColumn("visitor", F.lit(True))
    )
    is_probe = F.col("visitor")
    grid_sizes = (
        both_sides.groupBy("pool", "size_class")
        .agg(
            _num_blocks(~is_probe).alias("rows"), _num_blocks(is_probe).alias("columns")
        )
        .dropna()
    )
    tiles = (
        look_up(both_sides.drop("load"), grid_sizes, "pool", "size_class")
        .join(members, list(_MEMBER_COLUMNS))
        .withColumn("row", F.explode(_target_blocks(F.col("rows"), is_probe)))
        .withColumn("column", F.explode(_target_blocks(F.col("columns"), ~is_probe)))
        .withColumns({"anchor": F.lit(False), "resident": ~is_probe})
    )
    return _link_within_blocks(tiles, ["size_class", "row", "column"], rule)


def _count_unique_shingles(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Count each text's shingles that occur in no other member, as the ``private`` column."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            shingles = ShingleSets.of(batch["text"], rule.shingle_words)
            unique = np.unique_all(shingles.hashes.view(np.int64))
            first_rows = batch.drop_columns("text").take(
                offsets_to_row_indices(shingles.offsets)[unique.indices]
            )
            first_rows = first_rows.append_column("shingle", pa.array(unique.values))
            yield first_rows.append_column("holders", pa.array(unique.counts))

    key_cols = ("doc_id", "text_hash")
    return (
        members.select(*key_cols, "text")
        .distinct()
        .mapInArrow(
            count_shingles, "doc_id long, text_hash long, shingle long, holders long"
        )
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.min(name).alias(name) for name in key_cols),
        )
        .filter(F.col("holders") == 1)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("private"))
    )


def _link_within_blocks(
    partitioned: DataFrame, block_cols: list[str], rule: SimilarityRule
) -> DataFrame:
    """Cluster each block and return its rows with ``n_shingles`` and their cluster's ``root``."""

    def link_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([("anchor", "descending"), ("doc_id", "ascending")])
        shingles = ShingleSets.of(table["text"].combine_chunks(), rule.shingle_words)
        side_masks = table["visitor"].to_numpy(), table["resident"].to_numpy()
        roots = table["doc_id"].take(cluster_block(shingles, *side_masks, rule.percent))
        with_roots = table.select([*_MEMBER_COLUMNS, "load"]).append_column(
            "root", roots
        )
        return with_roots.append_column("n_shingles", pa.array(shingles.sizes))

    schema = "pool long, doc_id long, text_hash long, load double, root long, n_shingles long"
    projected = partitioned.select(
        *_MEMBER_COLUMNS, *block_cols, "load", "text", "anchor", "visitor", "resident"
    )
    return projected.groupBy("pool", *block_cols).applyInArrow(link_block, schema)


def _join_large(
    df: DataFrame, large_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join a table that grows with the corpus, so the plan is the same at any scale."""
    return look_up(df, large_df.hint("merge"), join_key, how=how)


def _num_blocks(condition: Column | None = None) -> Column:
    """Return the number of blocks a group's rows fill, or null if none matches ``condition``."""
    return F.ceil(
        F.sum(F.col("load") if condition is None else F.when(condition, F.col("load")))
    )


def _target_blocks(num_blocks: Column, replicate: Column) -> Column:
    hashed_block = F.array(F.pmod(F.xxhash64("text_hash"), num_blocks))
    return F.when(replicate, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        hashed_block
    )


def _size_class(size_col: str) -> Column:
    return F.floor(F.log(_SIZE_CLASS_RATIO, F.col(size_col)))
