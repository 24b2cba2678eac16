"""Exact global row numbers and quantiles for data that is too large to sort in one task."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.expressions import array_literal, row_index_in_partition
from airtally.operators.joins import null_safe_join
from airtally.workspace import materialize

# Number of most significant bits that determine a value's histogram bucket.
_BUCKET_DIGITS = 12


def with_position(df: DataFrame, *order: Column | str) -> tuple[DataFrame, int]:
    """Add a 1-based global ``position`` under the total order ``order``; also return the row count.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected to the driver, to compute each partition's offset.
    """
    position_cols = {
        "partition": F.spark_partition_id(),
        "position": row_index_in_partition() + 1,
    }
    numbered = materialize(df.orderBy(*order).withColumns(position_cols))
    partition_sizes = dict(numbered.groupBy("partition").count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(itertools.accumulate(ordered_sizes, initial=0))
    position = F.get(array_literal(offsets, "long"), "partition") + F.col("position")
    return numbered.withColumn("position", position).drop("partition"), offsets[-1]


def ntile_from_position(position: Column, num_rows: int, num_groups: int) -> Column:
    """Compute ``ntile`` from a row position. Group sizes differ by at most one, larger first."""
    group_size, num_larger_groups = divmod(num_rows, num_groups)
    rows_in_larger_groups = num_larger_groups * (group_size + 1)
    return (
        F.when(position <= rows_in_larger_groups, F.ceil(position / (group_size + 1)))
        .otherwise(
            num_larger_groups
            + F.ceil((position - rows_in_larger_groups) / max(group_size, 1))
        )
        .cast("int")
    )


def compute_exact_percentiles(
    value_counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per ``keys``, one column per entry of ``percentiles``.

    ``value_counts`` holds the ``count`` of each distinct ``value``, a non-negative integer. A
    logarithmic histogram locates the bucket containing each rank, and only that bucket is sorted.
    """
    truncated_bits = F.greatest(F.length(F.bin("value")) - _BUCKET_DIGITS, F.lit(0))
    bucket_width = F.pow(2, truncated_bits).cast("long")
    bucketed = value_counts.withColumn(
        "bucket", F.col("value") - F.col("value") % bucket_width
    )

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "total": F.sum("size").over(group_window),
                "below": F.sum("size").over(group_window.orderBy("bucket"))
                - F.col("size"),
            }
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank_in_bucket", F.expr("(total * percent + 99) div 100 - below"))
        .filter(F.col("rank_in_bucket").between(1, F.col("size")))
        .select(*keys, "bucket", "percent", "rank_in_bucket")
    )
    bucket_window = Window.partitionBy(*keys, "percent").orderBy("value")
    return (
        null_safe_join(bucketed, target_buckets, [*keys, "bucket"])
        .withColumn("reached", F.sum("count").over(bucket_window))
        .filter(F.col("reached") >= F.col("rank_in_bucket"))
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("percent") == percentile, F.col("value"))).alias(
                    name
                )
                for name, percentile in percentiles.items()
            )
        )
    )
