"""Equi-joins that handle skewed and null join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def look_up(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with a lookup table that is usually small.

    The broadcast hint is omitted on purpose: Spark broadcasts ``lookup_df`` while it is under the
    session's threshold. Above that, it shuffles both sides and splits the skewed partitions. This
    skew join optimization only applies if both sides come directly from the join's own shuffle, so
    ``lookup_df`` is rebalanced to stop Spark from reusing an upstream aggregate's partitioning.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on null-safe equality of ``keys`` and any ``extra_condition``, keeping the left keys."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    if extra_condition is not None:
        conditions.append(extra_condition)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
