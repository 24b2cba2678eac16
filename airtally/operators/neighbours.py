"""Skew-resistant ``lag`` and ``lead`` that avoid shuffling all of a device's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import SECONDS_PER_HOUR, period_index
from airtally.operators.events import get_device_period_keys

BLOCK_SECONDS = 6 * SECONDS_PER_HOUR


def with_previous(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str] = ("second",),
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the device's previous row, or null if none.

    ``order`` must begin with ``second`` and be unique within a device.
    """
    return _with_neighbour(
        df, "previous", columns, [F.asc(c) for c in order], block_seconds
    )


def with_following(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str] = ("second",),
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Like :func:`with_previous`, but add a ``following`` struct from the device's next row."""
    return _with_neighbour(
        df, "following", columns, [F.desc(c) for c in order], block_seconds
    )


def _with_neighbour(
    df: DataFrame,
    output_col: str,
    columns: Sequence[str],
    order: list[Column],
    block_seconds: int,
) -> DataFrame:
    """Apply ``lag`` within each time block, then across blocks using their first and last rows."""
    block_window = Window.partitionBy(get_device_period_keys("block")).orderBy(*order)
    device_window = Window.partitionBy("mac").orderBy(*order)
    neighbour = F.lag(F.struct(*columns))
    is_first_in_block = F.col(output_col).isNull()

    lagged = df.withColumn("block", period_index("second", block_seconds)).withColumns(
        {
            output_col: neighbour.over(block_window),
            "closes_block": F.lead("second").over(block_window).isNull(),
        }
    )
    first_rows = (
        lagged.filter(is_first_in_block | F.col("closes_block"))
        .withColumn("across", neighbour.over(device_window))
        .filter(is_first_in_block)
        .select(*df.columns, F.col("across").alias(output_col))
    )
    return (
        lagged.filter(~is_first_in_block)
        .select(*df.columns, output_col)
        .unionByName(first_rows)
    )
