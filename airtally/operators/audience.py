"""Span aggregations shared by the audience metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.viewing import is_first_span_of_day, span_minutes


def viewer_minutes() -> Column:
    """Return the ``viewer_minutes`` aggregate: the total duration of a group's spans."""
    return F.sum(span_minutes()).alias("viewer_minutes")


def count_distinct_viewers() -> Column:
    """Return the ``viewers`` aggregate: the exact distinct count of known devices in a group."""
    return F.count_distinct("mac").alias("viewers")


def day_openers() -> Column:
    """Return the ``day_openers`` aggregate: the count of spans that are a device's first that day.

    Summing it over all groups of a day gives that day's distinct viewer count.
    """
    return F.count_if(is_first_span_of_day()).alias("day_openers")


def sum_over_partition(column: str, *keys: Column | str) -> Column:
    """Sum ``column`` over a window partitioned by ``keys``. Intended for pre-aggregated rows."""
    return F.sum(column).over(Window.partitionBy(*keys))


def share_of_partition(column: str, *keys: Column | str) -> Column:
    """Return ``column`` as a fraction of :func:`sum_over_partition`."""
    return F.col(column) / sum_over_partition(column, *keys)


def argmax(label_col: str, value_col: str) -> Column:
    """Aggregate to the ``label_col`` with the highest ``value_col``; ties take the lowest label."""
    return F.min(F.struct(-F.col(value_col), label_col))[label_col]


def aggregate_audience_by_channel(spans: DataFrame, *keys: str) -> DataFrame:
    """Compute ``viewer_minutes``, ``viewers`` and ``day_openers`` per ``keys`` and channel.

    Within ``keys``, a device counts as a viewer for only one of its channels. All three metrics
    are therefore additive across channels, which avoids a second distinct count and its shuffle.
    """
    device_window = Window.partitionBy("mac", *keys).orderBy("channel")
    return (
        spans.groupBy("mac", *keys, "channel")
        .agg(viewer_minutes(), day_openers())
        .withColumn("counts_device", F.row_number().over(device_window) == 1)
        .groupBy(*keys, "channel")
        .agg(
            F.sum("viewer_minutes").alias("viewer_minutes"),
            F.count_if("counts_device").alias("viewers"),
            F.sum("day_openers").alias("day_openers"),
        )
    )
