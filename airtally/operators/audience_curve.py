"""Per-minute audience counts, computed without exploding to one row per device and minute.

Each span emits a delta of +1 at its start and -1 at its end. The deltas are partially aggregated
before the shuffle, and their cumulative sum is the audience. After that first aggregation, the
cost depends on the number of channels and minutes rather than the number of devices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.viewing import span_minutes


def compute_audience_deltas(
    spans: DataFrame, *keys: str, **weights: Column
) -> DataFrame:
    """Compute the net change in each named span weight per ``keys`` and ``minute``."""
    start_delta, end_delta = (
        F.struct(
            F.col(boundary_col).alias("minute"), F.lit(direction).alias("direction")
        )
        for boundary_col, direction in (("start_minute", 1), ("end_minute", -1))
    )
    weight_cols = [weight.cast("long").alias(name) for name, weight in weights.items()]
    return (
        spans.select(*keys, *weight_cols, F.inline(F.array(start_delta, end_delta)))
        .groupBy(*keys, "minute")
        .agg(*(F.sum(F.col(name) * F.col("direction")).alias(name) for name in weights))
    )


def accumulate_audience_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Accumulate deltas into ranges from ``start_minute`` to ``end_minute`` with constant weights.

    Ranges in which all weights are zero are included if they lie between two deltas.
    """
    weight_cols = [name for name in deltas.columns if name not in (*keys, "minute")]
    time_window = Window.partitionBy(*keys).orderBy("minute")
    return deltas.select(
        *keys,
        F.col("minute").alias("start_minute"),
        F.lead("minute").over(time_window).alias("end_minute"),
        *(F.sum(name).over(time_window).alias(name) for name in weight_cols),
    ).filter(F.col("end_minute").isNotNull())


def build_audience_curve(spans: DataFrame, *keys: str) -> DataFrame:
    """Return minute ranges with a constant, positive number of ``viewers`` per ``keys``."""
    return accumulate_audience_deltas(
        _compute_viewer_deltas(spans, *keys), *keys
    ).filter(F.col("viewers") > 0)


def compute_trailing_audience(spans: DataFrame, *keys: str, minutes: int) -> DataFrame:
    """Return ranges of constant ``viewers`` with the rolling sum over the preceding ``minutes``.

    ``trailing`` is the rolling sum at the start of a range. ``gain`` is its change per minute
    within the range: the audience entering the sliding window minus the audience leaving it.
    """

    def make_delta(minute: Column, viewers: Column, gain: Column) -> Column:
        return F.struct(
            minute.alias("minute"), viewers.alias("viewers"), gain.alias("gain")
        )

    minute, delta = F.col("minute"), F.col("viewers")
    entry_delta = make_delta(minute, delta, delta)
    exit_delta = make_delta(minute + minutes, F.lit(0), -delta)
    deltas = (
        _compute_viewer_deltas(spans, *keys)
        .repartition(*keys)
        .select(*keys, F.inline(F.array(entry_delta, exit_delta)))
        .groupBy(*keys, "minute")
        .agg(F.sum("viewers").alias("viewers"), F.sum("gain").alias("gain"))
    )
    range_gain = F.col("gain") * span_minutes()
    time_window = Window.partitionBy(*keys).orderBy("start_minute")
    return accumulate_audience_deltas(deltas, *keys).withColumn(
        "trailing", F.sum(range_gain).over(time_window) - range_gain
    )


def _compute_viewer_deltas(spans: DataFrame, *keys: str) -> DataFrame:
    return compute_audience_deltas(spans, *keys, viewers=F.lit(1)).filter(
        F.col("viewers") != 0
    )
