"""Discount unattended viewing, where a device is on but nobody is watching.

Key presses only occur when a viewer is present. The key press rate after a given idle time,
relative to the rate shortly after a press, therefore estimates the share of devices that still
have a viewer. This attention curve is learned from the event feed and needs no labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import MINUTES_PER_HOUR, epoch_day_to_date_col
from airtally.functions.expressions import array_literal
from airtally.functions.viewing import (
    CHANNEL_CHANGE,
    STANDBY,
    VOLUME,
    WAKE,
    has_channel,
    is_standby,
)
from airtally.operators.events import (
    get_device_period_keys,
    latest_event,
    filter_viewer_events,
    with_minute,
)
from airtally.operators.spans import (
    device_timeline_window,
    split_spans_by_day,
    build_spans_from_minute_events,
)
from airtally.sinks.parquet import store_table
from airtally.sources.tables import read_events
from airtally.workspace import materialize, resolve_output_folder

# Lower bound of each idle band, in minutes since the last key press.
IDLE_BAND_EDGES = (0, 5, 30, 45, 60, 75, 90, 120, 150, 180, 240, 360, 720)
# Reference band: channel surfing has ended and the viewer is assumed to still be present.
BASELINE_BAND = 1
_CURVE_TYPE = (
    "struct<band: int, idle_from: int, minutes: long, presses: long, attention: double>"
)


def aggregate_idle_minutes(events: DataFrame) -> DataFrame:
    """Sum gap-filled ``minutes`` and span-ending ``presses`` per channel, day and idle ``band``.

    Standby rows that still have a channel get a null band. A wake event resets the idle time but
    does not count as a press, since it is no evidence that a viewer was present before it.
    """
    code = F.col("code")
    latest_events = (
        with_minute(filter_viewer_events(events))
        .groupBy(get_device_period_keys("minute"))
        .agg(
            latest_event("channel", "code").alias("winner"),
            F.bool_or(code.isin(CHANNEL_CHANGE, VOLUME, STANDBY)).alias("pressed"),
            F.bool_or(code == WAKE).alias("woke"),
        )
        .select("mac", "minute", "winner.channel", "winner.code", "pressed", "woke")
    )
    has_press = F.col("pressed")
    has_wake = F.col("woke")
    interaction_minute = F.when(
        has_press | has_wake | F.col("is_first"), F.col("minute")
    )
    next_is_press = F.lead(has_press & ~has_wake).over(device_timeline_window())
    spans = build_spans_from_minute_events(latest_events).withColumns(
        {
            "last_touch": F.max(interaction_minute).over(device_timeline_window()),
            "press_minute": F.when(next_is_press, F.col("end_minute")),
        }
    )

    idle_start = F.col("last_touch")
    band = F.col("band")
    band_edges = array_literal(IDLE_BAND_EDGES, "long")
    overlap_start = F.greatest("start_minute", idle_start + F.get(band_edges, band))
    overlap_end = F.least("end_minute", idle_start + F.get(band_edges, band + 1))
    bands = F.sequence(
        _assign_idle_band(F.col("start_minute") - idle_start),
        _assign_idle_band(F.col("end_minute") - 1 - idle_start),
    )
    return (
        split_spans_by_day(spans.filter(has_channel()))
        .withColumn("band", F.explode(bands))
        .groupBy("channel", "day", F.when(~is_standby(), band).alias("band"))
        .agg(
            F.sum(overlap_end - overlap_start).alias("minutes"),
            F.count_if(overlap_end == F.col("press_minute")).alias("presses"),
        )
    )


def _assign_idle_band(idle_minutes: Column) -> Column:
    return sum((idle_minutes >= edge).cast("int") for edge in IDLE_BAND_EDGES[1:])


def attention_curve(idle_stats: DataFrame) -> DataFrame:
    """Estimate the share of devices with a viewer per idle band, as a non-increasing curve."""
    totals = (
        idle_stats.groupBy("band").agg(F.sum("minutes"), F.sum("presses")).collect()
    )
    totals_by_band = {band: (minutes, presses) for band, minutes, presses in totals}
    baseline_minutes, baseline_presses = totals_by_band.get(BASELINE_BAND, (1, 0))
    curve, attention = [], 1.0
    for band, idle_from in enumerate(IDLE_BAND_EDGES):
        minutes, presses = totals_by_band.get(band, (0, 0))
        if band > BASELINE_BAND:
            # Smooth sparse bands with one pseudo-count at the previous band's attention level.
            expected_presses = minutes * baseline_presses / baseline_minutes
            attention = min(attention, (presses + attention) / (expected_presses + 1))
        curve.append(
            {
                "band": band,
                "idle_from": idle_from,
                "minutes": minutes,
                "presses": presses,
                "attention": attention,
            }
        )
    single_row_df = idle_stats.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(F.inline(array_literal(curve, _CURVE_TYPE)))


def attended_hours(idle_stats: DataFrame, curve: DataFrame) -> DataFrame:
    """Compute gap-filled and attention-weighted viewing hours per channel and date."""
    filled_minutes = F.sum("minutes")
    attended_minutes = F.sum(F.col("minutes") * F.zeroifnull("attention"))
    return (
        idle_stats.join(curve.select("band", "attention"), "band", "left")
        .groupBy("channel", epoch_day_to_date_col().alias("date"))
        .agg(
            (filled_minutes / MINUTES_PER_HOUR).alias("filled_hours"),
            (attended_minutes / MINUTES_PER_HOUR).alias("attended_hours"),
            (1 - attended_minutes / filled_minutes).alias("unattended_share"),
        )
    )


def run_unattended_viewing_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store the attention curve, then discount unattended minutes from daily hours."""
    idle_stats = materialize(aggregate_idle_minutes(read_events(spark, data_dir)))
    path = f"{resolve_output_folder(spark, output_dir)}/attention_curve"
    return attended_hours(idle_stats, store_table(attention_curve(idle_stats), path))
