"""Detect outages from audience drops and from no-signal events reported by devices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_minute_to_timestamp
from airtally.functions.viewing import (
    HEARTBEAT_MINUTES,
    NO_SIGNAL,
    has_channel,
    is_standby,
    span_minutes,
)
from airtally.operators.audience_curve import (
    accumulate_audience_deltas,
    compute_audience_deltas,
    compute_trailing_audience,
)
from airtally.operators.spans import explode_minutes, build_viewer_spans
from airtally.sources.tables import read_events
from airtally.workspace import materialize

BASELINE_MINUTES = 10
MIN_BASELINE = 2
# A single device without signal indicates a dish fault rather than a satellite outage.
OUTAGE_MIN_DEVICES = 2


def audience_drop_alerts(
    events: DataFrame,
    baseline_minutes: int = BASELINE_MINUTES,
    min_baseline: int = MIN_BASELINE,
) -> DataFrame:
    """Return the minutes in which a channel's audience is at most half its trailing average."""
    spans = build_viewer_spans(events, "channel")
    ranges = materialize(
        compute_trailing_audience(spans, "channel", minutes=baseline_minutes)
    )
    end_of_data = ranges.filter(F.col("viewers") > 0).agg(F.max("end_minute")).scalar()
    start_minute = F.col("start_minute")
    viewers = F.col("viewers")
    # An audience that is constant for a full baseline window equals its baseline, so stop there.
    candidate_ranges = (
        ranges.filter(has_channel())
        .withColumn(
            "end_minute",
            F.least("end_minute", start_minute + baseline_minutes, end_of_data),
        )
        .filter(start_minute < F.col("end_minute"))
    )
    trailing_sum = F.col("trailing") + F.col("gain") * (F.col("minute") - start_minute)
    return (
        explode_minutes(candidate_ranges)
        .filter(
            trailing_sum
            >= baseline_minutes * F.greatest(2 * viewers, F.lit(min_baseline))
        )
        .select(
            "channel",
            epoch_minute_to_timestamp("minute").alias("datetime"),
            viewers,
            (trailing_sum / baseline_minutes).alias("baseline"),
        )
    )


def detect_satellite_outages(
    events: DataFrame, min_devices: int = OUTAGE_MIN_DEVICES
) -> DataFrame:
    """Find intervals in which at least half of a satellite's active devices have no signal.

    A device is active for one heartbeat interval after a non-standby event, so devices that go
    offline without reporting it neither mask nor extend an outage.
    """
    active_spans = (
        build_viewer_spans(events, "code", "sat")
        .filter(~is_standby() & (F.col("sat") != ""))
        .withColumn(
            "end_minute", F.least("end_minute", F.col("minute") + HEARTBEAT_MINUTES)
        )
    )
    deltas = compute_audience_deltas(
        active_spans, "sat", active=F.lit(1), lost=F.col("code").eqNullSafe(NO_SIGNAL)
    )
    no_signal_count = F.col("lost")
    is_outage = (no_signal_count >= min_devices) & (
        2 * no_signal_count >= F.col("active")
    )
    satellite_window = Window.partitionBy("sat").orderBy("start_minute")
    return (
        accumulate_audience_deltas(deltas, "sat")
        .withColumn("outage", F.count_if(~is_outage).over(satellite_window))
        .filter(is_outage)
        .groupBy("sat", "outage")
        .agg(
            epoch_minute_to_timestamp(F.min("start_minute")).alias("outage_start"),
            F.sum(span_minutes()).alias("outage_minutes"),
            F.max("lost").alias("peak_devices"),
            F.sum(no_signal_count * span_minutes()).alias("lost_viewer_minutes"),
        )
        .drop("outage")
    )


def run_audience_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minutes in which a channel suddenly loses at least half its audience."""
    return audience_drop_alerts(read_events(spark, data_dir))


def run_satellite_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each satellite's outages and the viewer minutes lost."""
    return detect_satellite_outages(read_events(spark, data_dir))
