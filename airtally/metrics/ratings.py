"""Intraday channel metrics: minute ratings, quarter-hour ratings and peak audience."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    epoch_day_to_date_col,
    epoch_minute_to_timestamp,
    period_index,
)
from airtally.functions.viewing import has_channel, has_mac, span_minutes
from airtally.operators.audience import (
    day_openers,
    argmax,
    share_of_partition,
    sum_over_partition,
    viewer_minutes,
)
from airtally.operators.audience_curve import (
    accumulate_audience_deltas,
    compute_audience_deltas,
    compute_trailing_audience,
)
from airtally.operators.spans import (
    split_spans_by_period,
    split_spans_by_day,
    explode_minutes,
    build_event_spans,
    build_viewer_spans,
)
from airtally.sources.tables import read_events

QUARTER_MINUTES = 15


def minute_ratings(events: DataFrame) -> DataFrame:
    """Count viewers per channel, including the null channel, for each minute covered by a span.

    A minute covered only by events without a MAC address is reported with zero viewers.
    """
    segments = split_spans_by_day(build_event_spans(events, "channel"))
    deltas = compute_audience_deltas(
        segments, "day", "channel", timelines=F.lit(1), viewers=has_mac()
    )
    active_ranges = accumulate_audience_deltas(deltas, "day", "channel").filter(
        F.col("timelines") > 0
    )
    return explode_minutes(active_ranges).select(
        "channel",
        epoch_day_to_date_col().alias("view_date"),
        epoch_minute_to_timestamp("minute").alias("datetime"),
        F.col("viewers").alias("unique_viewers_per_minute"),
    )


def quarter_hour_ratings(events: DataFrame) -> DataFrame:
    """Compute viewers, average audience, rating and share per channel and quarter hour.

    Rating is the average audience divided by all viewers on that date. Share is the channel's
    fraction of the viewer-minutes on all channels in that quarter hour.
    """
    # Segments without a channel only count towards daily viewers, so keep just their first minute.
    end_minute = F.when(has_channel(), F.col("end_minute")).otherwise(
        F.col("start_minute") + 1
    )
    # A device that returns to a channel within the same quarter hour is counted only once.
    prev_end_minute = F.lag("end_minute").over(
        Window.partitionBy("mac", "channel").orderBy("minute")
    )
    is_repeat_visit = F.col("quarter").eqNullSafe(
        period_index(F.col("left_at") - 1, QUARTER_MINUTES)
    )
    spans = build_viewer_spans(events, "channel").withColumn("left_at", prev_end_minute)
    segments = split_spans_by_day(spans).withColumn("end_minute", end_minute)
    average_audience = F.col("viewer_minutes") / QUARTER_MINUTES
    return (
        split_spans_by_period(segments, "quarter", QUARTER_MINUTES)
        .groupBy("day", "quarter", "channel")
        .agg(
            viewer_minutes(),
            F.count_if(~is_repeat_visit).alias("viewers"),
            day_openers(),
        )
        .withColumn("day_viewers", sum_over_partition("day_openers", "day"))
        .filter(has_channel())
        .select(
            "channel",
            epoch_minute_to_timestamp(F.col("quarter") * QUARTER_MINUTES).alias(
                "quarter_start"
            ),
            "viewers",
            average_audience.alias("average_audience"),
            (average_audience / F.col("day_viewers")).alias("rating"),
            share_of_partition("viewer_minutes", "day", "quarter").alias("share"),
        )
    )


def peak_audience(events: DataFrame) -> DataFrame:
    """Find the peak minute and 60-minute window per channel and date; ties go to the earliest."""
    segments = split_spans_by_day(
        build_viewer_spans(events, "channel").filter(has_channel())
    )
    # The rolling sum is linear within a range, so the peak hour ends at a range boundary.
    ranges = compute_trailing_audience(
        segments, "day", "channel", minutes=MINUTES_PER_HOUR
    ).withColumn("hour_minutes", F.col("trailing") + F.col("gain") * span_minutes())
    peak_hour_start = argmax("end_minute", "hour_minutes") - MINUTES_PER_HOUR
    return (
        ranges.groupBy("day", "channel")
        .agg(
            F.max("viewers").alias("peak_viewers"),
            argmax("start_minute", "viewers").alias("peak"),
            (F.max("hour_minutes") / MINUTES_PER_HOUR).alias("best_hour_audience"),
            F.greatest(peak_hour_start, F.col("day") * MINUTES_PER_DAY).alias(
                "best_start"
            ),
        )
        .select(
            "channel",
            epoch_day_to_date_col().alias("date"),
            "peak_viewers",
            epoch_minute_to_timestamp("peak").alias("peak_minute"),
            "best_hour_audience",
            epoch_minute_to_timestamp("best_start").alias("best_hour_start"),
        )
    )


def run_minute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience per channel and minute."""
    return minute_ratings(read_events(spark, data_dir))


def run_quarter_hour_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average audience, rating and share per channel and quarter hour."""
    return quarter_hour_ratings(read_events(spark, data_dir))


def run_peak_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's peak minute and peak hour for every day."""
    return peak_audience(read_events(spark, data_dir))
