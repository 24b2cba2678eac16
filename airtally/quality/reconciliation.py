"""Reconciliation reports that explain discrepancies between the daily metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import MINUTES_PER_HOUR, epoch_day_to_date_col
from airtally.functions.viewing import (
    HEARTBEAT_MINUTES,
    earned_minutes,
    has_channel,
    has_mac,
    is_standby,
    is_first_span_of_day,
    span_minutes,
)
from airtally.operators.spans import split_spans_by_day, build_event_spans
from airtally.sources.tables import read_events


def reconcile_daily_minutes(events: DataFrame) -> DataFrame:
    """Sum daily minutes by the categories that hours, average duration and TRP treat differently."""

    def sum_minutes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, span_minutes()).otherwise(0))

    return (
        split_spans_by_day(build_event_spans(events, "channel", "code"))
        .groupBy(epoch_day_to_date_col().alias("date"))
        .agg(
            F.count_if(is_first_span_of_day()).alias("total_viewers"),
            F.sum(span_minutes()).alias("filled_minutes"),
            F.sum(earned_minutes()).alias("earned_minutes"),
            sum_minutes_if(~has_channel()).alias("null_channel_minutes"),
            sum_minutes_if(F.col("channel") == "").alias("empty_channel_minutes"),
            sum_minutes_if(is_standby() & has_channel()).alias(
                "standby_channel_minutes"
            ),
            sum_minutes_if(F.col("code").isNull()).alias("null_code_minutes"),
            sum_minutes_if(~has_mac()).alias("null_mac_minutes"),
        )
    )


def compute_fill_limited_hours(
    events: DataFrame, max_fill_minutes: int = HEARTBEAT_MINUTES
) -> DataFrame:
    """Compare forward-filled hours per channel and date with the fill capped at ``max_fill_minutes``."""
    fresh_end = F.least("end_minute", F.col("minute") + max_fill_minutes)
    fresh_minutes = F.sum(F.greatest(fresh_end - F.col("start_minute"), F.lit(0)))
    filled_minutes = F.sum(span_minutes())
    return (
        split_spans_by_day(build_event_spans(events, "channel").filter(has_channel()))
        .groupBy("channel", epoch_day_to_date_col().alias("date"))
        .agg(
            (filled_minutes / MINUTES_PER_HOUR).alias("filled_hours"),
            (fresh_minutes / MINUTES_PER_HOUR).alias("fresh_hours"),
            ((filled_minutes - fresh_minutes) / filled_minutes).alias("stale_share"),
        )
    )


def run_reconcile_daily_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the daily discrepancies between hours, average duration and TRP."""
    return reconcile_daily_minutes(read_events(spark, data_dir))


def run_fill_limited_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each channel's viewing is forward-filled across long event gaps."""
    return compute_fill_limited_hours(read_events(spark, data_dir))
