"""Per-device metrics: viewing time, channel preferences and viewing sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    MINUTES_PER_DAY,
    epoch_day_to_date_col,
    epoch_minute_to_timestamp,
    period_index,
)
from airtally.functions.viewing import (
    earned_minutes,
    has_channel,
    is_standby,
    span_minutes,
)
from airtally.operators.audience import share_of_partition, viewer_minutes
from airtally.operators.ordering import ntile_from_position, with_position
from airtally.operators.spans import (
    device_timeline_window,
    split_spans_by_day,
    build_event_spans,
    build_viewer_spans,
)
from airtally.sources.tables import read_events
from airtally.workspace import materialize

TOP_DEVICES = 10
QUINTILES = 5


def compute_device_daily_minutes(events: DataFrame) -> DataFrame:
    """Sum credited minutes per device and date, including standby and time without a channel."""
    return (
        split_spans_by_day(build_event_spans(events, "code"))
        .groupBy(F.col("mac").alias("MAC_ID"), epoch_day_to_date_col().alias("date"))
        .agg(F.sum(earned_minutes()).cast("double").alias("total_viewing_minutes"))
    )


def get_top_devices(events: DataFrame, top_n: int = TOP_DEVICES) -> DataFrame:
    """Return the ``top_n`` devices by average credited minutes per day of their timeline."""
    day = period_index("minute", MINUTES_PER_DAY)
    avg_daily_minutes = F.sum(earned_minutes()) / (F.max(day) - F.min(day) + 1)
    sort_order = [F.desc("average_viewing_duration_minutes"), F.asc("MAC_ID")]
    return (
        build_viewer_spans(events, "code")
        .groupBy(F.col("mac").alias("MAC_ID"))
        .agg(avg_daily_minutes.alias("average_viewing_duration_minutes"))
        .orderBy(sort_order)
        .limit(top_n)
        .withColumn("position", F.row_number().over(Window.orderBy(sort_order)))
    )


def compute_device_statistics(events: DataFrame) -> DataFrame:
    """Compute summary statistics for each device.

    These cover its first and last event, standby and viewing time, distinct channel and program
    counts, and most watched channel.
    """
    watched_program_id = F.when(has_channel(), F.col("program_id"))
    program_window = Window.partitionBy("mac", "program_id").orderBy("minute")
    is_new_program = F.col("program_id").isNotNull() & (
        F.row_number().over(program_window) == 1
    )
    channel_rank_window = Window.partitionBy("mac").orderBy(
        F.desc("channel_minutes"), "channel"
    )
    return (
        build_viewer_spans(events, "channel", "program_id", "code")
        .withColumn("program_id", watched_program_id)
        .withColumn("is_new_program", is_new_program)
        .groupBy("mac", "channel")
        .agg(
            F.min("minute").alias("first"),
            F.max("minute").alias("last"),
            F.sum(F.when(is_standby(), span_minutes()).otherwise(0)).alias(
                "standby_minutes"
            ),
            F.sum(F.when(has_channel(), span_minutes()).otherwise(0)).alias(
                "channel_minutes"
            ),
            F.count_if("is_new_program").alias("programs"),
        )
        .withColumn("favourite_channel", F.first("channel").over(channel_rank_window))
        .groupBy("mac")
        .agg(
            epoch_minute_to_timestamp(F.min("first")).alias("first_minute"),
            epoch_minute_to_timestamp(F.max("last")).alias("last_minute"),
            F.sum("standby_minutes").alias("standby_minutes"),
            F.sum("channel_minutes").alias("channel_minutes"),
            F.count("channel").alias("channels"),
            F.sum("programs").alias("programs"),
            F.max("favourite_channel").alias("favourite_channel"),
            F.try_divide(F.max("channel_minutes"), F.sum("channel_minutes")).alias(
                "favourite_share"
            ),
        )
    )


def compute_viewer_quintiles(events: DataFrame) -> DataFrame:
    """Break down each channel's viewing by device quintile, from heavy to light viewers."""
    device_channel_minutes = materialize(
        build_viewer_spans(events, "channel")
        .filter(has_channel())
        .groupBy("mac", "channel")
        .agg(viewer_minutes())
    )
    device_totals = device_channel_minutes.groupBy("mac").agg(
        F.sum("viewer_minutes").alias("total")
    )
    ranked, device_count = with_position(device_totals, F.desc("total"), "mac")
    quintile = ntile_from_position(F.col("position"), device_count, QUINTILES)
    return (
        device_channel_minutes.join(
            ranked.select("mac", quintile.alias("quintile")), "mac"
        )
        .groupBy("channel", "quintile")
        .agg(
            F.sum("viewer_minutes").alias("viewer_minutes"),
            F.count("*").alias("viewers"),
        )
        .withColumn("share", share_of_partition("viewer_minutes", "channel"))
    )


def build_viewing_sessions(events: DataFrame) -> DataFrame:
    """Sessionize each device's timeline into contiguous runs of non-standby spans."""
    return (
        build_viewer_spans(events, "channel", "code")
        .withColumn("sitting", F.count_if(is_standby()).over(device_timeline_window()))
        .filter(~is_standby())
        .groupBy("mac", "sitting")
        .agg(
            epoch_minute_to_timestamp(F.min("minute")).alias("session_start"),
            F.sum(span_minutes()).alias("session_minutes"),
            F.count_distinct("channel").alias("channels"),
            F.min_by("channel", "minute").alias("first_channel"),
            F.max_by("channel", "minute").alias("last_channel"),
            (~F.bool_or("is_last")).alias("ended_by_standby"),
        )
        .drop("sitting")
    )


def run_device_daily_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewing minutes per device and day."""
    return compute_device_daily_minutes(read_events(spark, data_dir))


def run_report_top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices by average daily viewing time."""
    return get_top_devices(read_events(spark, data_dir))


def run_device_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's active period, viewing time, channels and programs."""
    return compute_device_statistics(read_events(spark, data_dir))


def run_viewer_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each channel's viewing by device quintile, from heavy to light viewers."""
    return compute_viewer_quintiles(read_events(spark, data_dir))


def run_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's viewing sessions, delimited by standby events."""
    return build_viewing_sessions(read_events(spark, data_dir))
