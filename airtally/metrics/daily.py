"""The four daily metrics: viewing hours, top channels, average duration, and reach with TRP.

TRP here means viewer-minutes, not a percentage. Minutes are summed as integers and divided once,
so equal viewing time gives exactly equal hours and floating-point error cannot affect ranking ties.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    MINUTES_PER_HOUR,
    SECONDS_PER_DAY,
    epoch_day_to_date_col,
    period_index,
)
from airtally.functions.viewing import (
    PUBLISHED_RULES,
    WAREHOUSE_RULES,
    CountingRules,
    earned_minutes,
    has_channel,
    has_mac,
    span_minutes,
)
from airtally.operators.audience import (
    day_openers,
    count_distinct_viewers,
    sum_over_partition,
)
from airtally.operators.spans import split_spans_by_day, build_event_spans
from airtally.sinks.published import (
    AVERAGE_DURATION,
    REACH_AND_TRP,
    TOP_CHANNELS,
    TOTAL_HOURS,
)
from airtally.sources.tables import read_events
from airtally.workspace import resolve_output_folder

TOP_RANKS = 10


def earned_minutes_measure(rules: CountingRules = PUBLISHED_RULES) -> Column:
    """Return the ``earned_minutes`` aggregate expression for day segments."""
    return F.sum(earned_minutes(rules)).alias("earned_minutes")


def audience_measures() -> list[Column]:
    """Return the ``trp``, ``viewers`` and ``day_openers`` aggregates for day segments."""
    trp = F.sum(F.when(has_mac(), span_minutes()).otherwise(0)).alias("trp")
    return [trp, count_distinct_viewers(), day_openers()]


def aggregate_channel_days(segments: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` by channel and date into the small base table for all daily metrics.

    Rows without a channel are kept as a separate group because they count toward daily totals.
    """
    return (
        segments.groupBy("channel", "day")
        .agg(*measures)
        .withColumn("date", epoch_day_to_date_col())
    )


def total_hours(days: DataFrame, rules: CountingRules = PUBLISHED_RULES) -> DataFrame:
    """Compute viewing hours per channel and date.

    ``days`` must be aggregated with :func:`earned_minutes_measure`.
    """
    hours = F.col("earned_minutes") / MINUTES_PER_HOUR
    return days.filter(has_channel(rules)).select(
        "channel", "date", hours.alias("total_viewership_hours")
    )


def rank_channels(hours_df: DataFrame) -> DataFrame:
    """Add each channel's dense ``rank`` by viewing hours within its date."""
    rank_window = Window.partitionBy("date").orderBy(F.desc("total_viewership_hours"))
    return hours_df.withColumn("rank", F.dense_rank().over(rank_window))


def top_channels(hours_df: DataFrame, max_rank: int = TOP_RANKS) -> DataFrame:
    """Return each date's top channels. Ties can produce more than ``max_rank`` rows per date."""
    return rank_channels(hours_df).filter(F.col("rank") <= max_rank)


def average_duration(days: DataFrame) -> DataFrame:
    """Compute the average minutes per viewer for each date.

    ``days`` must be aggregated with :func:`earned_minutes_measure` and ``day_openers``. All minutes
    count, including those in standby or without a channel. Dates without viewers yield null.
    """
    average = F.try_divide(F.sum("earned_minutes"), F.sum("day_openers"))
    return days.groupBy("date").agg(average.alias("average_viewing_duration_minutes"))


def channel_viewers(days: DataFrame) -> DataFrame:
    """Return viewers and TRP per channel and date, along with the date's total viewers."""
    return days.select(
        "channel",
        F.col("date").alias("view_date"),
        F.col("viewers").alias("channel_viewers"),
        sum_over_partition("day_openers", "date").alias("total_viewers"),
        "trp",
    ).filter(has_channel())


def reach_and_trp(days: DataFrame) -> DataFrame:
    """Compute each channel's reach, as a fraction of the date's viewers, and its TRP."""
    reach = F.try_divide("channel_viewers", "total_viewers")
    return channel_viewers(days).select(
        "channel", "view_date", reach.alias("reach"), "trp"
    )


def compute_rounded_reach_and_trp(days: DataFrame) -> DataFrame:
    """Compute reach rounded to two decimals, along with viewer counts and TRP.

    Integer arithmetic rounds half up without floating-point error.
    """
    reach_pct = F.expr(
        "(200 * channel_viewers + total_viewers) div nullif(2 * total_viewers, 0)"
    )
    reach_df = channel_viewers(days).withColumn("reach", reach_pct / 100)
    return reach_df.select(
        "channel", "view_date", "channel_viewers", "total_viewers", "reach", "trp"
    )


def compute_daily_earned_minutes(
    events: DataFrame, rules: CountingRules = PUBLISHED_RULES
) -> DataFrame:
    """Aggregate raw events by channel and day for viewing hours and average duration."""
    segments = split_spans_by_day(build_event_spans(events, "channel", "code"))
    return aggregate_channel_days(
        segments, earned_minutes_measure(rules), day_openers()
    )


def compute_daily_audiences(events: DataFrame) -> DataFrame:
    """Aggregate raw events by channel and day for reach and TRP, which ignore event codes."""
    return aggregate_channel_days(
        split_spans_by_day(build_event_spans(events, "channel")), *audience_measures()
    )


def aggregate_channel_days_from_minutes(
    minutes_df: DataFrame, rules: CountingRules = PUBLISHED_RULES
) -> DataFrame:
    """Aggregate a stored minute-level table by channel and day for all four metrics.

    The table has no gaps, so the duration rule only needs each device's first and last minute.
    Minute rows are aggregated map-side and never shuffled.
    """
    device_window = Window.partitionBy("mac")
    epoch_seconds = F.unix_seconds("datetime")
    day = period_index(epoch_seconds, SECONDS_PER_DAY).alias("day")
    is_first_of_day = has_mac() & (
        F.col("is_first") | (F.col("first") % SECONDS_PER_DAY == 0)
    )
    segments = (
        minutes_df.groupBy(F.col("MAC_ID").alias("mac"), day, "channel", "code")
        .agg(
            F.count("*").alias("filled"),
            F.min(epoch_seconds).alias("first"),
            F.max(epoch_seconds).alias("last"),
        )
        .withColumn("is_first", F.col("first") == F.min("first").over(device_window))
        .withColumn("is_last", F.col("last") == F.max("last").over(device_window))
    )
    return aggregate_channel_days(
        segments,
        F.sum(earned_minutes(rules, F.col("filled"))).alias("earned_minutes"),
        F.sum(F.when(has_mac(), F.col("filled")).otherwise(0)).alias("trp"),
        count_distinct_viewers(),
        F.count_if(is_first_of_day).alias("day_openers"),
    )


def run_total_viewership_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the viewing hours per channel and day."""
    hours_df = total_hours(compute_daily_earned_minutes(read_events(spark, data_dir)))
    return TOTAL_HOURS.publish(hours_df, resolve_output_folder(spark, output_dir))


def run_top_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top ten channels for each day, including ties."""
    top_channels_df = top_channels(
        total_hours(compute_daily_earned_minutes(read_events(spark, data_dir)))
    )
    return TOP_CHANNELS.publish(
        top_channels_df, resolve_output_folder(spark, output_dir)
    )


def run_average_viewing_duration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the average minutes per viewer for each day."""
    averages_df = average_duration(
        compute_daily_earned_minutes(read_events(spark, data_dir))
    )
    return AVERAGE_DURATION.publish(
        averages_df, resolve_output_folder(spark, output_dir)
    )


def run_reach_and_trp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily reach and TRP of each channel."""
    reach_df = reach_and_trp(compute_daily_audiences(read_events(spark, data_dir)))
    return REACH_AND_TRP.publish(reach_df, resolve_output_folder(spark, output_dir))


def run_warehouse_total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewing hours under warehouse rules, excluding empty channels and missing codes."""
    days = compute_daily_earned_minutes(read_events(spark, data_dir), WAREHOUSE_RULES)
    return total_hours(days, WAREHOUSE_RULES)


def run_warehouse_average_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average minutes per viewer under warehouse rules, ignoring minutes without a code."""
    return average_duration(
        compute_daily_earned_minutes(read_events(spark, data_dir), WAREHOUSE_RULES)
    )


def run_warehouse_reach_and_trp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warehouse reach and TRP report, with viewer counts and reach to two decimals."""
    return compute_rounded_reach_and_trp(
        compute_daily_audiences(read_events(spark, data_dir))
    )
