"""Reach metrics: unduplicated audiences across multiple days."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    MINUTES_PER_DAY,
    epoch_day_to_date_col,
    period_index,
)
from airtally.functions.viewing import has_channel, span_minutes
from airtally.operators.audience import count_distinct_viewers, viewer_minutes
from airtally.operators.spans import (
    merge_adjacent_channel_spans,
    split_spans_by_day,
    build_viewer_spans,
)
from airtally.sources.tables import read_events
from airtally.workspace import materialize

EFFECTIVE_MINUTES = 3
# Bit set in a cube row's level (its grouping ID) when the row is aggregated over that dimension.
CUBE_GROUPING_BITS = {"channel": 4, "sat": 2, "date": 1}


def cumulative_reach(events: DataFrame) -> DataFrame:
    """Compute daily new and cumulative viewers per channel.

    Each channel gets a row for every date from its first viewer to the end of the data.
    """
    day = period_index("minute", MINUTES_PER_DAY)
    daily_new_viewers = materialize(
        build_viewer_spans(events, "channel")
        .groupBy("mac", "channel")
        .agg(
            F.min(day).alias("day"),
            F.max(day).alias("last_day"),
            _count_timeline_starts(),
        )
        .groupBy("channel", "day")
        .agg(
            F.count("*").alias("arrived"),
            F.max("last_day").alias("last_day"),
            F.sum("begun").alias("begun"),
        )
    )
    last_day = daily_new_viewers.agg(F.max("last_day")).scalar()
    total_viewers = daily_new_viewers.agg(F.sum("begun")).scalar()
    cumulative_window = Window.partitionBy("channel").orderBy("day")
    return (
        daily_new_viewers.filter(has_channel())
        .withColumns(
            {
                "cumulative_viewers": F.sum("arrived").over(cumulative_window),
                "holds_through": F.coalesce(
                    F.lead("day").over(cumulative_window) - 1, last_day
                ),
            }
        )
        .withColumn("shown_day", F.explode(F.sequence("day", "holds_through")))
        .select(
            "channel",
            epoch_day_to_date_col("shown_day").alias("date"),
            F.when(F.col("shown_day") == F.col("day"), F.col("arrived"))
            .otherwise(0)
            .alias("new_viewers"),
            "cumulative_viewers",
            (F.col("cumulative_viewers") / total_viewers).alias("cumulative_reach"),
        )
    )


def compute_reach_by_frequency(
    events: DataFrame, min_minutes: int = EFFECTIVE_MINUTES
) -> DataFrame:
    """Count each channel's viewers by frequency.

    Frequency is the number of dates on which a device watched the channel for at least
    ``min_minutes`` consecutive minutes.
    """
    qualifying_day = F.when(
        has_channel() & (span_minutes() >= min_minutes), F.col("day")
    )
    frequency_counts = materialize(
        split_spans_by_day(
            merge_adjacent_channel_spans(build_viewer_spans(events, "channel"))
        )
        .groupBy("mac", "channel")
        .agg(
            F.count_distinct(qualifying_day).cast("int").alias("frequency"),
            _count_timeline_starts(),
        )
        .groupBy("channel", "frequency")
        .agg(F.count("*").alias("viewers"), F.sum("begun").alias("begun"))
    )
    total_viewers = frequency_counts.agg(F.sum("begun")).scalar()
    cumulative_viewers = F.sum("viewers").over(
        Window.partitionBy("channel").orderBy(F.desc("frequency"))
    )
    return (
        frequency_counts.filter(F.col("frequency") > 0)
        .select(
            "channel",
            "frequency",
            "viewers",
            cumulative_viewers.alias("viewers_at_least"),
        )
        .withColumn("effective_reach", F.col("viewers_at_least") / total_viewers)
    )


def channel_daily_turnover(events: DataFrame) -> DataFrame:
    """Count retained, churned, first-time and returning viewers per channel and date."""
    visit_window = Window.partitionBy("mac", "channel").orderBy("day")
    day = F.col("day")
    prev_day = F.lag("day").over(visit_window)
    next_day = F.lead("day").over(visit_window)
    visit_status = F.when(prev_day.isNull(), "first_time").when(
        prev_day == day - 1, "kept"
    )
    churn_status = F.when(~next_day.eqNullSafe(day + 1), "lost")
    statuses = ("kept", "lost", "first_time", "returned")
    turnover = materialize(
        split_spans_by_day(build_viewer_spans(events, "channel"))
        .select("mac", "channel", "day")
        .distinct()
        .withColumn("moves", F.array(visit_status.otherwise("returned"), churn_status))
        .select("channel", "day", F.posexplode("moves").alias("days_later", "move"))
        .filter(F.col("move").isNotNull())
        .groupBy(
            "channel", epoch_day_to_date_col(day + F.col("days_later")).alias("date")
        )
        .agg(
            *(F.count_if(F.col("move") == status).alias(status) for status in statuses)
        )
    )
    # Exclude the day after the data ends, when every viewer would appear to have churned.
    cutoff_date = turnover.agg(F.max("date")).scalar()
    return turnover.filter(has_channel() & (F.col("date") < cutoff_date))


def build_audience_cube(events: DataFrame) -> DataFrame:
    """Compute viewer-minutes and exact viewers for all grouping sets of channel, satellite and date.

    The grouping sets are generated with ``explode`` because ``cube`` loses the partitioning by
    device and would shuffle all eight copies of each row for the distinct count.
    """
    dimensions = [
        F.when(F.col("level").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in CUBE_GROUPING_BITS.items()
    ]
    return (
        split_spans_by_day(
            build_viewer_spans(events, "channel", "sat").filter(has_channel())
        )
        .groupBy("mac", "channel", "sat", epoch_day_to_date_col().alias("date"))
        .agg(viewer_minutes())
        .withColumn(
            "level",
            F.explode(F.sequence(F.lit(0), F.lit(sum(CUBE_GROUPING_BITS.values())))),
        )
        .select("level", *dimensions, "mac", "viewer_minutes")
        .groupBy("level", *CUBE_GROUPING_BITS)
        .agg(F.sum("viewer_minutes").alias("viewer_minutes"), count_distinct_viewers())
    )


def _count_timeline_starts() -> Column:
    """Count each device's first span as ``begun``; the sum over all groups is the device count."""
    return F.count_if("is_first").alias("begun")


def run_cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's cumulative reach by day."""
    return cumulative_reach(read_events(spark, data_dir))


def run_reach_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's effective reach by number of viewing days."""
    return compute_reach_by_frequency(read_events(spark, data_dir))


def run_channel_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day viewer retention, acquisition and churn per channel."""
    return channel_daily_turnover(read_events(spark, data_dir))


def run_audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience by channel, satellite and day, with all subtotals."""
    return build_audience_cube(read_events(spark, data_dir))
