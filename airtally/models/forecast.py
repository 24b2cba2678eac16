"""Day-ahead forecast of hourly active devices per channel."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_day_to_date_col,
    date_to_epoch_day,
    period_index,
)
from airtally.functions.viewing import has_channel
from airtally.operators.audience import count_distinct_viewers, sum_over_partition
from airtally.operators.events import filter_viewer_events
from airtally.sources.tables import read_events
from airtally.workspace import materialize

# Default backtest date for the day-ahead models (a Sunday).
DEFAULT_TARGET_DATE = datetime.date(2024, 3, 3)
# A historical day's weight decays exponentially with this half-life. The weight is doubled if the
# day has the same day type (weekday or weekend) as the target.
HALF_LIFE_DAYS = 14
SAME_DAY_TYPE_WEIGHT = 2
# Mean audience size at which an hour's own history and the pooled estimate get equal weight.
TRUSTED_AUDIENCE = 1.5


def compute_hourly_audience(events: DataFrame) -> DataFrame:
    """Count distinct ``viewers`` with an event per channel, epoch ``day`` and ``hour`` of day."""
    hour = F.pmod(period_index("second", SECONDS_PER_HOUR), HOURS_PER_DAY).alias("hour")
    return (
        filter_viewer_events(events)
        .filter(has_channel())
        .groupBy("channel", period_index("second", SECONDS_PER_DAY).alias("day"), hour)
        .agg(count_distinct_viewers())
    )


def hourly_audience_forecast(
    events: DataFrame, target_date: datetime.date
) -> DataFrame:
    """Forecast every hour of ``target_date`` from earlier days and return it with the actuals.

    The base estimate is the weighted mean of the same hour on earlier days. This is noisy for
    small audiences, so it is shrunk towards a pooled estimate: the channel's daily total times
    that hour's share of the audience across all channels.
    """
    target_day = F.lit(date_to_epoch_day(target_date))
    day, viewers = F.col("day"), F.col("viewers")
    audiences = materialize(compute_hourly_audience(events).filter(day <= target_day))

    day_type_weight = F.when(
        _is_weekend(day) == _is_weekend(target_day), SAME_DAY_TYPE_WEIGHT
    ).otherwise(1)
    weight = F.when(
        day < target_day,
        day_type_weight * F.pow(0.5, (target_day - day) / HALF_LIFE_DAYS),
    )
    total_weight = audiences.select("day").distinct().agg(F.sum(weight)).scalar()
    total_weighted_viewers = audiences.agg(F.sum(weight * viewers)).scalar()
    hourly_totals = audiences.groupBy("channel", "hour").agg(
        F.sum(weight * viewers).alias("past"),
        F.sum(F.when(day == target_day, viewers)).alias("actual"),
    )
    channel_hour_grid = (
        audiences.filter(day < target_day)
        .select("channel")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))))
        .join(hourly_totals, ["channel", "hour"], "left")
        .fillna(0, ["past", "actual"])
    )

    hourly_share = F.try_divide(
        sum_over_partition("past", "hour"), total_weighted_viewers
    )
    pooled_estimate = F.try_divide(
        sum_over_partition("past", "channel") * hourly_share, total_weight
    )
    historical_mean = F.try_divide("past", total_weight)
    history_weight = F.col("pattern") / (F.col("pattern") + TRUSTED_AUDIENCE)
    hour_start_seconds = (
        target_day.cast("long") * SECONDS_PER_DAY + F.col("hour") * SECONDS_PER_HOUR
    )
    return channel_hour_grid.withColumn("pattern", pooled_estimate).select(
        "channel",
        F.timestamp_seconds(hour_start_seconds).alias("hour_start"),
        F.zeroifnull(
            history_weight * historical_mean + (1 - history_weight) * F.col("pattern")
        ).alias("forecast"),
        "actual",
    )


def _is_weekend(day: Column) -> Column:
    return F.weekday(epoch_day_to_date_col(day)) >= 5


def run_hourly_audience_forecast(
    spark: SparkSession, data_dir: str, target_date: datetime.date = DEFAULT_TARGET_DATE
) -> DataFrame:
    """Return forecast and actual active devices per channel and hour of the target date."""
    return hourly_audience_forecast(read_events(spark, data_dir), target_date)
