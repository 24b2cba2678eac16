"""Cleaned views of the events, from enriched raw rows to per-device viewing spans."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    SECONDS_PER_DAY,
    epoch_day_to_date_col,
    event_epoch_seconds,
    epoch_minute_to_timestamp,
    period_index,
)
from airtally.functions.geo import parse_coordinates
from airtally.functions.viewing import HEARTBEAT_MINUTES, is_standby, span_minutes
from airtally.operators.events import (
    get_device_period_keys,
    latest_event,
    get_latest_per_period,
    deduplicate_by_minute,
    filter_timed_events,
    filter_viewer_events,
    with_minute,
)
from airtally.operators.joins import look_up
from airtally.operators.programs import with_program
from airtally.operators.spans import (
    device_timeline_window,
    split_spans_by_day,
    build_event_spans,
)
from airtally.schemas import EVENT_COLUMNS
from airtally.sources.tables import read_events, read_programs
from airtally.workspace import materialize


def enrich_events(events: DataFrame, programs: DataFrame) -> DataFrame:
    """Add coordinates, program name and parsed timestamp to every raw event.

    This view is for inspection, so nothing is filtered or deduplicated: events with an invalid
    timestamp are kept, and a duplicate id in the program map yields one row per match.
    """
    return look_up(events, programs, "program_id", how="left").select(
        *EVENT_COLUMNS,
        parse_coordinates(),
        "program_name",
        F.timestamp_seconds(event_epoch_seconds()).alias("eventdatetime"),
    )


def get_latest_event_per_minute(events: DataFrame, programs: DataFrame) -> DataFrame:
    """Return the latest event per device and minute, enriched, with that minute's event count."""
    latest_events = (
        with_minute(filter_timed_events(events))
        .groupBy(get_device_period_keys("minute"))
        .agg(F.count("*").alias("event_count"), latest_event("code").alias("winner"))
        .select("mac", "minute", "event_count", "winner.*")
    )
    return with_program(latest_events, programs).select(
        "mac",
        epoch_minute_to_timestamp("minute").alias("minute_bucket"),
        "event_count",
        F.timestamp_seconds("second").alias("eventdatetime"),
        F.col("channel").alias("chname"),
        "program_id",
        "code",
        "indextime",
        parse_coordinates(),
        "program_name",
        "genre",
    )


def build_viewing_spans(events: DataFrame) -> DataFrame:
    """Build per-device intervals split at midnight, a compact form of the minute table."""
    return split_spans_by_day(
        build_event_spans(events, "channel", "program_id", "code")
    ).select(
        "mac",
        epoch_minute_to_timestamp("start_minute").alias("span_start"),
        epoch_minute_to_timestamp("end_minute").alias("span_end"),
        epoch_day_to_date_col().alias("date"),
        span_minutes().alias("span_minutes"),
        epoch_minute_to_timestamp("minute").alias("event_minute"),
        "channel",
        "program_id",
        "code",
    )


def compute_duration_minutes(cap: int | None = HEARTBEAT_MINUTES) -> Column:
    """Return each row's duration in minutes. Rows must be unique by ``mac`` and ``minute``.

    Standby rows use the time since the previous row. All other rows use the time until the next
    row, up to ``cap``. The duration is 0 if the required adjacent row does not exist.
    """
    since_previous = F.coalesce(
        F.col("minute") - F.lag("minute").over(device_timeline_window()), F.lit(0)
    )
    until_next = F.coalesce(
        F.lead("minute").over(device_timeline_window()) - F.col("minute"), F.lit(0)
    )
    capped = until_next if cap is None else F.least(until_next, F.lit(cap))
    return F.when(is_standby(), since_previous).otherwise(capped).cast("double")


def compute_sparse_event_durations(events: DataFrame) -> DataFrame:
    """Compute durations of the latest event per minute without gap filling, so the cap matters."""
    return deduplicate_by_minute(filter_timed_events(events), "channel", "code").select(
        "mac",
        epoch_minute_to_timestamp("minute").alias("datetime"),
        "channel",
        "code",
        compute_duration_minutes().alias("duration_minutes"),
        compute_duration_minutes(cap=None).alias("uncapped_minutes"),
    )


def get_day_end_device_state(events: DataFrame) -> DataFrame:
    """Return each device's latest event as of the end of every day since it was first seen."""
    events_with_day = filter_viewer_events(events).withColumn(
        "event_day", period_index("second", SECONDS_PER_DAY)
    )
    latest_per_day = materialize(
        get_latest_per_period(
            events_with_day, "event_day", "channel", "program_id", "code"
        )
    )
    last_day = latest_per_day.agg(F.max("event_day")).scalar()
    next_event_day = F.lead("event_day").over(
        Window.partitionBy("mac").orderBy("event_day")
    )
    return (
        latest_per_day.withColumn(
            "holds_through", F.coalesce(next_event_day - 1, last_day)
        )
        .withColumn("day", F.explode(F.sequence("event_day", "holds_through")))
        .select(
            "mac",
            epoch_day_to_date_col().alias("date"),
            F.timestamp_seconds("second").alias("last_event_time"),
            "channel",
            "program_id",
            "code",
            (F.col("day") - F.col("event_day")).cast("int").alias("days_silent"),
        )
    )


def run_raw_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw events with coordinates, program name and parsed timestamp."""
    return enrich_events(read_events(spark, data_dir), read_programs(spark, data_dir))


def run_latest_event_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per device and minute."""
    return get_latest_event_per_minute(
        read_events(spark, data_dir), read_programs(spark, data_dir)
    )


def run_viewing_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build device timelines as intervals split at midnight."""
    return build_viewing_spans(read_events(spark, data_dir))


def run_sparse_event_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event durations before gap filling, with and without the ten-minute cap."""
    return compute_sparse_event_durations(read_events(spark, data_dir))


def run_day_end_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of each device's last known state."""
    return get_day_end_device_state(read_events(spark, data_dir))
