"""End-to-end batch job that turns landed files into the six published output folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.metrics import daily
from airtally.metrics.minute_table import materialize_segments, publish_minute_table
from airtally.plans.ingest import ParsedFiles, ingest_event_files
from airtally.sinks.published import (
    AVERAGE_DURATION,
    REACH_AND_TRP,
    TOP_CHANNELS,
    TOTAL_HOURS,
)
from airtally.sources.landing import EVENT_FILES, PROGRAM_FILES, read_landed_files
from airtally.sources.program_files import get_latest_programs
from airtally.steps import side_by_side
from airtally.workspace import materialize, materialize_table, resolve_output_folder

_CHANNEL_DAYS_PER_TASK = 50_000


def publish_daily_metrics(segments: DataFrame, output_dir: str) -> None:
    """Write the four metric tables from one pass over day segments to keep them consistent."""
    channel_days = materialize(
        daily.aggregate_channel_days(
            segments, daily.earned_minutes_measure(), *daily.audience_measures()
        )
    )
    # Coalesce small inputs: Spark ranks, aggregates and sorts a single partition without a shuffle.
    if channel_days.count() <= _CHANNEL_DAYS_PER_TASK:
        channel_days = channel_days.coalesce(1)
    hours = daily.total_hours(channel_days)
    side_by_side(
        segments.sparkSession,
        lambda: TOTAL_HOURS.publish(hours, output_dir),
        lambda: TOP_CHANNELS.publish(daily.top_channels(hours), output_dir),
        lambda: AVERAGE_DURATION.publish(
            daily.average_duration(channel_days), output_dir
        ),
        lambda: REACH_AND_TRP.publish(daily.reach_and_trp(channel_days), output_dir),
    )


def read_published_overview(spark: SparkSession, output_dir: str) -> DataFrame:
    """Join the four published metric tables into one row per channel and date."""
    join_keys = ["channel", "date"]
    return (
        TOTAL_HOURS.read(spark, output_dir)
        .join(
            TOP_CHANNELS.read(spark, output_dir).select(*join_keys, "rank"),
            join_keys,
            "left",
        )
        .join(
            REACH_AND_TRP.read(spark, output_dir).withColumnRenamed(
                "view_date", "date"
            ),
            join_keys,
        )
        .join(AVERAGE_DURATION.read(spark, output_dir), "date")
        .select(
            *join_keys,
            "total_viewership_hours",
            "rank",
            "trp",
            "reach",
            "average_viewing_duration_minutes",
        )
    )


def publish_audience(
    event_files: DataFrame | ParsedFiles, program_files: DataFrame, output_dir: str
) -> None:
    """Write all six output folders from the given event files and the latest program file."""
    spark = program_files.sparkSession
    events, programs = side_by_side(
        spark,
        lambda: ingest_event_files(event_files, output_dir),
        lambda: materialize_table(get_latest_programs(program_files)),
    )
    segments = materialize_segments(events)
    side_by_side(
        spark,
        lambda: publish_daily_metrics(segments, output_dir),
        lambda: publish_minute_table(segments, programs, output_dir),
    )


def run_audience_batch_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    event_files: Sequence[str] | None = None,
    program_file: str | None = None,
) -> DataFrame:
    """Build all published tables from the landed event files and the latest program file.

    If event files or a program file are selected by name, no other files of that kind are read.
    """
    output_path = resolve_output_folder(spark, output_dir)
    publish_audience(
        read_landed_files(spark, data_dir, EVENT_FILES, event_files),
        read_landed_files(
            spark, data_dir, PROGRAM_FILES, [program_file] if program_file else None
        ),
        output_path,
    )
    return read_published_overview(spark, output_path)
