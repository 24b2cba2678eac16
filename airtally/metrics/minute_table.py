"""The core fact table: one row per device and minute, forward-filled with the last known state.

It has roughly 30 rows per event, so all joins, shuffles and sorts run on spans, which are
exploded into minutes only in the task that writes them.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    epoch_day_to_date_col,
    epoch_minute_to_timestamp,
)
from airtally.functions.expressions import array_literal
from airtally.functions.geo import parse_coordinates
from airtally.functions.viewing import span_minutes
from airtally.operators.events import STATE_COLUMNS
from airtally.operators.programs import with_program
from airtally.operators.spans import (
    build_balanced_spans,
    split_spans_by_period,
    split_spans_by_day,
    explode_minutes,
)
from airtally.session import bind_to_session, with_settings
from airtally.sinks.tsv import format_tsv_fields, write_tsv, write_tsv_lines
from airtally.sources.tables import read_events, read_programs
from airtally.workspace import materialize, resolve_output_folder

MINUTE_TABLE = "minute_level_viewership"
MINUTE_COLUMNS = {
    "MAC_ID": "string",
    "datetime": "timestamp",
    "channel": "string",
    "program_id": "string",
    "latitude": "double",
    "longitude": "double",
    "code": "string",
    "sat": "string",
    "ts": "string",
    "indextime": "string",
    "program_name": "string",
    "genre": "string",
}
MINUTE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MINUTE_COLUMNS.items())
MINUTE_KEY = ("MAC_ID", "datetime")
# A datetime is serialized as its date, a time-of-day string and a fixed suffix.
_TIME_OF_DAY_STRINGS = [
    "T{:02}:{:02}".format(*divmod(m, MINUTES_PER_HOUR)) for m in range(MINUTES_PER_DAY)
]
_DATETIME_SUFFIX = ":00.000Z"
# Gzip is not splittable, so limit each file to about 1 GB of uncompressed text.
_MINUTES_PER_FILE = 10_000_000
# This many events usually expand to somewhat fewer rows than _MINUTES_PER_FILE.
_EVENTS_PER_TASK = 250_000
# AQE sizes partitions by the shuffled segments, which then explode to roughly 30x as many rows.
_SEGMENT_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def build_full_segments(events: DataFrame) -> DataFrame:
    """Build day segments from raw events, with all state columns the minute table needs."""
    return split_spans_by_day(
        build_balanced_spans(events, _EVENTS_PER_TASK, *STATE_COLUMNS)
    )


def materialize_segments(events: DataFrame) -> DataFrame:
    """Materialize :func:`build_full_segments` for reuse in the Spark session of ``events``."""
    return bind_to_session(
        materialize(build_full_segments(events)), events.sparkSession
    )


def minute_table(segments: DataFrame, programs: DataFrame) -> DataFrame:
    """Build the minute table from day segments."""
    return _explode_to_minutes(_enrich_segments(segments, programs)).select(
        *MINUTE_COLUMNS
    )


def build_date_partitioned_minute_table(
    segments: DataFrame, programs: DataFrame
) -> DataFrame:
    """Build the minute table with a ``date`` column, laid out for a date-partitioned write.

    The rebalance hint lets Spark split each day into as many tasks as its size requires. Range
    partitioning by day and device would need a sampling pass, computing all segments twice.
    """
    rebalanced = with_settings(
        _enrich_segments(segments, programs), _SEGMENT_TASKS
    ).hint("rebalance", "day")
    sorted_segments = rebalanced.sortWithinPartitions("day", "MAC_ID", "start_minute")
    return _explode_to_minutes(sorted_segments).select(
        *MINUTE_COLUMNS, epoch_day_to_date_col().alias("date")
    )


def build_bucketed_minute_table(
    segments: DataFrame, programs: DataFrame, group_index: Column, num_groups: int
) -> DataFrame:
    """Build the minute table with ``date`` and the segments' ``bucket``, for writing by both.

    ``group_index`` identifies each of the ``num_groups`` (date, bucket) pairs. These are spread
    over a fixed number of partitions, because Spark would otherwise size partitions by the
    segments, which have roughly 30x fewer rows than the output.
    """
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = math.ceil(num_partitions / num_groups)
    partition_id = F.pmod(
        group_index * num_salts + F.pmod(F.hash("mac"), num_salts), num_partitions
    ).cast("int")
    repartitioned = _enrich_segments(segments, programs).repartitionById(
        num_partitions, partition_id
    )
    sorted_segments = repartitioned.sortWithinPartitions(
        "day", "bucket", "mac", "minute"
    )
    return _explode_to_minutes(sorted_segments).select(
        *MINUTE_COLUMNS, epoch_day_to_date_col().alias("date"), "bucket"
    )


def publish_minute_table(
    segments: DataFrame, programs: DataFrame, output_dir: str
) -> None:
    """Write the minute table as a directory of TSV files, which gzip compresses roughly 20x.

    A segment's lines differ only in the time of day, so the other fields are formatted once.
    Lines are written in batches of up to an hour to amortize the per-call overhead of gzip.
    If there are no segments, only the header is written.
    """
    path = f"{output_dir}/{MINUTE_TABLE}"
    total_minutes = segments.agg(F.sum(span_minutes())).first()[0]
    if not total_minutes:
        write_tsv(minute_table(segments, programs), path)
        return
    enriched = _enrich_segments(segments, programs)
    if (
        num_files := total_minutes // _MINUTES_PER_FILE
    ) > segments.rdd.getNumPartitions():
        enriched = enriched.repartition(num_files, "mac", "day")
    device_col, _, *state_cols = MINUTE_COLUMNS
    prefix = format_tsv_fields(device_col, epoch_day_to_date_col())
    suffix = format_tsv_fields(F.lit(_DATETIME_SUFFIX), *state_cols)
    formatted = enriched.withColumns({"before": prefix, "after": suffix})
    minute_of_day = F.pmod("start_minute", MINUTES_PER_DAY).cast("int")
    time_strings = F.slice(
        array_literal(_TIME_OF_DAY_STRINGS, "string"),
        minute_of_day + 1,
        span_minutes().cast("int"),
    )
    separator = F.concat("after", F.lit("\n"), "before")
    lines = F.concat(
        "before", F.call_function("concat_ws", separator, time_strings), "after"
    )
    write_tsv_lines(
        split_spans_by_period(formatted, "hour", MINUTES_PER_HOUR),
        lines,
        MINUTE_COLUMNS,
        path,
    )


def _enrich_segments(segments: DataFrame, programs: DataFrame) -> DataFrame:
    return with_program(segments, programs).select(
        "*", F.col("mac").alias("MAC_ID"), parse_coordinates()
    )


def _explode_to_minutes(segments: DataFrame) -> DataFrame:
    return explode_minutes(segments).withColumn(
        "datetime", epoch_minute_to_timestamp("minute")
    )


def run_minute_level_viewership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the minute table, which holds the state of every device in every minute."""
    programs = read_programs(spark, data_dir)
    segments = materialize_segments(read_events(spark, data_dir))
    publish_minute_table(segments, programs, resolve_output_folder(spark, output_dir))
    return minute_table(segments, programs)
