"""Device timelines as spans: half-open ranges of epoch minutes with constant state.

The latest event in each minute is forward-filled until the device's next such event; the final
event lasts one minute. Exploding this to minutes yields about thirty rows per event, so metrics
are computed on spans, and per-minute rows are only generated when they are the output.

A span has ``mac``, the event's ``minute`` and state columns, ``start_minute``, ``end_minute``, and
the flags ``is_first`` and ``is_last`` for the two ends of the timeline. Spans stay partitioned by
``mac``, so downstream per-device operations, including distinct device counts, need no further
shuffle.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.functions.clock import MINUTES_PER_DAY, period_index
from airtally.operators.events import (
    deduplicate_by_minute,
    filter_timed_events,
    filter_viewer_events,
)
from airtally.session import with_min_shuffle_partitions

# Events are counted per MAC hash bucket, which keeps the shuffle negligible.
_MAC_BUCKETS = 16_384


def device_timeline_window() -> WindowSpec:
    """Return a window over a device's deduplicated events or unsplit spans, in time order.

    There is at most one row per minute, so the time range bounds the partition size.
    """
    return Window.partitionBy("mac").orderBy("minute")


def build_spans_from_minute_events(minute_events: DataFrame) -> DataFrame:
    """Convert each per-minute event into a span that lasts until the device's next event."""
    next_minute = F.lead("minute").over(device_timeline_window())
    return minute_events.withColumns(
        {
            "start_minute": F.col("minute"),
            "end_minute": F.coalesce(next_minute, F.col("minute") + 1),
            "is_first": F.lag("minute").over(device_timeline_window()).isNull(),
            "is_last": next_minute.isNull(),
        }
    )


def build_event_spans(events: DataFrame, *state_cols: str) -> DataFrame:
    """Build spans with ``state_cols`` from raw events. Events without a MAC form one timeline."""
    return build_spans_from_minute_events(
        deduplicate_by_minute(filter_timed_events(events), *state_cols)
    )


def build_balanced_spans(
    events: DataFrame, events_per_task: int, *state_cols: str
) -> DataFrame:
    """Like :func:`build_event_spans`, with a target task size and most events shuffled only once.

    Events are counted first to detect skew. Only MAC addresses in skewed hash buckets are
    deduplicated in a separate shuffle; all others are deduplicated after repartitioning by ``mac``.
    """
    bucket = F.pmod(F.xxhash64("mac"), _MAC_BUCKETS)
    bucket_counts = events.groupBy(bucket.alias("group")).count()
    bucket_if_skewed = F.when(F.col("count") > events_per_task / 4, F.col("group"))
    num_events, skewed_buckets = bucket_counts.agg(
        F.zeroifnull(F.sum("count")), F.collect_list(bucket_if_skewed)
    ).first()
    timed_events = filter_timed_events(events.filter(~bucket.isin(skewed_buckets)))
    if skewed_buckets:
        deduplicated = deduplicate_by_minute(
            filter_timed_events(events.filter(bucket.isin(skewed_buckets))), *state_cols
        )
        timed_events = timed_events.unionByName(
            deduplicated.drop("minute"), allowMissingColumns=True
        )
    repartitioned = with_min_shuffle_partitions(
        timed_events, num_events / events_per_task
    ).repartition("mac")
    return build_spans_from_minute_events(
        deduplicate_by_minute(repartitioned, *state_cols)
    )


def build_viewer_spans(events: DataFrame, *state_cols: str) -> DataFrame:
    """Like :func:`build_event_spans`, for known devices only."""
    return build_spans_from_minute_events(
        deduplicate_by_minute(filter_viewer_events(events), *state_cols)
    )


def split_spans_by_period(
    spans: DataFrame, period_col: str, period_minutes: int
) -> DataFrame:
    """Split spans at every multiple of ``period_minutes``, adding the index as ``period_col``."""
    start = F.col("start_minute")
    end = F.col("end_minute")
    periods = F.sequence(
        period_index(start, period_minutes), period_index(end - 1, period_minutes)
    )
    period_start = F.col(period_col) * period_minutes
    period_end = period_start + period_minutes
    return spans.withColumn(period_col, F.explode(periods)).withColumns(
        {
            "start_minute": F.greatest(start, period_start),
            "end_minute": F.least(end, period_end),
            "is_first": F.col("is_first") & (start >= period_start),
            "is_last": F.col("is_last") & (end <= period_end),
        }
    )


def split_spans_by_day(spans: DataFrame) -> DataFrame:
    """Split spans at midnight, adding the epoch ``day`` of each resulting span."""
    return split_spans_by_period(spans, "day", MINUTES_PER_DAY)


def explode_minutes(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``minute``. Split long spans by day first."""
    minutes = F.sequence("start_minute", F.col("end_minute") - 1)
    return spans.withColumn("minute", F.explode(minutes))


def merge_adjacent_channel_spans(spans: DataFrame) -> DataFrame:
    """Merge a device's consecutive spans on the same channel, treating null channels as equal."""
    is_same_channel = F.col("channel").eqNullSafe(
        F.lag("channel").over(device_timeline_window())
    )
    return (
        spans.withColumn("tunes_in", ~is_same_channel)
        .withColumn("stay", F.count_if("tunes_in").over(device_timeline_window()))
        .groupBy("mac", "stay", "channel")
        .agg(
            F.min("start_minute").alias("start_minute"),
            F.max("end_minute").alias("end_minute"),
            F.bool_or("is_first").alias("is_first"),
            F.bool_or("is_last").alias("is_last"),
        )
        .drop("stay")
    )
