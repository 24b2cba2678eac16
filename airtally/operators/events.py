"""Timestamp parsing for raw events, and deduplication by device and time period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    SECONDS_PER_MINUTE,
    event_epoch_seconds,
    period_index,
)
from airtally.functions.expressions import with_pushdown_barrier
from airtally.functions.viewing import has_mac

# Columns that describe the set-top box state, in tiebreak order.
STATE_COLUMNS = (
    "indextime",
    "channel",
    "program_id",
    "geo_location",
    "code",
    "sat",
    "ts",
)


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Return ``mac``, epoch ``second`` and the state columns of events with a valid timestamp."""
    return (
        events.withColumnRenamed("chname", "channel")
        .select(
            "mac",
            with_pushdown_barrier(event_epoch_seconds()).alias("second"),
            *STATE_COLUMNS
        )
        .filter(F.col("second").isNotNull())
    )


def filter_viewer_events(events: DataFrame) -> DataFrame:
    """Like :func:`filter_timed_events`, but exclude events from unknown devices."""
    return filter_timed_events(events.filter(has_mac()))


def get_tiebreak_columns(state_cols: Sequence[str]) -> tuple[str, ...]:
    """Return the prefix of ``STATE_COLUMNS`` needed to resolve ties for ``state_cols``.

    Later columns cannot affect the result, so they do not need to be read.
    """
    return STATE_COLUMNS[: max(map(STATE_COLUMNS.index, state_cols)) + 1]


def get_event_sort_keys(state_cols: Sequence[str]) -> list[Column]:
    """Return sort keys that order events by event time, then index time; the latest is greatest.

    The state columns break any remaining ties, so the result never depends on row order.
    """
    indextime = F.col("indextime")
    # Failed casts are slow, so skip non-numeric values such as "pending" by their first character.
    parsed_indextime = F.when(indextime < "A", indextime.try_cast("long"))
    return [
        F.col("second"),
        parsed_indextime,
        *map(F.col, get_tiebreak_columns(state_cols)),
    ]


def latest_event(*state_cols: str) -> Column:
    """Aggregate to a group's latest event, as a struct with ``second`` and ``state_cols``."""
    return F.max(F.struct(*get_event_sort_keys(state_cols)))


def get_device_period_keys(period_col: str) -> list[Column | str]:
    """Return keys that partition rows by device and the integer column ``period_col``.

    The first key is derived from the other two, so it does not change the grouping. It lets the
    sort resolve nearly every comparison on one integer instead of comparing MAC address strings.
    """
    return [
        F.shiftleft(F.xxhash64("mac"), 32).bitwiseXOR(F.col(period_col)),
        "mac",
        period_col,
    ]


def with_minute(timed_events: DataFrame) -> DataFrame:
    """Add the epoch ``minute`` derived from ``second``."""
    return timed_events.withColumn("minute", period_index("second", SECONDS_PER_MINUTE))


def get_latest_per_period(
    timed_events: DataFrame, period_col: str, *state_cols: str
) -> DataFrame:
    """Return the latest event for each device and value of ``period_col``.

    Spark also applies the ``row_number`` limit before the shuffle, and the partition key includes
    the period. This handles skew: a MAC address that sends a third of all events is deduplicated
    map-side and then distributed across all tasks.
    """
    latest_first = Window.partitionBy(get_device_period_keys(period_col)).orderBy(
        *map(F.desc, get_event_sort_keys(state_cols))
    )
    return (
        timed_events.withColumn("place", F.row_number().over(latest_first))
        .filter(F.col("place") == 1)
        .select(*dict.fromkeys(["mac", period_col, "second", *state_cols]))
    )


def deduplicate_by_minute(timed_events: DataFrame, *state_cols: str) -> DataFrame:
    """Keep the latest event per device and epoch ``minute``, so at most 1,440 per device a day."""
    return get_latest_per_period(with_minute(timed_events), "minute", *state_cols)
