"""Streaming sessionization of device events. A session ends after a gap in heartbeats."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.clock import SECONDS_PER_DAY, date_to_epoch_day, period_index
from airtally.incremental.change_log import ChangeLog, net_rows, hash_slot
from airtally.operators.events import filter_viewer_events
from airtally.operators.joins import null_safe_join
from airtally.sources.tables import stream_events
from airtally.streaming.live_table import TableStream
from airtally.workspace import cached, resolve_output_folder

SESSION_GAP_SECONDS = 900
_SESSIONS_SCHEMA = (
    "mac string, first long, last long, event_count long, channels array<string>, "
    "sign long, day long"
)


class LiveSessions(TableStream):
    """Maintains device sessions, partitioned by end day. A late event can merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        path = f"{folder}/sessions"
        self._sessions = ChangeLog(
            spark, path, _SESSIONS_SCHEMA, net_rows, "day", hash_slot("mac")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        timed_events = filter_viewer_events(stream).select("mac", "second", "channel")
        return timed_events.writeStream.foreachBatch(self.update)

    def update(self, timed_events: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of timed events with nearby sessions, retracting the old versions."""
        partial_sessions = _events_to_partial_sessions(timed_events)
        if batch_id == 0:
            self._sessions.append(batch_id, _merge_partial_sessions(partial_sessions))
            return
        with cached(partial_sessions), cached(
            self._sessions_near(partial_sessions)
        ) as nearby_sessions:
            merged = _merge_partial_sessions(
                partial_sessions.unionByName(
                    _split_into_partial_sessions(nearby_sessions)
                )
            )
            retractions = nearby_sessions.withColumn("sign", -F.col("sign"))
            self._sessions.append(batch_id, net_rows(merged.unionByName(retractions)))

    def read(self) -> DataFrame:
        return self._sessions.read().select(
            "mac",
            F.timestamp_seconds("first").alias("session_start"),
            F.timestamp_seconds("last").alias("session_end"),
            "event_count",
            F.array_size("channels").cast("long").alias("channels"),
        )

    def _sessions_near(self, partial_sessions: DataFrame) -> DataFrame:
        bounds = partial_sessions.groupBy("mac").agg(
            (F.min("first") - SESSION_GAP_SECONDS).alias("earliest"),
            (F.max("last") + SESSION_GAP_SECONDS).alias("latest"),
        )
        first_day = period_index(F.col("first") - SESSION_GAP_SECONDS, SECONDS_PER_DAY)
        candidates = self._sessions.history_near(
            partial_sessions, first_day, F.lit(date_to_epoch_day(datetime.date.max))
        )
        overlaps_bounds = (F.col("last") >= F.col("earliest")) & (
            F.col("first") <= F.col("latest")
        )
        return net_rows(
            null_safe_join(candidates, bounds, ["mac"], "left_semi", overlaps_bounds)
        )


def _events_to_partial_sessions(timed_events: DataFrame) -> DataFrame:
    """Pre-aggregate events by device, channel and time bucket to bound the rows per device.

    A bucket is too short to contain a session gap.
    """
    return (
        timed_events.groupBy(
            "mac",
            period_index("second", SESSION_GAP_SECONDS).alias("period"),
            "channel",
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("event_count"),
        )
        .drop("period")
    )


def _split_into_partial_sessions(sessions: DataFrame) -> DataFrame:
    """Explode sessions into a zero-count row per channel and a null-channel row with the event count."""
    channel = F.explode(F.array_append("channels", F.lit(None).cast("string")))
    event_count = F.when(F.col("channel").isNull(), F.col("event_count")).otherwise(0)
    return sessions.withColumn("channel", channel).select(
        "mac", "channel", "first", "last", event_count.alias("event_count")
    )


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge a device's partial sessions that overlap or are at most ``SESSION_GAP_SECONDS`` apart."""
    device_window = Window.partitionBy("mac").orderBy("first")
    previous_max_end = F.max("last").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "breaks", F.col("first") - previous_max_end > SESSION_GAP_SECONDS
        )
        .withColumn("session", F.count_if("breaks").over(device_window))
        .groupBy("mac", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("event_count").alias("event_count"),
            F.sort_array(F.collect_set("channel")).alias("channels"),
            F.lit(1).cast("long").alias("sign"),
            period_index(F.max("last"), SECONDS_PER_DAY).alias("day"),
        )
        .drop("session")
    )


def run_stream_activity_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the events into a table of activity sessions per device."""
    table = LiveSessions(spark, resolve_output_folder(spark, output_dir))
    return table.catch_up(stream_events(spark, data_dir))
