"""Streaming deduplication of repeated and re-indexed events, with no limit on lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    event_epoch_seconds,
    period_index,
)
from airtally.incremental.change_log import NUM_SLOTS, ChangeLog, hash_slot
from airtally.operators.events import get_device_period_keys
from airtally.operators.joins import null_safe_join
from airtally.schemas import EVENT_COLUMNS
from airtally.sources.tables import stream_events
from airtally.streaming.live_table import TableStream
from airtally.workspace import cached, resolve_output_folder

DEDUP_KEY_COLUMNS = tuple(name for name in EVENT_COLUMNS if name != "indextime")
# Partition value for events without a valid timestamp.
_NO_DAY = -1


class LiveDistinctEvents(TableStream):
    """Appends each event once. Duplicates share an event minute, so lookups are pruned to it.

    Events without a valid timestamp are distributed across slots by a hash of the dedup key.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = ", ".join([*(f"{name} string" for name in EVENT_COLUMNS), "day long"])
        minute = period_index(event_epoch_seconds(), SECONDS_PER_MINUTE)
        slot = F.coalesce(F.pmod(minute, NUM_SLOTS), hash_slot(*DEDUP_KEY_COLUMNS))
        self._events = ChangeLog(
            spark, f"{folder}/events", schema, day_column="day", slot=slot
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.update)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and append the events that are not already in the table."""
        day = F.coalesce(period_index("second", SECONDS_PER_DAY), F.lit(_NO_DAY))
        events = (
            batch_df.withColumn("second", event_epoch_seconds())
            .groupBy(
                *get_device_period_keys("second"),
                *(name for name in DEDUP_KEY_COLUMNS if name != "mac"),
            )
            .agg(F.min("indextime").alias("indextime"))
            .select(*EVENT_COLUMNS, day.alias("day"))
        )
        if batch_id == 0:
            self._events.append(batch_id, events)
            return
        with cached(events):
            existing_events = self._events.history_near(events, "day", "day")
            # Semi-join the table down to the duplicates first, so a small batch can be broadcast.
            duplicates = null_safe_join(
                existing_events, events, DEDUP_KEY_COLUMNS, "left_semi"
            )
            new_events = null_safe_join(
                events, duplicates, DEDUP_KEY_COLUMNS, "left_anti"
            )
            self._events.append(batch_id, new_events)

    def read(self) -> DataFrame:
        return self._events.read().select(*EVENT_COLUMNS)


def run_stream_deduplicate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the events into a deduplicated table."""
    table = LiveDistinctEvents(spark, resolve_output_folder(spark, output_dir))
    return table.catch_up(stream_events(spark, data_dir))
