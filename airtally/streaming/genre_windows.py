"""Activity per genre in one-hour windows that slide every 15 minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    epoch_day_to_date_col,
    period_index,
)
from airtally.incremental.change_log import NUM_SLOTS, hash_slot
from airtally.incremental.device_tally import DeviceAggregateStore
from airtally.operators.events import filter_timed_events
from airtally.operators.programs import with_program
from airtally.sinks.parquet import DatePartitionedTable
from airtally.sources.tables import read_programs, stream_events
from airtally.streaming.live_table import TableStream
from airtally.workspace import resolve_output_folder

WINDOW_LENGTH = "60 minutes"
SLIDE_MINUTES = 15
_WINDOWS_SCHEMA = (
    "window_start timestamp, genre string, event_count long, devices long, date date"
)


class LiveGenreWindows(TableStream):
    """Maintains ``<folder>/genre_windows``: exact event and device counts per window and genre."""

    def __init__(self, spark: SparkSession, folder: str, programs: DataFrame) -> None:
        super().__init__(spark, folder)
        self._table = DatePartitionedTable(
            spark, f"{folder}/genre_windows", _WINDOWS_SCHEMA
        )
        self._programs = programs
        keys = {"window_start": "timestamp", "genre": "string"}
        # Hash each window's devices across one slot per minute of its slide interval.
        minute = period_index(F.unix_seconds("window_start"), SECONDS_PER_MINUTE)
        slot = F.pmod(minute + hash_slot("mac") % SLIDE_MINUTES, NUM_SLOTS)
        self._tally = DeviceAggregateStore(
            spark, f"{folder}/device_windows", keys, ["event_count"], slot
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        timed_events = filter_timed_events(stream).select("mac", "second", "program_id")
        return timed_events.writeStream.foreachBatch(self.update)

    def update(self, timed_events: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the window counts and overwrite the affected date partitions."""
        window = F.window(
            F.timestamp_seconds("second"), WINDOW_LENGTH, f"{SLIDE_MINUTES} minutes"
        )
        counts = (
            with_program(timed_events, self._programs)
            .select("mac", "genre", window["start"].alias("window_start"))
            .withColumn(
                "day", period_index(F.unix_seconds("window_start"), SECONDS_PER_DAY)
            )
            .withColumn("event_count", F.lit(1))
        )
        changed_days = self._tally.add(batch_id, counts)
        window_totals = (
            self._tally.totals(changed_days)
            .withColumn("date", epoch_day_to_date_col())
            .drop("day")
        )
        self._table.replace_days(window_totals, changed_days)

    def read(self) -> DataFrame:
        return self._table.read().drop("date")


def run_stream_genre_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the events into a table of activity per genre and one-hour sliding window."""
    programs = read_programs(spark, data_dir)
    table = LiveGenreWindows(spark, resolve_output_folder(spark, output_dir), programs)
    return table.catch_up(stream_events(spark, data_dir))
