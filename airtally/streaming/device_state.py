"""Streaming table of the current channel and program of each device."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.incremental.change_log import ChangeLog
from airtally.operators.events import latest_event, filter_viewer_events
from airtally.operators.programs import with_program
from airtally.sources.tables import read_programs, stream_events
from airtally.streaming.live_table import TableStream
from airtally.workspace import resolve_output_folder

DEVICE_STATE_SCHEMA = (
    "mac string, last_event_time timestamp, channel string, program_id string, code string, "
    "program_name string, event_count long"
)


class DeviceStateStream(TableStream):
    """Upserts each device's latest event by event time, along with its event count.

    This needs one row of state per device and no history, so it uses Spark's state store.
    """

    def __init__(self, spark: SparkSession, folder: str, programs: DataFrame) -> None:
        super().__init__(spark, folder)
        self._programs = programs
        self._devices = ChangeLog(
            spark, f"{folder}/devices", DEVICE_STATE_SCHEMA, _get_latest_device_rows
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        latest = latest_event("channel", "program_id", "code").alias("latest")
        event_count = F.count("*").alias("event_count")
        devices = filter_viewer_events(stream).groupBy("mac").agg(latest, event_count)
        return devices.writeStream.outputMode("update").foreachBatch(self.update)

    def update(self, changed_devices: DataFrame, batch_id: int) -> None:
        """Upsert the devices that changed in a micro-batch."""
        if not self._devices.needs(batch_id):
            # Spark commits a batch's state only when its rows are consumed, even during a replay.
            changed_devices.write.format("noop").mode("append").save()
            return
        devices = with_program(
            changed_devices.select("mac", "latest.*", "event_count"), self._programs
        )
        rows = devices.select(
            "mac",
            F.timestamp_seconds("second").alias("last_event_time"),
            "channel",
            "program_id",
            "code",
            "program_name",
            "event_count",
        )
        self._devices.append(batch_id, rows)

    def read(self) -> DataFrame:
        return self._devices.read()


def _get_latest_device_rows(rows: DataFrame) -> DataFrame:
    """Return the latest row per device, using the event count, which grows with every update."""
    row_number = F.row_number().over(
        Window.partitionBy("mac").orderBy(F.desc("event_count"))
    )
    return rows.withColumn("age", row_number).filter(F.col("age") == 1).drop("age")


def run_stream_device_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the events into a table of every device's current state."""
    table = DeviceStateStream(
        spark, resolve_output_folder(spark, output_dir), read_programs(spark, data_dir)
    )
    return table.catch_up(stream_events(spark, data_dir))
