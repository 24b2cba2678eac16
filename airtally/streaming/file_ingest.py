"""Exactly-once streaming ingestion that flattens event files as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.incremental.change_log import ChangeLog
from airtally.schemas import EVENT_COLUMNS
from airtally.sinks.parquet import read_table
from airtally.sources.event_files import extract_file_events, parse_event_files
from airtally.sources.landing import (
    EVENT_FILES,
    list_empty_loose_files,
    stream_landed_files,
)
from airtally.streaming.live_table import TableStream
from airtally.workspace import resolve_output_folder

_COLUMNS = ("file_name", *EVENT_COLUMNS, "body", "outcome")


class FileIngestStream(TableStream):
    """Appends events and quarantined files to separate partitions of ``<folder>/ingested``.

    Using a single sink means each file is parsed once and its outcome is committed atomically.
    Spark's file source skips zero-byte loose files, so those are listed from ``input_dir`` directly.
    """

    def __init__(self, spark: SparkSession, folder: str, input_dir: str) -> None:
        super().__init__(spark, folder)
        self._input_dir = input_dir
        self._empty_files = ChangeLog(
            spark, f"{folder}/empty_files", "file_name string"
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        events = super().catch_up(stream)
        self._quarantine_empty_files()
        return events

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_invalid = F.col("content").isNull()
        rows = (
            parse_event_files(stream)
            .select(
                "file_name",
                extract_file_events().alias("events"),
                F.when(is_invalid, F.col("body")).alias("body"),
                F.when(is_invalid, "quarantined")
                .otherwise("accepted")
                .alias("outcome"),
            )
            .withColumn("event", F.explode_outer("events"))
            .filter(F.col("event").isNotNull() | (F.col("outcome") == "quarantined"))
            .select("file_name", "event.*", "body", "outcome")
        )
        writer = rows.writeStream.format("parquet").partitionBy("outcome")
        return writer.option("path", f"{self.folder}/ingested")

    def read(self) -> DataFrame:
        return self._with_outcome("accepted").select(*EVENT_COLUMNS, "file_name")

    def quarantined(self) -> DataFrame:
        """Return the name and body of each file that is not a valid JSON object."""
        self._quarantine_empty_files()
        empty_files = self._empty_files.read().withColumn("body", F.lit(""))
        return (
            self._with_outcome("quarantined")
            .select("file_name", "body")
            .union(empty_files)
        )

    def _quarantine_empty_files(self) -> None:
        empty_files = list_empty_loose_files(
            self.spark, self._input_dir, EVENT_FILES
        ).select("file_name")
        new_files = empty_files.join(self._empty_files.read(), "file_name", "anti")
        if not new_files.isEmpty():
            self._empty_files.append(self._empty_files.next_version(), new_files)

    def _with_outcome(self, outcome: str) -> DataFrame:
        schema = ", ".join(f"{name} string" for name in _COLUMNS)
        rows = read_table(self.spark, f"{self.folder}/ingested", schema)
        return rows.filter(F.col("outcome") == outcome)


def run_stream_ingest_event_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed event files as a stream and return counts per file and event date."""
    table = FileIngestStream(spark, resolve_output_folder(spark, output_dir), data_dir)
    events = table.catch_up(stream_landed_files(spark, data_dir, EVENT_FILES))
    return events.groupBy("file_name", "eventdate").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("mac").alias("devices"),
        F.count("program_id").alias("with_program"),
    )
