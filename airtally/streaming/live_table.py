"""Base class for tables that a checkpointed stream updates on each micro-batch.

Events can arrive days late and must not be dropped, so a watermark cannot be used to evict state
from Spark's state store. History is instead stored in tables partitioned by day, and a micro-batch
reads only the days and slots it affects. Updates are versioned by batch id, so replays are idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class TableStream(ABC):
    """A table in ``folder`` maintained by a stream, which resumes from its checkpoint on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer that maintains the table, without starting it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, e.g. ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the table."""
        self.start(stream).awaitTermination()
        return self.read()
