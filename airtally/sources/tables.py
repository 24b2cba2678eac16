"""Readers for a data folder's Parquet tables, each a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.schemas import EVENT_SCHEMA, PROGRAM_SCHEMA
from airtally.sources.filesystem import is_file

EVENTS_TABLE = "raw_viewership_data"
DELIVERY_TABLE = "next_delivery"
PROGRAMS_TABLE = "program_mapping"

# Session config key for the maximum input bytes per streaming micro-batch.
BATCH_BYTES_SETTING = "spark.airtally.stream.batchBytes"
DEFAULT_BATCH_BYTES = 64 * 1024**3


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read a table from ``data_dir`` with an explicit schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events loaded so far."""
    return read_input(spark, data_dir, EVENTS_TABLE, EVENT_SCHEMA)


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending event delivery, which may include late-arriving or already loaded events."""
    return read_input(spark, data_dir, DELIVERY_TABLE, EVENT_SCHEMA)


def read_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's program mapping; ids can be null or duplicated."""
    return read_input(spark, data_dir, PROGRAMS_TABLE, PROGRAM_SCHEMA)


def get_stream_batch_bytes(spark: SparkSession) -> str:
    """Return the micro-batch size limit in bytes. A larger backlog takes several batches."""
    return spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read a table as a stream, picking up new files as they are added."""
    path = table_path(data_dir, table)
    if is_file(spark, path):
        # The file stream source accepts a folder or a glob, but not a plain file path.
        path = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", get_stream_batch_bytes(spark)).parquet(
        path
    )


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table as a stream."""
    return stream_table(spark, data_dir, EVENTS_TABLE, EVENT_SCHEMA)
