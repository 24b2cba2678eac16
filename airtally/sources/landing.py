"""Readers that load landed files as rows of ``file_name``, ``file_date`` and ``body``.

An input folder contains either loose files or an archive: a Parquet table with those three
columns. The archive takes precedence. The name and date of a loose file come from the directory
listing, so filtering on them lets Spark skip the other files without opening them.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import (
    SECONDS_PER_DAY,
    epoch_day_to_date_col,
    period_index,
)
from airtally.schemas import LANDED_FILE_SCHEMA
from airtally.sources.filesystem import exists, list_scan_paths
from airtally.sources.tables import (
    read_input,
    get_stream_batch_bytes,
    stream_table,
    table_path,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class FileKind:
    """A kind of landed file, defined by its archive table name and its glob for loose files."""

    archive: str
    pattern: str


EVENT_FILES = FileKind("event_files", "*.json")
PROGRAM_FILES = FileKind("program_files", "*.{txt,tsv}")


def read_landed_files(
    spark: SparkSession,
    input_dir: str,
    kind: FileKind,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Read the files of ``kind`` with the given ``names`` (default: all), including empty files."""
    files = read_file_revisions(spark, input_dir, kind).drop("revision")
    if names is None:
        return files
    selected = files.filter(F.col("file_name").isin(list(names)))
    if missing := set(names).difference(
        name for (name,) in selected.select("file_name").collect()
    ):
        raise FileNotFoundError(f"{input_dir} lacks {', '.join(sorted(missing))}")
    return selected


def read_file_revisions(
    spark: SparkSession, input_dir: str, kind: FileKind
) -> DataFrame:
    """Read all files with a metadata-only ``revision`` that changes when a file is rewritten."""
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    revision = F.concat_ws("@", "_metadata.file_size", modified_micros).alias(
        "revision"
    )
    if _is_archived(spark, input_dir, kind):
        return read_input(spark, input_dir, kind.archive, LANDED_FILE_SCHEMA).select(
            "*", revision
        )
    loose_files = _read_loose_files(spark, input_dir, kind)
    empty_files = _list_zero_byte_files(loose_files).withColumn(
        "revision", F.lit("empty")
    )
    return loose_files.select(*_build_landed_columns(), revision).union(empty_files)


def list_empty_loose_files(
    spark: SparkSession, input_dir: str, kind: FileKind
) -> DataFrame:
    """List the zero-byte loose files, which :func:`stream_landed_files` cannot return."""
    if _is_archived(spark, input_dir, kind):
        return spark.createDataFrame([], LANDED_FILE_SCHEMA).limit(0)
    return _list_zero_byte_files(_read_loose_files(spark, input_dir, kind))


def stream_landed_files(
    spark: SparkSession, input_dir: str, kind: FileKind
) -> DataFrame:
    """Stream files of ``kind`` as they land, except those in :func:`list_empty_loose_files`."""
    if _is_archived(spark, input_dir, kind):
        # Parsing a file costs far more than shuffling it, and a compact archive has few partitions.
        archived = stream_table(spark, input_dir, kind.archive, LANDED_FILE_SCHEMA)
        return archived.repartition("file_name")
    return (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            pathGlobFilter=kind.pattern,
            maxBytesPerTrigger=get_stream_batch_bytes(spark),
        )
        .load(input_dir)
        .select(_build_landed_columns())
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition so that parsing uses every core when a compact archive has too few partitions."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(cores, "file_name")
        if files.rdd.getNumPartitions() < cores
        else files
    )


def _is_archived(spark: SparkSession, input_dir: str, kind: FileKind) -> bool:
    return exists(spark, table_path(input_dir, kind.archive))


def _read_loose_files(spark: SparkSession, input_dir: str, kind: FileKind) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", kind.pattern)
        .load(input_dir)
    )


def _list_zero_byte_files(loose_files: DataFrame) -> DataFrame:
    """List zero-byte files, which a scan skips but still includes in its file listing."""
    return (
        list_scan_paths(loose_files)
        .select(_extract_base_name("path").alias("file_name"))
        .join(loose_files.select(_build_landed_columns()), "file_name", "left_anti")
        .withColumns(
            {"file_date": _parse_file_date(F.col("file_name")), "body": F.lit("")}
        )
    )


def _build_landed_columns() -> list[Column]:
    name = _extract_base_name("_metadata.file_path")
    modified_day = period_index(
        F.unix_seconds("_metadata.file_modification_time"), SECONDS_PER_DAY
    )
    return [
        name.alias("file_name"),
        F.coalesce(_parse_file_date(name), epoch_day_to_date_col(modified_day)).alias(
            "file_date"
        ),
        F.col("content").cast("string").alias("body"),
    ]


def _extract_base_name(uri_col: str) -> Column:
    return F.url_decode(
        F.replace(F.substring_index(uri_col, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _parse_file_date(file_name: Column) -> Column:
    """Parse the landing date from a file name such as ``events_20240226_00003.json``."""
    digits = F.regexp_extract(file_name, r"(?<!\d)\d{8}(?!\d)", 0)
    return F.regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast("date")
