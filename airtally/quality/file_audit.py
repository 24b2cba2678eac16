"""Audit of every landed event file, to detect silent data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.operators.joins import look_up
from airtally.sinks.parquet import store_table
from airtally.sources.event_files import with_file_stats, parse_event_files
from airtally.sources.landing import EVENT_FILES, read_landed_files, repartition_files
from airtally.workspace import materialize, resolve_output_folder

_AUDIT_COLUMNS = (
    "status",
    "key_count",
    "skipped_keys",
    "event_count",
    "skipped_elements",
)


def audit_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one audit row per file, and the names and bodies of the invalid files.

    For duplicate files, ``copy_of`` points to the first file by name with the same body. Bodies
    are parsed once and compared by SHA-256, so duplicate detection never shuffles them.
    """
    file_stats = materialize(
        with_file_stats(parse_event_files(files, fields=StructType())).select(
            "file_name",
            *_AUDIT_COLUMNS,
            F.sha2("body", 256).alias("digest"),
            F.when(F.col("status") == "invalid", F.col("body")).alias("body"),
        )
    )
    originals = file_stats.groupBy("digest").agg(F.min("file_name").alias("original"))
    audit = look_up(file_stats, originals, "digest").select(
        "file_name", *_AUDIT_COLUMNS, F.nullif("original", "file_name").alias("copy_of")
    )
    return audit, file_stats.filter(F.col("status") == "invalid").select(
        "file_name", "body"
    )


def run_audit_event_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every landed event file and quarantine the invalid ones."""
    audit, invalid = audit_files(
        repartition_files(read_landed_files(spark, data_dir, EVENT_FILES))
    )
    store_table(
        invalid, f"{resolve_output_folder(spark, output_dir)}/quarantined_files"
    )
    return audit
