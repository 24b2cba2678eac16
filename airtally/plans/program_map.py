"""Upsert the supplier's daily snapshots into the program map and build its history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.incremental.change_log import ChangeLog
from airtally.operators.programs import deduplicate_programs
from airtally.schemas import PROGRAM_COLUMNS
from airtally.sources.landing import PROGRAM_FILES, read_landed_files
from airtally.sources.program_files import parse_program_files
from airtally.sources.tables import read_programs
from airtally.workspace import resolve_output_folder

_STORED_SCHEMA = "program_id string, file_date date, file_name string, program_name string, genre string"


class ProgramMapStore:
    """Stores one row per program, from the latest snapshot that lists it. Rows are never deleted.

    Each row records its source snapshot, so upserts are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = ChangeLog(spark, path, _STORED_SCHEMA, _get_latest_entries)

    def start_from(self, programs: DataFrame) -> None:
        """Seed an empty store with an existing map. Any snapshot overrides the seeded rows."""
        null = F.lit(None)
        null_source_columns = {
            "file_date": null.cast("date"),
            "file_name": null.cast("string"),
        }
        self._log.append(
            0, deduplicate_programs(programs).withColumns(null_source_columns)
        )

    def upsert(self, entries: DataFrame) -> None:
        """Upsert the entries parsed from snapshot files."""
        self._log.append(self._log.next_version(), _get_latest_entries(entries))

    def read(self) -> DataFrame:
        """Return the current map, with each row's source ``file_name`` and ``file_date``."""
        return self._log.read()


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest_entry = F.max(F.struct("file_date", "file_name", "program_name", "genre"))
    return (
        entries.filter(F.col("program_id").isNotNull())
        .groupBy("program_id")
        .agg(latest_entry.alias("entry"))
        .select("program_id", "entry.*")
    )


def diff_program_map(current: DataFrame, original: DataFrame) -> DataFrame:
    """Label each row of ``current`` as inserted, updated or unchanged relative to ``original``."""
    entry = F.struct("program_name", "genre")
    before = deduplicate_programs(original).select("program_id", entry.alias("before"))
    change_type = F.when(F.col("before").isNull(), "inserted").when(
        entry != F.col("before"), "updated"
    )
    return current.join(before, "program_id", "left").select(
        *PROGRAM_COLUMNS,
        change_type.otherwise("unchanged").alias("change"),
        F.col("file_name").alias("source_file"),
    )


def build_program_history(files: DataFrame) -> DataFrame:
    """Build the validity periods (SCD Type 2) of each program's name and genre.

    The snapshot for a date is its last file by name. ``valid_to`` is exclusive, and null if the
    latest snapshot still lists the entry.
    """
    # There is only one row per date, so the unpartitioned window is cheap.
    snapshots = (
        files.groupBy("file_date")
        .agg(F.max("file_name").alias("file_name"))
        .withColumn("next_date", F.lead("file_date").over(Window.orderBy("file_date")))
    )
    entries = parse_program_files(files).join(snapshots, ["file_date", "file_name"])
    entry_window = Window.partitionBy(*PROGRAM_COLUMNS).orderBy("file_date")
    is_consecutive = (
        F.lag("next_date").over(entry_window).eqNullSafe(F.col("file_date"))
    )
    return (
        deduplicate_programs(entries, "file_date", "next_date")
        .withColumn("begins", ~is_consecutive)
        .withColumn("period", F.count_if("begins").over(entry_window))
        .groupBy(*PROGRAM_COLUMNS, "period")
        .agg(
            F.min("file_date").alias("valid_from"),
            F.max_by("next_date", "file_date").alias("valid_to"),
        )
        .select("program_id", "valid_from", "valid_to", "program_name", "genre")
    )


def run_load_program_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every line of the supplier's program files as string columns."""
    return parse_program_files(read_landed_files(spark, data_dir, PROGRAM_FILES)).drop(
        "file_date"
    )


def run_upsert_program_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the supplier's snapshots and return the program map with each row's change type."""
    original = read_programs(spark, data_dir)
    store = ProgramMapStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/program_mapping"
    )
    store.start_from(original)
    store.upsert(parse_program_files(read_landed_files(spark, data_dir, PROGRAM_FILES)))
    return diff_program_map(store.read(), original)


def run_program_mapping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated history of each program's name and genre."""
    return build_program_history(read_landed_files(spark, data_dir, PROGRAM_FILES))
