"""Ingest landed event files into the raw event table."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airtally.session import bind_to_session, with_settings
from airtally.sinks.parquet import store_table
from airtally.sinks.tsv import write_tsv
from airtally.sources.event_files import (
    with_file_stats,
    extract_file_events,
    parse_event_files,
    skipped_key_names,
)
from airtally.sources.landing import EVENT_FILES, read_landed_files, repartition_files
from airtally.steps import side_by_side
from airtally.workspace import (
    materialize_table,
    resolve_output_folder,
    new_scratch_path,
)

log = logging.getLogger(__name__)

_FILE_COUNT_COLUMNS = ("key_count", "event_count", "skipped_keys", "skipped_elements")
# Let each task keep this many date partition writers open to avoid sorting its events by date.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


class NoKeysError(ValueError):
    """Raised when no event file in a run has a JSON key, which is treated as corrupt input."""


@dataclass(frozen=True)
class ParsedFiles:
    """Event files parsed once into columnar storage, so file stats can be read without the events.

    ``daily_totals`` holds the counts reported by :meth:`log_totals`, one row per ``file_date``.
    """

    table: DataFrame
    daily_totals: list[Row]

    @classmethod
    def of(cls, files: DataFrame, by_date: bool = False) -> "ParsedFiles":
        """Parse landed files. Set ``by_date`` to partition by date and allow partition pruning."""
        files_with_stats = with_file_stats(parse_event_files(repartition_files(files)))
        extracted_columns = {
            "events": extract_file_events(),
            "skipped_key_names": skipped_key_names(),
        }
        parsed = files_with_stats.withColumns(extracted_columns).drop("body", "content")
        table = _materialize_by_date(parsed) if by_date else materialize_table(parsed)
        totals = table.groupBy("file_date").agg(
            F.count("*").alias("files"),
            F.count_if(F.col("status") == "invalid").alias("invalid"),
            *(F.sum(name).alias(name) for name in _FILE_COUNT_COLUMNS),
        )
        return cls(table, totals.collect())

    def landing_dates(self) -> list[datetime.date]:
        """Return the landing dates of the files in ascending order."""
        return sorted(row.file_date for row in self.daily_totals if row.file_date)

    def landed_between(
        self, start_date: datetime.date, end_date: datetime.date
    ) -> "ParsedFiles":
        """Return the files that landed between ``start_date`` and ``end_date``, inclusive."""
        dates = {
            date for date in self.landing_dates() if start_date <= date <= end_date
        }
        daily_totals = [row for row in self.daily_totals if row.file_date in dates]
        return ParsedFiles(
            self.table.filter(F.col("file_date").between(start_date, end_date)),
            daily_totals,
        )

    def events(self) -> DataFrame:
        """Return one row per event, with its ten fields as strings."""
        return self.table.select(F.inline("events"))

    def skipped_input(self) -> DataFrame:
        """Return the files that are invalid, have no events, or have skipped keys or elements."""
        skipped_count = F.col("skipped_keys") + F.col("skipped_elements")
        skipped_keys_json = F.to_json("skipped_key_names").alias("skipped_keys")
        return (
            self.table.filter((F.col("status") != "ok") | (skipped_count > 0))
            .select("file_name", "status", skipped_keys_json, "skipped_elements")
            .hint("rebalance")
        )

    def log_totals(self) -> Row:
        """Log and return the counts of read and skipped input."""
        count_columns = ("files", "invalid", *_FILE_COUNT_COLUMNS)
        totals = Row(
            **{
                name: sum(row[name] for row in self.daily_totals)
                for name in count_columns
            }
        )
        log.info("read %d events from %d files", totals.event_count, totals.files)
        if any(
            skipped_counts := (
                totals.invalid,
                totals.skipped_keys,
                totals.skipped_elements,
            )
        ):
            log.warning(
                "skipped %d invalid files, %d keys and %d elements", *skipped_counts
            )
        return totals


def _materialize_by_date(parsed: DataFrame) -> DataFrame:
    spark = parsed.sparkSession
    configured_df = with_settings(parsed, _CONCURRENT_WRITER_SETTINGS)
    return bind_to_session(
        store_table(configured_df, new_scratch_path(spark, "table"), "file_date"), spark
    )


def ingest_event_files(files: DataFrame | ParsedFiles, output_dir: str) -> DataFrame:
    """Flatten event files into gzipped TSV files under ``raw_data`` and return the events.

    Fully or partially skipped files are listed under ``skipped_input``. If no file has a JSON key,
    the job fails before overwriting any output.
    """
    parsed = files if isinstance(files, ParsedFiles) else ParsedFiles.of(files)
    totals = parsed.log_totals()
    if not totals.key_count:
        raise NoKeysError(
            f"none of the {totals.files} event files is a JSON object with a key"
        )
    side_by_side(
        parsed.table.sparkSession,
        lambda: write_tsv(parsed.events(), f"{output_dir}/raw_data", gzipped=True),
        lambda: write_tsv(parsed.skipped_input(), f"{output_dir}/skipped_input"),
    )
    return parsed.events()


def run_ingest_event_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten nested JSON event files into the raw event table."""
    files = read_landed_files(spark, data_dir, EVENT_FILES)
    return ingest_event_files(files, resolve_output_folder(spark, output_dir))
