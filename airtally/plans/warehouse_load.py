"""Daily incremental load of the warehouse minute table from the landed files."""

import dataclasses
import datetime
import functools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_day_to_date
from airtally.incremental.change_log import ChangeLog, net_rows
from airtally.incremental.span_store import SpanStore
from airtally.metrics.minute_table import (
    MINUTE_KEY,
    MINUTE_SCHEMA,
    MINUTE_TABLE,
    build_bucketed_minute_table,
)
from airtally.operators.events import STATE_COLUMNS, filter_timed_events
from airtally.operators.programs import deduplicate_programs
from airtally.operators.spans import split_spans_by_day
from airtally.plans.ingest import ParsedFiles
from airtally.session import read_with_partition_size
from airtally.sinks.parquet import DatePartitionedTable
from airtally.sinks.tsv import write_tsv
from airtally.sources.filesystem import list_child_names, create_file
from airtally.sources.landing import EVENT_FILES, read_file_revisions
from airtally.sources.tables import read_programs
from airtally.steps import side_by_side, with_retries
from airtally.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

MAX_RETRIES = 3
RETRY_DELAY_SECONDS = 10.0
# Number of device buckets per day. Each bucket can be overwritten independently.
DEVICE_BUCKETS = 8
# A stored minute row takes about a byte, so sizing tasks by bytes would give a few very long ones.
_MINUTES_PER_TASK = 5_000_000
_TABLE_SCHEMA = f"{MINUTE_SCHEMA}, date date, bucket int"
_FILES_SCHEMA = "file_name string, revision string"
_PROGRAMS_SCHEMA = "program_id string, program_name string, genre string, sign long"


class WarehouseLoad:
    """Manages the warehouse table, its Parquet export and their load state under ``output_dir``.

    A run parses only the file dates with new or rewritten files, and writes only the (day, device
    bucket) partitions affected by those files or by program map changes. Each step is idempotent
    and commits its result last, so retries, restarts and reruns all produce the same output.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.exported, self.table = (
            DatePartitionedTable(
                spark,
                f"{base_dir}/{MINUTE_TABLE}",
                _TABLE_SCHEMA,
                ("bucket",),
                MINUTE_KEY,
            )
            for base_dir in (f"{output_dir}/export", f"{output_dir}/warehouse")
        )
        self._spark = spark
        self._reports = f"{output_dir}/skipped_input"
        self._spans = SpanStore(spark, f"{output_dir}/state/spans", *STATE_COLUMNS)
        self._merged_files = ChangeLog(
            spark, f"{output_dir}/state/files", _FILES_SCHEMA
        )
        self._loaded_map = ChangeLog(
            spark, f"{output_dir}/state/map", _PROGRAMS_SCHEMA, net_rows
        )
        # Holds an empty marker file per completed load, named after its span version count.
        self._loads = f"{output_dir}/state/loads"

    def merge_files(self, files: DataFrame) -> None:
        """Merge events from files whose current revision has not been merged yet.

        Unreadable input is logged and listed in a new folder under ``skipped_input``.
        """
        new_files = files.join(
            self._merged_files.read(), ["file_name", "revision"], "anti"
        )
        dates = [
            row.file_date for row in new_files.select("file_date").distinct().collect()
        ]
        if not dates:
            return
        # Re-read whole dates: this is idempotent and keeps file contents out of a join.
        parsed = ParsedFiles.of(files.filter(F.col("file_date").isin(dates)))
        version = self._merged_files.next_version()
        timed_events = filter_timed_events(parsed.events())
        report_path = f"{self._reports}/load_{version}"
        totals = parsed.log_totals()
        side_by_side(
            self._spark,
            lambda: self._spans.merge(
                self._spans.log.next_version(), timed_events, totals.event_count
            ),
            lambda: write_tsv(parsed.skipped_input(), report_path),
        )
        self._merged_files.append(version, parsed.table.select("file_name", "revision"))

    def merged_versions(self) -> int:
        """Return the span version count. A load pins it so that a merge can run concurrently."""
        return self._spans.log.next_version()

    def changed_programs(self, programs: DataFrame) -> DataFrame | None:
        """Return the signed diff of ``programs`` against the loaded map, or None if they match."""
        incoming = deduplicate_programs(programs).withColumn("sign", F.lit(1))
        retractions = self._loaded_map.history().withColumn("sign", -F.col("sign"))
        changes = materialize(net_rows(retractions.unionByName(incoming)))
        return None if changes.isEmpty() else changes

    def stale_parts(
        self, version_count: int, program_changes: DataFrame | None
    ) -> list[tuple[int, int]]:
        """Return the (epoch day, bucket) partitions invalidated by new spans or program changes.

        Previously loaded spans are read only if the program map has changed.
        """
        loaded_count = self._loaded_versions()
        affected_spans = [
            self._spans.log.changes(version)
            for version in range(loaded_count, version_count)
        ]
        if program_changes is not None and loaded_count:
            affected_spans.append(
                self._spans.log.history(version_count - 1).join(
                    program_changes, "program_id", "semi"
                )
            )
        if not affected_spans:
            return []
        segments = _build_bucketed_segments(
            functools.reduce(DataFrame.unionByName, affected_spans)
        )
        return sorted(map(tuple, segments.select("day", "bucket").distinct().collect()))

    def export(
        self, version_count: int, partitions: list[tuple[int, int]], programs: DataFrame
    ) -> None:
        """Export the minute rows of the given partitions, one folder per date."""
        spans = self._spans.log.read(version_count - 1).filter(
            F.col("closing_day") >= min(partitions)[0]
        )
        partition_id = F.col("day") * DEVICE_BUCKETS + F.col("bucket")
        target_ids = [day * DEVICE_BUCKETS + bucket for day, bucket in partitions]
        segments = _build_bucketed_segments(spans).filter(partition_id.isin(target_ids))
        minutes = build_bucketed_minute_table(
            segments, programs, partition_id, len(partitions)
        )
        self.exported.replace_parts(minutes, partitions)

    def load(self, partitions: list[tuple[int, int]]) -> None:
        """Overwrite the given partitions of the warehouse table with their exported data."""

        def read_export(session: SparkSession) -> DataFrame:
            return dataclasses.replace(self.exported, spark=session).read_parts(
                partitions
            )

        self.table.replace_parts(
            read_with_partition_size(self._spark, read_export, _MINUTES_PER_TASK),
            partitions,
        )

    def record(self, version_count: int, program_changes: DataFrame | None) -> None:
        """Commit the span version count and program map changes that the table now reflects."""
        if version_count > self._loaded_versions():
            create_file(self._spark, f"{self._loads}/{version_count}", b"")
        if program_changes is not None:
            self._loaded_map.append(self._loaded_map.next_version(), program_changes)

    def _loaded_versions(self) -> int:
        return max(map(int, list_child_names(self._spark, self._loads)), default=0)


def _build_bucketed_segments(spans: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64("mac"), DEVICE_BUCKETS).cast("int")
    return split_spans_by_day(spans).withColumn("bucket", bucket)


def load_warehouse(
    spark: SparkSession,
    run_date: datetime.date,
    input_dir: str,
    output_dir: str,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> list[datetime.date]:
    """Load the files landed on or before ``run_date`` and return the dates written."""
    return catch_up(spark, [run_date], input_dir, output_dir, retry_delay_seconds)[0]


def catch_up(
    spark: SparkSession,
    run_dates: Sequence[datetime.date],
    input_dir: str,
    output_dir: str,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> list[list[datetime.date]]:
    """Run the load for one or more dates in order and return the dates written by each run.

    Runs are pipelined: each run's files are merged while the previous run writes its minute rows.
    """
    warehouse = WarehouseLoad(spark, output_dir)
    programs = read_programs(spark, input_dir)

    def run_with_retries(step: Callable, *args):
        return with_retries(lambda: step(*args), MAX_RETRIES, retry_delay_seconds)

    def merge(run_date: datetime.date) -> None:
        run_with_retries(
            lambda: warehouse.merge_files(
                _list_files_landed_by(spark, input_dir, run_date)
            )
        )

    def publish(
        version_count: int, program_changes: DataFrame | None
    ) -> list[datetime.date]:
        if partitions := run_with_retries(
            warehouse.stale_parts, version_count, program_changes
        ):
            run_with_retries(warehouse.export, version_count, partitions, programs)
            run_with_retries(warehouse.load, partitions)
        run_with_retries(warehouse.record, version_count, program_changes)
        days = sorted({day for day, _ in partitions})
        log.info("loaded %d parts of %d days", len(partitions), len(days))
        return [epoch_day_to_date(day) for day in days]

    first_date, *remaining_dates = run_dates
    _, program_changes = side_by_side(
        spark,
        lambda: merge(first_date),
        lambda: run_with_retries(warehouse.changed_programs, programs),
    )
    written_dates = []
    for run_date in remaining_dates:
        publish_previous = functools.partial(
            publish, warehouse.merged_versions(), program_changes
        )
        written_dates.append(
            side_by_side(spark, publish_previous, functools.partial(merge, run_date))[0]
        )
        program_changes = None
    return [*written_dates, publish(warehouse.merged_versions(), program_changes)]


def _list_files_landed_by(
    spark: SparkSession, input_dir: str, run_date: datetime.date
) -> DataFrame:
    # A zero-byte file with no date in its name has a null file_date, but must still be reported.
    file_date = F.coalesce("file_date", F.lit(run_date))
    files = read_file_revisions(spark, input_dir, EVENT_FILES).withColumn(
        "file_date", file_date
    )
    return files.filter(F.col("file_date") <= run_date)


def get_latest_file_date(spark: SparkSession, input_dir: str) -> datetime.date | None:
    """Return the latest landing date of any event file."""
    return (
        read_file_revisions(spark, input_dir, EVENT_FILES)
        .agg(F.max("file_date"))
        .first()[0]
    )


def compute_device_day_coverage(minutes: DataFrame) -> DataFrame:
    """Summarise the warehouse table's row counts and time range per device and date."""
    return minutes.groupBy("MAC_ID", "date").agg(
        F.count("*").alias("minute_rows"),
        F.count("channel").alias("channel_minutes"),
        F.count("program_name").alias("named_minutes"),
        F.min("datetime").alias("first_minute"),
        F.max("datetime").alias("last_minute"),
    )


def run_daily_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Load the warehouse minute table for a run date and return its coverage summary.

    Without a run date, load up to the day before the latest file date, then load that last date.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if run_date is not None:
        load_warehouse(spark, run_date, data_dir, output_path)
    elif latest_date := get_latest_file_date(spark, data_dir):
        catch_up(
            spark,
            [latest_date - datetime.timedelta(days=1), latest_date],
            data_dir,
            output_path,
        )
    return compute_device_day_coverage(WarehouseLoad(spark, output_path).table.read())
