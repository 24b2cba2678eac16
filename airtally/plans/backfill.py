"""Backfill of the daily schedule: one batch run per landing date over a trailing 7-day window."""

import datetime
import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.plans.batch import publish_audience
from airtally.plans.ingest import NoKeysError, ParsedFiles
from airtally.sinks.parquet import create_empty_df
from airtally.sinks.published import REACH_AND_TRP, TOTAL_HOURS, PublishedTable
from airtally.sources.landing import EVENT_FILES, PROGRAM_FILES, read_landed_files
from airtally.steps import side_by_side
from airtally.workspace import resolve_output_folder

log = logging.getLogger(__name__)

WINDOW_DAYS = 7
# Small stages leave cores idle, so a few runs execute concurrently to improve utilization.
_MAX_CONCURRENT_RUNS = 3


def get_run_output_dir(output_dir: str, run_date: datetime.date) -> str:
    """Return the output directory for a run date."""
    return f"{output_dir}/run_{run_date}"


def replay_day(
    event_files: DataFrame | ParsedFiles,
    program_files: DataFrame,
    output_dir: str,
    run_date: datetime.date,
) -> bool:
    """Run the batch job for one date, reading only that run's files. Return True on success."""
    file_date = F.col("file_date")
    start_date = run_date - datetime.timedelta(days=WINDOW_DAYS - 1)
    if isinstance(event_files, ParsedFiles):
        window_event_files = event_files.landed_between(start_date, run_date)
    else:
        window_event_files = event_files.filter(file_date.between(start_date, run_date))
    available_program_files = program_files.filter(file_date <= run_date)
    try:
        publish_audience(
            window_event_files,
            available_program_files,
            get_run_output_dir(output_dir, run_date),
        )
    except NoKeysError as error:
        log.error("the run for %s failed: %s", run_date, error)
        return False
    return True


def read_run_metrics(
    spark: SparkSession, output_dir: str, run_dates: list[datetime.date]
) -> DataFrame:
    """Read the viewing hours, TRP and reach published by each of the given runs."""

    def read_all_runs(table: PublishedTable) -> DataFrame:
        run_dfs = (
            table.read(spark, get_run_output_dir(output_dir, date)).select(
                F.lit(date), "*"
            )
            for date in run_dates
        )
        empty_df = create_empty_df(spark, f"run_date date, {table.schema}")
        return functools.reduce(DataFrame.union, run_dfs, empty_df)

    join_keys = ["run_date", "channel", "date"]
    reach = read_all_runs(REACH_AND_TRP).withColumnRenamed("view_date", "date")
    metrics = read_all_runs(TOTAL_HOURS).join(reach, join_keys)
    return metrics.select(*join_keys, "total_viewership_hours", "trp", "reach")


def run_rolling_week_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Run the batch job for every landing date over its trailing seven days of files.

    Each file is used by up to seven runs but parsed only once.
    If ``run_date`` is given, only that date is rerun and other runs' outputs are left unchanged.
    """
    output_root = resolve_output_folder(spark, output_dir)
    event_files = read_landed_files(spark, data_dir, EVENT_FILES)
    program_files = read_landed_files(spark, data_dir, PROGRAM_FILES)
    if run_date:
        run_dates = [run_date]
    else:
        event_files = ParsedFiles.of(
            event_files.dropna(subset="file_date"), by_date=True
        )
        run_dates = event_files.landing_dates()
    run_for_date = functools.partial(
        replay_day, event_files, program_files, output_root
    )
    runs = (functools.partial(run_for_date, date) for date in run_dates)
    succeeded = side_by_side(spark, *runs, at_once=_MAX_CONCURRENT_RUNS)
    return read_run_metrics(
        spark, output_root, [date for date, ok in zip(run_dates, succeeded) if ok]
    )
