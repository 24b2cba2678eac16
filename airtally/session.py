"""Spark session settings, for performance only: jobs work with any session and never modify it."""

import math
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that causes an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task write a week of date partitions concurrently instead of sorting by date first. Open
    # writers cannot spill, so Spark falls back to sorting for dates beyond this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "10",
    # Events compress so well that a 512 KB file split already justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
}
# Only the DataSource V2 Parquet reader can answer a count from the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(
    app_name: str = "airtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session of the same application."""
    if df.sparkSession is session:
        return df
    view_name = f"rows_{uuid.uuid4().hex}"
    # Without the no-op filter, dropping the view would also uncache ``df``.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a clone of its session with extra ``settings``; derived DataFrames inherit it."""
    return bind_to_session(df, _clone_session(df.sparkSession, settings))


def with_min_shuffle_partitions(df: DataFrame, min_partitions: float) -> DataFrame:
    """Return ``df`` with at least ``min_partitions`` in its upstream and downstream shuffles.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions,
    so task size grows with the data. This is a no-op if one partition per core is enough.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if min_partitions <= cores:
        return df
    settings = {
        "spark.sql.shuffle.partitions": str(math.ceil(min_partitions / cores) * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return with_settings(df, settings)


def read_with_partition_size(
    spark: SparkSession,
    read_fn: Callable[[SparkSession], DataFrame],
    rows_per_task: int,
    row_count: int | None = None,
) -> DataFrame:
    """Read a Parquet table with ``read_fn``, in tasks of about ``rows_per_task`` or one row group.

    File splits follow the settings of the reading session, wherever the rows are used later.
    If ``row_count`` is omitted, rows are counted first, using the footers for whole-file scans.
    """
    if row_count is None:
        row_count = read_fn(_clone_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS)).count()
    num_tasks = math.ceil(row_count / rows_per_task)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return read_fn(spark)
    # With a nonzero file open cost, Spark packs one extra file into each task.
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.files.openCostInBytes": "0",
    }
    read_session = _clone_session(spark, settings)
    return bind_to_session(read_fn(read_session), spark)


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-wide settings cannot be set at runtime, and already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
