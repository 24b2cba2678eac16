"""Build chart-ready report extracts from the published metric tables."""

import functools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import MINUTES_PER_HOUR
from airtally.operators.ordering import with_position
from airtally.operators.spans import split_spans_by_day, build_event_spans
from airtally.plans.batch import publish_daily_metrics, run_audience_batch_job
from airtally.sinks.parquet import create_empty_df
from airtally.sinks.published import (
    DAILY_TABLES,
    REACH_AND_TRP,
    TOP_CHANNELS,
    TOTAL_HOURS,
)
from airtally.sinks.tsv import write_tsv
from airtally.sources.filesystem import exists
from airtally.sources.tables import read_events
from airtally.steps import side_by_side
from airtally.workspace import resolve_output_folder

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
# Maps each ranked metric to its source table, date column and value column.
RANKED_METRICS = {
    "hours": (TOTAL_HOURS.name, "date", "total_viewership_hours"),
    "reach": (REACH_AND_TRP.name, "view_date", "reach"),
    "trp": (REACH_AND_TRP.name, "view_date", "trp"),
}


@dataclass(frozen=True)
class Report:
    """Report ``extracts`` keyed by name, and the names of any ``missing`` published tables."""

    extracts: dict[str, DataFrame]
    missing: list[str]


def write_report(spark: SparkSession, published_dir: str, report_dir: str) -> Report:
    """Write the rankings, top channels and table previews without modifying ``published_dir``."""
    tables = _read_published(spark, published_dir)
    extracts = {"rankings": _compute_rankings(spark, tables)}
    if TOP_CHANNELS.name in tables:
        extracts[TOP_CHANNELS.name] = tables[TOP_CHANNELS.name]
    return _write_extracts(spark, tables, extracts, report_dir)


def write_channel_report(
    spark: SparkSession, published_dir: str, report_dir: str
) -> Report:
    """Write per-channel metrics for the whole period, plus previews of the published tables.

    ``published_dir`` is not modified. Metrics from a missing table are null.
    """
    tables = _read_published(spark, published_dir)
    return _write_extracts(
        spark, tables, {"channels": _compute_channel_totals(spark, tables)}, report_dir
    )


def _read_published(spark: SparkSession, published_dir: str) -> dict[str, DataFrame]:
    tables = {}
    for table in DAILY_TABLES:
        if exists(spark, table.path(published_dir)):
            tables[table.name] = table.read(spark, published_dir)
        else:
            log.warning(
                "%s is missing and left out of the report", table.path(published_dir)
            )
    return tables


def _write_extracts(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    extracts: dict[str, DataFrame],
    report_dir: str,
) -> Report:
    extracts = extracts | {
        f"preview_{table.name}": table.ordered(tables[table.name]).limit(PREVIEW_ROWS)
        for table in DAILY_TABLES
        if table.name in tables
    }
    writes = (
        functools.partial(write_tsv, df, f"{report_dir}/{name}")
        for name, df in extracts.items()
    )
    side_by_side(spark, *writes)
    return Report(
        extracts, [table.name for table in DAILY_TABLES if table.name not in tables]
    )


def _compute_channel_totals(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> DataFrame:
    """Compute per-channel totals with a union and a single aggregation, avoiding joins."""
    union_df = create_empty_df(
        spark, "channel string, minutes long, trp long, reach double, rank int"
    )
    # Published hours represent whole minutes, so sum them as integers to avoid rounding errors.
    minutes = F.round(F.col("total_viewership_hours") * MINUTES_PER_HOUR).cast("long")
    columns_by_table = {
        TOTAL_HOURS.name: [minutes.alias("minutes")],
        REACH_AND_TRP.name: ["trp", "reach"],
        TOP_CHANNELS.name: ["rank"],
    }
    for name in sorted(columns_by_table.keys() & tables.keys()):
        metrics_df = tables[name].select("channel", *columns_by_table[name])
        union_df = union_df.unionByName(metrics_df, allowMissingColumns=True)
    return union_df.groupBy("channel").agg(
        (F.sum("minutes") / MINUTES_PER_HOUR).alias("total_viewership_hours"),
        F.sum("trp").alias("trp"),
        F.avg("reach").alias("average_reach"),
        F.when(F.lit(TOP_CHANNELS.name in tables), F.count("rank")).alias(
            "top_ten_days"
        ),
    )


def _compute_rankings(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rank all channel-days within each metric by descending value."""
    metric_values = create_empty_df(
        spark, "metric string, channel string, date date, value double"
    )
    for metric, (table_name, date_column, value_column) in RANKED_METRICS.items():
        if table_name in tables:
            columns = (
                F.lit(metric),
                "channel",
                date_column,
                F.col(value_column).cast("double"),
            )
            metric_values = metric_values.union(tables[table_name].select(*columns))
    ranked, _ = with_position(
        metric_values, "metric", F.desc("value"), "date", "channel"
    )
    start_positions = ranked.groupBy("metric").agg(F.min("position").alias("start"))
    position_in_metric = F.col("position") - F.col("start") + 1
    return (
        ranked.join(start_positions, "metric")
        .withColumn("position", position_in_metric)
        .drop("start")
    )


def run_report_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_output: bool = False,
) -> DataFrame:
    """Write the daily metrics report and return its rankings.

    The metrics are first published from the events, unless the input is an earlier run's output.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if not from_output:
        spans = build_event_spans(read_events(spark, data_dir), "channel", "code")
        publish_daily_metrics(split_spans_by_day(spans), output_path)
    published_dir = data_dir if from_output else output_path
    return write_report(spark, published_dir, f"{output_path}/report").extracts[
        "rankings"
    ]


def run_published_channel_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_output: bool = False,
) -> DataFrame:
    """Report each channel's hours, TRP, mean reach and top-ten days from the published tables.

    The batch job runs first and publishes them, unless the input is an earlier run's output.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if not from_output:
        run_audience_batch_job(spark, data_dir, output_path)
    published_dir = data_dir if from_output else output_path
    return write_channel_report(spark, published_dir, f"{output_path}/report").extracts[
        "channels"
    ]
