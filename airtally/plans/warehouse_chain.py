"""Warehouse pipeline that builds the minute table, the hours table and then the daily top ten."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.viewing import WAREHOUSE_RULES
from airtally.metrics.daily import (
    aggregate_channel_days_from_minutes,
    top_channels,
    total_hours,
)
from airtally.metrics.minute_table import (
    MINUTE_KEY,
    MINUTE_TABLE,
    build_date_partitioned_minute_table,
    build_full_segments,
)
from airtally.sinks.parquet import store_table
from airtally.sources.tables import read_events, read_programs
from airtally.workspace import resolve_output_folder


def run_warehouse_script_chain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the minute and hours tables, and rank channels using the warehouse rules."""
    output_path = resolve_output_folder(spark, output_dir)
    segments = build_full_segments(read_events(spark, data_dir))
    minutes = build_date_partitioned_minute_table(
        segments, read_programs(spark, data_dir)
    )
    stored_minutes = store_table(
        minutes, f"{output_path}/{MINUTE_TABLE}", "date", sorted_by=MINUTE_KEY
    )
    hours = total_hours(
        aggregate_channel_days_from_minutes(stored_minutes, WAREHOUSE_RULES),
        WAREHOUSE_RULES,
    )
    return top_channels(store_table(hours, f"{output_path}/total_viewership_hours"))
