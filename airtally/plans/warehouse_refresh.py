"""Refresh the warehouse's average duration, reach and TRP using only its stored minute table."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.viewing import WAREHOUSE_RULES
from airtally.metrics.daily import (
    average_duration,
    aggregate_channel_days_from_minutes,
    compute_rounded_reach_and_trp,
)
from airtally.plans.warehouse_load import (
    WarehouseLoad,
    load_warehouse,
    get_latest_file_date,
)
from airtally.sinks.parquet import store_table
from airtally.steps import side_by_side
from airtally.workspace import materialize, resolve_output_folder


def refresh_metrics(minutes: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite both metric tables from one pass over ``minutes``; return them joined by date."""
    channel_days = materialize(
        aggregate_channel_days_from_minutes(minutes, WAREHOUSE_RULES)
    )
    duration_df, reach_df = side_by_side(
        minutes.sparkSession,
        lambda: store_table(
            average_duration(channel_days), f"{output_dir}/average_viewing_duration"
        ),
        lambda: store_table(
            compute_rounded_reach_and_trp(channel_days), f"{output_dir}/reach_and_trp"
        ),
    )
    joined_df = reach_df.join(
        duration_df.withColumnRenamed("date", "view_date"), "view_date"
    )
    return joined_df.select(
        "channel", "view_date", "trp", "reach", "average_viewing_duration_minutes"
    )


def run_warehouse_metrics_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_output: bool = False,
) -> DataFrame:
    """Refresh the warehouse's average duration, reach and TRP from its minute table.

    That table is first loaded from all landed files, unless the input is a daily load's output.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if not from_output and (latest_date := get_latest_file_date(spark, data_dir)):
        load_warehouse(spark, latest_date, data_dir, output_path)
    minute_table = WarehouseLoad(spark, data_dir if from_output else output_path).table
    if from_output and not minute_table.exists():
        raise FileNotFoundError(f"{minute_table.path} does not exist")
    return refresh_metrics(minute_table.read(), f"{output_path}/warehouse")
