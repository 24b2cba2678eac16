"""Audience metrics by geographic location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_day_to_date_col
from airtally.functions.geo import parse_coordinates, grid_cell_columns
from airtally.functions.viewing import has_channel
from airtally.operators.audience import aggregate_audience_by_channel, argmax
from airtally.operators.spans import split_spans_by_day, build_viewer_spans
from airtally.sources.tables import read_events

MAP_CELLS_PER_DEGREE = 4


def compute_geo_cell_audience(
    events: DataFrame, cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the audience and top channel per grid cell and date.

    Spans without coordinates are grouped under a null cell.
    """
    spans_with_cells = (
        build_viewer_spans(events, "channel", "geo_location")
        .filter(has_channel())
        .select("*", parse_coordinates())
        .withColumns(grid_cell_columns(cells_per_degree))
    )
    return (
        aggregate_audience_by_channel(
            split_spans_by_day(spans_with_cells), "day", "cell_lat", "cell_lon"
        )
        .groupBy("cell_lat", "cell_lon", epoch_day_to_date_col().alias("date"))
        .agg(
            F.sum("viewer_minutes").alias("viewer_minutes"),
            F.sum("viewers").alias("viewers"),
            argmax("channel", "viewer_minutes").alias("top_channel"),
            (F.max("viewer_minutes") / F.sum("viewer_minutes")).alias("top_share"),
        )
    )


def run_geo_cell_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily audience on a quarter-degree grid."""
    return compute_geo_cell_audience(read_events(spark, data_dir))
