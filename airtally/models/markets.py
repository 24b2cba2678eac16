"""Regional markets, defined as connected components of the grid cells that devices report from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.geo import (
    parse_coordinates,
    grid_cell_columns,
    has_valid_coordinates,
)
from airtally.functions.viewing import has_mac
from airtally.operators.components import find_connected_components
from airtally.sources.tables import read_events
from airtally.workspace import materialize, materialize_table

MARKET_CELLS_PER_DEGREE = 8
# Tile width in cells. On the default grid, under 140,000 cells worldwide lie on tile borders.
TILE_CELLS = 128
# Cell ids are row-major, with a stride far larger than the number of cells in a row.
_ROW_STRIDE = 1 << 32
# A cell itself, its eastern neighbour and its three northern ones; the rest follow by symmetry.
_ADJACENT_CELL_OFFSETS = (0, 1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def assign_geo_markets(
    events: DataFrame, cells_per_degree: int = MARKET_CELLS_PER_DEGREE
) -> DataFrame:
    """Assign each occupied grid cell to a market, identified by its cell with the lowest id."""
    device_cells = materialize(
        events.filter(has_mac())
        .select("mac", parse_coordinates())
        .filter(has_valid_coordinates())
        .withColumns(grid_cell_columns(cells_per_degree))
        .select("mac", "cell_lat", "cell_lon")
        .distinct()
        .withColumn("node", F.col("cell_lat") * _ROW_STRIDE + F.col("cell_lon"))
    )
    cells = materialize(
        device_cells.groupBy("node", "cell_lat", "cell_lon").agg(
            F.count("*").alias("cell_devices")
        )
    )
    cell_components = materialize_table(
        cells.join(find_connected_components(_build_adjacency_edges(cells)), "node")
    )
    markets = cell_components.groupBy("component").agg(
        F.min_by("cell_lat", "node").alias("market_lat"),
        F.min_by("cell_lon", "node").alias("market_lon"),
        F.count("*").alias("market_cells"),
    )
    device_counts = (
        device_cells.join(cell_components, "node")
        .groupBy("component")
        .agg(F.count_distinct("mac").alias("market_devices"))
    )
    return (
        cell_components.join(markets, "component")
        .join(device_counts, "component")
        .select(
            "cell_lat",
            "cell_lon",
            "market_lat",
            "market_lon",
            "market_cells",
            "cell_devices",
            "market_devices",
        )
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    tile_row, tile_column = (
        F.floor(F.col(axis) / TILE_CELLS) for axis in ("cell_lat", "cell_lon")
    )
    adjacent_nodes = F.array(
        *(F.col("node") + offset for offset in _ADJACENT_CELL_OFFSETS)
    )
    return cells.select(
        (tile_row * _ROW_STRIDE + tile_column).alias("tile"),
        F.col("node").alias("a"),
        F.explode(adjacent_nodes).alias("b"),
    ).join(cells.select(F.col("node").alias("b")), "b", "left_semi")


def run_geo_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify regional markets as connected components on a 1/8-degree grid."""
    return assign_geo_markets(read_events(spark, data_dir))
