"""Geospatial expressions for the free-text ``geo_location`` field reported by set-top boxes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def parse_coordinates() -> Column:
    """Return a select expression adding ``latitude`` and ``longitude``, each null if unparseable.

    Uses a single-row generator to block predicate pushdown. With plain columns, the text would be
    parsed again for every comparison in a downstream filter.
    """
    latitude, longitude = (
        F.split_part("geo_location", F.lit(","), F.lit(part)).try_cast("double")
        for part in (1, 2)
    )
    return F.inline(
        F.array(F.struct(latitude.alias("latitude"), longitude.alias("longitude")))
    )


def has_valid_coordinates() -> Column:
    """Return whether the coordinates are in range and not 0,0 (no position fix). Never null."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def grid_cell_columns(cells_per_degree: int) -> dict[str, Column]:
    """Return grid indices ``cell_lat`` and ``cell_lon``, both null for invalid coordinates."""
    return {
        name: F.when(
            has_valid_coordinates(),
            F.floor(F.col(coord) * cells_per_degree).cast("int"),
        )
        for name, coord in (("cell_lat", "latitude"), ("cell_lon", "longitude"))
    }


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance between points given in degrees; null if any input is null."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
