"""Tests for parsing timestamps and coordinates from malformed strings."""

import pytest
from pyspark.sql import functions as F

from airtally.functions.clock import event_epoch_seconds, indexed_epoch_millis
from airtally.functions.geo import (
    parse_coordinates,
    distance_km,
    grid_cell_columns,
    has_valid_coordinates,
)
from tests.support import event, frame


def test_event_time_requires_valid_timestamp_in_strict_format(spark):
    # The third timestamp falls in a daylight saving gap in the session time zone.
    expected = {
        "1970-01-01 00:00:00": 0,
        "1969-12-31 23:59:59": -1,
        "2024-09-29 03:00:00": 1727578800,
        "2024-02-29 23:59:59": 1709251199,
        "2023-02-29 10:00:00": None,
        "2024-13-01 10:00:00": None,
        "2024-03-01 24:00:00": None,
        "2024-03-01 10:00": None,
        "2024-03-01 10:00:00Z": None,
        "２０２４-03-01 10:00:00": None,
    }
    events_df = frame(spark, [event(timestamp, timestamp) for timestamp in expected])
    assert dict(events_df.select("mac", event_epoch_seconds()).collect()) == expected


def test_index_time_requires_one_to_eighteen_digits(spark):
    expected = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "-5": None,
        "5\n": None,
        "": None,
    }
    events_df = frame(spark, [event("A", "", indextime=text) for text in expected])
    assert (
        dict(events_df.select("indextime", indexed_epoch_millis()).collect())
        == expected
    )


def test_coordinates_are_parsed_leniently_and_validated_strictly(spark):
    expected = {
        " -0.1 , 20.25,9": (-0.1, 20.25, True, -1, 81),
        "90,-180": (90, -180, True, 360, -720),
        "0,0": (0, 0, False, None, None),
        "91,1": (91, 1, False, None, None),
        "3.5": (3.5, None, False, None, None),
        "north,7": (None, 7, False, None, None),
        None: (None, None, False, None, None),
    }
    events_df = frame(spark, [event("A", "", geo_location=text) for text in expected])
    parsed_df = events_df.select("geo_location", parse_coordinates()).select(
        "*", has_valid_coordinates()
    )
    assert {
        row[0]: row[1:] for row in parsed_df.withColumns(grid_cell_columns(4)).collect()
    } == expected


def test_distance_km_returns_great_circle_distance(spark):
    point_pairs = [(0, 0, 0, 180), (0, 179.5, 0, -179.5), (10, 20, 10, 20)]
    distances_df = spark.range(1).select(
        *(distance_km(*map(F.lit, pair)) for pair in point_pairs)
    )
    assert tuple(distances_df.first()) == pytest.approx(
        (20015.087, 111.195, 0), abs=1e-3
    )
