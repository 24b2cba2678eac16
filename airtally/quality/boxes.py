"""Detect device anomalies that distort the metrics: silences, relocations and shared MACs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_day_to_date_col,
    period_index,
)
from airtally.functions.geo import (
    parse_coordinates,
    distance_km,
    grid_cell_columns,
    has_valid_coordinates,
)
from airtally.functions.viewing import is_standby
from airtally.operators.audience import share_of_partition
from airtally.operators.events import latest_event, filter_viewer_events
from airtally.operators.neighbours import with_previous
from airtally.sources.tables import read_events
from airtally.workspace import materialize

SILENCE_SECONDS = 6 * SECONDS_PER_HOUR

# A single device cannot move more than JUMP_KM within JUMP_SECONDS.
JUMP_KM = 50
JUMP_SECONDS = 600
SHARED_MAC_MIN_JUMPS = 10

HOME_CELLS_PER_DEGREE = 8
HOME_MIN_EVENTS = 3


def detect_device_silences(
    events: DataFrame, threshold_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Find event gaps longer than ``threshold_seconds``, with the device state when each began.

    The gap after a device's last event is measured to the end of the data. No such gap fits inside
    a time bucket of ``threshold_seconds``, so only each bucket's first and last events are kept.
    """
    time_buckets = materialize(
        filter_viewer_events(events)
        .groupBy("mac", period_index("second", threshold_seconds).alias("period"))
        .agg(F.min("second").alias("first_second"), latest_event("code").alias("last"))
        .select("mac", "first_second", "last.second", "last.channel", "last.code")
    )
    end_of_data = time_buckets.agg(F.max("second")).scalar()
    next_event_second = F.lead("first_second").over(
        Window.partitionBy("mac").orderBy("second")
    )
    return time_buckets.select(
        "mac",
        F.timestamp_seconds("second").alias("silent_from"),
        F.timestamp_seconds(next_event_second).alias("silent_until"),
        (F.coalesce(next_event_second, end_of_data) - F.col("second")).alias(
            "silent_seconds"
        ),
        "channel",
        "code",
        is_standby().alias("after_standby"),
    ).filter(F.col("silent_seconds") > threshold_seconds)


def detect_shared_macs(events: DataFrame) -> DataFrame:
    """Count position fixes and impossible jumps per MAC address, and flag shared addresses.

    A shared address can have any number of fixes per second, so the previous fix is looked up in
    one-minute blocks.
    """
    fix_columns = ("second", "latitude", "longitude")
    fixes = (
        filter_viewer_events(events)
        .select("mac", "second", parse_coordinates())
        .filter(has_valid_coordinates())
    )
    fixes_with_previous = with_previous(
        fixes.distinct(),
        fix_columns,
        order=fix_columns,
        block_seconds=SECONDS_PER_MINUTE,
    )
    previous = F.col("previous")
    distance = distance_km(
        previous.latitude, previous.longitude, F.col("latitude"), F.col("longitude")
    )
    is_jump = (F.col("second") - previous.second <= JUMP_SECONDS) & (distance > JUMP_KM)
    return (
        fixes_with_previous.groupBy("mac")
        .agg(F.count("*").alias("fixes"), F.count_if(is_jump).alias("jumps"))
        .withColumn("is_shared", F.col("jumps") >= SHARED_MAC_MIN_JUMPS)
    )


def detect_device_relocations(
    events: DataFrame, threshold_km: float = JUMP_KM
) -> DataFrame:
    """Find dates on which a device's home location moves more than ``threshold_km``.

    The daily home location is the centre of the grid cell containing most of the device's positions.
    A majority and a minimum event count are required, so an outlier does not count as a relocation.
    """
    centre_columns = {
        f"to_{axis}": (F.col(cell_column) + 0.5) / HOME_CELLS_PER_DEGREE
        for axis, cell_column in (("latitude", "cell_lat"), ("longitude", "cell_lon"))
    }
    home_locations = (
        filter_viewer_events(events)
        .select(
            "mac",
            epoch_day_to_date_col(period_index("second", SECONDS_PER_DAY)).alias(
                "date"
            ),
            parse_coordinates(),
        )
        .filter(has_valid_coordinates())
        .withColumns(grid_cell_columns(HOME_CELLS_PER_DEGREE))
        .groupBy("mac", "date", "cell_lat", "cell_lon")
        .count()
        .withColumn("share", share_of_partition("count", "mac", "date"))
        .filter((F.col("share") > 0.5) & (F.col("count") >= HOME_MIN_EVENTS))
        .withColumns(centre_columns)
    )
    device_window = Window.partitionBy("mac").orderBy("date")
    origin_columns = [
        F.lag(name).over(device_window).alias(name.replace("to_", "from_"))
        for name in centre_columns
    ]
    moves = home_locations.select("mac", "date", *origin_columns, *centre_columns)
    distance = distance_km(
        *map(F.col, ("from_latitude", "from_longitude", *centre_columns))
    )
    return moves.withColumn("distance_km", F.round(distance)).filter(
        distance > threshold_km
    )


def run_device_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report device silences longer than six hours and whether each follows a standby event."""
    return detect_device_silences(read_events(spark, data_dir))


def run_shared_mac_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag MAC addresses shared by multiple devices, based on impossible position jumps."""
    return detect_shared_macs(read_events(spark, data_dir))


def run_device_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices that relocated to another area, with the date of each move."""
    return detect_device_relocations(read_events(spark, data_dir))
