"""Detection of channels and devices that are counted more than once due to spelling variants.

All metrics compare names byte by byte. These reports show the impact and which names to merge.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.viewing import has_channel
from airtally.operators.audience import (
    count_distinct_viewers,
    share_of_partition,
    viewer_minutes,
)
from airtally.operators.events import filter_viewer_events
from airtally.operators.spans import build_viewer_spans
from airtally.sources.tables import read_events


def find_channel_name_variants(events: DataFrame) -> DataFrame:
    """Find names that differ from a more watched one only in case, padding or accent encoding.

    ``share`` is the variant's fraction of the channel's viewing across all its spellings.
    """
    normalized_name = F.collate(F.trim("channel"), "UNICODE_CI")
    name_window = Window.partitionBy("name").orderBy(
        F.desc("viewer_minutes"), "channel"
    )
    return (
        build_viewer_spans(events, "channel")
        .filter(has_channel())
        .groupBy("channel")
        .agg(viewer_minutes(), count_distinct_viewers())
        .withColumn("name", normalized_name)
        .select(
            "channel",
            F.first("channel").over(name_window).alias("usual_name"),
            "viewer_minutes",
            "viewers",
            share_of_partition("viewer_minutes", "name").alias("share"),
        )
        .filter(F.col("channel") != F.col("usual_name"))
    )


def find_mac_aliases(events: DataFrame) -> DataFrame:
    """Find MAC addresses that differ from an earlier one only in case, double-counting a device."""
    mac_window = Window.partitionBy(F.upper("mac")).orderBy("first_seen", "mac")
    return (
        filter_viewer_events(events)
        .groupBy("mac")
        .agg(
            F.timestamp_seconds(F.min("second")).alias("first_seen"),
            F.count("*").alias("event_count"),
        )
        .withColumn("original_mac", F.first("mac").over(mac_window))
        .filter(F.col("mac") != F.col("original_mac"))
        .select("mac", "original_mac", "first_seen", "event_count")
    )


def run_channel_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report channel name variants and the viewing they split off from the canonical name."""
    return find_channel_name_variants(read_events(spark, data_dir))


def run_mac_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report MAC address aliases that make a known device count as a new viewer."""
    return find_mac_aliases(read_events(spark, data_dir))
