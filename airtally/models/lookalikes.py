"""Find devices with similar channel preferences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.similarity import find_nearest_sets
from airtally.sources.tables import read_events

NUM_NEIGHBOURS = 5


def find_lookalike_devices(
    events: DataFrame, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each device's approximate ``num_neighbours`` nearest neighbours by channel set."""
    # Deduplicate first so that each collected list is bounded by the number of channels.
    channel_sets = (
        events.select(F.col("mac").alias("owner"), "chname")
        .dropna()
        .distinct()
        .groupBy("owner")
        .agg(F.collect_list(F.xxhash64("chname")).alias("items"))
    )
    return find_nearest_sets(channel_sets, num_neighbours).withColumnRenamed(
        "owner", "mac"
    )


def run_lookalike_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each device, find the five others with the most similar set of watched channels."""
    return find_lookalike_devices(read_events(spark, data_dir))
