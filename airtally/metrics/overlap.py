"""Audience overlap between channels: pairwise duplication and candidate channel bundles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.viewing import has_channel
from airtally.operators.audience import viewer_minutes
from airtally.operators.cooccurrence import count_itemsets
from airtally.operators.events import deduplicate_by_minute, filter_viewer_events
from airtally.operators.spans import build_viewer_spans
from airtally.sources.tables import read_events
from airtally.workspace import materialize, materialize_table

BASKET_MINUTES = 30
BUNDLE_SUPPORT_PERCENT = 2
BUNDLE_MIN_DEVICES = 2


def compute_channel_audience_overlap(events: DataFrame) -> DataFrame:
    """Compute shared viewers, Jaccard index and lift for each channel pair with a common viewer."""
    channel_events = deduplicate_by_minute(
        filter_viewer_events(events), "channel"
    ).filter(has_channel())
    baskets = _build_baskets(
        channel_events.select("mac", "channel").repartition("mac").distinct()
    )
    itemset_counts = materialize(count_itemsets(baskets, "channels"))

    total_viewers = (
        itemset_counts.filter(F.col("a").isNull()).select("baskets").scalar()
    )
    channel_counts = itemset_counts.filter(F.col("b").isNull()).select("a", "baskets")
    pairs = _with_channel_counts(
        itemset_counts.filter(F.col("b").isNotNull()), channel_counts, "ab"
    )
    shared_viewers = F.col("baskets")
    viewers_a = F.col("count_a")
    viewers_b = F.col("count_b")
    return pairs.select(
        F.col("a").alias("channel_a"),
        F.col("b").alias("channel_b"),
        viewers_a.alias("viewers_a"),
        viewers_b.alias("viewers_b"),
        shared_viewers.alias("shared_viewers"),
        (shared_viewers / (viewers_a + viewers_b - shared_viewers)).alias("jaccard"),
        (
            shared_viewers.cast("double")
            * total_viewers
            / (viewers_a.cast("double") * viewers_b)
        ).alias("lift"),
    )


def find_channel_bundles(
    events: DataFrame,
    min_basket_minutes: int = BASKET_MINUTES,
    min_support_percent: int = BUNDLE_SUPPORT_PERCENT,
) -> DataFrame:
    """Find frequent itemsets of two or three channels, with their support and lift.

    A device's basket holds the channels it watched for at least ``min_basket_minutes`` each in
    total. Channels below the minimum support cannot be in a bundle and are pruned before counting.
    """
    basket_items = materialize(
        build_viewer_spans(events, "channel")
        .filter(has_channel())
        .groupBy("mac", "channel")
        .agg(viewer_minutes())
        .filter(F.col("viewer_minutes") >= min_basket_minutes)
        .select("mac", "channel")
    )
    total_baskets = basket_items.agg(F.count_distinct("mac")).scalar()
    device_count = F.col("baskets")
    is_frequent = (device_count >= BUNDLE_MIN_DEVICES) & (
        device_count * 100 >= total_baskets * min_support_percent
    )
    frequent_channels = materialize_table(
        basket_items.groupBy("channel")
        .agg(F.count("*").alias("baskets"))
        .filter(is_frequent)
    )

    baskets = _build_baskets(
        basket_items.join(frequent_channels, "channel", "left_semi")
    )
    itemset_counts = count_itemsets(baskets, "channels", with_triples=True)
    bundles = _with_channel_counts(
        itemset_counts.filter(F.col("b").isNotNull() & is_frequent),
        frequent_channels,
        "abc",
    )
    support = device_count / total_baskets
    support_a, support_b, support_c = (
        F.col(f"count_{item_col}") / total_baskets for item_col in "abc"
    )
    return bundles.select(
        *(F.col(item_col).alias(f"channel_{item_col}") for item_col in "abc"),
        device_count.alias("devices"),
        support.alias("support"),
        (support / (support_a * support_b * F.coalesce(support_c, F.lit(1.0)))).alias(
            "lift"
        ),
    )


def _build_baskets(basket_items: DataFrame) -> DataFrame:
    """Collect distinct (mac, channel) rows into one array per device.

    Array size is bounded by the number of channels.
    """
    return basket_items.groupBy("mac").agg(F.collect_list("channel").alias("channels"))


def _with_channel_counts(
    itemsets: DataFrame, channel_counts: DataFrame, item_cols: Sequence[str]
) -> DataFrame:
    """Add ``count_<item_col>`` for each item column by joining to (channel, count) rows."""
    for item_col in item_cols:
        itemsets = itemsets.join(
            channel_counts.toDF(item_col, f"count_{item_col}"), item_col, "left"
        )
    return itemsets


def run_channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience duplication for each pair of channels."""
    return compute_channel_audience_overlap(read_events(spark, data_dir))


def run_channel_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel pairs and triples that are frequently watched by the same devices."""
    return find_channel_bundles(read_events(spark, data_dir))
