"""Graph models of viewer movement between channels: PageRank and community detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.viewing import has_channel, span_minutes
from airtally.metrics.switching import detect_channel_switches
from airtally.operators.cooccurrence import count_itemsets
from airtally.operators.graph import detect_communities, page_rank
from airtally.operators.spans import merge_adjacent_channel_spans, build_viewer_spans
from airtally.sources.tables import read_events
from airtally.workspace import materialize

DAMPING = 0.85
# Shorter stays are mostly surfing, which reflects channel list order rather than preference.
MIN_DWELL_MINUTES = 5


def compute_channel_flow_rank(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over the channel graph, with edges weighted by switch count."""
    switch_counts = (
        detect_channel_switches(events).groupBy("from_channel", "to_channel").count()
    )
    nodes = page_rank(switch_counts.toDF("source", "target", "weight"), damping)
    return nodes.toDF("channel", "score", "switches_in")


def build_channel_affinity_edges(
    events: DataFrame, min_dwell_minutes: int = MIN_DWELL_MINUTES
) -> DataFrame:
    """Build bidirectional edges between channels watched by the same devices.

    Only stays of at least ``min_dwell_minutes`` count. A device adds 1 to ``weight`` if it watches
    both channels, and 1 more if it moves from one to the other. This cap keeps a MAC address
    shared by many devices from dominating.
    """
    previous_channel = F.lag("channel").over(
        Window.partitionBy("mac").orderBy("start_minute")
    )
    transitions = materialize(
        merge_adjacent_channel_spans(build_viewer_spans(events, "channel"))
        .filter(span_minutes() >= min_dwell_minutes)
        .select("mac", "channel", previous_channel.alias("before"))
        .filter(has_channel())
        .distinct()
    )
    baskets = transitions.groupBy("mac").agg(F.collect_set("channel").alias("channels"))
    cooccurrence_counts = count_itemsets(baskets, "channels").filter(
        F.col("b").isNotNull()
    )
    transition_counts = (
        transitions.filter(F.col("before") != F.col("channel"))
        .groupBy(F.least("before", "channel"), F.greatest("before", "channel"))
        .agg(F.count_distinct("mac"))
    )
    bidirectional_edges = F.stack(F.lit(2), "a", "b", "b", "a").alias(
        "source", "target"
    )
    return (
        cooccurrence_counts.select("a", "b", "baskets")
        .union(transition_counts)
        .select(bidirectional_edges, F.col("baskets").alias("weight"))
    )


def detect_channel_communities(events: DataFrame) -> DataFrame:
    """Group channels into competitive sets by maximising the modularity of the affinity graph.

    Returns one row per channel with at least one affinity edge. Each ``community`` is named after
    the member with the highest weighted degree. ``cohesion`` is the fraction of the channel's
    edge weight that falls within its community.
    """
    nodes = detect_communities(build_channel_affinity_edges(events))
    community_window = Window.partitionBy("label")
    return nodes.select(
        F.col("node").alias("channel"),
        F.first("node")
        .over(community_window.orderBy(F.desc("strength"), "node"))
        .alias("community"),
        F.count("*").over(community_window).alias("community_channels"),
        (F.col("inside") / F.col("strength")).alias("cohesion"),
    )


def run_channel_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score channels by PageRank over viewer switches."""
    return compute_channel_flow_rank(read_events(spark, data_dir))


def run_channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of channels that compete for the same viewers."""
    return detect_channel_communities(read_events(spark, data_dir))
