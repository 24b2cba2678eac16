"""Approximate metrics from sketches or a panel sample, used where exact ones are expensive."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_day_to_date_col
from airtally.functions.viewing import has_channel
from airtally.operators.audience import count_distinct_viewers, viewer_minutes
from airtally.operators.events import filter_viewer_events
from airtally.operators.ordering import with_position
from airtally.operators.spans import split_spans_by_day, build_viewer_spans
from airtally.sinks.parquet import store_table
from airtally.sources.tables import read_events
from airtally.workspace import resolve_output_folder

# 2**14 registers: a sketch of at most 16 KiB with a standard error of 0.8%.
REACH_SKETCH_BITS = 14

FREQUENT_ITEM_MIN_SHARE = 0.0015
# With this many counters, no count is off by more than 0.035% of all events.
FREQUENT_ITEM_COUNTERS = 10_000
_SKETCH_MERGE_TASKS = 256

PANEL_SAMPLING_FACTOR = 10


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of viewers per channel and date."""
    return (
        split_spans_by_day(build_viewer_spans(events, "channel").filter(has_channel()))
        .select("mac", "channel", "day")
        .distinct()
        .groupBy("channel", epoch_day_to_date_col().alias("date"))
        # Hash first: HLL sketches ignore the empty string, which is a valid MAC address here.
        .agg(F.hll_sketch_agg(F.xxhash64("mac"), REACH_SKETCH_BITS).alias("sketch"))
    )


def estimate_reach_for_all_periods(sketches: DataFrame) -> DataFrame:
    """Estimate each channel's distinct viewers for every date range using only daily sketches.

    Sketches are merged cumulatively from each start date, so each range costs one union.
    """
    all_dates = sketches.agg(F.collect_set("date")).scalar()
    cumulative_window = Window.partitionBy("channel", "from_date").orderBy("date")
    date = F.col("date")
    next_date = F.col("next_date")
    from_dates = F.filter("calendar", lambda d: d <= date)
    to_dates = F.filter(
        "calendar", lambda d: (d >= date) & (next_date.isNull() | (d < next_date))
    )
    return (
        sketches.withColumn("calendar", all_dates)
        .withColumn("from_date", F.explode(from_dates))
        .withColumns(
            {
                "approx_viewers": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(cumulative_window)
                ),
                "next_date": F.lead("date").over(cumulative_window),
            }
        )
        .select(
            "channel",
            "from_date",
            F.explode(to_dates).alias("to_date"),
            "approx_viewers",
        )
    )


def estimate_frequent_programs(
    events: DataFrame, min_share: float = FREQUENT_ITEM_MIN_SHARE
) -> DataFrame:
    """Return program IDs estimated to make up at least ``min_share`` of events with a program ID.

    Each task keeps one fixed-size frequent-items sketch, regardless of ID cardinality. The
    sketches are merged in two stages so that no single task receives all of them.
    """
    top_k = math.ceil(1 / min_share)
    num_counters = F.lit(max(FREQUENT_ITEM_COUNTERS, top_k))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("program_id"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        events.filter(F.col("program_id").isNotNull())
        .select(
            "program_id", (F.spark_partition_id() % _SKETCH_MERGE_TASKS).alias("merger")
        )
        .groupBy("merger")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("events"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("events").alias("events"))
        .select("events", F.inline(top_items))
        .filter(F.col("count") >= F.col("events") * min_share)
        .select(
            F.col("item").alias("program_id"), F.col("count").alias("approx_events")
        )
    )


def sample_panel(
    events: DataFrame, sampling_factor: int = PANEL_SAMPLING_FACTOR
) -> DataFrame:
    """Sample one in ``sampling_factor`` devices by lowest SHA-256 digest and add a ``weight``."""
    devices = filter_viewer_events(events).select("mac").distinct()
    ranked, device_count = with_position(
        devices.withColumn("digest", _mac_digest()), "digest"
    )
    panel_size = max(math.ceil(device_count / sampling_factor), 1)
    weight = F.lit(device_count / panel_size).alias("weight")
    return ranked.filter(F.col("position") <= panel_size).select("mac", weight)


def estimate_panel_ratings(events: DataFrame, panel: DataFrame) -> DataFrame:
    """Project viewers and TRP per channel and date from a panel built by :func:`sample_panel`.

    The panel's maximum digest determines membership, so events are filtered on read without a join.
    """
    weight = panel.agg(F.max("weight")).scalar()
    is_panel_member = _mac_digest() <= panel.agg(F.max(_mac_digest())).scalar()
    spans = build_viewer_spans(events.filter(is_panel_member), "channel")
    return (
        split_spans_by_day(spans.filter(has_channel()))
        .groupBy("channel", epoch_day_to_date_col().alias("date"))
        .agg(count_distinct_viewers(), viewer_minutes())
        .select(
            "channel",
            "date",
            F.col("viewers").alias("panel_viewers"),
            (F.col("viewers") * weight).alias("projected_viewers"),
            (F.col("viewer_minutes") * weight).alias("projected_trp"),
        )
    )


def _mac_digest() -> Column:
    return F.sha2("mac", 256)


def run_approx_reach_any_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily viewer sketches and use them to estimate reach for every date range."""
    path = f"{resolve_output_folder(spark, output_dir)}/daily_reach_sketches"
    sketches = store_table(daily_reach_sketches(read_events(spark, data_dir)), path)
    return estimate_reach_for_all_periods(sketches)


def run_approx_frequent_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent programs in the feed, with approximate event counts."""
    return estimate_frequent_programs(read_events(spark, data_dir))


def run_panel_sample_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10% panel sample of devices and project daily ratings from it."""
    events = read_events(spark, data_dir)
    panel = store_table(
        sample_panel(events), f"{resolve_output_folder(spark, output_dir)}/panel"
    )
    return estimate_panel_ratings(events, panel)
