"""Channel switching and dwell time metrics.

Switches are detected at second granularity, since most channel surfing happens within a minute.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import period_index
from airtally.functions.viewing import has_channel, span_minutes
from airtally.operators.audience import share_of_partition, sum_over_partition
from airtally.operators.events import get_latest_per_period, filter_viewer_events
from airtally.operators.neighbours import with_following, with_previous
from airtally.operators.spans import merge_adjacent_channel_spans, build_viewer_spans
from airtally.sources.tables import read_events

BURST_GAP_SECONDS = 30
BURST_MIN_SWITCHES = 3
DWELL_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# Accuracy for percentile_approx: the rank error is at most the stay count divided by this value.
DWELL_ACCURACY = 2000


def detect_channel_changes(events: DataFrame) -> DataFrame:
    """Return each ``second`` at which a device changes from ``left_channel`` to ``channel``.

    Either column is null when the device has no channel. ``left_channel`` is also null for the
    device's first event.
    """
    latest_per_second = get_latest_per_period(
        filter_viewer_events(events), "second", "channel"
    )
    return (
        with_previous(latest_per_second, ["channel"])
        .select(
            "mac", "second", F.col("previous.channel").alias("left_channel"), "channel"
        )
        .filter(~F.col("channel").eqNullSafe(F.col("left_channel")))
    )


def detect_channel_switches(events: DataFrame) -> DataFrame:
    """Return the channel changes where both the previous and the new channel are non-null."""
    return (
        detect_channel_changes(events)
        .filter(has_channel() & F.col("left_channel").isNotNull())
        .withColumnsRenamed({"left_channel": "from_channel", "channel": "to_channel"})
    )


def compute_channel_switch_flows(events: DataFrame) -> DataFrame:
    """Compute the switch count, share of outbound switches and net flow per channel pair."""
    pair_columns = ("from_channel", "to_channel")
    bidirectional_switches = sum_over_partition(
        "switches", F.least(*pair_columns), F.greatest(*pair_columns)
    )
    return (
        detect_channel_switches(events)
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("switches"), F.count_distinct("mac").alias("devices"))
        .withColumn("share", share_of_partition("switches", "from_channel"))
        .withColumn("net_switches", 2 * F.col("switches") - bidirectional_switches)
    )


def zapping_bursts(
    events: DataFrame,
    gap_seconds: int = BURST_GAP_SECONDS,
    min_switches: int = BURST_MIN_SWITCHES,
) -> DataFrame:
    """Sessionize switches at most ``gap_seconds`` apart into bursts with start and end channels.

    Switches in the same tumbling window of ``gap_seconds`` always belong to one burst, so they
    are pre-aggregated per window before sessionization. This bounds the rows per device.
    """
    period_stats = (
        detect_channel_switches(events)
        .groupBy(period_index("second", gap_seconds).alias("period"), "mac")
        .agg(
            F.min(F.struct("second", "from_channel")).alias("first"),
            F.max(F.struct("second", "to_channel")).alias("last"),
            F.count("*").alias("switches"),
        )
    )
    device_window = Window.partitionBy("mac").orderBy("period")
    seconds_since_previous = F.col("first.second") - F.lag("last.second").over(
        device_window
    )
    return (
        period_stats.withColumn("breaks", seconds_since_previous > gap_seconds)
        .withColumn("burst", F.count_if("breaks").over(device_window))
        .groupBy("mac", "burst")
        .agg(
            F.timestamp_seconds(F.min("first.second")).alias("burst_start"),
            F.timestamp_seconds(F.max("last.second")).alias("burst_end"),
            F.sum("switches").alias("switches"),
            F.min("first")["from_channel"].alias("left_channel"),
            F.max("last")["to_channel"].alias("landed_channel"),
        )
        .filter(F.col("switches") >= min_switches)
        .drop("burst")
    )


def tune_in_retention(events: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier retention curve per channel, right-censoring unfinished stays."""
    duration_asc_window = Window.partitionBy("channel").orderBy("stay_minutes")
    duration_desc_window = Window.partitionBy("channel").orderBy(F.desc("stay_minutes"))
    return (
        merge_adjacent_channel_spans(build_viewer_spans(events, "channel"))
        .filter(has_channel())
        .groupBy("channel", span_minutes().alias("stay_minutes"))
        .agg(F.count_if(~F.col("is_last")).alias("ended"), F.count("*").alias("stays"))
        .withColumn("at_risk", F.sum("stays").over(duration_desc_window))
        .filter(F.col("ended") > 0)
        .withColumn(
            "retention",
            F.product(1 - F.col("ended") / F.col("at_risk")).over(duration_asc_window),
        )
        .drop("stays")
    )


def compute_dwell_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate dwell time quantiles per channel, in seconds, over completed stays."""
    dwell_seconds = F.col("following.second") - F.col("second")
    quantiles = F.percentile_approx(
        dwell_seconds, list(DWELL_QUANTILES.values()), DWELL_ACCURACY
    )
    return (
        with_following(detect_channel_changes(events).drop("left_channel"), ["second"])
        .filter(has_channel() & F.col("following").isNotNull())
        .groupBy("channel")
        .agg(
            F.count("*").alias("stays"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DWELL_QUANTILES)
            ),
        )
    )


def run_channel_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewer flows between channels."""
    return compute_channel_switch_flows(read_events(spark, data_dir))


def run_zapping_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of channel surfing and the channel each one ends on."""
    return zapping_bursts(read_events(spark, data_dir))


def run_tune_in_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each channel's tune-ins still watching after a given time."""
    return tune_in_retention(read_events(spark, data_dir))


def run_approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate dwell time quantiles per channel."""
    return compute_dwell_quantiles(read_events(spark, data_dir))
