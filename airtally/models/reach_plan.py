"""Select promotion slots to maximise unique device reach (greedy maximum coverage)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import HOURS_PER_DAY, MINUTES_PER_HOUR, period_index
from airtally.functions.expressions import array_literal
from airtally.functions.viewing import has_channel
from airtally.operators.spans import build_viewer_spans
from airtally.sources.tables import read_events
from airtally.workspace import materialize

PLAN_SLOTS = 10
_SLOT_TYPE = "struct<channel: string, hour_of_day: int>"
_PICK_TYPE = (
    "struct<pick: int, channel: string, hour_of_day: int, "
    "added_viewers: long, cumulative_viewers: long>"
)


def collect_device_slots(events: DataFrame) -> DataFrame:
    """Collect the ``slots`` (channel and hour) that each device watches, at most 24 per channel."""
    first_hour = period_index("start_minute", MINUTES_PER_HOUR)
    last_hour = period_index(F.col("end_minute") - 1, MINUTES_PER_HOUR)
    # Cap each span at 24 hours, since later hours would only produce duplicate slots.
    hours = F.sequence(first_hour, F.least(last_hour, first_hour + HOURS_PER_DAY - 1))
    return (
        build_viewer_spans(events, "channel")
        .filter(has_channel())
        .withColumn("hour", F.explode(hours))
        .select(
            "mac",
            "channel",
            F.pmod("hour", HOURS_PER_DAY).cast("int").alias("hour_of_day"),
        )
        .distinct()
        .groupBy("mac")
        .agg(F.collect_list(F.struct("channel", "hour_of_day")).alias("slots"))
    )


def build_greedy_reach_plan(
    events: DataFrame, max_slots: int = PLAN_SLOTS
) -> DataFrame:
    """Select up to ``max_slots`` slots, each time taking the highest incremental reach.

    Each iteration scans the materialized device slots once and shuffles only per-slot counts.
    """
    device_slots = materialize(collect_device_slots(events).select("slots"))
    selected_slots, cumulative_reach = [], 0
    while len(selected_slots) < max_slots:
        best_slot = (
            device_slots.filter(
                ~F.arrays_overlap("slots", array_literal(selected_slots, _SLOT_TYPE))
            )
            .select(F.inline("slots"))
            .groupBy("channel", "hour_of_day")
            .agg(F.count("*").alias("added_viewers"))
            .orderBy(F.desc("added_viewers"), "channel", "hour_of_day")
            .first()
        )
        if best_slot is None:
            break
        cumulative_reach += best_slot.added_viewers
        selected_slots.append(
            {
                "pick": len(selected_slots) + 1,
                **best_slot.asDict(),
                "cumulative_viewers": cumulative_reach,
            }
        )
    single_row_df = events.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(F.inline(array_literal(selected_slots, _PICK_TYPE)))


def run_greedy_reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten promotion slots to maximise unique device reach."""
    return build_greedy_reach_plan(read_events(spark, data_dir))
