"""Event ingestion latency, used to determine when a day's metrics are final."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import (
    SECONDS_PER_DAY,
    epoch_day_to_date_col,
    indexed_epoch_millis,
    period_index,
)
from airtally.operators.events import filter_timed_events
from airtally.operators.joins import null_safe_join
from airtally.operators.ordering import compute_exact_percentiles
from airtally.sources.tables import read_events
from airtally.workspace import materialize

DELAY_PERCENTILES = {"median_ms": 50, "p99_ms": 99, "max_ms": 100}


def profile_ingest_delays(events: DataFrame) -> DataFrame:
    """Count anomalous index times and compute exact delay percentiles per date and satellite.

    Null and negative delays are excluded from the percentiles.
    """
    keys = ["day", "sat"]
    day = period_index("second", SECONDS_PER_DAY)
    delay = F.col("value")
    indexed_ms = indexed_epoch_millis()
    delay_counts = materialize(
        filter_timed_events(events)
        .groupBy(
            day.alias("day"),
            "sat",
            (indexed_ms - F.col("second") * 1000).alias("value"),
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(indexed_ms >= (day + 1) * SECONDS_PER_DAY * 1000).alias(
                "after_day_end"
            ),
        )
    )
    totals = delay_counts.groupBy(*keys).agg(
        F.sum("count").alias("event_count"),
        F.sum(F.when(delay.isNull(), F.col("count")).otherwise(0)).alias("unreadable"),
        F.sum(F.when(delay < 0, F.col("count")).otherwise(0)).alias("early"),
        F.sum("after_day_end").alias("after_day_end"),
    )
    percentiles = compute_exact_percentiles(
        delay_counts.filter(delay >= 0), keys, DELAY_PERCENTILES
    )
    profile = null_safe_join(totals, percentiles, keys, "left")
    return profile.select(epoch_day_to_date_col().alias("date"), "*").drop("day")


def run_ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event ingestion latency per day and satellite."""
    return profile_ingest_delays(read_events(spark, data_dir))
