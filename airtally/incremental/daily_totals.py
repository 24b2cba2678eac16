"""Incremental daily hours and TRP that always match a batch run over all events applied so far."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import MINUTES_PER_HOUR, epoch_day_to_date_col
from airtally.functions.viewing import (
    earned_minutes,
    has_channel,
    has_mac,
    span_minutes,
)
from airtally.incremental.change_log import ChangeLog, aggregate_net_changes
from airtally.incremental.span_store import SpanStore
from airtally.operators.spans import split_spans_by_day
from airtally.sinks.parquet import DatePartitionedTable

# A channel-day row is retained while it has filled minutes, even if none count as viewing time.
MINUTE_MEASURES = ("filled", "earned", "trp")
_SUMS_SCHEMA = "channel string, filled long, earned long, trp long, day long"
_TABLE_SCHEMA = "channel string, date date, total_viewership_hours double, trp long"


def compute_minute_deltas(span_changes_df: DataFrame) -> DataFrame:
    """Convert inserted and deleted spans into signed minute deltas by channel, day and device."""
    sign = F.col("sign")
    return split_spans_by_day(span_changes_df.filter(has_channel())).select(
        "day",
        "channel",
        "mac",
        (sign * span_minutes()).alias("filled"),
        (sign * earned_minutes()).alias("earned"),
        F.when(has_mac(), sign * span_minutes()).otherwise(0).alias("trp"),
    )


def daily_metric_columns() -> list[Column]:
    """Return the channel, date, hours and TRP columns derived from aggregated minute measures."""
    hours = (F.col("earned") / MINUTES_PER_HOUR).alias("total_viewership_hours")
    return [
        F.col("channel"),
        epoch_day_to_date_col().alias("date"),
        hours,
        F.col("trp"),
    ]


class DailyTotalsStore:
    """Maintains the additive metrics in ``<base_dir>/daily_metrics`` from span changes."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = DatePartitionedTable(
            spark, f"{base_dir}/daily_metrics", _TABLE_SCHEMA
        )
        self.spans = SpanStore(spark, f"{base_dir}/metric_spans", "channel", "code")
        self._sums = ChangeLog(
            spark,
            f"{base_dir}/metric_sums",
            _SUMS_SCHEMA,
            _aggregate_minute_deltas,
            "day",
        )

    def apply(self, version: int, events_df: DataFrame) -> None:
        """Merge timestamped events and overwrite the affected date partitions. Idempotent."""
        self.spans.merge(version, events_df)
        deltas_df = compute_minute_deltas(self.spans.log.changes(version)).drop("mac")
        self._sums.append(version, _aggregate_minute_deltas(deltas_df))
        changed_days = self._sums.changed_days(version)
        totals_df = self._sums.read().filter(F.col("day").isin(changed_days))
        self.table.replace_days(totals_df.select(daily_metric_columns()), changed_days)

    def figures(self, through: int) -> DataFrame:
        """Return the daily metrics as of version ``through``."""
        return self._sums.read(through).select(daily_metric_columns())


def _aggregate_minute_deltas(rows: DataFrame) -> DataFrame:
    return aggregate_net_changes(rows, *MINUTE_MEASURES)
