"""Streaming audience metrics that are corrected by late events and converge to batch results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.clock import epoch_day_to_date_col, epoch_minute_to_timestamp
from airtally.functions.viewing import has_channel
from airtally.incremental.change_log import ChangeLog, aggregate_net_changes, hash_slot
from airtally.incremental.daily_totals import (
    MINUTE_MEASURES,
    daily_metric_columns,
    compute_minute_deltas,
)
from airtally.incremental.device_tally import DeviceAggregateStore
from airtally.incremental.span_store import SpanStore
from airtally.metrics.daily import rank_channels
from airtally.operators.audience_curve import (
    accumulate_audience_deltas,
    compute_audience_deltas,
)
from airtally.operators.events import filter_timed_events, filter_viewer_events
from airtally.operators.spans import split_spans_by_day, explode_minutes
from airtally.sinks.parquet import DatePartitionedTable
from airtally.sources.tables import stream_events
from airtally.streaming.live_table import TableStream
from airtally.workspace import resolve_output_folder

_DELTAS_SCHEMA = "channel string, minute long, viewers long, day long"
_RATINGS_SCHEMA = "channel string, datetime timestamp, viewers long, date date"
_LEADERBOARD_SCHEMA = "channel string, date date, total_viewership_hours double, rank int, trp long, viewers long"


class LiveMinuteRatings(TableStream):
    """Maintains ``<folder>/minute_ratings``: the viewer count per channel and minute.

    Spans added or removed by a micro-batch are converted to viewer count deltas. Days with new
    deltas are then recomputed from their deltas alone, independent of the number of devices.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = DatePartitionedTable(
            spark, f"{folder}/minute_ratings", _RATINGS_SCHEMA
        )
        self._spans = SpanStore(spark, f"{folder}/spans", "channel")
        self._steps = ChangeLog(
            spark, f"{folder}/steps", _DELTAS_SCHEMA, _sum_viewer_deltas, "day"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        timed_events = filter_viewer_events(stream).select(
            "mac", "second", *self._spans.state
        )
        return timed_events.writeStream.foreachBatch(self.update)

    def update(self, timed_events: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of timed events and overwrite the affected date partitions."""
        self._spans.merge(batch_id, timed_events)
        segments = split_spans_by_day(
            self._spans.log.changes(batch_id).filter(has_channel())
        )
        deltas = compute_audience_deltas(
            segments, "day", "channel", viewers=F.col("sign")
        )
        self._steps.append(batch_id, deltas.filter(F.col("viewers") != 0))

        changed_days = self._steps.changed_days(batch_id)
        all_deltas = self._steps.read().filter(F.col("day").isin(changed_days))
        viewer_counts = accumulate_audience_deltas(all_deltas, "day", "channel")
        ratings = explode_minutes(viewer_counts.filter(F.col("viewers") > 0)).select(
            "channel",
            epoch_minute_to_timestamp("minute").alias("datetime"),
            "viewers",
            epoch_day_to_date_col().alias("date"),
        )
        self._table.replace_days(ratings, changed_days)

    def read(self) -> DataFrame:
        return self._table.read().drop("date")


def _sum_viewer_deltas(steps: DataFrame) -> DataFrame:
    return aggregate_net_changes(steps, "viewers")


class LiveDailyMetrics(TableStream):
    """Maintains ``<folder>/leaderboard``: hours, rank, TRP and viewers per channel and date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = DatePartitionedTable(
            spark, f"{folder}/leaderboard", _LEADERBOARD_SCHEMA
        )
        self._spans = SpanStore(spark, f"{folder}/spans", "channel", "code")
        keys = {"channel": "string"}
        slot = hash_slot("mac")
        self._tally = DeviceAggregateStore(
            spark, f"{folder}/device_days", keys, MINUTE_MEASURES, slot
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        timed_events = filter_timed_events(stream).select(
            "mac", "second", *self._spans.state
        )
        return timed_events.writeStream.foreachBatch(self.update)

    def update(self, timed_events: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of timed events and overwrite the affected date partitions."""
        self._spans.merge(batch_id, timed_events)
        changed_days = self._tally.add(
            batch_id, compute_minute_deltas(self._spans.log.changes(batch_id))
        )
        totals = self._tally.totals(changed_days)
        daily_metrics = totals.select(
            *daily_metric_columns(), F.col("devices").alias("viewers")
        )
        self._table.replace_days(rank_channels(daily_metrics), changed_days)

    def read(self) -> DataFrame:
        return self._table.read()


def run_stream_minute_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream events into a table of viewer counts per channel and minute."""
    table_stream = LiveMinuteRatings(spark, resolve_output_folder(spark, output_dir))
    return table_stream.catch_up(stream_events(spark, data_dir))


def run_stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream events into a daily leaderboard with hours, TRP and viewers."""
    table_stream = LiveDailyMetrics(spark, resolve_output_folder(spark, output_dir))
    return table_stream.catch_up(stream_events(spark, data_dir))
