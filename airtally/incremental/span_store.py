"""Persistent device timelines that support upserting arbitrarily late events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.clock import MINUTES_PER_DAY, period_index
from airtally.incremental.change_log import ChangeLog, net_rows, hash_slot
from airtally.operators.events import (
    get_tiebreak_columns,
    deduplicate_by_minute,
    get_event_sort_keys,
)
from airtally.operators.joins import null_safe_join
from airtally.operators.spans import build_spans_from_minute_events
from airtally.session import with_min_shuffle_partitions
from airtally.workspace import cached

# Sentinel closing_day for a device's last (open) span, later than any real day.
_OPEN_SPAN_SENTINEL = 9_999_999
_EXTENT_COLUMNS = ("end_minute", "is_first", "is_last")
# A task buffers its rows in several sorts at once, using many times their compressed size.
ROWS_PER_TASK = 400_000


class SpanStore:
    """Stores spans with ``state`` columns as a log of inserts (``sign`` 1) and deletes (-1).

    Spans are partitioned by end day. An event can only affect spans that end after it or are still
    open, so an on-time event needs only its device's open span, and older partitions are read only
    for devices with late events. Most metrics are sums over spans, so they can be updated directly
    from a version's signed changes.
    """

    def __init__(self, spark: SparkSession, path: str, *state: str) -> None:
        self.state = get_tiebreak_columns(state)
        schema = (
            f"mac string, minute long, second long, {' string, '.join(self.state)} string, "
            "start_minute long, end_minute long, is_first boolean, is_last boolean, "
            "sign long, closing_day long"
        )
        self.log = ChangeLog(
            spark, path, schema, net_rows, "closing_day", hash_slot("mac")
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Read the spans as of version ``through`` (default: latest)."""
        return self.log.read(through).drop("sign", "closing_day")

    def merge(
        self, version: int, events_df: DataFrame, max_events: int | None = None
    ) -> None:
        """Upsert timestamped events as ``version``. Previously merged events have no effect.

        Events are counted to size the tasks unless the caller passes an upper bound, ``max_events``.
        """
        if not self.log.needs(version):
            return
        num_events = events_df.count() if max_events is None else max_events
        deduped_df = deduplicate_by_minute(
            with_min_shuffle_partitions(events_df, num_events / ROWS_PER_TASK),
            *self.state,
        )
        if version == 0:
            self._append(
                version,
                build_spans_from_minute_events(deduped_df).withColumn("sign", F.lit(1)),
            )
            return
        with cached(deduped_df):
            bounds_df = deduped_df.groupBy("mac").agg(
                F.min("minute").alias("earliest"), F.max("minute").alias("latest")
            )
            history_df, num_stored = self._history_in_reach(deduped_df, bounds_df)
            changes_df = self._relink(
                self._spans_around(bounds_df, history_df), deduped_df
            )
            self._append(
                version,
                with_min_shuffle_partitions(
                    changes_df, (num_events + num_stored) / ROWS_PER_TASK
                ),
            )

    def _append(self, version: int, changes_df: DataFrame) -> None:
        end_day = period_index("end_minute", MINUTES_PER_DAY)
        columns = {
            "start_minute": F.col("minute"),
            "sign": F.col("sign").cast("long"),
            "closing_day": F.when(F.col("is_last"), _OPEN_SPAN_SENTINEL).otherwise(
                end_day
            ),
        }
        self.log.append(version, changes_df.withColumns(columns))

    def _history_in_reach(
        self, events_df: DataFrame, bounds_df: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return a superset of the logged changes the new events can affect, and its row count."""
        earliest = F.col("earliest")
        open_day = F.lit(_OPEN_SPAN_SENTINEL)
        counts = []
        open_df = self.log.history_near(
            events_df, open_day, open_day, ROWS_PER_TASK, counts.append
        )
        # A device's open span only moves forward, so superseded ones cause no false matches.
        late_df = null_safe_join(
            bounds_df, open_df, ["mac"], "left_semi", earliest < F.col("minute")
        )
        first_day = period_index(earliest, MINUTES_PER_DAY)
        closed_df = self.log.history_near(
            late_df, first_day, open_day - 1, ROWS_PER_TASK, counts.append
        )
        return open_df.union(closed_df), sum(counts)

    def _spans_around(self, bounds_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Filter the history to spans overlapping or adjacent to each device's new event range."""
        not_before = (F.col("end_minute") > F.col("earliest")) | F.col("is_last")
        not_after = (F.col("minute") <= F.col("latest")) | F.col("is_first")
        # There is one bounds row per device, so the inner join cannot fan out. Spark would push a
        # semi join into every branch of the ``history_df`` union, recomputing the bounds each time.
        matched_df = null_safe_join(
            history_df, bounds_df, ["mac"], "inner", not_before & not_after
        )
        return matched_df.select(history_df.columns)

    def _relink(self, stored_df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Compute the signed changes that merge deduplicated events into the stored spans."""
        minute = F.col("minute")
        was_stored = F.col("end_minute").isNotNull()
        window = Window.partitionBy("mac").orderBy(
            *get_event_sort_keys(self.state), was_stored
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        next_minute = F.lead("minute").over(window)
        has_later_spans = ~F.bool_or("is_last").over(full_window)
        end = F.coalesce(
            next_minute, F.when(has_later_spans, F.max("end_minute").over(full_window))
        )
        starts_timeline = F.coalesce(
            F.bool_or("is_first").over(full_window), F.lit(True)
        )
        extent = F.struct(
            F.coalesce(end, minute + 1).alias("end_minute"),
            (starts_timeline & (minute == F.min("minute").over(full_window))).alias(
                "is_first"
            ),
            end.isNull().alias("is_last"),
        )
        is_last_in_minute = ~next_minute.eqNullSafe(minute)
        extent_by_sign = F.create_map(F.lit(-1), "before", F.lit(1), "after")
        candidates_df = stored_df.unionByName(
            events_df.withColumn("sign", F.lit(1)), allowMissingColumns=True
        )
        return (
            net_rows(candidates_df.repartition("mac"))
            .withColumn("before", F.when(was_stored, F.struct(*_EXTENT_COLUMNS)))
            .withColumn("after", F.when(is_last_in_minute, extent))
            .filter(~F.col("before").eqNullSafe(F.col("after")))
            .select(
                *events_df.columns, F.explode(extent_by_sign).alias("sign", "extent")
            )
            .filter(F.col("extent").isNotNull())
            .select(*events_df.columns, "extent.*", "sign")
        )
