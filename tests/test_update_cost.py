"""A micro-batch reads what it changes, and not the stored history."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.incremental.change_log import ChangeLog
from airtally.operators.events import filter_timed_events
from airtally.streaming.audience import LiveDailyMetrics, LiveMinuteRatings
from airtally.streaming.deduplicate import LiveDistinctEvents
from airtally.streaming.genre_windows import LiveGenreWindows
from airtally.streaming.sessions import LiveSessions
from tests.support import PROGRAM_SCHEMA, event, frame

LIVE_TABLE_CLASSES = [
    LiveMinuteRatings,
    LiveDailyMetrics,
    LiveGenreWindows,
    LiveSessions,
    LiveDistinctEvents,
]
DEVICES, EVENTS_PER_DEVICE = 10_000, 24
ON_TIME_AND_LATE_EVENTS = [
    event("1", "2024-03-06 18:30:00", "One"),
    event("2", "2024-03-01 07:00:00", "Two"),
]


def create_six_day_events_df(spark) -> DataFrame:
    """Every device sends an event every six hours."""
    round_number = F.floor(F.col("id") / DEVICES)
    return spark.range(DEVICES * EVENTS_PER_DEVICE).select(
        (F.col("id") % DEVICES).cast("string").alias("mac"),
        F.format_string("2024-03-%02d", F.floor(round_number / 4) + 1).alias(
            "eventdate"
        ),
        F.format_string("%02d:%02d:00", round_number % 4 * 6, F.col("id") % 20).alias(
            "eventtime"
        ),
        (round_number % 4).cast("string").alias("chname"),
        *(
            F.lit("1").alias(name)
            for name in ("program_id", "geo_location", "code", "sat", "ts")
        ),
        F.lit("1").alias("indextime"),
    )


def count_scanned_rows(rows: DataFrame) -> int:
    """The rows that the Parquet readers decode for ``rows``, before any filter of Spark's."""
    plan = rows.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    leaves = plan.collectLeaves()
    metrics = (
        leaves.apply(at).metrics().get("numOutputRows") for at in range(leaves.size())
    )
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


@pytest.fixture(scope="module")
def shares_read(spark, tmp_path_factory):
    """For each kind of table, the share of its stored rows that the second micro-batch reads."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("cost")
    reads = []
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def update(kind, events: DataFrame, batch_id: int) -> None:
        programs = (
            [frame(session, [], PROGRAM_SCHEMA)] if kind is LiveGenreWindows else []
        )
        rows = events if kind is LiveDistinctEvents else filter_timed_events(events)
        kind(session, f"{folder}/{kind.__name__}", *programs).update(rows, batch_id)

    def recording(read):
        def record(log, *arguments):
            reads.append((log._path, rows := read(log, *arguments)))
            return rows

        return record

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(LIVE_TABLE_CLASSES)
    ) as pool:
        list(
            pool.map(
                lambda kind: update(kind, create_six_day_events_df(session), 0),
                LIVE_TABLE_CLASSES,
            )
        )
        for name in ("history", "history_near", "read"):
            patch.setattr(ChangeLog, name, recording(getattr(ChangeLog, name)))
        list(
            pool.map(
                lambda kind: update(kind, frame(session, ON_TIME_AND_LATE_EVENTS), 1),
                LIVE_TABLE_CLASSES,
            )
        )

    def share(name: str) -> float:
        stored = sum(
            pq.read_metadata(file).num_rows
            for file in (folder / name).rglob("*.parquet")
        )
        return (
            sum(count_scanned_rows(rows) for path, rows in reads if name in path)
            / stored
        )

    return {kind: share(kind.__name__) for kind in LIVE_TABLE_CLASSES}


@pytest.mark.parametrize("kind", LIVE_TABLE_CLASSES)
def test_event_that_is_five_days_late_reads_a_small_part_of_the_history(
    shares_read, kind
):
    assert 0 < shares_read[kind] < 0.12
