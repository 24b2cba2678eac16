"""Test that streaming output matches the reference SQL regardless of batching, order and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airtally import catalog
from airtally.incremental import change_log
from airtally.sources.landing import EVENT_FILES, stream_landed_files
from airtally.sources.tables import BATCH_BYTES_SETTING, read_programs, stream_events
from airtally.streaming.audience import LiveDailyMetrics, LiveMinuteRatings
from airtally.streaming.deduplicate import LiveDistinctEvents
from airtally.streaming.device_state import DeviceStateStream
from airtally.streaming.file_ingest import FileIngestStream
from airtally.streaming.genre_windows import LiveGenreWindows
from airtally.streaming.sessions import LiveSessions
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    EVENT_SCHEMA,
    to_arrow_table,
    run_sql_definition,
    event,
    write_landing_files,
    collect_rows,
    run_sql,
)

EVENT_STREAMS = {
    "stream_minute_ratings": LiveMinuteRatings,
    "stream_daily_metrics": LiveDailyMetrics,
    "stream_activity_sessions": LiveSessions,
    "stream_deduplicate_events": LiveDistinctEvents,
    "stream_device_state": DeviceStateStream,
    "stream_genre_windows": LiveGenreWindows,
}
STREAMS_REQUIRING_PROGRAMS = (DeviceStateStream, LiveGenreWindows)


def append_events(data_dir: Path, events: list[dict]) -> None:
    table_dir = data_dir / "raw_viewership_data.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(events, EVENT_SCHEMA),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def interrupted_run(spark, kind, folder: Path, odd_dir: str) -> list[tuple]:
    """Stream shuffled events in four micro-batches and return the final output rows.

    The second micro-batch fails after writing but before committing, and is replayed on restart.
    """

    class FailingStream(kind):
        def update(self, batch_df, batch_id):
            super().update(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("made-up failure before the batch is committed")

    program_args = (
        [read_programs(spark, odd_dir)] if kind in STREAMS_REQUIRING_PROGRAMS else []
    )
    stream_args = (spark, f"{folder}/out", *program_args)
    events = generate_edge_case_tables(seed=1)["raw_viewership_data"]
    append_events(folder, events[:100])
    append_events(folder, events[100:200])
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        FailingStream(*stream_args).catch_up(stream_events(spark, str(folder)))
    append_events(folder, [])
    append_events(folder, events[200:])
    return collect_rows(kind(*stream_args).catch_up(stream_events(spark, str(folder))))


@pytest.fixture(scope="module")
def final_rows(spark, odd_dir, tmp_path_factory):
    session = spark.newSession()
    base_dir = tmp_path_factory.mktemp("streams")
    session.conf.set(BATCH_BYTES_SETTING, "1")
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(EVENT_STREAMS)
    ) as pool:
        patch.setattr(change_log, "FOLD_SIZES", (2,))
        return {
            name: pool.submit(
                interrupted_run, session, stream_cls, base_dir / name, odd_dir
            )
            for name, stream_cls in EVENT_STREAMS.items()
        }


@pytest.mark.parametrize("name", list(filter(catalog.sql_definition, EVENT_STREAMS)))
def test_restarted_stream_matches_reference_sql(final_rows, odd_dir, name):
    assert final_rows[name].result() == run_sql_definition(odd_dir, name)


def test_deduplication_keeps_one_input_row_per_event(final_rows, odd_dir):
    input_rows = set(run_sql(odd_dir, "FROM raw_viewership_data"))
    deduplicated_rows = final_rows["stream_deduplicate_events"].result()
    assert set(deduplicated_rows) <= input_rows
    assert (
        len(deduplicated_rows)
        == len({row[:-1] for row in deduplicated_rows})
        == len({row[:-1] for row in input_rows})
    )


def test_running_stream_merges_sessions_when_late_event_fills_gap(spark, tmp_path):
    stream = LiveSessions(spark, f"{tmp_path}/out")
    append_events(
        tmp_path,
        [event("A", "2024-03-01 23:45:00", "One"), event("A", "2024-03-02 00:15:00")],
    )
    query = stream.start(stream_events(spark, str(tmp_path)), interval="1 second")
    try:
        query.processAllAvailable()
        assert [row[-2:] for row in collect_rows(stream.read())] == [(1, 1), (1, 0)]
        append_events(tmp_path, [event("A", "2024-03-02 00:00:00", "Two")])
        query.processAllAvailable()
        assert [row[-2:] for row in collect_rows(stream.read())] == [(3, 2)]
    finally:
        query.stop()


def test_landed_files_are_ingested_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path
):
    stream = FileIngestStream(spark, f"{tmp_path}/out", f"{tmp_path}/in")
    files = generate_edge_case_tables(seed=1)["event_files"]
    for file_batch in (files[:4], files[4:], []):
        landing_dir = write_landing_files(tmp_path / "in", file_batch)
        events_df = stream.catch_up(
            stream_landed_files(spark, landing_dir, EVENT_FILES)
        )

    assert collect_rows(events_df.drop("file_name")) == run_sql_definition(
        odd_dir, "ingest_event_files"
    )
    quarantined_bodies = [body for _, body in collect_rows(stream.quarantined())]
    assert len(quarantined_bodies) == 6 and {"", "[]", "upload failed"} < set(
        quarantined_bodies
    )
