"""Tests for incremental state with late data, replays and interrupted writes."""

import pytest

from airtally.incremental import change_log
from airtally.incremental.change_log import ChangeLog, aggregate_net_changes
from airtally.incremental.span_store import SpanStore
from airtally.operators.events import STATE_COLUMNS, filter_timed_events
from airtally.operators.spans import build_event_spans
from tests.odd_data import generate_edge_case_events
from tests.support import frame, collect_rows

SCHEMA = "amount long, day long"


@pytest.fixture
def log(spark, tmp_path):
    return ChangeLog(
        spark,
        str(tmp_path),
        SCHEMA,
        lambda df: aggregate_net_changes(df, "amount"),
        "day",
    )


def test_append_is_idempotent_and_requires_sequential_versions(spark, log):
    log.append(0, spark.createDataFrame([(1, 7)], SCHEMA))
    log.append(0, spark.createDataFrame([(5, 8)], SCHEMA))
    with pytest.raises(ValueError, match="needs version 1"):
        log.append(2, spark.createDataFrame([(5, 8)], SCHEMA))
    assert (collect_rows(log.read()), log.changed_days(0)) == ([(1, 7)], [7])


def test_uncommitted_version_is_ignored_and_overwritten(spark, log, tmp_path):
    log.append(0, spark.createDataFrame([(1, 7)], SCHEMA))
    spark.createDataFrame([(99,)], "amount long").write.parquet(
        f"{tmp_path}/versions=1_1/day=9"
    )
    assert (collect_rows(log.read()), log.next_version()) == ([(1, 7)], 1)
    log.append(1, spark.createDataFrame([(-1, 7), (2, 8)], SCHEMA))
    assert collect_rows(log.read()) == [(2, 8)]


def test_compaction_preserves_history_and_reduces_directories_read(
    spark, log, monkeypatch
):
    monkeypatch.setattr(change_log, "FOLD_SIZES", (2, 4))
    for version in range(5):
        log.append(version, spark.createDataFrame([(1, version % 2)], SCHEMA))
    assert collect_rows(log.read()) == [(2, 1), (3, 0)]
    assert collect_rows(log.read(through=2)) == [(1, 1), (2, 0)]
    version_dirs = {path.split("/")[-3] for path in log.history().inputFiles()}
    assert version_dirs == {"versions=0_3", "versions=4_4"}


def test_span_merge_matches_full_recompute_and_is_idempotent(spark, tmp_path):
    events = generate_edge_case_events(seed=7)
    store = SpanStore(spark, str(tmp_path), *STATE_COLUMNS)
    batches = [events[:15], [], events[15:25], events[20:], events[::2]]
    for version, batch in enumerate(batches):
        store.merge(version, filter_timed_events(frame(spark, batch)))

    for version, ingested_events in ((2, events[:25]), (4, events)):
        expected_df = build_event_spans(frame(spark, ingested_events), *STATE_COLUMNS)
        assert collect_rows(
            store.read(version).select(expected_df.columns)
        ) == collect_rows(expected_df)
    assert store.log.changes(4).isEmpty()
