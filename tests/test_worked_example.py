"""Test the daily metrics against hand-calculated results for an eight-event example."""

import datetime

import pytest

from airtally.metrics import daily, devices, timeline
from airtally.metrics.minute_table import run_minute_level_viewership
from tests.support import (
    normalize_rows,
    event,
    frame,
    collect_rows,
    write_tables,
    read_part_file_lines,
)

MONDAY = datetime.date(2024, 1, 1)
TUESDAY = datetime.date(2024, 1, 2)
EVENTS = [
    event("A", "2024-01-01 23:57:10", "CH1", program_id="P1", geo_location="24.7,46.7"),
    event("A", "2024-01-01 23:57:50", "CH2", program_id="P2", geo_location="24.7,46.7"),
    event("B", "2024-01-01 23:58:00", "CH2", program_id="P2"),
    event("A", "2024-01-02 00:02:05", None, "SSTAND", geo_location="24.7"),
    event("A", "2024-01-02 00:03:00", "CH1", program_id="P9", geo_location="x,y"),
    event("B", "2024-01-02 00:01:30", None, "SSTAND"),
    event("C", "2024-01-02 00:00:10", "", "SSTAND"),
    event("C", "2024-01-02 bad", "CH1", program_id="P1"),
]
PROGRAMS = [("P1", "News Hour", "news"), ("P2", "Family", "drama")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    return write_tables(base_dir, raw_viewership_data=EVENTS, program_mapping=PROGRAMS)


def test_last_event_per_minute_is_forward_filled_until_next_event(spark, data_dir):
    def to_timestamp(minutes_past_midnight):
        return datetime.datetime(2024, 1, 2) + datetime.timedelta(
            minutes=minutes_past_midnight
        )

    columns = ("MAC_ID", "datetime", "channel", "latitude", "longitude", "program_name")
    assert collect_rows(
        run_minute_level_viewership(spark, data_dir).select(*columns)
    ) == [
        *(
            ("A", to_timestamp(minute), "CH2", 24.7, 46.7, "Family")
            for minute in range(-3, 2)
        ),
        ("A", to_timestamp(2), None, 24.7, None, None),
        ("A", to_timestamp(3), "CH1", None, None, None),
        *(
            ("B", to_timestamp(minute), "CH2", None, None, "Family")
            for minute in range(-2, 1)
        ),
        ("B", to_timestamp(1), None, None, None, None),
        ("C", to_timestamp(0), "", None, None, None),
    ]


def test_total_hours_output_is_sorted_by_date_then_hours_descending(
    spark, data_dir, tmp_path
):
    daily.run_total_viewership_hours(spark, data_dir, str(tmp_path))
    assert read_part_file_lines(tmp_path / "total_viewership_hours") == [
        [
            "channel\tdate\ttotal_viewership_hours",
            f"CH2\t2024-01-01\t{5 / 60}",
            "CH2\t2024-01-02\t0.05",
            '""\t2024-01-02\t0.0',
            "CH1\t2024-01-02\t0.0",
        ]
    ]


def test_warehouse_hours_exclude_empty_channel(spark, data_dir):
    expected = [
        ("CH2", MONDAY, 5 / 60),
        ("CH2", TUESDAY, 3 / 60),
        ("CH1", TUESDAY, 0.0),
    ]
    assert collect_rows(
        daily.run_warehouse_total_hours(spark, data_dir)
    ) == normalize_rows(expected)


def test_average_duration_includes_standby_and_zero_minute_viewers(spark, data_dir):
    device_rows = collect_rows(devices.run_device_daily_minutes(spark, data_dir))
    assert [minutes for _, _, minutes in device_rows] == [3, 3, 2, 2, 0]
    averages_df = daily.run_average_viewing_duration(spark, data_dir)
    assert collect_rows(averages_df) == normalize_rows(
        [(MONDAY, 2.5), (TUESDAY, 5 / 3)]
    )


def test_reach_is_relative_to_total_daily_viewers(spark, data_dir):
    expected = [
        ("CH2", MONDAY, 1.0, 5),
        ("", TUESDAY, 1 / 3, 1),
        ("CH1", TUESDAY, 1 / 3, 1),
        ("CH2", TUESDAY, 2 / 3, 3),
    ]
    assert collect_rows(daily.run_reach_and_trp(spark, data_dir)) == normalize_rows(
        expected
    )


def test_top_channels_returns_more_than_ten_rows_on_ties(spark):
    durations = [12, 11, 11, 11, *range(10, 0, -1)]
    events = [
        event(
            f"box {device_index}",
            f"2024-01-01 10:{minute:02}:00",
            f"channel {device_index}",
        )
        for device_index, duration in enumerate(durations)
        for minute in (0, duration)
    ]
    top_channels_df = daily.top_channels(
        daily.total_hours(daily.compute_daily_earned_minutes(frame(spark, events)))
    )
    assert [rank for (rank,) in collect_rows(top_channels_df.select("rank"))] == [
        1,
        2,
        2,
        2,
        *range(3, 11),
    ]


def test_duration_cap_applies_to_sparse_events(spark):
    codes_by_time = {
        "10:00": "SCHANGE",
        "10:25": "SCHANGE",
        "10:30": "SSTAND",
        "10:31": "SCHANGE",
    }
    events = [
        event("A", f"2024-01-01 {time}:00", "CH1", code)
        for time, code in codes_by_time.items()
    ]
    durations = collect_rows(
        timeline.compute_sparse_event_durations(frame(spark, events))
    )
    assert [row[-2:] for row in durations] == [(10, 25), (5, 5), (5, 5), (0, 0)]
