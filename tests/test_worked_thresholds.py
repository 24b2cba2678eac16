"""Test the more complex metrics against hand-calculated results for midnight, ties and thresholds."""

import datetime

import pytest

from airtally import catalog
from tests.support import normalize_rows, event, collect_rows, write_tables

DAY_1, DAY_2, DAY_3 = (datetime.date(2024, 1, day) for day in (1, 2, 3))


def at(day_and_time: str) -> datetime.datetime:
    """Parse a day and time such as ``"1 23:58"`` or ``"1 23:58:30"`` as a January 2024 timestamp."""
    return datetime.datetime.fromisoformat(f"2024-01-0{day_and_time}")


def box(mac: str, *event_specs: str) -> list[dict]:
    """Build one device's events from strings of the form ``"day time [channel [program]]"``."""

    def make_event(
        day: str, time: str, channel: str | None = None, program: str | None = None
    ) -> dict:
        return event(
            mac, at(f"{day} {time}"), channel, program_id=program, indextime="1000"
        )

    return [make_event(*spec.split()) for spec in event_specs]


def make_superseded_event(mac: str, event_spec: str) -> dict:
    """Build an event that loses the same-second tiebreak on index time.

    Its index time is lower numerically but would win a string comparison.
    """
    return box(mac, event_spec)[0] | {"indextime": "999"}


@pytest.fixture
def figures(spark, tmp_path):
    def run_job(job_name: str, *events: dict) -> list[tuple]:
        data_dir = write_tables(tmp_path, raw_viewership_data=events)
        return collect_rows(catalog.get_jobs()[job_name](spark, data_dir))

    return run_job


def test_peak_ties_resolve_to_earliest_and_best_hour_stays_within_date(figures):
    assert figures(
        "peak_audience",
        *box("A", "1 23:00 One", "2 00:30"),
        *box("B", "1 23:10 One", "1 23:20", "1 23:40 One", "1 23:50"),
        *box("C", "1 10:00 Under", "1 10:59"),
        *box("D", "1 10:00 Over", "1 11:01"),
    ) == normalize_rows(
        [
            ("One", DAY_1, 2, at("1 23:10"), 80 / 60, at("1 23:00")),
            ("One", DAY_2, 1, at("2 00:00"), 30 / 60, at("2 00:00")),
            ("Under", DAY_1, 1, at("1 10:00"), 59 / 60, at("1 09:59")),
            ("Over", DAY_1, 1, at("1 10:00"), 1.0, at("1 10:00")),
        ]
    )


def test_quarter_hour_ratings_are_relative_to_total_daily_devices(figures):
    assert figures(
        "quarter_hour_ratings",
        make_superseded_event("A", "1 23:44 Zero"),
        *box("A", "1 23:44 One", "2 00:01"),
        *box("B", "1 23:55 Two", "1 23:59 One"),
        *box("C", "1 12:00"),
    ) == normalize_rows(
        [
            ("One", at("1 23:30"), 1, 1 / 15, 1 / 45, 1.0),
            ("One", at("1 23:45"), 2, 16 / 15, 16 / 45, 0.8),
            ("Two", at("1 23:45"), 1, 4 / 15, 4 / 45, 0.2),
            ("One", at("2 00:00"), 1, 1 / 15, 1 / 15, 1.0),
        ]
    )


def test_alert_requires_baseline_of_two_and_drop_to_half(figures):
    assert figures(
        "audience_drop_alerts",
        make_superseded_event("A", "2 00:00 One"),
        *box("A", "1 23:50 One", "2 00:00"),
        *box("B", "1 23:50 One", "2 00:02"),
        *box("C", "1 23:50 Two", "2 00:00"),
        *box("D", "1 23:50 Two", "2 00:01"),
        *box("E", "1 23:50 Two", "2 00:02"),
    ) == [
        ("One", at("2 00:00"), 1, 2.0),
        ("Two", at("2 00:01"), 1, 2.9),
        ("Two", at("2 00:02"), 0, 2.7),
    ]


def test_airing_ends_on_top_program_change_or_gap_but_not_at_midnight(figures):
    assert figures(
        "program_airings",
        *box("A", "1 23:58 One P2", "2 00:02"),
        *box("B", "1 23:59 One P1", "2 00:00 One P2", "2 00:01 One", "2 00:03 One P2"),
        *box("C", "1 23:59 Two P9", "2 00:01"),
    ) == [
        ("One", at("1 23:58"), "P2", 1, 1, 1.0),
        ("One", at("1 23:59"), "P1", 1, 2, 2.0),
        ("One", at("2 00:00"), "P2", 2, 2, 2.0),
        ("One", at("2 00:03"), "P2", 1, 1, 1.0),
        ("Two", at("1 23:59"), "P9", 2, 1, 1.0),
    ]


def test_lead_in_requires_consecutive_minutes_on_same_channel(figures):
    assert figures(
        "program_lead_in",
        make_superseded_event("A", "2 00:00 One P3"),
        *box("A", "1 23:58 One P1", "2 00:00 One P2"),
        *box("B", "1 23:58 One P1", "1 23:59 One", "2 00:00 One P2"),
        *box("C", "1 23:59 Two P1", "2 00:00 One P2"),
        *box("D", "1 23:58 One P1", "1 23:59 One P2"),
    ) == normalize_rows(
        [("One", DAY_1, "P1", "P2", 1, 1, 1.0), ("One", DAY_2, "P1", "P2", 1, 3, 1 / 3)]
    )


def test_burst_requires_three_switches_at_most_thirty_seconds_apart(figures):
    assert figures(
        "zapping_bursts",
        make_superseded_event("A", "2 00:00:20 Zero"),
        *box(
            "A",
            "1 23:59:00 One",
            "1 23:59:20 Two",
            "1 23:59:50 Three",
            "2 00:00:05 Three",
        ),
        *box("A", "2 00:00:20 Four", "2 00:00:51 Five"),
        *box("B", "1 10:00:00 One", "1 10:00:01 Two", "1 10:00:02 Three", "1 10:00:03"),
        *box("B", "1 10:00:04 Four"),
    ) == [("A", at("1 23:59:20"), at("2 00:00:20"), 3, "One", "Four")]


def test_censored_tune_ins_count_as_at_risk_for_their_observed_duration(figures):
    assert figures(
        "tune_in_retention",
        *box("A", "1 23:58 One", "1 23:59 One", "2 00:03 Two"),
        *box("B", "1 10:00 One", "1 10:05"),
        *box("C", "1 10:00 One", "1 10:02"),
        *box("D", "1 10:00 One", "1 10:04 One"),
        *box("E", "1 10:00 One", "1 10:03 One"),
    ) == normalize_rows([("One", 2, 1, 5, 4 / 5), ("One", 5, 2, 3, 4 / 15)])


def test_viewer_watching_one_minute_past_midnight_counts_as_retained(figures):
    assert figures(
        "channel_daily_turnover",
        make_superseded_event("C", "3 10:00 Zero"),
        *box("A", "1 23:59 One", "2 00:01"),
        *box("B", "1 23:59 One", "2 00:00", "3 10:00 One"),
        *box("C", "3 10:00 One"),
        *box("D", "1 10:00 Two"),
    ) == [
        ("One", DAY_1, 0, 0, 2, 0),
        ("One", DAY_2, 1, 1, 0, 0),
        ("One", DAY_3, 0, 1, 1, 1),
        ("Two", DAY_1, 0, 0, 1, 0),
        ("Two", DAY_2, 0, 1, 0, 0),
    ]
