"""Test that the data quality checks quarantine invalid input and detect injected anomalies."""

import datetime

from airtally.quality import alerts, boxes, file_audit, spellings, validation
from tests.support import event, frame, collect_rows, run_sql, run_timeline_query


def test_union_of_accepted_and_quarantined_events_equals_input(
    spark, odd_dir, tmp_path
):
    validation.run_validate_events(spark, odd_dir, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted_events")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_events")
    combined_df = accepted_df.union(quarantined_df.drop("reason"))
    assert collect_rows(combined_df) == run_sql(odd_dir, "FROM raw_viewership_data")
    assert collect_rows(quarantined_df.groupBy("reason").count()) == run_timeline_query(
        odd_dir, "SELECT 'bad_time', count(*) FROM parsed WHERE event_time IS NULL"
    )


def test_invalid_files_are_quarantined_with_their_contents(spark, odd_dir, tmp_path):
    audit_df = file_audit.run_audit_event_files(spark, odd_dir, str(tmp_path))
    invalid_names = {
        row.file_name for row in audit_df.filter("status = 'invalid'").collect()
    }
    files = run_sql(odd_dir, "SELECT file_name, body FROM event_files")
    quarantined_files = collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantined_files")
    )
    assert (
        quarantined_files == [file for file in files if file[0] in invalid_names] != []
    )


def test_channel_name_variants_map_to_most_watched_spelling(spark):
    minutes_by_channel = {
        "Télé": 6,
        "TÉLÉ": 2,
        "Te\u0301le\u0301 ": 2,
        "Tele": 9,
        "": 3,
        " ": 1,
        None: 5,
    }
    events = [
        event(f"box {i}", f"2024-03-01 10:{minute:02}:00", channel)
        for i, (channel, duration) in enumerate(minutes_by_channel.items())
        for minute in (0, duration - 1)
    ]
    events += [
        event(None, "2024-03-01 10:00:00", "télé"),
        event("box 0", "never", "tÉlé"),
    ]
    assert collect_rows(spellings.find_channel_name_variants(frame(spark, events))) == [
        (" ", "", 1, 1, 0.25),
        ("Te\u0301le\u0301 ", "Télé", 2, 1, 0.2),
        ("TÉLÉ", "Télé", 2, 1, 0.2),
    ]


def test_outage_detection_spans_midnight_and_ignores_single_device_signal_loss(spark):
    events = [
        event("A", "2024-03-01 23:57:00", None, "SNOSIG", sat="S1"),
        event("B", "2024-03-01 23:58:00", None, "SNOSIG", sat="S1"),
        event("A", "2024-03-02 00:03:00", "One", sat="S1"),
        event("B", "2024-03-02 00:04:00", "One", sat="S1"),
        event("C", "2024-03-01 23:58:00", None, "SNOSIG", sat="S2"),
    ]
    noon_timestamps = ("2024-03-01 12:00:00", "2024-03-02 12:00:00")
    idle_device_events = [
        event(mac, timestamp, "One", sat="S1")
        for mac in "DEF"
        for timestamp in noon_timestamps
    ]
    outages_df = alerts.detect_satellite_outages(
        frame(spark, events + idle_device_events)
    )
    assert collect_rows(outages_df) == [
        ("S1", datetime.datetime(2024, 3, 1, 23, 58), 5, 2, 10)
    ]


def test_relocation_detection_flags_sustained_moves_and_ignores_outliers(spark):
    old_location = "1.01,20.01"
    new_location = "2.01,20.01"
    locations_by_day = {
        1: [old_location] * 3,
        2: [old_location] * 3 + [new_location],
        3: [new_location],
        4: ["0,0"] * 3,
        5: [new_location] * 3,
    }
    events = [
        event("A", f"2024-03-0{day} 10:00:00", geo_location=location)
        for day, locations in locations_by_day.items()
        for location in locations
    ]
    assert collect_rows(boxes.detect_device_relocations(frame(spark, events))) == [
        ("A", datetime.date(2024, 3, 5), 1.0625, 20.0625, 2.0625, 20.0625, 111)
    ]
