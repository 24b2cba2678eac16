"""Test the output, idempotency and failure recovery of the multi-step pipelines."""

import datetime
import json

import pyarrow.parquet as pq
import pytest

from airtally.incremental.delivery_register import DeliveryRegistry
from airtally.metrics import daily
from airtally.metrics.minute_table import (
    MINUTE_SCHEMA,
    MINUTE_TABLE,
    run_minute_level_viewership,
)
from airtally.plans import (
    deliveries,
    program_map,
    report,
    warehouse_chain,
    warehouse_load,
)
from airtally.plans.backfill import run_rolling_week_backfill
from airtally.plans.batch import run_audience_batch_job
from airtally.plans.ingest import run_ingest_event_files
from airtally.plans.warehouse_load import (
    WarehouseLoad,
    compute_device_day_coverage,
    load_warehouse,
)
from airtally.schemas import EVENT_SCHEMA
from airtally.sinks.parquet import DatePartitionedTable
from airtally.sinks.published import TOP_CHANNELS
from airtally.sinks.tsv import read_tsv
from airtally.sources.landing import EVENT_FILES, read_landed_files
from tests.odd_data import EDGE_CASE_PROGRAM_FILES, generate_edge_case_tables
from tests.support import (
    PROGRAM_SCHEMA,
    to_arrow_table,
    get_part_file_mtimes,
    run_sql_definition,
    event,
    write_landing_files,
    collect_rows,
    run_timeline_query,
    write_tables,
    read_part_file_lines,
)


def march_date(day: int) -> datetime.date:
    return datetime.date(2024, 3, day)


def test_batch_job_processes_landing_files_and_overwrites_output_on_rerun(
    spark, odd_dir, sample_dir, tmp_path
):
    landing_dir = write_landing_files(
        tmp_path / "in",
        generate_edge_case_tables(seed=1)["event_files"] + EDGE_CASE_PROGRAM_FILES,
    )
    output_dir = tmp_path / "out"
    run_audience_batch_job(spark, sample_dir, str(output_dir))
    summary_df = run_audience_batch_job(spark, landing_dir, str(output_dir))
    assert collect_rows(summary_df) == run_sql_definition(odd_dir, "audience_batch_job")

    events = run_sql_definition(odd_dir, "ingest_event_files")
    assert (
        collect_rows(read_tsv(spark, f"{output_dir}/raw_data", EVENT_SCHEMA)) == events
    )
    latest_programs = [("10", "Evening News", "news"), ("12", "Named", "drama")]
    flat_dir = write_tables(
        tmp_path / "flat", raw_viewership_data=events, program_mapping=latest_programs
    )
    minutes_df = read_tsv(spark, f"{output_dir}/{MINUTE_TABLE}", MINUTE_SCHEMA)
    assert collect_rows(minutes_df) == run_sql_definition(flat_dir, MINUTE_TABLE)
    skipped_lines = [
        line
        for part in read_part_file_lines(output_dir / "skipped_input")
        for line in part
    ]
    assert sum("\tinvalid\t" in line for line in skipped_lines) == 6


def test_ingest_without_json_keys_fails_and_preserves_previous_output(spark, tmp_path):
    valid_dir = write_landing_files(
        tmp_path / "good", [("a.json", march_date(1), '{"k": [{"mac": "A"}]}')]
    )
    keyless_dir = write_landing_files(
        tmp_path / "bad",
        [("a.json", march_date(1), "{}"), ("b.json", march_date(1), "[]")],
    )
    run_ingest_event_files(spark, valid_dir, f"{tmp_path}/out")
    with pytest.raises(ValueError, match="none of the 2 event files"):
        run_ingest_event_files(spark, keyless_dir, f"{tmp_path}/out")
    assert read_tsv(spark, f"{tmp_path}/out/raw_data", EVENT_SCHEMA).count() == 1


def test_report_skips_missing_input_tables(spark, odd_dir, tmp_path):
    daily.run_total_viewership_hours(spark, odd_dir, str(tmp_path))
    daily.run_top_channels(spark, odd_dir, str(tmp_path))
    result = report.write_report(spark, str(tmp_path), f"{tmp_path}/report")

    assert result.missing == ["average_viewing_duration", "reach_and_trp"]
    expected = [
        row
        for row in run_sql_definition(odd_dir, "report_extracts")
        if row[0] == "hours"
    ]
    assert collect_rows(result.extracts["rankings"]) == expected
    published_parts = read_part_file_lines(tmp_path / "top_channels")
    assert read_part_file_lines(tmp_path / "report/top_channels") == published_parts
    preview_df = read_tsv(
        spark, f"{tmp_path}/report/preview_top_channels", TOP_CHANNELS.schema
    )
    assert preview_df.collect() == TOP_CHANNELS.read(spark, str(tmp_path)).take(5)

    channel_report = report.write_channel_report(
        spark, str(tmp_path), f"{tmp_path}/report"
    )
    hours_query = """SELECT channel, sum(earned) / 60, NULL, NULL FROM minutes
        WHERE channel IS NOT NULL GROUP BY channel"""
    channels_df = channel_report.extracts["channels"].drop("top_ten_days")
    assert collect_rows(channels_df) == run_timeline_query(odd_dir, hours_query)


def test_backfill_processes_weeks_independently_and_can_rerun_a_single_date(
    spark, tmp_path
):
    bodies = [body for _, _, body in generate_edge_case_tables(seed=1)["event_files"]]
    files = [
        (f"{day}.json", march_date(day), body) for day, body in zip((2, 8, 9), bodies)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        event_files=[("no keys.json", march_date(1), "{}"), *files],
        program_files=[("p.txt", march_date(9), "program_id\tprogram_name\n10\tNamed")],
    )
    output_dir, expected = tmp_path / "out", []
    for day, week_files in ((2, files[:1]), (8, files[:2]), (9, files[1:])):
        rows = run_sql_definition(
            write_tables(tmp_path / "week", event_files=week_files),
            "audience_batch_job",
        )
        expected += [(march_date(day), *row[:3], *row[4:6]) for row in rows]
    assert (
        collect_rows(run_rolling_week_backfill(spark, data_dir, str(output_dir)))
        == expected
    )
    for day, has_program_name in ((8, False), (9, True)):
        lines = read_part_file_lines(
            output_dir / f"run_{march_date(day)}" / MINUTE_TABLE
        )
        assert ("Named" in str(lines)) == has_program_name

    mtimes_before = get_part_file_mtimes(output_dir)
    rerun_df = run_rolling_week_backfill(
        spark, data_dir, str(output_dir), run_date=march_date(8)
    )
    assert collect_rows(rerun_df) == [
        row for row in expected if row[0] == march_date(8)
    ]
    changed_files = mtimes_before.items() ^ get_part_file_mtimes(output_dir).items()
    assert {part.parents[1].name for part, _ in changed_files} == {"run_2024-03-08"}


def test_backfill_compresses_raw_events_losslessly(spark, tmp_path):
    events = [event(f"box {i}", "2024-03-01 10:00:00", "One") for i in range(500)]
    files = [("a.json", march_date(1), json.dumps({"k": events}))]
    data_dir = write_tables(tmp_path / "in", event_files=files)
    run_rolling_week_backfill(spark, data_dir, str(tmp_path))
    raw_dir = tmp_path / "run_2024-03-01/raw_data"
    stored_df = read_tsv(spark, str(raw_dir), EVENT_SCHEMA)
    assert collect_rows(stored_df) == run_sql_definition(data_dir, "ingest_event_files")
    uncompressed_size = sum(
        len(line) for part in read_part_file_lines(raw_dir) for line in part
    )
    assert (
        sum(part.stat().st_size for part in get_part_file_mtimes(raw_dir))
        < uncompressed_size / 3
    )


def test_warehouse_chain_rerun_overwrites_both_tables(
    spark, odd_dir, sample_dir, tmp_path
):
    warehouse_chain.run_warehouse_script_chain(spark, sample_dir, str(tmp_path))
    warehouse_chain.run_warehouse_script_chain(spark, odd_dir, str(tmp_path))
    minutes_df = spark.read.parquet(f"{tmp_path}/{MINUTE_TABLE}").drop("date")
    hours_df = spark.read.parquet(f"{tmp_path}/total_viewership_hours")
    assert collect_rows(minutes_df) == run_sql_definition(odd_dir, MINUTE_TABLE)
    assert collect_rows(hours_df) == run_sql_definition(
        odd_dir, "warehouse_total_hours"
    )


def test_daily_metrics_can_be_computed_from_stored_minute_table(
    spark, odd_dir, tmp_path
):
    run_minute_level_viewership(spark, odd_dir, str(tmp_path))
    minutes_df = read_tsv(spark, f"{tmp_path}/{MINUTE_TABLE}", MINUTE_SCHEMA)
    metrics = {
        "total_viewership_hours": daily.total_hours,
        "average_viewing_duration": daily.average_duration,
        "reach_and_trp": daily.reach_and_trp,
    }
    for job, metric_fn in metrics.items():
        assert collect_rows(
            metric_fn(daily.aggregate_channel_days_from_minutes(minutes_df))
        ) == run_sql_definition(odd_dir, job)


def test_daily_load_rewrites_only_changed_date_partitions(spark, tmp_path):
    def make_event_file(day: int, *events: dict) -> tuple:
        return f"{day}.json", march_date(day), json.dumps({"events": events})

    files = [
        make_event_file(
            3,
            event("A", "2024-03-01 10:00:00", "One"),
            event("A", "2024-03-03 10:00:00"),
        ),
        make_event_file(4, event("late", "2024-03-02 08:00:00", "Two", program_id="1")),
    ]
    data_dir = write_tables(tmp_path / "in", event_files=files)
    output_dir = f"{tmp_path}/out"
    assert load_warehouse(spark, march_date(3), data_dir, output_dir) == [
        march_date(1),
        march_date(2),
        march_date(3),
    ]
    assert load_warehouse(spark, march_date(4), data_dir, output_dir) == [march_date(2)]
    assert load_warehouse(spark, march_date(4), data_dir, output_dir) == []

    write_tables(
        tmp_path / "in", event_files=files, program_mapping=[("1", "Named", None)]
    )
    assert load_warehouse(spark, march_date(4), data_dir, output_dir) == [march_date(2)]
    coverage_df = compute_device_day_coverage(
        WarehouseLoad(spark, output_dir).table.read()
    )
    assert collect_rows(coverage_df) == run_sql_definition(
        data_dir, "daily_warehouse_load"
    )


def test_catch_up_loads_each_run_as_of_its_run_date(spark, tmp_path, monkeypatch):
    events = [event("A", "2024-03-01 10:00:00"), event("A", "2024-03-02 10:00:00")]
    files = [
        (f"{day}.json", march_date(day), json.dumps({"k": [record]}))
        for day, record in enumerate(events, 1)
    ]
    data_dir = write_tables(tmp_path / "in", event_files=files)
    output_dir = f"{tmp_path}/out"
    loaded_row_counts = []

    def run_steps_in_reverse(session, *steps):
        results = [step() for step in reversed(steps)]
        loaded_row_counts.append(
            WarehouseLoad(session, output_dir).table.read().count()
        )
        return results[::-1]

    monkeypatch.setattr(warehouse_load, "side_by_side", run_steps_in_reverse)
    written_dates = warehouse_load.catch_up(
        spark, [march_date(1), march_date(2), march_date(3)], data_dir, output_dir
    )
    assert written_dates == [[march_date(1)], [march_date(1), march_date(2)], []]
    assert sorted(set(loaded_row_counts)) == [0, 1, 1441]


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory for event files, with an empty program mapping."""
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    pq.write_table(
        to_arrow_table([], PROGRAM_SCHEMA), landing_dir / "program_mapping.parquet"
    )
    return landing_dir


def test_daily_load_skips_ingested_files_and_rewrites_one_bucket_for_a_late_event(
    spark, landing, tmp_path
):
    initial_events = [
        event(f"box {i}", "2024-03-01 10:00:00", "One") for i in range(60)
    ]
    write_landing_files(
        landing, [("a.json", march_date(1), json.dumps({"k": initial_events}))]
    )
    load_warehouse(spark, march_date(1), str(landing), f"{tmp_path}/out")
    mtimes_before = get_part_file_mtimes(tmp_path / "out/warehouse")

    # Write an invalid checksum file so that Hadoop fails any read of the already ingested file.
    (landing / ".20240301_a.json.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4096))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_landed_files(spark, str(landing), EVENT_FILES).collect()
    late_events = [event("box 7", "2024-03-01 09:00:00", "Two")]
    write_landing_files(
        landing, [("b.json", march_date(2), json.dumps({"k": late_events}))]
    )
    assert load_warehouse(spark, march_date(2), str(landing), f"{tmp_path}/out", 0) == [
        march_date(1)
    ]
    changed_files = (
        mtimes_before.items() ^ get_part_file_mtimes(tmp_path / "out/warehouse").items()
    )
    assert (len({part.parent for part, _ in changed_files}), len(mtimes_before)) == (
        1,
        8,
    )


def test_daily_load_reports_truncated_file_and_loads_it_once_complete(
    spark, landing, tmp_path, caplog
):
    body = json.dumps({"k": [event("A", "2024-03-01 10:00:00")]})
    output_dir = tmp_path / "out"
    write_landing_files(
        landing, [("a.json", march_date(1), body[:-9]), ("b.json", march_date(1), "")]
    )
    assert load_warehouse(spark, march_date(1), str(landing), str(output_dir)) == []
    assert "skipped 2 invalid files" in caplog.text
    assert "20240301_a.json\\tinvalid" in str(
        read_part_file_lines(output_dir / "skipped_input/load_0")
    )

    write_landing_files(landing, [("a.json", march_date(1), body)])
    assert load_warehouse(spark, march_date(2), str(landing), str(output_dir)) == [
        march_date(1)
    ]


def test_daily_load_retries_and_recovers_from_partial_writes_on_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_replace_parts = DatePartitionedTable.replace_parts
    failures = []

    def flaky_replace_parts(table, rows, parts):
        if (
            "/warehouse/" in table.path
            and len(failures) < warehouse_load.MAX_RETRIES + 2
        ):
            failures.append(parts)
            original_replace_parts(table, rows.limit(5), [])
            raise OSError("made-up storage failure")
        original_replace_parts(table, rows, parts)

    monkeypatch.setattr(DatePartitionedTable, "replace_parts", flaky_replace_parts)
    with pytest.raises(OSError):
        load_warehouse(
            spark, march_date(3), odd_dir, str(tmp_path), retry_delay_seconds=0
        )
    assert len(failures) == 4
    load_warehouse(spark, march_date(3), odd_dir, str(tmp_path), retry_delay_seconds=0)
    coverage_df = compute_device_day_coverage(
        WarehouseLoad(spark, str(tmp_path)).table.read()
    )
    assert collect_rows(coverage_df) == run_sql_definition(
        odd_dir, "daily_warehouse_load"
    )


def test_delivery_merge_is_idempotent_with_same_or_new_delivery_number(
    spark, odd_dir, tmp_path
):
    expected = run_sql_definition(odd_dir, "merge_daily_delivery")
    deliveries.run_merge_daily_delivery(spark, odd_dir, str(tmp_path))
    assert (
        collect_rows(deliveries.run_merge_daily_delivery(spark, odd_dir, str(tmp_path)))
        == expected
    )
    redelivered_df = deliveries.run_merge_daily_delivery(
        spark, odd_dir, str(tmp_path), delivery_number=2
    )
    assert collect_rows(redelivered_df) == [
        (*span, "unchanged") for *span, _ in expected
    ]


def test_new_delivery_gets_next_number_and_cannot_reuse_an_existing_one(
    spark, tmp_path
):
    def merge_delivery(mac: str, **options) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / mac, next_delivery=[event(mac, "2024-03-01 10:00:00")]
        )
        merged_df = deliveries.run_merge_daily_delivery(
            spark, data_dir, f"{tmp_path}/out", **options
        )
        return collect_rows(merged_df.select("mac", "change"))

    assert merge_delivery("A") == [("A", "inserted")]
    with pytest.raises(ValueError, match="delivery 1 had other content"):
        merge_delivery("B", delivery_number=1)
    assert merge_delivery("B") == [("A", "unchanged"), ("B", "inserted")]
    mtimes_before = get_part_file_mtimes(tmp_path / "out")
    assert merge_delivery("B") == [("A", "unchanged"), ("B", "inserted")]
    assert merge_delivery("A") == [("A", "inserted")]
    assert get_part_file_mtimes(tmp_path / "out") == mtimes_before


def test_interrupted_delivery_blocks_new_deliveries_until_completed(spark, tmp_path):
    registry = DeliveryRegistry(spark, str(tmp_path))
    first_df = spark.range(1)
    second_df = spark.range(2)
    with pytest.raises(OSError), registry.applying(first_df):
        raise OSError("made-up stop")
    with pytest.raises(
        ValueError, match="delivery 1 must be completed"
    ), registry.applying(second_df):
        pass
    for delivery_df, expected in (
        (first_df, 1),
        (second_df, 2),
        (first_df.repartition(3), 1),
    ):
        with registry.applying(delivery_df) as delivery_number:
            assert delivery_number == expected


def test_restatement_applies_inserts_updates_and_deletes_exactly_once(spark, tmp_path):
    initial_events = [
        event("A", "2024-03-01 10:00:00", "Lost"),
        event("B", "2024-03-02 10:00:00", "Kept"),
    ]
    new_events = [
        event("A", "2024-03-01 10:00:30"),
        event("B", "2024-03-02 10:30:00", "New"),
    ]
    data_dir = write_tables(
        tmp_path / "in", raw_viewership_data=initial_events, next_delivery=new_events
    )

    def restate(delivery_number: int) -> list[tuple]:
        result_df = deliveries.run_restate_daily_metrics(
            spark, data_dir, f"{tmp_path}/out", delivery_number
        )
        return collect_rows(
            result_df.select("channel", "trp_before", "trp_after", "restated")
        )

    expected_changes = [
        ("Kept", 1, 30, True),
        ("Lost", 1, None, True),
        ("New", None, 1, True),
    ]
    assert restate(1) == restate(1) == expected_changes
    assert restate(2) == [("Kept", 30, 30, False), ("New", 1, 1, False)]


def test_program_mapping_upsert_is_idempotent(spark, odd_dir, tmp_path):
    program_map.run_upsert_program_mapping(spark, odd_dir, str(tmp_path))
    rerun_df = program_map.run_upsert_program_mapping(spark, odd_dir, str(tmp_path))
    assert collect_rows(rerun_df) == run_sql_definition(
        odd_dir, "upsert_program_mapping"
    )
