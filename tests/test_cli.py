"""Tests for the command-line interface."""

import datetime
import json

import pytest

from airtally import catalog, cli
from airtally.sinks.tsv import read_tsv
from tests.support import (
    get_part_file_mtimes,
    run_sql_definition,
    event,
    write_landing_files,
    collect_rows,
    read_part_file_lines,
)


def run(spark, *args) -> None:
    cli.execute(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_help_lists_every_job():
    assert set(catalog.get_jobs()) <= set(cli.build_parser().format_help().split())


def test_help_preserves_percent_sign_in_job_docstring():
    def job(spark, data_dir):
        """Keep 85% of all."""

    assert "Keep 85% of all." in cli.build_parser({"job": job}).format_help()


def test_query_job_result_is_written_as_parquet(spark, odd_dir, tmp_path):
    run(
        spark,
        "load_program_files",
        "--input",
        odd_dir,
        "--output",
        tmp_path,
        "--show",
        0,
    )
    output_df = spark.read.parquet(f"{tmp_path}/load_program_files")
    assert collect_rows(output_df) == run_sql_definition(odd_dir, "load_program_files")


def test_publishing_job_writes_output_and_prints_rows(spark, odd_dir, tmp_path, capsys):
    run(spark, "average_viewing_duration", "--input", odd_dir, "--output", tmp_path)
    assert list(tmp_path.glob("average_viewing_duration/part-*.csv"))
    assert "average_viewing_duration_minutes" in capsys.readouterr().out


def test_options_are_accepted_only_by_jobs_that_declare_them(spark, odd_dir, capsys):
    run(
        spark,
        "hourly_audience_forecast",
        "--input",
        odd_dir,
        "--target-date",
        "2024-03-09",
    )
    assert "2024-03-09" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(spark, "top_channels", "--input", odd_dir, "--target-date", "2024-03-09")


def test_report_jobs_do_not_modify_batch_output(spark, odd_dir, tmp_path):
    published_dir = tmp_path / "published"
    run(
        spark,
        "audience_batch_job",
        "--input",
        odd_dir,
        "--output",
        published_dir,
        "--show",
        0,
    )
    mtimes_before = get_part_file_mtimes(published_dir)
    for job in ("published_channel_report", "report_extracts"):
        run(
            spark,
            job,
            "--input",
            published_dir,
            "--from-output",
            "--output",
            tmp_path,
            "--show",
            0,
        )

    assert get_part_file_mtimes(published_dir) == mtimes_before
    schema = (
        "channel string, total_viewership_hours double, trp long, average_reach double, "
        "top_ten_days long"
    )
    channels_df = read_tsv(spark, f"{tmp_path}/report/channels", schema)
    assert collect_rows(channels_df) == run_sql_definition(
        odd_dir, "published_channel_report"
    )
    assert len(list(tmp_path.glob("report/preview_*"))) == 4
    assert read_part_file_lines(tmp_path / "report/rankings")


def test_metrics_refresh_reads_daily_load_table_without_modifying_it(
    spark, odd_dir, tmp_path
):
    output_args = ("--output", tmp_path, "--show", 0)
    with pytest.raises(FileNotFoundError):
        run(
            spark,
            "warehouse_metrics_refresh",
            "--input",
            tmp_path,
            "--from-output",
            *output_args,
        )
    run(
        spark,
        "daily_warehouse_load",
        "--input",
        odd_dir,
        "--run-date",
        "2024-03-03",
        *output_args,
    )
    mtimes_before = get_part_file_mtimes(tmp_path)
    for _ in range(2):
        run(
            spark,
            "warehouse_metrics_refresh",
            "--input",
            tmp_path,
            "--from-output",
            *output_args,
        )

    assert get_part_file_mtimes(tmp_path).items() > mtimes_before.items()
    reach_df = spark.read.parquet(f"{tmp_path}/warehouse/reach_and_trp")
    expected = [
        row[:4] for row in run_sql_definition(odd_dir, "warehouse_metrics_refresh")
    ]
    assert (
        collect_rows(reach_df.select("channel", "view_date", "trp", "reach"))
        == expected
    )


def test_batch_job_reads_only_selected_files(spark, tmp_path):
    def make_file_row(name: str, day: int, body: str) -> tuple:
        return name, datetime.date(2024, 3, day), body

    payloads = {
        mac: {"k": [event(mac, "2024-03-01 10:00:00", program_id="1")]} for mac in "ABC"
    }
    files = [
        make_file_row(f"{mac}.json", 1, json.dumps(body))
        for mac, body in payloads.items()
    ]
    files += [
        make_file_row("p.txt", day, f"program_id\tprogram_name\n1\tEdition {day}")
        for day in (1, 2)
    ]
    job_args = (
        "audience_batch_job",
        "--input",
        write_landing_files(tmp_path / "in", files),
        "--show",
        0,
    )
    event_file_args = ("--event-files", "20240301_A.json", "20240301_C.json")
    run(
        spark,
        *job_args,
        "--output",
        tmp_path,
        *event_file_args,
        "--program-file",
        "20240301_p.txt",
    )

    parts = read_part_file_lines(tmp_path / "minute_level_viewership")
    minute_rows = [line.split("\t") for part in parts for line in part[1:]]
    assert sorted((row[0], row[-2]) for row in minute_rows) == [
        ("A", "Edition 1"),
        ("C", "Edition 1"),
    ]
    with pytest.raises(FileNotFoundError, match="typo.json"):
        run(spark, *job_args, *event_file_args, "typo.json")
