"""Test write/read round trips and partition overwrites for the sinks."""

from airtally.functions.clock import epoch_day_to_date
from airtally.metrics.minute_table import (
    MINUTE_COLUMNS,
    MINUTE_TABLE,
    run_minute_level_viewership,
)
from airtally.sinks.parquet import DatePartitionedTable
from airtally.sinks.tsv import read_tsv, write_tsv, write_tsv_lines
from tests.support import (
    normalize_rows,
    event,
    collect_rows,
    write_tables,
    read_part_file_lines,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "\t",
    "a\nb",
    "a\r\nb",
    "#",
    "null",
]


def test_tsv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    pairs = [(a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS]
    df = spark.createDataFrame(pairs, "a string, b string")
    write_tsv(df, str(tmp_path))
    assert collect_rows(read_tsv(spark, str(tmp_path), df.schema)) == normalize_rows(
        pairs
    )


def test_published_minute_table_matches_csv_writer_output(spark, tmp_path):
    events = [
        event(
            text,
            timestamp,
            text,
            text,
            program_id="1",
            geo_location=location,
            indextime=text,
        )
        for text in EDGE_CASE_STRINGS
        for timestamp, location in (
            ("1969-12-31 23:58:30", "1e-7,-0"),
            ("1970-01-01 00:01:00", None),
        )
    ]
    programs = [("1", "Late\tShow ", None)]
    data_dir = write_tables(
        tmp_path / "in", raw_viewership_data=events, program_mapping=programs
    )
    minutes_df = run_minute_level_viewership(spark, data_dir, str(tmp_path))
    write_tsv(minutes_df, str(tmp_path / "plain"))

    published_parts, expected_parts = (
        read_part_file_lines(tmp_path / name) for name in (MINUTE_TABLE, "plain")
    )
    assert {part[0] for part in published_parts} == {"\t".join(MINUTE_COLUMNS)}
    assert sorted(line for part in published_parts for line in part[1:]) == sorted(
        line for part in expected_parts for line in part[1:]
    )
    round_trip_df = read_tsv(spark, str(tmp_path / MINUTE_TABLE), minutes_df.schema)
    assert collect_rows(round_trip_df) == collect_rows(minutes_df)


def test_minute_rows_are_batched_by_hour_before_compression(
    spark, tmp_path, monkeypatch
):
    line_counts = []

    def spy_write_tsv_lines(rows, lines, *args):
        line_counts.extend(
            len(text.split("\n")) for (text,) in rows.select(lines).collect()
        )
        write_tsv_lines(rows, lines, *args)

    monkeypatch.setattr(
        "airtally.metrics.minute_table.write_tsv_lines", spy_write_tsv_lines
    )
    events = [
        event("A", "2024-03-01 22:15:00", "One"),
        event("A", "2024-03-02 00:20:00", "Two"),
    ]
    data_dir = write_tables(tmp_path / "in", raw_viewership_data=events)
    minutes_df = run_minute_level_viewership(spark, data_dir, str(tmp_path))
    assert sorted(line_counts) == [1, 20, 45, 60]
    round_trip_df = read_tsv(spark, str(tmp_path / MINUTE_TABLE), minutes_df.schema)
    assert collect_rows(round_trip_df) == collect_rows(minutes_df)


def test_empty_minute_table_is_written_with_header(spark, empty_dir, tmp_path):
    run_minute_level_viewership(spark, empty_dir, str(tmp_path))
    assert read_part_file_lines(tmp_path / MINUTE_TABLE) == [
        ["\t".join(MINUTE_COLUMNS)]
    ]


def test_long_event_gap_is_split_across_files_by_minute_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("airtally.metrics.minute_table._MINUTES_PER_FILE", 10_000)
    events = [event("A", f"2024-{month}-01 00:00:00", "One") for month in ("01", "02")]
    data_dir = write_tables(tmp_path / "in", raw_viewership_data=events)
    run_minute_level_viewership(spark, data_dir, str(tmp_path))
    rows_per_file = [
        len(part) - 1 for part in read_part_file_lines(tmp_path / MINUTE_TABLE)
    ]
    assert (len(rows_per_file), sum(rows_per_file)) == (4, 31 * 1440 + 1)


def test_replace_days_overwrites_or_clears_only_the_given_partitions(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path / "table"), "value string, date date"
    )

    def make_rows(values_by_day: dict[int, str]) -> list[tuple]:
        return [(value, epoch_day_to_date(day)) for day, value in values_by_day.items()]

    assert table.read().isEmpty()
    for values_by_day, days in (
        ({0: "a", 1: "b", 2: "c"}, [0, 1, 2]),
        ({1: "x", 3: "y"}, [1, 2, 3]),
    ):
        table.replace_days(
            spark.createDataFrame(make_rows(values_by_day), table.schema), days
        )
    assert collect_rows(table.read()) == make_rows({0: "a", 1: "x", 3: "y"})
    assert collect_rows(table.read([1, 2])) == make_rows({1: "x"})
