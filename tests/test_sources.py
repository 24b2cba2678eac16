"""Tests for reading and parsing landed files. The corrupt file contents are synthetic."""

import datetime
import json
import os

import pytest

from airtally.schemas import PROGRAM_COLUMNS
from airtally.sources.event_files import (
    with_file_stats,
    flatten_events,
    parse_event_files,
    skipped_key_names,
)
from airtally.sources.landing import EVENT_FILES, PROGRAM_FILES, read_landed_files
from airtally.sources.program_files import get_latest_programs, parse_program_files
from tests.support import FILE_SCHEMA, normalize_rows, frame, collect_rows

FILE_DATE = datetime.date(2024, 3, 1)


def create_files_df(spark, *bodies):
    return frame(
        spark,
        [(f"file {index}", FILE_DATE, body) for index, body in enumerate(bodies)],
        FILE_SCHEMA,
    )


def test_event_file_must_be_a_single_json_object(spark):
    expected_stats = {
        ' {"2024-03-01": [{}, null, "x", [{}]], "a.b": {"mac": "A"}, "": []}\n': (
            "ok",
            3,
            1,
            1,
            3,
        ),
        r'{"k": "[{}]", "l": " [{}]", "m": "\u005b{}]", "n": null}': (
            "no_events",
            4,
            4,
            0,
            0,
        ),
        '{"k": [{"mac": "A", "mac": "B"}]}': ("ok", 1, 0, 1, 0),
    }
    invalid_bodies = [
        "",
        "null",
        "[]",
        '[{"k": [{}]}]',
        '{"k": [{}',
        '{"k": [{}]} {}',
        '{"k": [{}]}, {}',
    ]
    invalid_bodies += [
        '{"k": [{}]}]',
        '{"k": [{}]}, {}]',
        "{'k': [{}]}",
        '{"k": [{},]}',
        '{"k": [NaN]}',
    ]
    expected_stats |= dict.fromkeys(invalid_bodies, ("invalid", 0, 0, 0, 0))
    stats_df = with_file_stats(
        parse_event_files(create_files_df(spark, *expected_stats))
    )
    assert {row.body: row[-5:] for row in stats_df.collect()} == expected_stats


def test_event_fields_are_parsed_as_strings_without_cleaning(spark):
    body = r"""{"7": [{"mac": "", "chname": " caf\u00e9\t", "program_id": 12, "code": null,
        "indextime": 12345678901234567890123, "SAT": "wrong case", "ts": "[1]", "x": [1]}]}"""
    events_df = flatten_events(parse_event_files(create_files_df(spark, body)))
    assert collect_rows(events_df) == [
        (
            "",
            None,
            None,
            " café\t",
            "12",
            None,
            None,
            None,
            "[1]",
            "12345678901234567890123",
        )
    ]


def test_file_size_does_not_affect_parsed_events(spark):
    digits = "1234567890" * 4
    body = f"""{{"k": [{{"ts": 1709280000.50}}, 7],
        "k": [{{"ts": {digits}}}, {{"ts": "first", "ts": "last"}}]}}"""
    small_file_rows, large_file_rows = (
        collect_rows(
            flatten_events(parse_event_files(create_files_df(spark, text))).select("ts")
        )
        for text in (body, body.replace("\n", " " * 17 * 1024**2))
    )
    assert small_file_rows == large_file_rows
    assert len(small_file_rows) == 3 and {(digits,), ("last",)} < set(small_file_rows)


def test_strings_resembling_json_or_escape_marker_are_preserved(spark):
    values = ["{", "[{}]", "~", "~~[", '"[', '"~', "\\", '\\"{', "a~"]
    events = [{"mac": value, "code": "["} for value in values]
    body = json.dumps(
        {"~": events, "[": [*events, '{"mac": "quoted"}', ""], "~{": "[]"}
    )
    parsed_df = parse_event_files(
        create_files_df(spark, body.replace('"~~', r'"\u007E~'))
    )
    assert collect_rows(flatten_events(parsed_df).select("mac")) == normalize_rows(
        zip(values * 2)
    )
    assert parsed_df.select(skipped_key_names()).first()[0] == ["~{"]


def test_each_program_file_is_parsed_with_its_own_header(spark):
    files_df = create_files_df(
        spark,
        "\ufeffgenre\tprogram_id\r\n\r\n news \t007\textra\r\n\t8",
        'program_id\tprogram_name\tgenre\n1\t"A\tB"\n2\tSay "hi"\t""\n',
    )
    assert collect_rows(parse_program_files(files_df).select(*PROGRAM_COLUMNS)) == [
        ("007", None, " news "),
        ("1", "A\tB", None),
        ("2", 'Say "hi"', None),
        ("8", None, None),
    ]
    assert collect_rows(get_latest_programs(files_df).select("program_id")) == [
        ("1",),
        ("2",),
    ]


def test_unpartitioned_files_are_dated_by_name_or_modification_time(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)), "inputFiles", lambda _: pytest.fail("names listed")
    )
    bodies = {
        "e_20240226_1.json": "{}",
        "a b+c%.json": "é",
        "e_20240227 +.json": "",
        "p.txt": "id",
    }
    mtime = datetime.datetime(2024, 3, 1, 12, tzinfo=datetime.timezone.utc).timestamp()
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8")
        os.utime(tmp_path / name, (mtime, mtime))
    assert collect_rows(
        read_landed_files(spark, str(tmp_path), EVENT_FILES)
    ) == normalize_rows(
        [
            ("e_20240226_1.json", datetime.date(2024, 2, 26), "{}"),
            ("e_20240227 +.json", datetime.date(2024, 2, 27), ""),
            ("a b+c%.json", FILE_DATE, "é"),
        ]
    )
    assert collect_rows(read_landed_files(spark, str(tmp_path), PROGRAM_FILES)) == [
        ("p.txt", FILE_DATE, "id")
    ]
