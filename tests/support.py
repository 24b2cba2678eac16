"""Helpers for building test inputs and comparing results."""

import contextlib
import datetime
import gzip
import io
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from airtally.catalog import sql_definition, expand_shared_sql
from airtally.schemas import EVENT_COLUMNS, PROGRAM_COLUMNS

EVENT_SCHEMA = pa.schema([(name, pa.string()) for name in EVENT_COLUMNS])
PROGRAM_SCHEMA = pa.schema([(name, pa.string()) for name in PROGRAM_COLUMNS])
FILE_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("file_date", pa.date32()), ("body", pa.string())]
)
TABLE_SCHEMAS = {
    "raw_viewership_data": EVENT_SCHEMA,
    "next_delivery": EVENT_SCHEMA,
    "event_files": FILE_SCHEMA,
    "program_mapping": PROGRAM_SCHEMA,
    "program_files": FILE_SCHEMA,
}


def parametrize_data_dirs(*fixture_names: str) -> pytest.MarkDecorator:
    """Run a test once per named data directory fixture, passed as ``data_dir``."""
    return pytest.mark.parametrize("data_dir", fixture_names, indirect=True)


def event(mac, timestamp, chname=None, code="SCHANGE", **fields) -> dict:
    """A raw event at ``moment``, a datetime or text such as ``"2024-01-01 10:00:00"``."""
    eventdate, _, eventtime = str(timestamp).partition(" ")
    base_fields = {
        "mac": mac,
        "eventdate": eventdate,
        "eventtime": eventtime,
        "chname": chname,
    }
    return {**dict.fromkeys(EVENT_COLUMNS), **base_fields, "code": code, **fields}


def to_arrow_table(rows: Iterable[dict | Sequence], schema: pa.Schema) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, rows: Iterable, schema: pa.Schema = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return sorted rows with timestamps converted to UTC and doubles rounded to nine decimals."""

    def normalize_value(value):
        if isinstance(value, datetime.datetime) and value.tzinfo:
            return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return round(value, 9) + 0.0 if isinstance(value, float) else value

    normalized_rows = (tuple(map(normalize_value, row)) for row in rows)
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return normalize_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return normalize_rows(connection.execute(sql).fetchall())


def run_sql_definition(data_dir: str, job_name: str) -> list[tuple]:
    """Run a job's reference SQL against ``data_dir`` and return the rows."""
    return run_sql(data_dir, sql_definition(job_name))


def run_timeline_query(data_dir: str, query: str) -> list[tuple]:
    """Run a query over the shared timeline CTEs, such as ``timed`` or ``watched``."""
    ctes = expand_shared_sql(
        "WITH events AS (FROM raw_viewership_data), $timeline, $programs"
    )
    return run_sql(data_dir, f"{ctes} {query}")


def write_landing_files(landing_dir: Path, files: Iterable[tuple]) -> str:
    """Write (name, date, body) rows as files with date-prefixed names."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, date, body in files:
        (landing_dir / f"{date:%Y%m%d}_{name}").write_bytes(body.encode())
    return str(landing_dir)


def get_part_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every part file under ``directory``, recursively."""
    return {
        part_file: part_file.stat().st_mtime_ns
        for part_file in directory.rglob("part-*")
    }


def read_part_file_lines(directory: Path) -> list[list[str]]:
    """Return the lines of each text part file in ``directory``, ordered by file name."""

    def read_text(part_file: Path) -> str:
        content = part_file.read_bytes()
        return (
            gzip.decompress(content) if part_file.suffix == ".gz" else content
        ).decode()

    return [
        read_text(part_file).split("\n")[:-1]
        for part_file in sorted(directory.glob("part-*"))
    ]
