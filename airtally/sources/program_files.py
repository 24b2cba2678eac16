"""Parser for the supplier's TSV snapshots of the program mapping.

Column order varies between snapshots. Spark's CSV source would apply one header to all files,
so each line is instead parsed against the header of its own file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.schemas import PROGRAM_COLUMNS

# Matches a field and its trailing tab. A field is either double-quoted (tabs allowed) or unquoted.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^\t]*+)\t'
_BOM_PATTERN = r"\A\x{FEFF}"


def parse_program_files(files: DataFrame) -> DataFrame:
    """Return one row per data line: ``file_name``, ``file_date`` and the untrimmed program columns.

    Empty lines and unknown columns are ignored. Empty or missing fields are null.
    """
    text = F.regexp_replace("body", _BOM_PATTERN, "")
    lines = F.array_remove(F.split(text, r"\r?\n"), "")
    header = F.transform(_split_fields(F.get("lines", 0)), _unquote)
    column_indexes = {
        name: F.array_position(header, name).cast("int") - 1 for name in PROGRAM_COLUMNS
    }
    values = [
        _unquote(F.get("fields", F.col(name))).alias(name) for name in PROGRAM_COLUMNS
    ]
    return (
        files.withColumn("lines", lines)
        .withColumns(column_indexes)
        .withColumn("line", F.explode(F.slice("lines", 2, F.array_size("lines"))))
        .withColumn("fields", _split_fields(F.col("line")))
        .select("file_name", "file_date", *values)
    )


def get_latest_programs(files: DataFrame) -> DataFrame:
    """Return the programs from the most recently landed snapshot."""
    latest_file = files.orderBy(F.desc("file_date"), F.desc("file_name")).limit(1)
    return parse_program_files(latest_file).select(*PROGRAM_COLUMNS)


def _split_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit("\t")), F.lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.like('"%"'), unquoted).otherwise(field)
    return F.when(text != "", text)
