"""Program name and genre lookups against the program mapping table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import look_up


def deduplicate_programs(programs: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep one row per ``program_id`` and ``extra_keys``, taking the greatest name, then genre."""
    return (
        programs.filter(F.col("program_id").isNotNull())
        .groupBy(*extra_keys, "program_id")
        .agg(F.max(F.struct("program_name", "genre")).alias("entry"))
        .select(*extra_keys, "program_id", "entry.*")
    )


def with_program(df: DataFrame, programs: DataFrame) -> DataFrame:
    """Add ``program_name`` and ``genre`` (null for unknown ids) without duplicating rows."""
    return look_up(df, deduplicate_programs(programs), "program_id", how="left")
