"""Output contracts for the daily metric tables: folder name, schema and sort order."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from airtally.sinks.tsv import read_tsv, write_tsv


@dataclass(frozen=True)
class PublishedTable:
    """A TSV output table. ``ascending`` maps its sort columns to their direction."""

    name: str
    schema: str
    ascending: dict[str, bool] = field(hash=False)

    def path(self, output_dir: str) -> str:
        """Return the table's path under ``output_dir``."""
        return f"{output_dir}/{self.name}"

    def ordered(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` by the table's sort columns."""
        return df.orderBy(*self.ascending, ascending=list(self.ascending.values()))

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the last published version of the table."""
        return read_tsv(spark, self.path(output_dir), self.schema)

    def publish(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        write_tsv(self.ordered(df), self.path(output_dir))
        return self.read(df.sparkSession, output_dir)


TOTAL_HOURS = PublishedTable(
    "total_viewership_hours",
    "channel string, date date, total_viewership_hours double",
    {"date": True, "total_viewership_hours": False, "channel": True},
)
TOP_CHANNELS = PublishedTable(
    "top_channels",
    "channel string, date date, total_viewership_hours double, rank int",
    {"date": True, "rank": True, "channel": True},
)
AVERAGE_DURATION = PublishedTable(
    "average_viewing_duration",
    "date date, average_viewing_duration_minutes double",
    {"date": True},
)
REACH_AND_TRP = PublishedTable(
    "reach_and_trp",
    "channel string, view_date date, reach double, trp bigint",
    {"view_date": True, "channel": True},
)
DAILY_TABLES = (TOTAL_HOURS, TOP_CHANNELS, AVERAGE_DURATION, REACH_AND_TRP)
