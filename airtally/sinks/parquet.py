"""Plain Parquet tables, overwritten in full or by date partition."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_day_to_date
from airtally.session import with_settings
from airtally.sources.filesystem import list_child_names, exists

_SALT_BUCKETS_PER_DAY = 256
# Without concurrent writers, Spark sorts by the partition columns even if rows are already sorted.
_SORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "40",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Zstandard compresses runs of equal values better than dictionary encoding, with no per-value lookup.
_SORTED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at ``path`` with columns in schema order; empty if it does not exist yet."""
    empty_df = create_empty_df(spark, schema)
    if not exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def repartition_by_day(df: DataFrame, day_col: str, *salt_cols: str) -> DataFrame:
    """Repartition so that each task holds few days and a partitioned write avoids small files.

    Each day is salted with a hash of ``salt_cols``, and Spark splits it further by size, so
    neither a short date range nor one skewed day ends up in a single task.
    """
    salted = df.withColumn(
        "lane", F.pmod(F.xxhash64(*salt_cols), _SALT_BUCKETS_PER_DAY)
    )
    return salted.hint("rebalance", day_col, "lane").drop("lane")


def write_table(
    df: DataFrame,
    path: str,
    *partition_by: str,
    page_rows: int = 20_000,
    sorted_by: Sequence[str] = (),
) -> None:
    """Overwrite the table at ``path``; Spark writes a ``_SUCCESS`` marker on completion.

    Filters on sorted data can skip pages of ``page_rows`` rows. If the input is grouped by output
    partition and ``sorted_by`` some columns within each, it is written without re-sorting. Only
    those columns then get statistics, since filters on the others could skip little data.
    """
    writer = _create_overwrite_writer(df, "static", sorted_by).partitionBy(
        *partition_by
    )
    writer = writer.option("parquet.page.row.count.limit", page_rows)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )


def store_table(
    df: DataFrame, path: str, *partition_by: str, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    write_table(df, path, *partition_by, sorted_by=sorted_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``date``, in which jobs overwrite only the changed partitions.

    Each date is subpartitioned by the ``split_by`` columns. For ``sorted_by``, see
    :func:`write_table`.
    """

    spark: SparkSession
    path: str
    schema: str
    split_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return exists(self.spark, self.path)

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the given epoch days, or the whole table by default."""
        df = read_table(self.spark, self.path, self.schema)
        if days is None:
            return df
        return df.filter(F.col("date").isin([epoch_day_to_date(day) for day in days]))

    def read_parts(self, partitions: Collection[tuple]) -> DataFrame:
        """Read ``partitions``, each given as an epoch day followed by its ``split_by`` values."""
        date_folders = sorted({self._folder(partition[:1]) for partition in partitions})
        folders = [folder for folder in date_folders if exists(self.spark, folder)]
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        partition_keys = [
            "/".join(map(str, (epoch_day_to_date(day), *values)))
            for day, *values in partitions
        ]
        return df.filter(F.concat_ws("/", "date", *self.split_by).isin(partition_keys))

    def replace_days(self, df: DataFrame, days: Collection[int]) -> None:
        """Overwrite the given epoch days with ``df``, for a table without subpartitions."""
        self.replace_parts(df, [(day,) for day in days])

    def replace_parts(self, df: DataFrame, partitions: Collection[tuple]) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged.

        Spark stages the new files and commits them only when all are written, so retrying after
        an interruption leaves no day incomplete or duplicated.
        """
        old_files = {
            folder: list_child_names(self.spark, folder)
            for folder in map(self._folder, partitions)
        }
        writer = _create_overwrite_writer(df, "dynamic", self.sorted_by)
        writer.partitionBy("date", *self.split_by).parquet(self.path)
        # Dynamic overwrite skips partitions with no new rows, so clear their stale rows explicitly.
        for folder, files in old_files.items():
            if files and files == list_child_names(self.spark, folder):
                write_table(df.drop("date", *self.split_by).limit(0), folder)

    def _folder(self, partition: tuple) -> str:
        day, *values = partition
        subpath = "".join(
            f"/{name}={value}" for name, value in zip(self.split_by, values)
        )
        return f"{self.path}/date={epoch_day_to_date(day)}{subpath}"


def _create_overwrite_writer(
    df: DataFrame, partition_mode: str, sorted_by: Sequence[str]
) -> DataFrameWriter:
    options = {"partitionOverwriteMode": partition_mode}
    if sorted_by:
        df = with_settings(df, _SORTED_WRITE_SETTINGS)
        options |= _SORTED_WRITE_OPTIONS
        options |= {
            f"parquet.column.statistics.enabled#{name}": "true" for name in sorted_by
        }
    return df.write.mode("overwrite").options(**options)
