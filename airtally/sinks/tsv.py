"""Reader and writers for TSV files with a header, with lossless round-tripping of strings.

Null is written as an empty field and the empty string as ``""``. Leading and trailing whitespace
is preserved, and fields containing tabs, quotes or newlines are quoted.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.functions.expressions import row_index_in_partition

_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_tsv(rows: DataFrame, path: str, gzipped: bool = False) -> None:
    """Overwrite ``path`` with TSV files. Sort order is preserved across the part files."""
    options = _TSV_OPTIONS | _FAST_GZIP_OPTIONS if gzipped else _TSV_OPTIONS
    rows.write.options(**options).csv(path, mode="overwrite", header=True)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read TSV files written by this module; fail if the header or values do not match ``schema``."""
    # With the default nullValue, which is the empty string, Spark also reads "" as null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_TSV_OPTIONS, nullValue=null_sentinel)
    return reader.csv(
        path, header=True, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def format_tsv_fields(*fields: Column | str) -> Column:
    """Serialize adjacent fields of a line in the same format as :func:`write_tsv`."""
    return F.to_csv(F.struct(*fields), _TSV_OPTIONS)


def write_tsv_lines(
    rows: DataFrame, line: Column, header: Iterable[str], path: str
) -> None:
    """Overwrite ``path`` with gzip files containing ``header`` and each row's formatted ``line``."""
    header_prefix = F.when(
        row_index_in_partition() == 0, "\t".join(header) + "\n"
    ).otherwise("")
    writer = rows.select(F.concat(header_prefix, line)).write.mode("overwrite")
    # Each partition has one header, so it must not be split into multiple files.
    writer.options(**_FAST_GZIP_OPTIONS, maxRecordsPerFile=0).text(path, lineSep="\n")
