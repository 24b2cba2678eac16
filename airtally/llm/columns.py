"""Turning functions over Arrow arrays into columns, with bounded memory in the workers."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import lengths_to_offsets
from airtally.sources.filesystem import create_file
from airtally.workspace import new_scratch_path

# Text that a worker handles at once. Its working arrays are some twenty times as large.
SLICE_BYTES = 4 * 1024**2


def sanitize_text(column: str = "text") -> Column:
    """A text as the operators read it: null is empty, and invalid bytes are U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of whole texts, each of at most ``SLICE_BYTES`` plus one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    _, starts = np.unique(offsets[:-1] // SLICE_BYTES, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def iter_batch_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, cut like the :func:`slices` of their column ``text``."""
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            yield batch[: len(texts)]
            batch = batch[len(texts) :]


def apply_arrow_kernel(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    texts: Column,
    returns: str,
) -> Column:
    """``kernel`` applied to slices of ``texts``; it returns one value for each text."""
    distribute_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_text_slices(batch))

    apply.__name__ = kernel.__name__
    # Kernels are deterministic, but Spark would copy such a function into every use of its result.
    return F.arrow_udf(apply, returns).asNondeterministic()(texts)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns. Columns of the same names are replaced."""
    name = unique_column_name(rows, "fields")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def distribute_package(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers."""
    _add_py_file_once(spark.sparkContext)


@functools.cache
def _add_py_file_once(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # It was imported from an archive, which spark-submit has shipped.
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, package.name)}.zip"
    context.addPyFile(create_file(spark, path, content.getvalue()))
