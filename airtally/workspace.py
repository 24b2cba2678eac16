"""Shared storage for intermediate results and default job outputs."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.filesystem import create_temp_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    The folder must be configured on a cluster. A local session falls back to a temporary folder,
    which is deleted when the process exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="airtally-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return (
        f"{_get_scratch_folder(get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"
    )


@functools.cache
def _get_scratch_folder(shared: str) -> str:
    return create_temp_folder(SparkSession.active(), shared)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_table(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to get pruned reads and accurate size statistics.

    Spark estimates an aggregate to be as large as its input. Once it is written, a small result is
    broadcast in the initial plan, while a large one still uses a shuffle join.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
