"""Hadoop FileSystem helpers for local disk, HDFS and object stores."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``; empty if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_scan_paths(files: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file that Spark listed for a scan.

    The listing goes from Spark's file index straight to the tasks, without passing through Python.
    """
    spark = files.sparkSession
    input_files = getattr(spark._jvm, "scala.Predef").genericWrapArray(
        files._jdf.inputFiles()
    )
    paths = getattr(spark._jvm, "scala.collection.JavaConverters").seqAsJavaList(
        input_files
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = spark._jsparkSession.createDataset(
        spark._jsc.parallelize(paths).rdd(), encoder
    )
    return DataFrame(listing.toDF(), spark).toDF("path")


def create_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file, which must not exist yet, and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
