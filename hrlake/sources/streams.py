"""Streaming reads of table folders with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hrlake.schema import SOURCE_SCHEMAS
from hrlake.sources.tables import source_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The stream source watches folders; a table stored as one file is
    watched through a glob that matches just that file.
    """
    path = path.rstrip("/")
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files under ``path`` as a stream with a fixed schema.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds
    the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return read_stream(spark, source_path(root, name), SOURCE_SCHEMAS[name], max_files_per_trigger)
