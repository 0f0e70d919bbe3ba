"""Reading corpus tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from hrlake.session import job_folder
from hrlake.sources.tables import source_path


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(root, name))


def staged(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write df once under spark.checkpoint.dir and read it back.

    What follows starts from files that every executor can reach, so the
    work above is neither repeated nor lost with an executor.
    """
    path = job_folder(df.sparkSession, name, fresh=True)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """Texts in order, in lists of about so many characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
