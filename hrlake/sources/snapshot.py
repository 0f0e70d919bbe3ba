"""Storing the DDL snapshot as a folder partitioned like the export tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ["database_dir", "schema_dir", "folder"]
SNAPSHOT_SCHEMA = (
    "qualified_name string, object_type string, path string, ddl string, "
    "database_dir string, schema_dir string, folder string"
)


def write_ddl_snapshot(snapshot: DataFrame, location: str) -> None:
    """Write snapshot rows under ``location``/database_dir=…/schema_dir=…/folder=….

    The three levels are the first three segments of each row's export
    path. Rows are range-partitioned by path first, so a folder's rows
    are written by few tasks and a large folder still spreads over
    several. Colliding paths keep all their rows.
    """
    seg = F.split(F.col("path"), "/", 4)
    rows = snapshot.select(
        "qualified_name",
        "object_type",
        "path",
        "ddl",
        seg[0].alias("database_dir"),
        seg[1].alias("schema_dir"),
        seg[2].alias("folder"),
    )
    rows.repartitionByRange("path").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*PARTITIONS).parquet(location)


def read_ddl_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored snapshot; the folder levels come back as text columns.

    The schema is given, so a schema named like a number stays text.
    Filters on the three levels prune whole folders.
    """
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(location)
