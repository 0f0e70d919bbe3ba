"""Reading and writing the warehouse tables.

Sources are Parquet datasets read with their declared schema (nothing is
inferred), so Catalyst prunes columns and pushes filters into the scan.
Tables written by jobs live under a caller-given folder and are registered
in the session catalog as external tables, so every executor can reach
them and ``spark.table(name)`` reads the current rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hrlake.schema import HR_TABLES, SOURCE_SCHEMAS, TableSpec


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema: StructType = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(source_path(root, name))


def register_sources(spark: SparkSession, root: str, names=None) -> None:
    """Expose source tables as temporary views named after the tables.

    Each view is SQL text over the table's path, so the files are listed
    anew whenever it is queried and current rows are read.
    """
    for name in names or SOURCE_SCHEMAS:
        columns = ", ".join(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in SOURCE_SCHEMAS[name].fields
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS "
            f"SELECT {columns} FROM parquet.`{source_path(root, name)}`"
        )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a named table or view of the session catalog."""
    return spark.table(name)


def _guarded(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns; fail the write on a NULL key or an
    over-long name, inside the same pass that writes the rows."""
    cols = []
    for field in spec.schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name == spec.key:
            c = F.when(
                c.isNull(),
                F.raise_error(F.lit(f"{spec.name}.{spec.key} must not be NULL")),
            ).otherwise(c)
        elif field.name in spec.lengths:
            limit = spec.lengths[field.name]
            c = F.when(
                F.char_length(c) > limit,
                F.raise_error(
                    F.lit(f"{spec.name}.{field.name} is longer than {limit} characters")
                ),
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(cols)


# Database that holds the tables written by jobs; session views of the
# source tables keep the bare names.
DATABASE = "hr"
# Table property that names the folder whose jobs may replace the table.
FOLDER_PROPERTY = "written.to"


def qualified(name: str, database: str = DATABASE) -> str:
    return f"`{database}`.`{name}`"


def _register_location(
    spark: SparkSession, name: str, schema: StructType, folder: str, location: str, database: str
) -> None:
    """Point the table at its new rows in one step; readers always find a table.

    A table that was created for another folder is left alone.
    """
    table = qualified(name, database)
    if spark.catalog.tableExists(table):
        properties = dict(map(tuple, spark.sql(f"SHOW TBLPROPERTIES {table}").collect()))
        if properties.get(FOLDER_PROPERTY) != folder:
            raise ValueError(f"{table} belongs to another folder than {folder}")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        return
    # The database folder only matters for managed tables; ours are all
    # external, so it is put beside the data instead of in the warehouse.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}/{database}.db'")
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION '{location}' "
        f"TBLPROPERTIES ('{FOLDER_PROPERTY}' = '{folder}')"
    )


def replace_table(
    spark: SparkSession,
    spec: TableSpec,
    folder: str,
    df: DataFrame | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Create or replace an HR table with its declared schema.

    The rows are written to a new version folder under ``folder``; only when
    that write succeeds is the table name pointed at it, so a rejected load
    (NULL key, over-long name) leaves the previous contents readable. With
    no ``df`` the table exists and is empty.
    """
    if df is None:
        df = spark.createDataFrame([], spec.schema)
    folder = folder.rstrip("/")
    location = f"{folder}/{spec.name}/v={uuid.uuid4().hex}"
    _guarded(df, spec).write.mode("errorifexists").parquet(location)
    _register_location(spark, spec.name, spec.schema, folder, location, database)
    return spark.table(qualified(spec.name, database))


def append_rows(
    spark: SparkSession, spec: TableSpec, df: DataFrame, database: str = DATABASE
) -> DataFrame:
    """Add rows to a stored table; the rows there stay."""
    _guarded(df, spec).write.insertInto(qualified(spec.name, database), overwrite=False)
    return spark.table(qualified(spec.name, database))


def append_load(
    spark: SparkSession, spec: TableSpec, df: DataFrame, folder: str, load: str
) -> DataFrame:
    """Add the rows of one load to the table under ``folder`` and return all its rows.

    Each load has a partition of its own. Writing a load again replaces that partition
    and leaves the others as they are.
    """
    rows = _guarded(df, spec).withColumn("load", F.lit(load))
    writer = rows.write.partitionBy("load").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)
    return spark.read.schema(spec.schema).parquet(folder).select(spec.columns)


def replace_view(spark: SparkSession, name: str, columns: list[str], query: str) -> DataFrame:
    """Create or replace a view from SQL text, renaming columns by position.

    A SQL-text view is re-analyzed on every read, so it sees the current
    contents of the tables it names.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({cols}) AS {query}")
    return spark.table(name)


def hr_spec(name: str) -> TableSpec:
    try:
        return HR_TABLES[name]
    except KeyError:
        raise ValueError(f"unknown HR table {name!r}; expected one of {sorted(HR_TABLES)}")
