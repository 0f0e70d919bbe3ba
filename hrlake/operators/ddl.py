"""Catalog listings as tables: export selection, paths and DDL text.

A catalog listing has one row per object with its fetched definition.
These operators choose what an export writes (user schemas; tables, views
and procedures), build each object's qualified name and export path, and
normalize the DDL text, all as row-wise expressions with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.functions.text import ddl_body, normalize_keywords, normalize_newlines, terminate_ddl

# Schemas an export skips, compared exactly (so "public" is exported).
SYSTEM_SCHEMAS = ["INFORMATION_SCHEMA", "PUBLIC"]

# Export kinds: object_type in the catalog and the export folder.
EXPORT_KINDS = {
    "TABLES": ("BASE TABLE", "Tables"),
    "VIEWS": ("VIEW", "Views"),
    "PROCEDURES": ("PROCEDURE", "Procedures"),
}

OBJECT_COLUMNS = ["database_name", "schema_name", "object_name", "object_type"]


def filter_user_schemas(objects: DataFrame) -> DataFrame:
    return objects.where(~F.col("schema_name").isin(SYSTEM_SCHEMAS))


def user_schemas(objects: DataFrame) -> DataFrame:
    """Exported schemas with their number of catalog rows."""
    return (
        filter_user_schemas(objects)
        .groupBy("database_name", "schema_name")
        .agg(F.count(F.lit(1)).alias("n_objects"))
    )


def object_type_of(kind: str) -> str:
    try:
        return EXPORT_KINDS[kind][0]
    except KeyError:
        raise ValueError(f"unknown object kind {kind!r}; expected one of {list(EXPORT_KINDS)}")


def filter_objects(objects: DataFrame, kind: str, schema: str | None = "STAFF") -> DataFrame:
    """Objects of one export kind in one schema (exact comparisons).

    With ``schema=None`` the session's current schema is used.
    """
    object_type = object_type_of(kind)
    wanted = F.lit(schema) if schema is not None else F.current_schema()
    return objects.where(
        (F.col("schema_name") == wanted) & (F.col("object_type") == F.lit(object_type))
    )


def objects_by_type(objects: DataFrame, kind: str, schema: str | None = "STAFF") -> DataFrame:
    return filter_objects(objects, kind, schema).select(OBJECT_COLUMNS)


def exportable(objects: DataFrame) -> DataFrame:
    types = [t for t, _ in EXPORT_KINDS.values()]
    return objects.where(F.col("object_type").isin(types))


def object_identifiers(objects: DataFrame) -> DataFrame:
    """Add qualified_name and export path to exportable objects.

    qualified_name is db.schema."name", with () for a procedure; path is
    DB/SCHEMA/Folder/NAME.sql, upper-cased, so names differing only by case
    share a path.
    """
    folder = F.lit(None).cast("string")
    for object_type, name in EXPORT_KINDS.values():
        folder = F.when(F.col("object_type") == object_type, F.lit(name)).otherwise(folder)
    is_proc = F.col("object_type") == "PROCEDURE"
    qualified = F.concat(
        F.col("database_name"),
        F.lit("."),
        F.col("schema_name"),
        F.lit('."'),
        F.col("object_name"),
        F.lit('"'),
        F.when(is_proc, F.lit("()")).otherwise(F.lit("")),
    )
    path = F.concat_ws(
        "/",
        F.upper("database_name"),
        F.upper("schema_name"),
        folder,
        F.concat(F.upper("object_name"), F.lit(".sql")),
    )
    return exportable(objects).withColumn("qualified_name", qualified).withColumn("path", path)


def object_paths(objects: DataFrame) -> DataFrame:
    return object_identifiers(objects).select(*OBJECT_COLUMNS, "qualified_name", "path")


def normalized_ddl(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("ddl").isNotNull()).select(
        *OBJECT_COLUMNS, normalize_keywords(F.col("ddl")).alias("ddl")
    )


def terminated_ddl(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("ddl").isNotNull()).select(
        *OBJECT_COLUMNS, terminate_ddl(F.col("ddl")).alias("ddl")
    )


def skipped_objects(objects: DataFrame) -> DataFrame:
    """Exportable objects of user schemas whose DDL could not be fetched."""
    return object_identifiers(filter_user_schemas(objects)).where(F.col("ddl").isNull())


def ddl_snapshot(objects: DataFrame) -> DataFrame:
    """Normalized DDL of every exportable object, keyed by export path.

    Trailing semicolons are removed before keyword casing and one ';' and
    a newline are appended after it.
    """
    ids = object_identifiers(filter_user_schemas(objects)).where(F.col("ddl").isNotNull())
    return ids.select("qualified_name", "object_type", "path", exported_ddl(F.col("ddl")).alias("ddl"))


def exported_ddl(ddl: Column) -> Column:
    """DDL text as an export writes it."""
    return F.concat(normalize_keywords(ddl_body(ddl)), F.lit(";\n"))


def ddl_drift_report(objects: DataFrame, scripts: DataFrame) -> DataFrame:
    """What an export of ``objects`` would do to the files in ``scripts``, by path.

    ``scripts`` has one row per path. Both sides are written as an export would write
    them before they are compared, line ends included. Only digests of the texts meet.
    A path is file_only, unfetched (no DDL could be read), collision (several objects would
    write it), new, same or changed.
    """
    digest = lambda text: F.sha2(exported_ddl(normalize_newlines(text)), 256)
    exported = (
        object_identifiers(filter_user_schemas(objects))
        .groupBy("path")
        .agg(F.count("ddl").alias("n_objects"), F.max(digest(F.col("ddl"))).alias("exported"))
    )
    files = scripts.select("path", digest(F.col("sql_text")).alias("filed"))
    status = (
        F.when(F.col("n_objects").isNull(), "file_only")
        .when(F.col("n_objects") == 0, "unfetched")
        .when(F.col("n_objects") > 1, "collision")
        .when(F.col("filed").isNull(), "new")
        .when(F.col("filed") == F.col("exported"), "same")
        .otherwise("changed")
    )
    return exported.join(files, "path", "full").select(
        "path", status.alias("status"), F.coalesce("n_objects", F.lit(0)).alias("n_objects")
    )


def ddl_path_collisions(snapshot: DataFrame) -> DataFrame:
    """Export paths written by two or more snapshot rows."""
    return (
        snapshot.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.array_sort(F.collect_set("qualified_name")).alias("names"),
        )
        .where(F.col("n_objects") > 1)
    )


def drop_table_statements(objects: DataFrame, database: str = "HRDB", schema: str = "STAFF") -> DataFrame:
    """DROP statements emptying one schema of its base tables."""
    stmt = F.concat(
        F.lit('DROP TABLE IF EXISTS "'),
        F.col("schema_name"),
        F.lit('"."'),
        F.col("object_name"),
        F.lit('";'),
    )
    return objects.where(
        (F.col("database_name") == F.lit(database))
        & (F.col("schema_name") == F.lit(schema))
        & (F.col("object_type") == F.lit("BASE TABLE"))
    ).select("database_name", "schema_name", "object_name", stmt.alias("stmt"))
