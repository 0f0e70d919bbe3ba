"""Release-list, script-corpus and catalog jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.operators import columns, ddl, dependencies, similarity, statements
from hrlake.session import job_folder, stored
from hrlake.sources import snapshot
from hrlake.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def clean_release_lines(spark: SparkSession, root: str) -> DataFrame:
    return statements.clean_release_lines(_t(spark, root, "release_lines"))


def release_path_categories(spark: SparkSession, root: str) -> DataFrame:
    return statements.release_path_categories(_t(spark, root, "release_lines"))


def missing_release_paths(spark: SparkSession, root: str) -> DataFrame:
    return statements.missing_release_paths(
        _t(spark, root, "release_lines"), _t(spark, root, "script_files")
    )


def duplicate_release_lines(spark: SparkSession, root: str) -> DataFrame:
    return statements.duplicate_release_lines(_t(spark, root, "release_lines"))


def deploy_order_by_category(spark: SparkSession, root: str) -> DataFrame:
    return statements.deploy_order_by_category(
        _t(spark, root, "release_lines"), _t(spark, root, "script_files")
    )


def script_statements(spark: SparkSession, root: str) -> DataFrame:
    return statements.script_statements(_t(spark, root, "script_files"))


def statement_tags(spark: SparkSession, root: str) -> DataFrame:
    return statements.statement_tags(_t(spark, root, "script_files"))


def statement_catalog(spark: SparkSession, root: str) -> DataFrame:
    return statements.statement_catalog(
        _t(spark, root, "release_lines"), _t(spark, root, "script_files")
    )


def release_deploy_report(spark: SparkSession, root: str) -> DataFrame:
    return statements.release_deploy_report(
        _t(spark, root, "release_lines"), _t(spark, root, "script_files")
    )


def script_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return statements.script_category_counts(_t(spark, root, "script_files"))


def normalized_script_statements(spark: SparkSession, root: str) -> DataFrame:
    return statements.normalized_statements(_t(spark, root, "script_files"))


def user_schemas(spark: SparkSession, root: str) -> DataFrame:
    return ddl.user_schemas(_t(spark, root, "catalog_objects"))


def objects_by_type(
    spark: SparkSession, root: str, kind: str = "TABLES", schema: str = "STAFF"
) -> DataFrame:
    return ddl.objects_by_type(_t(spark, root, "catalog_objects"), kind, schema)


def object_paths(spark: SparkSession, root: str) -> DataFrame:
    return ddl.object_paths(_t(spark, root, "catalog_objects"))


def normalized_ddl(spark: SparkSession, root: str) -> DataFrame:
    return ddl.normalized_ddl(_t(spark, root, "catalog_objects"))


def terminated_ddl(spark: SparkSession, root: str) -> DataFrame:
    return ddl.terminated_ddl(_t(spark, root, "catalog_objects"))


def ddl_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ddl.ddl_snapshot(_t(spark, root, "catalog_objects"))


def ddl_path_collisions(spark: SparkSession, root: str) -> DataFrame:
    return ddl.ddl_path_collisions(ddl.ddl_snapshot(_t(spark, root, "catalog_objects")))


def drop_table_statements(
    spark: SparkSession, root: str, database: str = "HRDB", schema: str = "STAFF"
) -> DataFrame:
    return ddl.drop_table_statements(_t(spark, root, "catalog_objects"), database, schema)


def write_ddl_snapshot(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store the DDL snapshot partitioned by database, schema and folder,
    and return it as read back from storage."""
    location = location or job_folder(spark, "ddl_snapshot", fresh=True)
    snapshot.write_ddl_snapshot(ddl.ddl_snapshot(_t(spark, root, "catalog_objects")), location)
    return snapshot.read_ddl_snapshot(spark, location)


def near_duplicate_scripts(spark: SparkSession, root: str) -> DataFrame:
    return similarity.near_duplicate_pairs(_t(spark, root, "script_files"))


def view_dependency_order(spark: SparkSession, root: str) -> DataFrame:
    return dependencies.view_dependency_order(spark, _t(spark, root, "script_files"))


def _current_scripts(spark: SparkSession, root: str) -> DataFrame:
    return statements.current_scripts(_t(spark, root, "script_files"), _t(spark, root, "view_scripts"))


def deploy_release_plan(
    spark: SparkSession, root: str, database: str = "HRDB", schema: str = "STAFF"
) -> DataFrame:
    """Every statement a deploy of the release list sends, in order, with its target."""
    return statements.deploy_release_plan(
        _t(spark, root, "release_lines"), _t(spark, root, "script_files"), database, schema
    )


def ddl_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """What an export of the catalog would add to, change in or leave of the script files."""
    return ddl.ddl_drift_report(_t(spark, root, "catalog_objects"), _current_scripts(spark, root))


def sorted_release_list(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Release list for a full rebuild, also stored as text with one path per line.

    Read in the order of their names, the files under ``location`` give the list in
    order.
    """
    location = location or job_folder(spark, "release_list", fresh=True)
    listed = stored(dependencies.sorted_release_list(_current_scripts(spark, root)), "release_list")
    in_order = listed.repartitionByRange("line_no").sortWithinPartitions("line_no")
    in_order.select("path").write.text(location)
    return listed


def drop_impact(spark: SparkSession, root: str) -> DataFrame:
    """The views that break when a table is dropped, directly or through other views."""
    return dependencies.drop_impact(_current_scripts(spark, root))


def skipped_ddl_objects(spark: SparkSession, root: str) -> DataFrame:
    """Exportable objects of user schemas whose DDL could not be fetched;
    an export skips them, so they are missing from the snapshot."""
    return ddl.skipped_objects(_t(spark, root, "catalog_objects")).select(
        *ddl.OBJECT_COLUMNS, "qualified_name", "path"
    )


def identical_scripts(spark: SparkSession, root: str) -> DataFrame:
    """Scripts that are copies of each other, named by their group's first path."""
    return statements.identical_scripts(_t(spark, root, "script_files"))


def warehouse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Data dictionary: every column that the catalog's tables declare, with its keys."""
    return columns.declared_columns(_t(spark, root, "catalog_objects"))
