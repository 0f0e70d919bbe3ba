"""Release lists and script corpora as tables of statements.

A release list names script files, one per line; a deploy runs the found
scripts by category (tables, views, procedures, triggers) and then list
order, sending each script's statements in turn. These operators compute
what such a deploy would send, as rows: cleaning the list, classifying
paths, matching them to scripts and splitting scripts into statements.
Splitting is a split-and-posexplode inside the JVM; each script is one
row, so scripts spread over tasks and no text passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from hrlake.functions.text import (
    is_block_script,
    is_recognized_statement,
    normalize_keywords,
    normalize_newlines,
    preview,
    split_statements,
    statement_target,
    strip_ws,
)
from hrlake.operators.ordering import with_total_before
from hrlake.session import ensure_checkpoint_dir

# Deploy categories in deploy order; a path belongs to the first whose word
# occurs anywhere in the upper-cased path.
CATEGORIES = ["TABLES", "VIEWS", "PROCEDURES", "TRIGGERS"]


def clean_release_lines(release_lines: DataFrame) -> DataFrame:
    """Non-blank lines, stripped of Unicode whitespace; repeats stay."""
    path = strip_ws(F.col("line"))
    return release_lines.select("line_no", path.alias("path")).where(F.col("path") != "")


def category_of(path) -> tuple:
    """(category, category_rank) columns for a path column."""
    up = F.upper(path)
    cat = F.lit(None).cast("string")
    rank = F.lit(None).cast(IntegerType())
    for i, word in reversed(list(enumerate(CATEGORIES, start=1))):
        cat = F.when(up.contains(word), F.lit(word)).otherwise(cat)
        rank = F.when(up.contains(word), F.lit(i)).otherwise(rank)
    return cat, rank


def classify_paths(df: DataFrame, drop_uncategorized: bool = True) -> DataFrame:
    cat, rank = category_of(F.col("path"))
    out = df.withColumn("category", cat).withColumn("category_rank", rank)
    return out.where(F.col("category").isNotNull()) if drop_uncategorized else out


def release_path_categories(release_lines: DataFrame) -> DataFrame:
    return classify_paths(clean_release_lines(release_lines)).select(
        "line_no", "path", "category", "category_rank"
    )


def found_lines(release_lines: DataFrame, script_files: DataFrame) -> DataFrame:
    """Categorized lines whose path names an existing script (exact match)."""
    paths = script_files.select("path")
    return release_path_categories(release_lines).join(paths, "path", "left_semi")


def missing_release_paths(release_lines: DataFrame, script_files: DataFrame) -> DataFrame:
    paths = script_files.select("path")
    return (
        release_path_categories(release_lines)
        .join(paths, "path", "left_anti")
        .select("line_no", "path", "category")
    )


def duplicate_release_lines(release_lines: DataFrame) -> DataFrame:
    return (
        clean_release_lines(release_lines)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .where(F.col("n_lines") > 1)
    )


def deploy_order_by_category(release_lines: DataFrame, script_files: DataFrame) -> DataFrame:
    """Found lines numbered 1..n in deploy order (category, then line).

    The numbering is a global order: a range-partitioned sort followed by
    per-partition counts and offsets (zipWithIndex-style), never a window
    over a single partition.
    """
    ordered = found_lines(release_lines, script_files).select(
        "category_rank", "line_no", "path", "category"
    )
    return sequence_rows(ordered, ["category_rank", "line_no"], "seq").select(
        "seq", "line_no", "path", "category"
    )


def sequence_rows(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number rows 1..n by ``order`` without gaps, distributed.

    Rows are range-partitioned and sorted by ``order``, then given
    monotonically_increasing_id, which encodes (partition, position). Each
    partition's row count gives its offset, so every task numbers its own
    rows; only the per-partition counts are gathered and broadcast. The
    sorted rows are stored first: counts and rows must come from one and
    the same partitioning, and a second sort may cut the ranges elsewhere.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ids = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_id", 33))
        .checkpoint()
    )
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    position = F.col("_id") - F.shiftleft("_pid", 33)
    return (
        ids.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + position + 1).cast("bigint"))
        .drop("_pid", "_id", "_offset")
    )


def script_statements(script_files: DataFrame) -> DataFrame:
    """One row per statement a deploy would send for each script."""
    text = normalize_newlines(F.col("sql_text"))
    return script_files.select(
        "path",
        is_block_script(text).alias("is_block"),
        F.posexplode(split_statements(text)).alias("pos", "stmt"),
    ).select(
        "path",
        (F.col("pos") + 1).cast(IntegerType()).alias("stmt_no"),
        "stmt",
        "is_block",
    )


def tag_statements(statements: DataFrame) -> DataFrame:
    return statements.withColumn(
        "is_recognized", is_recognized_statement(F.col("stmt"))
    ).withColumn("preview", preview(F.col("stmt")))


def statement_tags(script_files: DataFrame) -> DataFrame:
    return tag_statements(script_statements(script_files)).select(
        "path", "stmt_no", "is_recognized", "preview"
    )


STATEMENT_CATALOG_COLUMNS = [
    "category",
    "category_rank",
    "line_no",
    "path",
    "stmt_no",
    "stmt",
    "is_block",
    "is_recognized",
    "preview",
]


def statements_for_lines(lines: DataFrame, script_files: DataFrame) -> DataFrame:
    """Statements of the scripts named by categorized lines, one row per
    (line, statement). Scripts are split once, then joined to the lines."""
    stmts = tag_statements(script_statements(script_files))
    return lines.join(stmts, "path").select(STATEMENT_CATALOG_COLUMNS)


def statement_catalog(release_lines: DataFrame, script_files: DataFrame) -> DataFrame:
    """Every statement a deploy would send, in deploy order."""
    lines = release_path_categories(release_lines)
    return statements_for_lines(lines, script_files).orderBy(
        "category_rank", "line_no", "stmt_no"
    )


def release_deploy_report(release_lines: DataFrame, script_files: DataFrame) -> DataFrame:
    """Per release line: path, category, status and statement count."""
    path = strip_ws(F.col("line"))
    lines = release_lines.select("line_no", F.when(path != "", path).alias("path"))
    cat, rank = category_of(F.col("path"))
    lines = lines.withColumn("category", cat).withColumn("category_rank", rank)
    counts = (
        script_statements(script_files)
        .groupBy("path")
        .agg(F.count(F.lit(1)).cast(IntegerType()).alias("n"))
    )
    scripts = script_files.select("path", F.lit(True).alias("exists")).join(
        counts, "path", "left"
    )
    joined = lines.join(scripts, "path", "left")
    status = (
        F.when(F.col("path").isNull(), "blank")
        .when(F.col("category").isNull(), "uncategorized")
        .when(F.col("exists").isNull(), "missing")
        .otherwise("found")
    )
    return joined.select(
        "line_no",
        "path",
        "category",
        "category_rank",
        status.alias("status"),
        F.when(status == "found", F.coalesce(F.col("n"), F.lit(0))).alias("n_statements"),
    )


def script_category_counts(script_files: DataFrame) -> DataFrame:
    """Files, statements and whole blocks per deploy category of the path."""
    cat, rank = category_of(F.col("path"))
    text = normalize_newlines(F.col("sql_text"))
    per_file = script_files.select(
        cat.alias("category"),
        rank.alias("category_rank"),
        F.size(split_statements(text)).alias("n_stmt"),
        is_block_script(text).alias("blk"),
    )
    return per_file.groupBy("category", "category_rank").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_stmt").cast("bigint").alias("n_statements"),
        F.sum(F.when(F.col("blk"), F.col("n_stmt")).otherwise(0)).cast("bigint").alias("n_blocks"),
    )


def normalized_statements(script_files: DataFrame) -> DataFrame:
    """Every statement with its SQL keywords upper-cased."""
    return script_statements(script_files).select(
        "path", "stmt_no", normalize_keywords(F.col("stmt")).alias("stmt"), "is_block"
    )


def identical_scripts(script_files: DataFrame) -> DataFrame:
    """Scripts whose text another script has too, with their group's first path.

    Line ends are read as LF; otherwise texts are compared exactly. One row per
    copy, so a group of any size stays linear.
    """
    scripts = script_files.select(
        "path", F.sha2(normalize_newlines(F.col("sql_text")), 256).alias("digest")
    )
    groups = (
        scripts.groupBy("digest")
        .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("n_scripts"))
        .where("n_scripts > 1")
    )
    return scripts.join(groups, "digest").select("path", "first_path", "n_scripts")


def current_scripts(script_files: DataFrame, view_scripts: DataFrame) -> DataFrame:
    """All scripts by path; a view script takes the place of a script file of its path."""
    columns = ["path", "sql_text"]
    others = script_files.select(columns).join(view_scripts.select("path"), "path", "left_anti")
    return view_scripts.select(columns).unionByName(others)


def deploy_release_plan(
    release_lines: DataFrame, script_files: DataFrame, database: str = "HRDB", schema: str = "STAFF"
) -> DataFrame:
    """Every statement a deploy sends, numbered in sending order, with its target.

    For each found line, in deploy order, come a USE DATABASE, a USE SCHEMA and the
    script's statements. Lines are numbered by how many statements come before
    them. So the texts themselves need no sorting.
    """
    statements = split_statements(normalize_newlines(F.col("sql_text")))
    scripts = script_files.select("path", statements.alias("stmts"))
    lines = found_lines(release_lines, script_files)
    sizes = lines.join(scripts.select("path", (F.size("stmts") + 2).alias("n_sent")), "path")
    placed = with_total_before(sizes, ["category_rank", "line_no"], F.col("n_sent"), "before")
    use = F.array(F.lit(f"USE DATABASE {database}"), F.lit(f"USE SCHEMA {schema}"))
    return (
        placed.join(scripts, "path")
        .select("before", "line_no", "path", "category", F.posexplode(F.concat(use, "stmts")).alias("pos", "stmt"))
        .select(
            (F.col("before") + F.col("pos") + 1).alias("seq"),
            "line_no",
            "path",
            "category",
            "stmt",
            statement_target(F.col("stmt")).alias("target"),
        )
    )
