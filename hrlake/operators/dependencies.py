"""What views read, found in the scripts that create them.

A definition runs from CREATE VIEW to its semicolon. It reads the objects named after
FROM and JOIN, comma lists included, once comments and literals are removed. A name
that the definition's own WITH introduces is no object. Names are compared upper-cased and
unquoted. Parts that a name leaves out are those of the reading view's own name, or else
of its folder. A view with neither reads a bare name as the only view so called. A list
that goes on after a subquery is not followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.functions.text import NAME_RE, code_only, plain_name
from hrlake.operators.ordering import number_by_order
from hrlake.operators.statements import classify_paths
from hrlake.session import job_folder, stored

_DEFINES_RE = rf"(?i)\bcreate\s+(?:or\s+replace\s+)?(?:secure\s+|materialized\s+|recursive\s+)*view\s+(?:if\s+not\s+exists\s+)?({NAME_RE})"
_AFTER_TABLE = (
    "join inner left right full cross natural where on using group order having limit qualify union except intersect"
)
_ALIAS_RE = rf"(?:as\s+)?(?!(?:{'|'.join(_AFTER_TABLE.split())})\b)[\p{{L}}_][\p{{L}}\p{{N}}_$]*(?:\s*\([^()]*\))?"
_ALIASED_RE = rf"{NAME_RE}(?:\s+{_ALIAS_RE})?"
_READS_RE = rf"(?i)\b(?:from|join)\s+({_ALIASED_RE}(?:\s*,\s*{_ALIASED_RE})*)"
_WITH_RE = rf"(?i)(?:\bwith\s+(?:recursive\s+)?|,\s*)({NAME_RE})\s*(?:\([^()]*\)\s*)?as\s*\("

LEVELS_AT_ONCE = 5


def object_parts(name: Column) -> Column:
    """Dotted parts of a name, unquoted and upper-cased."""
    parts = F.regexp_extract_all(name, F.lit(r'"((?:[^"]++|"")*+)"|([\p{L}\p{N}_$]+)'), 0)
    return F.transform(parts, lambda p: F.upper(plain_name(F.btrim(p, F.lit('"')))))


def full_name(parts: Column, home: Column) -> Column:
    """Database, schema and name; missing parts come from ``home``."""
    missing = F.greatest(F.lit(3) - F.size(parts), F.lit(0))
    return F.array_join(F.concat(F.slice(home, F.lit(1), missing), parts), ".")


def view_references(scripts: DataFrame) -> DataFrame:
    """One row per view that a script creates: path, view_name, view and the names it reads."""
    definitions = F.regexp_extract_all(code_only(F.col("sql_text")), F.lit(_DEFINES_RE + "[^;]*"), 0)
    folders = F.split(F.upper("path"), "/")
    folder = F.when(F.size(folders) >= 4, F.slice(folders, 1, 2)).otherwise(F.array(F.lit(""), F.lit("")))
    found = scripts.select("path", folder.alias("folder"), F.explode(definitions).alias("definition"))
    lists = F.regexp_extract_all("definition", F.lit(_READS_RE), 1)
    without_columns = lambda x: F.regexp_replace(x, r"\([^()]*\)", "")
    items = F.flatten(
        F.transform(lists, lambda x: F.regexp_extract_all(without_columns(x), F.lit(rf"(?:\A|,)\s*({NAME_RE})"), 1))
    )
    named = found.select(
        "path",
        "folder",
        object_parts(F.regexp_extract("definition", _DEFINES_RE, 1)).alias("parts"),
        F.transform(items, object_parts).alias("reads"),
        F.transform(F.regexp_extract_all("definition", F.lit(_WITH_RE), 1), object_parts).alias("own"),
    )
    home = F.split(full_name(F.col("parts"), F.col("folder")), r"\.")
    objects = F.filter("reads", lambda parts: ~F.array_contains("own", parts))
    return named.select(
        "path",
        F.element_at("parts", -1).alias("view_name"),
        full_name(F.col("parts"), F.col("folder")).alias("view"),
        F.array_distinct(F.transform(objects, lambda parts: full_name(parts, home))).alias("reads"),
    )


def view_reads(references: DataFrame) -> DataFrame:
    """Distinct (path, view, ref): each name that a view reads, in full."""
    only = (
        references.select("view").distinct()
        .groupBy(F.substring_index("view", ".", -1).alias("name"))
        .agg(F.min("view").alias("only"), F.count("*").alias("n"))
        .where("n = 1")
    )
    bare = F.when(F.startswith("ref", F.lit("..")), F.substring_index("ref", ".", -1))
    return (
        references.select("path", "view", F.explode("reads").alias("ref"))
        .withColumn("name", bare)
        .join(only.hint("merge"), "name", "left")
        .select("path", "view", F.coalesce("only", "ref").alias("ref"))
        .distinct()
    )


def depths(needs: DataFrame) -> DataFrame:
    """(item, depth) of everything in ``needs``, which has the columns item and needed.

    What needs nothing has depth 0, anything else one more than the deepest it needs. Items
    on a cycle, or that need one, are left out. A level has the items of which all needs lie
    in earlier ones. Levels are stored a few at a time, which keeps the plan short. They are
    merged and not broadcast, as those of all levels would add up in the driver's memory.
    """
    needs = needs.distinct()
    needs = stored(needs.join(needs.groupBy("item").agg(F.count("*").alias("n_needed")).hint("merge"), "item"), "needs")
    free = needs.select(F.col("needed").alias("item")).distinct().join(needs.hint("merge"), "item", "left_anti")
    settled = free = stored(free.withColumn("depth", F.lit(0)), "depths")
    n_settled = -1
    while (n := settled.count()) > n_settled:
        n_settled = n
        for _ in range(LEVELS_AT_ONCE):
            ready = (
                needs.join(settled.withColumnRenamed("item", "needed").hint("merge"), "needed")
                .groupBy("item", "n_needed")
                .agg(F.count("*").alias("n"), (F.max("depth") + 1).alias("depth"))
                .where("n = n_needed")
            )
            settled = free.unionByName(ready.select("item", "depth"))
        settled = stored(settled, "depths")
    return settled


def _with_depth(df: DataFrame, key: str, needs: DataFrame) -> DataFrame:
    """Add the depth of ``key``: 0 where it needs nothing, NULL on or behind a cycle."""
    needing = needs.select(F.col("item").alias(key)).distinct().withColumn("needing", F.lit(True))
    found = depths(needs).withColumnRenamed("item", key)
    depth = F.when(F.col("needing"), F.col("depth")).otherwise(0)
    return df.join(needing.hint("merge"), key, "left").join(found.hint("merge"), key, "left").withColumn("depth", depth).drop("needing")


def view_dependency_order(spark: SparkSession, scripts: DataFrame) -> DataFrame:
    """path, view_name, n_view_reads and depth of every view: 1 if it reads no other view,
    else one more than the deepest it reads, and NULL on or behind a cycle.

    What a view reads of itself does not count.
    """
    references = stored(view_references(scripts), "view-references")
    views = references.select("view").distinct()
    reads = stored(
        view_reads(references)
        .where("ref != view")
        .join(views.withColumnRenamed("view", "ref").hint("merge"), "ref", "left_semi")
        .select(F.col("view").alias("item"), F.col("ref").alias("needed"))
        .distinct(),
        "view-reads",
    )
    counts = reads.groupBy(F.col("item").alias("view")).agg(F.count("*").alias("n_view_reads"))
    return (
        _with_depth(references, "view", reads)
        .join(counts.hint("merge"), "view", "left")
        .select("path", "view_name", F.coalesce("n_view_reads", F.lit(0)).alias("n_view_reads"), (F.col("depth") + 1).alias("depth"))
    )


def sorted_release_list(scripts: DataFrame) -> DataFrame:
    """All scripts of a deploy category, numbered so that none comes before one it needs.

    A script needs every other script that creates a view which one of its own views
    reads. Categories come in deploy order. Within one, scripts are ordered by depth (NULL,
    for those on or behind a cycle, last) and path. ``scripts`` has one row per path.
    """
    references = stored(view_references(scripts), "view-references")
    creators = references.select(F.col("view").alias("ref"), F.col("path").alias("needed")).distinct()
    needs = stored(
        view_reads(references)
        .join(creators.hint("merge"), "ref")
        .where("path != needed")
        .select(F.col("path").alias("item"), "needed")
        .distinct(),
        "script-needs",
    )
    listed = _with_depth(classify_paths(scripts.select("path")), "path", needs)
    listed = listed.withColumn("no_depth", F.col("depth").isNull())
    return number_by_order(listed, ["category_rank", "no_depth", "depth", "path"], "line_no").select(
        "line_no", "path", "category", "category_rank", "depth"
    )


def drop_impact(scripts: DataFrame) -> DataFrame:
    """For each table that views read: the views that break without it, and how far off.

    n_steps is the smallest number of reads from the view to the table. Every round
    goes one read further and stores only pairs not met before. So rings end, and the
    rounds are as many as the longest of these distances.
    """
    spark = scripts.sparkSession
    references = stored(view_references(scripts), "view-references")
    reads = stored(view_reads(references).select("view", "ref").distinct(), "view-reads")
    views = references.select(F.col("view").alias("ref")).distinct()
    folder = job_folder(spark, "drop-impact", fresh=True)
    schema = "table_name string, view_name string, n_steps int"

    found = reads.join(views.hint("merge"), "ref", "left_anti").select(F.col("ref").alias("table_name"), F.col("view").alias("view_name"))
    steps = 1
    while True:
        found.withColumn("n_steps", F.lit(steps)).write.parquet(f"{folder}/step={steps}")
        reached = spark.read.schema(schema).parquet(*(f"{folder}/step={i}" for i in range(1, steps + 1)))
        last = spark.read.schema(schema).parquet(f"{folder}/step={steps}")
        if last.isEmpty():
            return reached
        found = (
            last.withColumnRenamed("view_name", "ref")
            .join(reads.hint("merge"), "ref")
            .select("table_name", F.col("view").alias("view_name"))
            .distinct()
            .join(reached.hint("merge"), ["table_name", "view_name"], "left_anti")
        )
        steps += 1
