"""Columns that table definitions declare: a data dictionary from DDL text.

Each definition is one row and is taken apart with regular expressions and array
lambdas in the JVM; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.operators.ddl import EXPORT_KINDS, filter_user_schemas, object_identifiers

QUOTED = r'"(?:[^"]++|"")*+"'
# Comments, $$ texts, literals, quoted names, words (in which a double quote is an
# ordinary character), white space, and any other character.
TOKEN_RE = (
    rf"(?s)--[^\n]*|/\*.*?\*/|\$\$.*?\$\$|'(?:[^'\\]++|\\.|'')*+'|{QUOTED}"
    r"|(?:(?!--|/\*)[^\s,().;'])++|\s+|."
)
# Characters of quoted names that would otherwise end them, and private characters that
# stand for them while a definition is searched.
MARKS = " \t\n\x0b\x0c\r,().;"
STAND_INS = "".join(chr(0xE100 + i) for i in range(len(MARKS)))

PART = rf"(?:{QUOTED}|[^\s,().;\"][^\s,().;]*+)"
# The table's name may hold spaces. A table made from a query or another table has no column list.
HEADER_RE = (
    r"(?is)\A\s*create\b[^(]*?\btable\s+(?:if\s+not\s+exists\s+)?"
    r"(?:(?!\s(?:as|like|clone|cluster\s+by)\s)[^(])++\("
)


def _nested(levels: int) -> str:
    """Parentheses with others inside them, up to so many levels."""
    pattern = r"\([^()]*+\)"
    for _ in range(levels):
        pattern = rf"\((?:[^()]++|{pattern})*+\)"
    return pattern


PARENTHESES = _nested(30)
# An entry of the column list, or the parenthesis that ends the list.
ENTRY_RE = rf"(?:[^(),]++|{PARENTHESES})++|\)"
CONSTRAINT_RE = (
    rf"(?is)\A(?:constraint\s+{PART}\s+(?:primary|foreign|unique|check)\b"
    r"|(?:primary|foreign)\s+key\b|unique\s*(?:key\s*)?\(|check\s*\()"
)
TYPE_RE = (
    r"(?:double\s+precision\b|(?:national\s+)?char(?:acter)?\s+(?:varying|large\s+object)\b|binary\s+varying\b|[^\s(]++)"
    rf"(?:\s*{PARENTHESES})?(?:\s+with(?:out)?\s+(?:local\s+)?time\s+zone\b)?"
)
COLUMN_RE = rf"(?is)\A({PART})\s*({TYPE_RE})?(.*)\z"
# The name, spaces included, up to its column list or the next clause.
REFERENCES_RE = (
    r"(?is)(?:\A|[\s)])references\s+([^(]+?)\s*(?:\(|\z|\s(?:not\s+(?:null|enforced|deferrable)|null|match\s+[a-z]+|on\s+(?:delete|update)"
    r"|primary\s+key|unique|default|comment|enforced|deferrable|initially|enable|disable|rely|norely|validate|novalidate)\b)"
)


def _searchable(ddl: Column) -> Column:
    """The text with a space for each comment, empty literals, and quoted names without marks."""
    return F.array_join(
        F.transform(
            F.regexp_extract_all(ddl, F.lit(TOKEN_RE), 0),
            lambda t: F.when(t.startswith("--") | t.startswith("/*"), " ")
            .when((t.startswith("$$") | t.startswith("'")) & (F.length(t) > 1), "''")
            .when(t.startswith('"'), F.translate(t, MARKS, STAND_INS))
            .otherwise(t),
        ),
        "",
    )


def _cased(name: Column) -> Column:
    """A name as the warehouse stores it: upper-cased, but quoted parts as written."""
    return F.array_join(
        F.transform(
            F.regexp_extract_all(name, F.lit(rf"(?s){PART}|."), 0),
            lambda part: F.when(
                part.rlike(rf"\A{QUOTED}\z"),
                F.translate(F.regexp_replace(F.regexp_extract(part, r'(?s)\A"(.*)"\z', 1), '""', '"'), STAND_INS, MARKS),
            ).otherwise(F.upper(part)),
        ),
        "",
    )


def _listed(entry: Column, constraint: str) -> Column:
    """Names in the parentheses after a constraint's words."""
    names = F.regexp_extract(entry, rf"(?is)\b{constraint}\b[^(]*\(([^()]*)\)", 1)
    return F.transform(F.split(names, ","), lambda name: _cased(F.regexp_replace(name, r"\A\s+|\s+\z", "")))


def _parent(text: Column) -> Column:
    name = F.regexp_extract(text, REFERENCES_RE, 1)
    return F.when(name != "", _cased(name))


def declared_columns(objects: DataFrame) -> DataFrame:
    """One row per column that the exported tables of a catalog listing declare.

    Returns qualified_name, column_no (from 1), column_name, data_type (without white
    space), is_required (declared NOT NULL), is_key (part of the primary key) and parent,
    the table that its foreign key refers to. Constraints may stand with the column or
    apart. Unquoted names are upper-cased. A table without DDL or without a column list
    has no rows; tables of equal names each have theirs.
    """
    tables = object_identifiers(filter_user_schemas(objects)).where(
        F.col("ddl").isNotNull() & (F.col("object_type") == EXPORT_KINDS["TABLES"][0])
    )
    code = tables.select("qualified_name", _searchable(F.col("ddl")).alias("code")).where(F.col("code").rlike(HEADER_RE))
    listed = code.select(
        "qualified_name",
        F.regexp_extract_all(F.regexp_replace("code", HEADER_RE, ""), F.lit(ENTRY_RE), 0).alias("entries"),
    )
    end = F.array_position("entries", ")").cast("int")
    inside = F.when(end > 0, F.slice("entries", 1, end - 1)).otherwise(F.col("entries"))
    entries = listed.select(
        "qualified_name",
        F.filter(F.transform(inside, lambda e: F.regexp_replace(e, r"\A\s+|\s+\z", "")), lambda e: e != "").alias("entries"),
    )
    constraints = F.filter("entries", lambda e: e.rlike(CONSTRAINT_RE))
    split = entries.select(
        "qualified_name",
        F.filter("entries", lambda e: ~e.rlike(CONSTRAINT_RE)).alias("columns"),
        F.flatten(F.transform(constraints, lambda e: _listed(e, r"primary\s+key"))).alias("key"),
        F.transform(
            F.filter(constraints, lambda e: e.rlike(r"(?is)\bforeign\s+key\b")),
            lambda e: F.struct(_listed(e, r"foreign\s+key").alias("columns"), _parent(e).alias("parent")),
        ).alias("references"),
    )
    columns = split.select("qualified_name", "key", "references", F.posexplode("columns").alias("at", "entry")).select(
        "qualified_name",
        "key",
        "references",
        (F.col("at") + 1).alias("column_no"),
        _cased(F.regexp_extract("entry", COLUMN_RE, 1)).alias("column_name"),
        F.upper(F.regexp_replace(F.regexp_extract("entry", COLUMN_RE, 2), r"\s+", "")).alias("data_type"),
        F.regexp_replace(F.regexp_extract("entry", COLUMN_RE, 3), PARENTHESES, "()").alias("clauses"),
    )
    apart = F.filter("references", lambda r: F.array_contains(r["columns"], F.col("column_name")))
    return columns.select(
        "qualified_name",
        "column_no",
        "column_name",
        "data_type",
        F.col("clauses").rlike(r"(?is)\bnot\s+null\b").alias("is_required"),
        (F.col("clauses").rlike(r"(?is)\bprimary\s+key\b") | F.array_contains("key", F.col("column_name"))).alias("is_key"),
        F.coalesce(_parent(F.col("clauses")), F.get(apart, F.lit(0))["parent"]).alias("parent"),
    )
