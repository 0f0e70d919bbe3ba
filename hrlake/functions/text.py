"""Column expressions for text: whitespace stripping, newline folding, SQL
keyword casing, statement splitting and DDL termination.

Everything here is a built-in Spark expression (Java regex, array lambdas),
so it runs inside whole-stage code generation with no Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.strip() sees it: Java's Unicode \s plus
# the information separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"

# SQL words upper-cased by normalize_keywords (the DDL vocabulary of the
# warehouse: table, view and procedure definitions and their clauses).
DEFAULT_KEYWORDS = (
    "CREATE OR REPLACE TABLE VIEW AS SELECT INSERT INTO VALUES FROM JOIN ON GROUP BY "
    "ORDER PRIMARY KEY FOREIGN REFERENCES NOT NULL NUMBER VARCHAR DATE WHERE AND DROP "
    "IF EXISTS PROCEDURE RETURNS LANGUAGE SQL EXECUTE OWNER DECLARE BEGIN END RETURN"
).split()

# One token, leftmost first: line comment, block comment, $$ body, string
# literal, quoted identifier, dotted word, whitespace run, any other char.
# Every character falls in exactly one token, so joining them is lossless.
TOKEN_RE = (
    r"(?s)--[^\n]*|/\*.*?\*/|\$\$.*?\$\$|'(?:[^'\\]++|\\.|'')*+'|\"(?:[^\"]++|\"\")*+\""
    r"|[\p{L}\p{N}_$]+(?:\.[\p{L}\p{N}_$]+)*+|\s+|."
)

# Statement separator of a script: a semicolon, then whitespace ending with
# a newline (greedy, so a run of blank lines goes with it).
STATEMENT_SEP_RE = rf"(?U);{WS}*\n"

BLOCK_MARKER = "create or replace procedure"


# The same characters as a literal set: Python's str.isspace() characters
# (tab to carriage return, U+001C..U+001F, space, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Strip Unicode whitespace at both ends (not only spaces, unlike trim).

    btrim with an explicit character set runs in generated code, far
    cheaper than a regex replace on every value.
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def blank_to_null(col: Column) -> Column:
    """Stripped text, or NULL when nothing is left."""
    s = strip_ws(col)
    return F.when(s != "", s)


def normalize_newlines(col: Column) -> Column:
    """Read CRLF and lone CR as LF."""
    return F.regexp_replace(col, r"\r\n?", "\n")


def sql_concat(*cols: Column) -> Column:
    """SQL string concatenation: NULL when any part is NULL."""
    return F.concat(*cols)


def normalize_keywords(col: Column, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> Column:
    """Upper-case the tokens that are SQL keywords; leave every other byte.

    Comments, literals, quoted identifiers and dotted names are single
    tokens, so they never change. Idempotent.
    """
    kws = sorted({k.upper() for k in keywords})
    tokens = F.regexp_extract_all(col, F.lit(TOKEN_RE), 0)
    cased = F.transform(
        tokens, lambda t: F.when(F.upper(t).isin(kws), F.upper(t)).otherwise(t)
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def ddl_body(col: Column) -> Column:
    """DDL text stripped of whitespace once, then of trailing semicolons."""
    return F.regexp_replace(strip_ws(col), r";+\z", "")


def terminate_ddl(col: Column) -> Column:
    """Strip whitespace once, drop trailing semicolons, end with ';' and LF."""
    return F.concat(ddl_body(col), F.lit(";\n"))


def is_block_script(text: Column) -> Column:
    """A procedure script is deployed whole, never split at semicolons."""
    return F.lower(text).contains(BLOCK_MARKER)


def split_statements(text: Column) -> Column:
    """Array of the statements of a script (text with LF newlines).

    A procedure script is one element, unstripped. Otherwise cut at each
    separator, strip the pieces and drop empty ones.
    """
    pieces = F.transform(F.split(text, STATEMENT_SEP_RE, -1), strip_ws)
    kept = F.filter(pieces, lambda p: p != "")
    return F.when(is_block_script(text), F.array(text)).otherwise(kept)


def is_recognized_statement(stmt: Column) -> Column:
    """Statements a deploy log treats as known: use, create or insert."""
    low = F.lower(stmt)
    return low.startswith("use") | low.contains("create") | low.contains("insert")


def preview(stmt: Column, n: int = 60) -> Column:
    """The first n characters of a statement for the deploy log."""
    return F.substring(stmt, 1, n)


# White space and semicolons inside quoted names, and the private characters that stand
# for them while a statement is searched.
_QUOTED_CHARS = " \t\n\x0b\x0c\r;"
_STAND_INS = "".join(chr(0xE000 + i) for i in range(len(_QUOTED_CHARS)))


def code_only(text: Column) -> Column:
    """The text with a space for each comment, and literals and $$ bodies left empty.

    Quoted names are single words: their white space is replaced by stand-ins, which
    ``plain_name`` takes back.
    """
    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(TOKEN_RE), 0),
            lambda t: F.when(t.startswith("--") | t.startswith("/*"), " ")
            .when(t.startswith("$$") | (t.startswith("'") & (F.length(t) > 1)), "''")
            .when(t.startswith('"'), F.translate(t, _QUOTED_CHARS, _STAND_INS))
            .otherwise(t),
        ),
        "",
    )


def plain_name(name: Column) -> Column:
    """A name found in ``code_only`` text, as it was written."""
    return F.translate(name, _STAND_INS, _QUOTED_CHARS)


_PART = r'(?:"(?:[^"]++|"")*+"|[\p{L}\p{N}_$]+)'
NAME_RE = rf"{_PART}(?:\s*\.\s*{_PART})*"
_KIND = (
    r"(?:(?:local|global|temp|temporary|volatile|transient|external|secure|materialized|recursive|dynamic|unique)\s+)*"
    r"(?:[a-z]+\s+(?:format|policy|monitor|integration)|[a-z]+)\s+"
)
# What follows these words at the beginning of a statement is the object it changes.
_CHANGES = "|".join(
    [
        rf"create\s+(?:or\s+(?:replace|alter)\s+)?{_KIND}(?:if\s+not\s+exists\s+)?",
        rf"(?:alter|drop)\s+(?!session\b|account\b){_KIND}(?:if\s+exists\s+)?",
        r"insert\s+(?:overwrite\s+)?into\s+(?:table\s+)?",
        r"truncate\s+(?:table\s+)?(?:if\s+exists\s+)?",
        r"(?:merge\s+into|delete\s+from|update)\s+",
    ]
)
TARGET_RE = rf"(?is)(?:\A|;|\bbegin\s)\s*(?:{_CHANGES})({NAME_RE})"


def statement_target(stmt: Column) -> Column:
    """Name of the first object that a statement creates, alters, drops or writes to.

    As written, with quotes and qualifiers; NULL if there is none. Names in comments,
    literals and quoted procedure bodies don't count.
    """
    name = plain_name(F.regexp_extract(code_only(stmt), TARGET_RE, 1))
    return F.when(name != "", name)
