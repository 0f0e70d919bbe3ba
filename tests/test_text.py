"""Text expressions: path categories, statement splitting, tagging,
keyword casing and DDL termination, on strings built here."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hrlake.functions.text import (
    blank_to_null,
    is_recognized_statement,
    normalize_keywords,
    split_statements,
    strip_ws,
    terminate_ddl,
)
from hrlake.operators.statements import category_of


def _eval(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


CATEGORY_CASES = [
    ("db/Tables/a.sql", "TABLES"),
    ("db/Procedures/DROP_ALL_TABLES.sql", "TABLES"),
    ("db/reviews/a.sql", "VIEWS"),
    ("db/procedures/a.sql", "PROCEDURES"),
    ("db/Triggers/a.sql", "TRIGGERS"),
    ("db/table/a.sql", None),
]


def test_path_categories(spark):
    got = _eval(spark, [p for p, _ in CATEGORY_CASES], lambda c: category_of(c)[0])
    assert got == [c for _, c in CATEGORY_CASES]
    ranks = _eval(spark, [p for p, _ in CATEGORY_CASES], lambda c: category_of(c)[1])
    assert ranks == [1, 1, 2, 3, 4, None]


SPLIT_CASES = [
    ("a;\nb;\n", ["a", "b"]),
    ("a; b;\n", ["a; b"]),
    ("a;\nb;", ["a", "b;"]),
    ("a; \n\n;\nb", ["a", "b"]),
    ("a; -- note\nb;\n", ["a; -- note\nb"]),
    ("select 'x;\ny';\n", ["select 'x", "y'"]),
    ("a; \nb", ["a", "b"]),
    (" \n", []),
    ("CREATE OR REPLACE PROCEDURE p;\nq;\n", ["CREATE OR REPLACE PROCEDURE p;\nq;\n"]),
    ("create procedure p;\nq;\n", ["create procedure p", "q"]),
    ("", []),
]


@pytest.mark.parametrize("text,expected", SPLIT_CASES)
def test_split_statements(spark, text, expected):
    assert _eval(spark, [text], split_statements) == [expected]


def test_recognized_statements(spark):
    cases = [
        ("USE db", True),
        ("user_fn()", True),
        ("select created_at from t", True),
        ("-- load\nInsert into t values (1)", True),
        ("drop table t", False),
    ]
    assert _eval(spark, [s for s, _ in cases], is_recognized_statement) == [e for _, e in cases]


KEYWORD_CASES = [
    ("select a from t", "SELECT a FROM t"),
    ("select 'it''s from' as \"as\"", "SELECT 'it''s from' AS \"as\""),
    ("-- from\nselect /* as */ from_id", "-- from\nSELECT /* as */ from_id"),
    ("select t.from from t", "SELECT t.from FROM t"),
    ("as $$ select 1 $$", "AS $$ select 1 $$"),
    ("select 'unclosed from", "SELECT 'unclosed FROM"),
    ("créate table naïve (x int)", "créate TABLE naïve (x int)"),
]


def test_normalize_keywords(spark):
    got = _eval(spark, [s for s, _ in KEYWORD_CASES], normalize_keywords)
    assert got == [e for _, e in KEYWORD_CASES]


def test_normalize_keywords_only_changes_case_and_is_idempotent(spark):
    texts = [s for s, _ in KEYWORD_CASES] + ["x" * 150_000 + " from", None]
    once = _eval(spark, texts, normalize_keywords)
    twice = spark.createDataFrame([(v,) for v in once], "v string").select(
        normalize_keywords(F.col("v"))
    ).collect()
    assert [r[0] for r in twice] == once
    for src, out in zip(texts, once):
        if src is None:
            assert out is None
        else:
            assert out.lower() == src.lower() and len(out) == len(src)


def test_terminate_ddl(spark):
    cases = [("a", "a;\n"), (" a;;;\n", "a;\n"), ("a ;", "a ;\n"), ("a; ;", "a; ;\n"), ("", ";\n")]
    assert _eval(spark, [s for s, _ in cases], terminate_ddl) == [e for _, e in cases]


def test_strip_whitespace_is_unicode_aware(spark):
    values = ["\t a  ", "　", " x ", None]
    assert _eval(spark, values, strip_ws) == ["a", "", "x", None]
    assert _eval(spark, values, blank_to_null) == ["a", None, "x", None]


# Random texts drawn from SQL-ish pieces, whitespace and non-ASCII letters.
_PIECES = ["select", "from", "as", " ", "\n", "\t", ";", "'", '"', "--", "/*", "*/", "$$",
           "a", "é", "表", " ", "x.y", "1", "(", ")"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(_PIECES), max_size=30).map("".join), min_size=1,
                max_size=40))
def test_keyword_casing_and_termination_properties(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    out = df.select(
        "v",
        normalize_keywords(F.col("v")).alias("k"),
        terminate_ddl(F.col("v")).alias("t"),
    ).select(
        "v", "k", "t",
        normalize_keywords(F.col("k")).alias("kk"),
        terminate_ddl(F.col("t")).alias("tt"),
    )
    for r in out.collect():
        assert r["k"].lower() == r["v"].lower() and len(r["k"]) == len(r["v"])
        assert r["kk"] == r["k"]
        assert r["tt"] == r["t"] and r["t"].endswith(";\n")
