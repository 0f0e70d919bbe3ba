"""Quality rules against plain restatements. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hrlake.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, limits string, rule string"


def texts():
    rng = random.Random(4)
    line = lambda n: rng.choice(["", " "]) + " ".join(rng.choices(["a", "bé", "日本", "c#", "<d>", "x%"], k=n))
    made = ["\n".join(line(rng.randint(0, 12)) for _ in range(rng.randint(1, 9))) for _ in range(150)]
    made += [f"{t}\n{t}" for t in made[:20]] + ["In. " * 50, "a b c d e f g h " * 2, "a b c d e f g a b c d e f g"]
    return made + ["", " \n\t", "\n\na\n\na", "a\x85b \x1fc", "word " * 100_000, None]


def counts(text):
    text = text or ""
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, 0, "l", "r") for i, t in enumerate(texts())]
    return made + [made[3], (None, None, None, None, None, None, None)]


def test_counts_and_base_rules(spark, rows, monkeypatch):
    monkeypatch.setattr(quality_rules, "BYTES_AT_ONCE", 2000)
    got = quality_rules.judge_by_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [(i, *counts(t)) for i, t, *_ in rows]
    assert sorted(map(repr, want)) == sorted(repr((r["doc_id"], *(r[c] for c in quality_rules.COUNTS))) for r in got)
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert r["kept"] == (not r["base_failed"] and not r["failed_rules"])
    assert quality_rules.judge_by_rules(spark.createDataFrame([], SCHEMA)).count() == 0


def test_limits_follow_each_source(spark):
    # One source writes a symbol after every word, the other never does. A third is too
    # small for limits of its own and takes those of its language.
    fill = lambda i: " ".join(f"w{i}{j}" for j in range(30))
    hashed = lambda i: fill(i).replace(" ", "# ")
    rows = [(i, fill(i), "en", "plain") for i in range(300)] + [(i, hashed(i), "en", "marked") for i in range(300, 500)]
    rows += [(900, hashed(900), "en", "plain"), (901, fill(901), "en", "marked"), (902, hashed(902), "en", "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    failed = {r["doc_id"]: r["failed_rules"] for r in quality_rules.judge_by_rules(docs).collect() if not r["kept"]}
    assert failed == {900: ["symbols"], 901: ["symbols"]}


def test_quartiles_from_merged_sketches(spark):
    rule = quality_rules.Rule("length", "n_words", 0.0)
    measures = spark.range(1, 1002).selectExpr("'en' lang", "'s' source", "id n_words")
    sketches = quality_rules.quantile_sketches(measures, (rule,)).cache()
    limits = quality_rules.adaptive_limits(sketches, (rule,), reach=0.0).first()["limits"]["length"]
    assert limits["least"] == pytest.approx(251, rel=0.02) and limits["most"] == pytest.approx(751, rel=0.02)
    # Adding a sketch to itself changes no quartile.
    twice = quality_rules.adaptive_limits(sketches.unionByName(sketches), (rule,), reach=0.0)
    assert twice.first()["limits"]["length"] == limits


def test_keeps_good_documents_and_drops_poor_ones(spark, data_root):
    tables = f"{data_root}/sf0.01"
    verdict = quality_rules.document_quality_rules(spark, tables).join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id"
    )
    rows = verdict.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    share = {r["quality"]: r["share"] for r in rows.collect()}
    assert share[1] >= 0.98 and share[0] <= 0.2
