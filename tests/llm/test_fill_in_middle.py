"""Fill-in-the-middle texts against a plain restatement. All texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from hrlake.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, output string, n int, form string"


def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abé日😀<>PSM", k=rng.randint(1, 6)))
    space = lambda: rng.choice([" ", "  ", "\n", "\t ", "\r\n", "\x85", "\x1f", " "])
    made = ["".join(word() + space() for _ in range(rng.randint(0, 60))) for _ in range(300)]
    made += [" ", "\n\n", "x", " x", "x ", "a<", "<P", "<S <M", "has <P> inside", "ends <M>", "long " * 40_000]
    return made + ["", None]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i * 8 : i * 8 + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text, text
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 80
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), out, text


def test_outputs_and_round_trip(spark):
    rows = [(i * 7, t) for i, t in enumerate(texts())]
    rows += [rows[5], (None, "no id here"), (None, None), (-3, "below zero is an id too")]
    docs = spark.createDataFrame([(i, t, "o", 1, "f") for i, t in rows], SCHEMA)
    made = fim.fill_in_middle(docs).withColumn("restored", fim.restored(F.col("form"), F.col("output")))
    got = sorted(map(repr, (tuple(r) for r in made.collect())))
    assert got == sorted(repr((i, *expected(i, t))) for i, t in rows)
    forms = {r["form"] for r in made.select("form").distinct().collect()}
    assert forms == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_shares_are_parameters(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"))
    forms = lambda **share: {r["form"] for r in fim.fill_in_middle(docs, **share).collect()}
    assert forms(percent=0) == {"plain"}
    assert forms(percent=100, suffix_first_percent=0) == {"psm"}
    assert forms(percent=100, suffix_first_percent=100) == {"spm"}


def test_lanes_give_every_rank_exactly():
    rng = random.Random(8)
    for n in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = [rng.randint(1, 9) for _ in range(n)]
        lanes = fim.UnitLanes(widths)
        assert all(lanes.chars_before(r) == sum(widths[:r]) for r in {0, 1, n // 2, n - 1, n} if r >= 0)
    assert len(lanes.lanes) == 4


def test_documents_table(spark, small_dir):
    made = fim.documents_with_moved_middles(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    source = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
    assert made.count() == docs.count()
    assert made.select("doc_id", "restored_sha256").exceptAll(source).isEmpty()
