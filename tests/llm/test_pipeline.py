"""The whole pipeline on small tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from hrlake.llm.staging import staged

DOCS = "doc_id long, text string, lang string, source string, n_chars long, `row` int, kept string, row_hash int, kept_key int"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    shared = prose(rng, 55)
    made = {i: prose(rng, rng.randint(40, 90)) for i in range(40)}
    made |= {50: f"{prose(rng, 50)} {shared} {prose(rng, 45)}", 51: f"{prose(rng, 60)} {shared} {prose(rng, 40)}"}
    made |= {60: shared, 61: made[3], 62: None, 63: "", 64: f"{made[5]}\n{made[6]}"}
    return made, shared


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None if i % 7 == 0 else "en", "s", len(t or ""), 1, "k", 2, 3) for i, t in texts[0].items()]
    rows += [rows[1], (None, "a text without an id " * 3, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(10)] + [(None, 1, 1), (11, None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_take_effect(spark, tables, texts):
    made, shared = texts
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, tables), "tested-stage")
        assert docs.columns == spark.read.parquet(f"{tables}/documents.parquet").columns
    left = {r["doc_id"]: r for r in docs.collect()}
    assert 60 not in left  # only the shared passage
    assert left[61]["text"] == ""  # a copy loses its line, and one of all empty texts stays
    assert 62 not in left and 63 not in left
    assert all(shared not in left[i]["text"] and len(left[i]["text"]) > 300 for i in (50, 51))
    assert left[9]["text"] == made[9]
    assert all(r["n_chars"] == len(r["text"]) for i, r in left.items() if i in (9, 50, 51))


def test_run_packs_what_is_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {r["doc_id"] for r in pieces} >= {9, 50, 51}
    assert max(r["offset"] + r["length"] for r in pieces) <= 2048


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCS), ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
