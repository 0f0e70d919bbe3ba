"""Ranked word search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from hrlake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, term string, ids int, `rank` int"
ITEMS = "item_id long, text string, query int, block int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms(text))
    out = []
    for item, of_item in wanted.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in of_item
                if t in c
            )
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, r, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(map(repr, out))


def tables():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "日本", "A1", "a1", "_"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", ", ", "\x85 "]).join(rng.choices(words, weights, k=n))
    docs = [(i * 3, text(rng.randint(1, 60))) for i in range(400)]
    docs += [(5000 + i, docs[7][1]) for i in range(60)]  # copies that tie
    docs += [docs[1], (None, docs[2][1]), (6001, None), (6002, ""), (6003, "?!"), (6004, "w1 " * 50_000)]
    items = [(i, text(rng.randint(1, 15))) for i in range(40)]
    items += [items[0], (1, "w59 w58"), (None, "w3 w4"), (90, None), (91, "-"), (92, "unknown"), (93, docs[7][1])]
    return docs, items


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 9)
    docs, items = tables()
    d = spark.createDataFrame([(i, t, "t", 1, 2) for i, t in docs], DOCS).repartition(3)
    q = spark.createDataFrame([(i, t, 1, 2) for i, t in items], ITEMS)
    for k in (1, 10):
        got = lexical_search.ranked_documents(d, q, k).collect()
        assert sorted(map(repr, map(tuple, got))) == plain_search(docs, items, k)
    assert lexical_search.ranked_documents(d.limit(0), q).count() == 0
    assert lexical_search.ranked_documents(d, q.limit(0)).count() == 0


def test_reading_stops_early_and_keeps_ties(monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    rng = np.random.default_rng(1)
    for _ in range(200):
        n, k = int(rng.integers(1, 80)), int(rng.integers(1, 12))
        lists, total = [], np.zeros(n, np.int64)
        for _ in range(int(rng.integers(1, 6))):
            docs = rng.permutation(n)[: int(rng.integers(0, n + 1))]
            impacts = np.sort(rng.integers(1, 9, len(docs)) ** 3)[::-1]
            lists.append((docs, impacts))
            total[docs] += impacts
        found, scores = lexical_search.best_documents(lists, n, k)
        last = np.sort(total)[::-1][:k][-1]
        want = np.flatnonzero((total >= last) & (total > 0))
        assert found.tolist() == want.tolist() and scores.tolist() == total[want].tolist()


def test_benchmark_table(spark, small_dir):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").collect()]
    docs, items = [r[:2] for r in read("documents")], read("benchmark")
    got = lexical_search.benchmark_matches(spark, small_dir).collect()
    assert sorted(map(repr, map(tuple, got))) == plain_search(docs, items, 10)
