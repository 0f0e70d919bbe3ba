"""Corpus operators against brute force on small, odd documents.

All texts are made up for the tests: copies, blank and missing texts, repeated
rows, a long text, and columns named like those the operators use inside.
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from hrlake.llm import byte_pairs, line_dedup, main_text, packing, quality
from hrlake.llm import repeated_passages, simhash, token_counts, vector_search
from hrlake.llm.components import connected_components
from hrlake.llm.spaced_encoder import SpacedEncoder, read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `key` string, `row` int, hash int"
LAST = 10**9  # stands for a missing doc_id


def make_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = prose(120)
    texts = [prose(rng.randint(1, 80)) for _ in range(20)]
    texts += [f"{prose(30)}\n{shared}\n{prose(20)}" for _ in range(4)]
    texts += [texts[0], texts[0].upper(), shared + "!", "ab" * 900, prose(6000)]
    texts += [None, "", " \n\t ", "one", "a  b \n c  ", "日本語 <|endoftext|> don't", "Same line here\nx", " same LINE here \ny"]
    return texts


@pytest.fixture(scope="module")
def rows():
    made = [(i * 3, t) for i, t in enumerate(make_texts())]
    return made + [made[2], (None, "no id at all"), (None, made[3][1])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 0, "k", 1, 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def result(df):
    return sorted(tuple(LAST if v is None else v for v in r) for r in df.collect())


def numbered(rows):
    return [(LAST if i is None else i, t or "") for i, t in rows]


def sha(data):
    return hashlib.sha256(data).hexdigest()


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Smallest position reachable from each, by comparing all."""
    root = list(range(len(prints)))
    for _ in prints:
        for i, p in enumerate(prints):
            root[i] = min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= radius)
    return root


def test_near_duplicates(docs, no_docs, rows):
    rows = sorted(numbered(rows))
    prints = [plain_fingerprint(t) for _, t in rows]
    want = [(i, f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, groups(prints, 3))]
    assert result(simhash.near_duplicate_groups(docs)) == sorted(want)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups(prints, 3)))
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_masks_leave_out_any_differing_bits():
    masks = simhash.covering_masks(list(range(64)), 3)
    rng = random.Random(1)
    for _ in range(2000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & bits for m in masks)


def test_crowded_bucket_is_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 4)
    prints = sorted({1 << a | 1 << b for a in range(12) for b in range(12)} | {2**40 - 1})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3)
    roots = dict(map(tuple, connected_components(links).collect()))
    assert [prints.index(roots.get(p, p)) for p in prints] == groups(prints, 3)


def test_near_duplicates_broadcast_nothing(docs, capsys):
    # Tables that grow with the documents would add up in the driver's memory.
    for found in (simhash.near_duplicate_groups(docs), simhash.drop_near_duplicates(docs)):
        found.explain()
    prints = docs.select(docs.doc_id.alias("fingerprint")).distinct()
    simhash.near_links(prints, 3).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_token_counts(docs, no_docs, rows, tmp_path):
    text = read_tokenizer("byte_bpe_50k.json")
    plain, cache = Tokenizer.from_str(text), str(tmp_path / "cache")
    want = sorted((i, len(t.encode()), len(plain.encode(t, add_special_tokens=False))) for i, t in numbered(rows))
    for _ in range(2):  # the second run finds everything in the cache
        assert result(token_counts.count_tokens(docs, text, cache)) == want
    assert docs.sparkSession.read.parquet(cache).count() == len({t for _, t in numbered(rows)})
    assert token_counts.count_tokens(no_docs, text, cache).count() == 0


def test_packing(docs, no_docs, rows):
    text = read_tokenizer("word_bpe_49k.json")
    plain, whole = Tokenizer.from_str(text), defaultdict(list)
    for i, t in numbered(rows):
        whole[i].append(np.array(plain.encode(t, add_special_tokens=False).ids + [1], "<u4").tobytes())
    pieces = packing.pack_documents(docs, text, capacity=256).collect()
    assert sum(p.length for p in pieces) * 4 == sum(len(ids) for all_ids in whole.values() for ids in all_ids)
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = [w[p.start * 4 : (p.start + p.length) * 4] for w in whole[LAST if p.doc_id is None else p.doc_id]]
        assert zlib.crc32(p.ids) in map(zlib.crc32, ids)
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 256 and len(ends) * 256 - sum(ends.values()) < 256
    assert packing.pack_documents(no_docs, text).count() == 0


def test_line_removal(docs, no_docs, rows):
    rows = numbered(rows)
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\r\x0b\x0c"))
    owner = {}
    for i, t in rows:
        for line in t.split("\n"):
            owner[key(line)] = min(i, owner.get(key(line), LAST))
    want = []
    for i, t in rows:
        lines = t.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    for batches in (1, 4):
        got = line_dedup.drop_repeated_lines(docs, batches=batches)
        assert result(got.select("row.doc_id", "text", "n_lines", "n_dropped")) == sorted(want)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    assert not [t.name for t in docs.sparkSession.catalog.listTables() if t.name.startswith("line_run")]


@pytest.mark.parametrize("spans, size", [(4096, 400), (1, 400), (8, 60)])
def test_repeated_passages(docs, no_docs, rows, spans, size, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SPANS_PER_TASK", spans)
    monkeypatch.setattr(repeated_passages, "SPAN_BYTES_AT_ONCE", 3000)
    seen, want = Counter(), []
    texts = [(i, t.encode()) for i, t in numbered(rows)]
    for _, b in texts:
        seen.update(b[p : p + size] for p in range(len(b) - size + 1))
    for i, b in texts:
        gone = {q for p in range(len(b) - size + 1) if seen[b[p : p + size]] > 1 for q in range(p, p + size)}
        want.append((i, len(b), len(gone), sum(q - 1 not in gone for q in gone), sha(bytes(v for q, v in enumerate(b) if q not in gone))))
    got = repeated_passages.drop_repeated_passages(docs, size).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert sorted((*r[:4], sha(bytes(r[4]))) for r in result(got)) == sorted(want)
    assert repeated_passages.drop_repeated_passages(no_docs).count() == 0


def test_byte_pairs(docs, no_docs, rows):
    ranks = byte_pairs.read_ranks("byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_pairs.BytePairs(ranks).ranks
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    want = [(i, np.array(plain.encode_ordinary(t), "<u4").tobytes(), t.encode()) for i, t in numbered(rows)]
    got = [(i, bytes(a), bytes(b)) for i, a, b in result(byte_pairs.encode_documents(docs, ranks))]
    assert got == sorted(want)
    assert byte_pairs.encode_documents(no_docs, ranks).count() == 0


def pieces(text):
    edges = [n for n in (1, 2, 4, 8, 16, 32, 64) if n < len(text)]
    sentences = re.findall(r"[^\n.!?。！？]{0,59}[^\n][.!?。！？]{0,7}", text)
    return {*sentences, *("\n" + text[:n] for n in edges), *(text[-n:] + "\n" for n in edges)}


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    made = [(i, [int(x) for x in rng.integers(-30, 30, 8)]) for i in range(300)]
    made += [(1000 + i, made[5][1]) for i in range(30)] + [(2000, []), (2001, [7])]
    table = spark.createDataFrame(made, "vec_id long, impacts array<long>")
    got = vector_search.top_k(table, table.where("vec_id % 20 = 0"), 5)
    want = []
    for i, v in made:
        if i % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in made if j != i)[:5]
            want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert result(got) == sorted(want)
    assert vector_search.top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_few_queries_meet_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    monkeypatch.setattr(vector_search, "CHUNK", 8)
    rng = random.Random(4)
    made = {i: [rng.randint(-50, 50) for _ in range(6)] for i in range(400)}
    table = spark.createDataFrame(list(made.items()), "vec_id long, impacts array<long>")
    want = []
    for i in range(0, 400, 20):
        scores = sorted((-sum(a * b for a, b in zip(made[i], v)), j) for j, v in made.items() if j != i)[:5]
        want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores)]
    assert result(vector_search.top_k(table, table.where("vec_id % 20 = 0"), 5)) == sorted(want)


def test_neighbours_of_scaled_components(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    made = [(0, [0.99, -0.01]), (1, [0.5, 0.5]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, None), (20, [-1.0, 0.0])]
    spark.createDataFrame(made, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    # Scaled by 64 and rounded down: (63, -1), (32, 32) and (-64, 0).
    assert result(vector_search.embedding_neighbours(spark, str(tmp_path))) == [
        (0, 1, 1, 1984), (0, 2, 20, -4032), (20, 1, 1, -2048), (20, 2, 0, -4032)
    ]


def test_main_text(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class=ad>Buy</div>"
        "<article><h1>Title &amp; more</h1><p>First\n  text<br>goes on<script>x('</p>')</script><p><b>Second &lt;p&gt;"
        "</b></p><form>Mail</form><div class='comments'><p>Nice!</p></div></article><footer>&copy;</footer>"
    )
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, ""), (1, "http://a.example/1", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = main_text.extract_main_text(pages).select("row.page_id", "text")
    text = "Title & more\nFirst text goes on\nSecond <p>"
    assert result(got) == [(1, text), (1, text), (2, ""), (3, "")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def text_of(page):
    found = main_text.blocks(page)
    return main_text._main_text(pa.array([page]), pa.array([main_text.best_path(found)]))[0].as_py()


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_main_text_with_nested_and_sibling_sections(around):
    body = "The story goes on for long here. " * 20
    lead = "A lead that says what it is about."
    inner = f"<h1>Title</h1><p>{lead}</p><div class=content><p>{body}</p></div><section class=more><p>{body}</p></section>"
    page = f"<body><div class=top><p>Skip</p><p>Menu</p></div><{around} class=post>{inner}</{around}></body>"
    assert text_of(page) == "\n".join(["Title", lead, body.strip(), body.strip()])


@pytest.mark.parametrize(
    "start", ["<body class=has-sidebar>", "<body id=search><main class=widget>", "<article class='comments-open ad'>", "<div class=header-less>"]
)
def test_main_text_of_containers_named_like_what_lies_beside(start):
    assert text_of(f"{start}<p>All of the story.</p><div class='box ad-2'>Buy</div>") == "All of the story."


STORY = "<body><article><p>The story begins.</p>{}<p>It goes on.</p></article></body>"


@pytest.mark.parametrize(
    "inside",
    [
        "<svg class=icon />", "<svg><path d='M0'/><title>Icon</title></svg>", "<script src=x />", "<iframe src=x></iframe>",
        "<div><svg><path></div>", "<div><span class=ad>Buy</div>", "<div><noscript>Turn it on</div>", "<script>var x = 1",
        "<p class=ad>Buy<p class='ad'>Buy more", "<p><span class=ad>Buy <span>now</span> or never</span></p>",
        "<div class=comment-section><p>Nice!</p></div>", "<div class=user-comments><p>Nice!</p></div>",
        "<div id=cookie-bar>Cookies</div>", "<div class='box sidebar-left'>Links</div>", "<ul><li class=ad-3>Buy</ul>",
    ],
)
def test_main_text_without_what_stands_within_it(inside):
    assert text_of(STORY.format(inside)) == "The story begins.\nIt goes on."


def test_main_text_keeps_the_header_and_marked_words_of_an_article():
    page = "<body><header>Site</header><article><header><h1>Title</h1></header><p>One <b class=x>bold</b> word<svg/>.</p></article>"
    assert text_of(page) == "Title\nOne bold word."


def test_pages_of_one_host_vote_together(spark):
    body = lambda n: f"<body><div class=story><p>{'All of the story. ' * n}</p></div><div class=more><p>{'Links ' * 9}</p></div></body>"
    rows = [(i, f"http://{'hot' if i % 3 else i}.example/{i}", body(1 if i == 1 else 9)) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).select("row.page_id", "text").collect()}
    # The first page has more links than story, but the other pages of its host know better.
    assert got == {i: ("All of the story. " * (1 if i == 1 else 9)).strip() for i in range(60)}


def test_quality_on_held_out_labels(spark, docs, no_docs):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    every, labels = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("documents", "labels"))
    held_out = labels.where("doc_id % 4 = 0")
    scores = quality.score_documents(every.join(labels.select("doc_id"), "doc_id"), labels.where("doc_id % 4 <> 0"))
    right = scores.join(held_out.withColumnsRenamed({"quality": "good", "toxic": "rude"}), "doc_id").selectExpr(
        "avg(int((quality >= 0.5) = (good = 1)))", "avg(int((toxic >= 0.5) = (rude = 1)))"
    )
    assert min(right.first()) > 0.97
    none = labels.limit(0)
    assert quality.keep_good_documents(docs, none).count() == docs.count()
    assert quality.keep_good_documents(no_docs, none).count() == 0


def test_toxic_terms_do_not_depend_on_partitions(spark):
    made = [("foul common", 1)] * 10 + [("fair common", 0)] * 30
    labelled, split = (
        spark.createDataFrame(spark.sparkContext.parallelize(made, n), "text string, toxic int") for n in (1, 4)
    )
    terms = quality.toxic_terms(labelled)
    assert "foul$" in terms and "common$" not in terms
    assert quality.toxic_terms(split) == pytest.approx(terms)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(name):
    texts = [
        "", " ", "  x ", " a", "a  b\n c", "tab\there  \n  end. ", "x" * 5000 + " 12ab ab12 ab'12's a_b _a",
        "don't stop's<|endoftext|>a b <|endoftext|> c", "é é áb İx ǅ ½a a½ ٣ 中文 字 x̸ a≮  b", "q r  s　t",
        "a\n\n<|endoftext|>b  <|endoftext|>", " sİ<b aİ. a×, b÷.",
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts * 2]
    encoder = SpacedEncoder(read_tokenizer(name))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts * 2)] == want
    assert list(encoder.encode([])) == []


def test_words_reach_the_tokenizer_once_whatever_their_case_and_punctuation():
    encoder, seen = SpacedEncoder(read_tokenizer("word_bpe_49k.json")), []

    class Watched:
        def encode_batch_fast(self, texts, tokenizer=encoder.tokenizer, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    list(encoder.encode(["- pêche Pêche PêCHE, (x) pêche.\nPêche pêche!"]))
    assert "".join(seen).lower().count("pêche") == 1


def test_packing_holds_a_part_of_a_batch_in_memory(monkeypatch):
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts = ["word " * 20_000] * 800
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    tokenizer = read_tokenizer("word_bpe_49k.json")
    tracemalloc.start()
    try:
        blocks = sum(b.num_rows for b in packing._blocks(iter([batch]), tokenizer, 1, 2048))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert blocks == 800 * 10
    assert peak < batch.nbytes
