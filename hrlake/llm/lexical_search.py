"""Exact ranked word search by reading impact-sorted postings in sequence.

The postings of a term hold what it adds to each document's score. They are sorted by that
impact and only read from the top, never looked up by document. While the lists of
a query are read, every document has a lower bound (what was read of it) and an upper bound
(that, and the next unread impact of every list it was not met in). Reading ends
once each document that may be among the best has equal bounds, which settles
membership, ties and scores together.

Documents are indexed in shards of limited text size. A query is answered in each shard, and
the best of all shards are ranked at the end. So a term's postings, however common, are
spread over all shards, and no task holds more than one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrlake.llm.byte_runs import byte_class, byte_runs, joined_bytes, parts
from hrlake.llm.staging import read_corpus, staged

TERM = byte_class(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") | byte_class(range(0x80, 0x100))
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWER_BYTES = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Rows under this key, which is no term, hold the id and length of every document.
LENGTHS = ""
SHARD_BYTES = 8_000_000
QUERIES_AT_ONCE = 1000
# Postings first read of each list. Every later read doubles what was read before.
FIRST_READ = 64


def _postings(ids: pa.Array, texts: pa.Array, shard: int) -> Iterator[pa.RecordBatch]:
    """The documents of a shard, then the postings of its terms."""
    data, offsets = joined_bytes(texts)
    terms = byte_runs(LOWER_BYTES[data], offsets, TERM)
    lengths = np.bincount(terms.text, minlength=len(texts))
    names = terms.values.dictionary_encode()
    pairs, counts = np.unique(
        names.indices.to_numpy().astype(np.int64) * len(texts) + terms.text, return_counts=True
    )
    ends = np.searchsorted(pairs, np.arange(len(names.dictionary) + 1) * len(texts))

    def rows(keys: pa.Array, ids: pa.Array, ends: np.ndarray, docs: np.ndarray, counts: np.ndarray):
        ends = pa.array(ends, pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (docs, counts)]
        return pa.record_batch(
            [pa.array([shard] * len(keys), pa.int64()), keys, ids, *lists],
            names=["shard", "term", "ids", "docs", "counts"],
        )

    of_shard = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
    yield rows(pa.array([LENGTHS]), of_shard, [0, len(ids)], np.arange(len(ids)), lengths)
    none = pa.nulls(len(names.dictionary), of_shard.type)
    yield rows(names.dictionary.cast(pa.string()), none, ends, pairs % len(texts), counts)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = batch["text"].fill_null("")
        for part in parts(texts, SHARD_BYTES):
            yield from _postings(batch["doc_id"][part], texts[part], shard)
            shard += 1


def postings_of(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of the given terms by shard, and the lengths of all documents.

    ``terms`` has the column term. A document is named by its place in its shard.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return (
        docs.select("doc_id", "text")
        .mapInArrow(_indexed, f"shard long, term string, ids array<{kind}>, docs array<int>, counts array<int>")
        .join(terms.select("term").distinct(), "term", "left_semi")
    )


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the k best, with their exact scores.

    ``lists`` holds (documents, impacts) of each term, highest impact first. The result has
    the k best documents and those that tie with the last of them. Scores are above 0.
    """
    lower, possible = np.zeros(n_docs), np.ones(n_docs, dtype=bool)
    met, met_in = np.empty(0, np.int64), np.empty(0, np.int64)
    read, until = 0, FIRST_READ
    while True:
        segments = [(i, docs[read:until], impacts[read:until]) for i, (docs, impacts) in enumerate(lists) if read < len(docs)]
        if segments:
            where, docs, impacts = zip(*segments)
            where, docs, impacts = np.repeat(where, [len(d) for d in docs]), np.concatenate(docs), np.concatenate(impacts)
            open_yet = possible[docs]
            where, docs = where[open_yet], docs[open_yet]
            lower += np.bincount(docs, weights=impacts[open_yet], minlength=n_docs)
            met, met_in = np.concatenate([met, docs]), np.concatenate([met_in, where])
        unread = np.array([impacts[until] if until < len(impacts) else 0 for _, impacts in lists], dtype=float)
        # Nothing unread adds more than the next impact of a list, and nothing at all
        # in lists where the document was met.
        open_rest = unread.sum() - np.bincount(met, weights=unread[met_in], minlength=n_docs)
        kth = np.partition(lower, n_docs - k)[n_docs - k] if k < n_docs else 0
        possible &= (lower + open_rest >= kth) & (lower + open_rest > 0)
        if not open_rest[possible].any():
            found = np.flatnonzero(possible)
            return found, lower[found].astype(np.int64)
        still = possible[met]
        met, met_in = met[still], met_in[still]
        read, until = until, 2 * until


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of all lists in a column, and the number of the list that each lies in."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), sizes)


def _answers(shard: pa.Table, k: int, n_docs: int, n_terms: int) -> pa.Table:
    """The k best documents of one shard for every query of a block."""
    is_length = pc.equal(shard["term"], LENGTHS)
    about = shard.filter(is_length)
    ids, lengths = about["ids"].combine_chunks().flatten(), _flat(about["counts"])[0].astype(np.int64)
    rows = shard.filter(pc.invert(is_length))
    (docs, term), (counts, _) = _flat(rows["docs"]), _flat(rows["counts"])
    m = 100 - 90 + 90 * lengths * n_docs // max(n_terms, 1)
    counts = counts.astype(np.int64)
    impacts = rows["weight"].to_numpy()[term] * (1_000_000_000 * counts // (1000 * counts + 8 * m[docs]))
    order = np.lexsort((-impacts, term))
    docs, impacts = docs[order], impacts[order]
    ends = np.searchsorted(term, np.arange(len(rows) + 1))

    lists = defaultdict(list)
    for i, queries in enumerate(rows["queries"].to_pylist()):
        for query in queries:
            lists[query].append((docs[ends[i] : ends[i + 1]], impacts[ends[i] : ends[i + 1]]))
    found = []
    for query, of_query in lists.items():
        best, scores = best_documents(of_query, len(ids), k)
        answer = pa.table({"query": pa.array([query] * len(best), pa.int64()), "doc_id": ids.take(pa.array(best)), "score": scores})
        if len(best) > k:
            answer = answer.take(pc.sort_indices(answer, [("score", "descending"), ("doc_id", "ascending")])[:k])
        found.append(answer)
    none = pa.table({"query": pa.array([], pa.int64()), "doc_id": ids[:0], "score": pa.array([], pa.int64())})
    return pa.concat_tables([none, *found])


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents for each item.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.
    Each of an item's terms adds to a document's score by its rarity and by its count
    against the document's length. Only scores above 0 are listed, and equal ones are
    ranked by doc_id, NULL last. Rows of one item_id are one item with the terms of all; a
    NULL item_id is an item too. NULL and empty texts have no terms: such a document is
    never found, and such an item finds nothing. Repeated rows of ``docs`` are ranked
    each. Other columns are ignored.
    """
    found_terms = F.array_distinct(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM_PATTERN), 0))
    terms = staged(items.select("item_id", F.explode(found_terms).alias("term")).distinct(), "query-terms")
    numbers = terms.select("item_id").distinct().withColumn("query", F.monotonically_increasing_id())
    numbers = staged(numbers, "query-numbers")
    blocks = max(1, -(-numbers.count() // QUERIES_AT_ONCE))
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block")
    asked = terms.join(numbers.withColumnRenamed("item_id", "of_item"), F.col("item_id").eqNullSafe(F.col("of_item")))

    lengths = docs.sparkSession.range(1).select(F.lit(LENGTHS).alias("term"))
    index = staged(postings_of(docs, terms.select("term").unionByName(lengths)), "postings")
    of_docs = index.where(F.col("term") == LENGTHS)
    with_terms = F.size(F.filter("counts", lambda n: n > 0))
    in_all = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    n_docs, n_terms = of_docs.agg(F.sum(with_terms), F.sum(in_all)).first()

    df = index.where(F.col("term") != LENGTHS).groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    rarity = F.floor(1000 * F.log((2 * F.lit(n_docs or 0) + 2) / (2 * F.col("df") + 1))).cast("long")
    wanted = staged(
        asked.groupBy(block, "term")
        .agg(F.collect_list("query").alias("queries"))
        .join(df.select("term", rarity.alias("weight")).where("weight > 0"), "term"),
        "weighted-terms",
    )
    shards = index.join(wanted, "term").unionByName(
        of_docs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))), allowMissingColumns=True
    )
    kind = dict(docs.dtypes)["doc_id"]

    def answers(shard: pa.Table) -> pa.Table:
        return _answers(shard, k, n_docs or 0, n_terms or 0)

    scored = shards.groupBy("shard", "block").applyInArrow(answers, f"query long, doc_id {kind}, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .join(numbers, "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return ranked_documents(read_corpus(spark, tables, "documents"), read_corpus(spark, tables, "benchmark"))
