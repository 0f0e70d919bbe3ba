"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint takes each bit from the majority of its
shingles' hashes. Fingerprints link when they differ in at most ``radius``
bits. To find every such pair without comparing all of them, each fingerprint
is put into one bucket per covering mask: the masks are built so that any
``radius`` bit positions are all left out by at least one of them, and two
fingerprints that differ only there share that mask's bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.components import connected_components
from hrlake.llm.staging import read_corpus, staged

HASH_SEED = 42
# Buckets beyond this many fingerprints are divided by a second set of masks.
BUCKET_SIZE = 1024
# Hashes whose bits are counted at once, to bound the memory a long text takes.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of a text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)] if words else [])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        block = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter(
            (fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch)
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["text_hash"], pa.array(prints.view(np.int64))],
            names=["doc_id", "text_hash", "fingerprint"],
        )


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Bit masks over ``positions`` such that any ``radius`` of them are all
    left out by at least one mask.

    Positions carry nonzero labels of radius + 1 bits, and each nonzero vector
    gives the mask of the positions whose label has an odd overlap with it.
    ``radius`` labels never span the whole space, so some vector overlaps none
    of them oddly. Each mask holds about half of the positions.
    """
    n = 2 ** (radius + 1) - 1
    return [
        sum(1 << p for i, p in enumerate(positions) if (i % n + 1 & v).bit_count() % 2)
        for v in range(1, n + 1)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _near(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the bucket's fingerprints into their components."""
    while len(prints) > 1:
        root, prints, reached = prints[0], prints[1:], [prints[0]]
        while reached and len(prints):
            near = np.bitwise_count(prints ^ reached.pop()) <= radius
            if near.any():
                found, prints = prints[near], prints[~near]
                reached.extend(found)
                yield from ((int(root), int(x)) for x in found)


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends, prints = batch["prints"].offsets.to_numpy(), batch["prints"].values.to_numpy()
        links = [x for a, b in zip(ends, ends[1:]) for x in _near(prints[a:b], radius)]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits.

    ``prints`` has distinct fingerprints in its only column. Most buckets hold
    one fingerprint and drop out at once. A bucket beyond BUCKET_SIZE is divided by
    covering masks over the bits its own mask leaves open. Those buckets hold at
    most 2 to the number of bits still open, whatever the data. No bucket
    yields more links than it has fingerprints. There are several times as many keys as
    fingerprints, far more than the stored files suggest, so their sizes are merged in
    and not broadcast.
    """
    masks = covering_masks(list(range(64)), radius)
    finer = [
        [m | x for x in covering_masks([p for p in range(64) if not m >> p & 1], radius)]
        for m in masks
    ]
    p = F.col("fingerprint")
    keyed = prints.toDF("fingerprint").select(
        p,
        F.posexplode(F.array(*(p.bitwiseAND(F.lit(_signed(m))) for m in masks))).alias("mask", "key"),
    )
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes.hint("merge"), ["mask", "key"])
    open_bits = F.array(*(F.array(*(F.lit(_signed(x)) for x in row)) for row in finer))
    divided = (
        shared.where(F.col("size") > BUCKET_SIZE)
        .select(p, "mask", F.posexplode(F.element_at(open_bits, F.col("mask") + 1)).alias("part", "bits"))
        .select(p, "mask", "part", p.bitwiseAND(F.col("bits")).alias("key"))
    )
    whole = shared.where(F.col("size") <= BUCKET_SIZE).select(p, "mask", F.lit(-1).alias("part"), "key")
    buckets = (
        whole.unionByName(divided)
        .groupBy("mask", "part", "key")
        .agg(F.collect_list(p).alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
    )
    return buckets.mapInArrow(partial(_bucket_links, radius=radius), "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint, root), where root names the component."""
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = dict(docs.dtypes)["doc_id"]
    rows = staged(
        hashed.mapInArrow(
            partial(_fingerprints, shingle_words=shingle_words),
            f"doc_id {kind}, text_hash long, fingerprint long",
        ),
        "fingerprints",
    )
    links = near_links(rows.select("fingerprint").distinct(), radius)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    return rows.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Component of near-duplicates of every document.

    Takes ``doc_id`` and ``text`` of ``docs`` and ignores other columns. Returns one
    row per row: doc_id, fingerprint (16 hex digits), component_id (smallest
    doc_id reachable over links). Words are runs without ASCII white space, with
    A-Z lower-cased; a text with fewer words than a shingle is one shingle. NULL,
    empty and blank texts have fingerprint 0 and link like any other. A
    NULL doc_id keeps its row and never names a component that holds an id.
    """
    rows = staged(_grouped(docs, shingle_words, radius), "fingerprint-groups")
    named = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(named.hint("merge"), "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Keep one document of each component, with all its columns.

    The smallest doc_id stays, and a repeated row stays once. A document without
    id stays only where its whole component has none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = (
        _grouped(docs, shingle_words, radius)
        .groupBy("root")
        .agg(F.min(key).alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    match = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash"))
    return rows.join(kept.hint("merge"), match, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_corpus(spark, tables, "documents"))
