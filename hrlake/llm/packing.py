"""Packing tokenized documents into training sequences of fixed capacity.

Documents are cut into blocks of at most ``capacity`` ids. Only the histogram of
block lengths, which has ``capacity`` entries at most, decides how sequences
are filled. The result is a table of rank ranges per length, which a join turns
back into places for the single blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrlake.llm.spaced_encoder import ID_BYTES, read_tokenizer, spaced_encoder
from hrlake.llm.staging import read_corpus, staged

# Encoded bytes that a task hands over at a time.
BYTES_AT_ONCE = 4_000_000


class Placement(NamedTuple):
    """Where the blocks of one length with ranks first <= rank < last go.

    Ids [skipped, skipped + size) of each block lie in sequence
    first_sequence + (rank - first) // each, at offset + (rank - first) % each * size.
    """

    block_length: int
    first: int
    last: int
    skipped: int
    size: int
    first_sequence: int
    each: int
    offset: int


def plan_packs(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Fill sequences from a histogram of block lengths, longest lengths first.

    Sequences with the same content pattern are handled together as a counted
    range. A length goes to the emptiest pattern that has room for it. Without such
    a pattern, new sequences open only while the open ones could not take all
    ids that are left. From then on blocks are cut to fill gaps, and the rest of a
    cut block waits for its shorter length. All sequences together are padded by
    less than one capacity.
    """
    waiting = defaultdict(list, {n: [(n, 0, count, 0)] for n, count in histogram.items()})
    patterns: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left
    left = sum(n * count for n, count in histogram.items())
    room = sequences = 0
    placements = []
    for length in range(capacity, 0, -1):
        for block_length, first, count, skipped in waiting.pop(length, []):
            while count:
                gap = max(patterns, default=0)
                if gap < length and left > room:
                    gap = capacity
                    opened = min(count, -(-(left - room) // capacity))
                    patterns[gap].append((sequences, opened))
                    sequences += opened
                    room += opened * capacity
                sequence, alike = patterns[gap].pop()
                size = min(gap, length)
                each = max(1, min(gap // size, count // alike))
                used = min(alike, count // each)
                if used < alike:
                    patterns[gap].append((sequence + used, alike - used))
                if not patterns[gap]:
                    del patterns[gap]
                if gap > each * size:
                    patterns[gap - each * size].append((sequence, used))
                placed = used * each
                placements.append(
                    Placement(block_length, first, first + placed, skipped, size, sequence, each, capacity - gap)
                )
                if size < length:
                    waiting[length - size].append((block_length, first, placed, skipped + size))
                first, count = first + placed, count - placed
                left, room = left - placed * size, room - placed * size
    return placements


def _blocks(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Encoded blocks, numbered within their length and task."""
    encoder, end, step = spaced_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes(), capacity * ID_BYTES
    task, ranks = TaskContext.get().partitionId(), Counter()
    rows: list[tuple] = []

    def handed_over(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, *columns, blocks = zip(*rows)
        rows.clear()
        return pa.record_batch(
            [batch["doc_id"].take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in columns)]
            + [pa.array([task] * len(doc), pa.int32()), pa.array(blocks, pa.binary())],
            names=["doc_id", "doc_tokens", "start", "block_length", "task_rank", "task", "ids"],
        )

    for batch in batches:
        size = 0
        for doc, ids in enumerate(encoder.encode(t.as_py() for t in batch["text"])):
            ids += end
            for start in range(0, len(ids), step):
                block = ids[start : start + step]
                length = len(block) // ID_BYTES
                rows.append((doc, len(ids) // ID_BYTES, start // ID_BYTES, length, ranks[length], block))
                ranks[length] += 1
            size += len(ids)
            if size >= BYTES_AT_ONCE:
                yield handed_over(batch)
                size = 0
        if rows:
            yield handed_over(batch)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents in sequences of at most ``capacity`` ids.

    A document is its text's ids and ``end_id``; a NULL text is empty, so its
    document is ``end_id`` alone. Returns one row per piece: doc_id, start (ids of the
    document before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset in the sequence. Repeated rows are packed like any
    others, and other columns of ``docs`` are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    blocks = staged(
        docs.select("doc_id", "text").mapInArrow(
            partial(_blocks, tokenizer_json=tokenizer_json, end_id=end_id, capacity=capacity),
            f"doc_id {kind}, doc_tokens long, start long, block_length long, task_rank long, task int, ids binary",
        ),
        "token-blocks",
    )
    sizes = blocks.groupBy("block_length", "task").agg(F.count("*").alias("blocks"))
    histogram = {r[0]: r[1] for r in sizes.groupBy("block_length").agg(F.sum("blocks")).collect()}
    earlier = Window.partitionBy("block_length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        "block_length", "task", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("before")
    )
    # The plan grows with the capacity and not with the documents.
    plan = F.broadcast(
        docs.sparkSession.createDataFrame(
            plan_packs(histogram, capacity),
            "length long, first long, last long, skipped long, size long, first_sequence long, each long, place long",
        )
    )
    nth = F.col("rank") - F.col("first")
    return (
        blocks.join(before, ["block_length", "task"])
        .withColumn("rank", F.col("before") + F.col("task_rank"))
        .join(plan, F.expr("length = block_length AND rank >= first AND rank < last"))
        .select(
            "doc_id",
            (F.col("start") + F.col("skipped")).alias("start"),
            F.col("size").alias("length"),
            F.substring("ids", (F.col("skipped") * ID_BYTES + 1).cast("int"), (F.col("size") * ID_BYTES).cast("int")).alias("ids"),
            "doc_tokens",
            (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("place") + nth % F.col("each") * F.col("size")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, tables: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Packed pieces of the documents table, with a checksum in place of the ids."""
    pieces = pack_documents(read_corpus(spark, tables, "documents"), read_tokenizer(tokenizer))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
