"""Removing passages that occur more than once in the corpus, to the byte.

A window, a string of a given number of bytes, is repeated if the same bytes also start
anywhere else. Comparing all windows would move many times the corpus, so windows are
gathered under anchors: a window's anchor is the leftmost of its shorter
strings with the smallest hash. Equal windows have equal anchors at equal offsets.
Neighbouring windows mostly share an anchor and travel as one span.

1. Spans whose anchor occurs nowhere else are dropped. That is most of the text.
2. Spans that occur twice as a whole are repeated with all their windows.
3. The rest, where copies begin, end or differ, are compared window by window
   with one copy of each other span of their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.staging import read_corpus, staged

WINDOW = 400
# Bytes hashed at once; longer texts are cut into overlapping segments.
BYTES_AT_ONCE = 1 << 17
# An anchor with more distinct spans has its windows counted by Spark, not in one task.
SPANS_PER_TASK = 1024
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BYTE_VALUES = np.random.default_rng(400).integers(1, 2**63, 256, dtype=np.uint64)
DOC = ("doc_id", "text_hash")
# Bytes of compared spans that a task hands over at a time.
SPAN_BYTES_AT_ONCE = 4_000_000


def anchor_size(window: int) -> int:
    """Bytes in an anchor: about a third of a window, so that a window offers many."""
    return max(1, window * 8 // 25)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class RollingHash:
    """64-bit hashes of all strings of one length within a buffer."""

    def __init__(self, buffer: bytes):
        self.size = len(buffer)
        room = 1 << max(self.size, 1).bit_length()
        terms = BYTE_VALUES[np.frombuffer(buffer, np.uint8)] * _powers(BASE, room)[: self.size]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self.inverse = _powers(pow(BASE, -1, 2**64), room)

    def at(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        if isinstance(starts, slice):
            starts = np.arange(self.size)[starts]
        value = (self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]
        value ^= value >> np.uint64(33)
        value *= np.uint64(0xFF51AFD7ED558CCD)  # spreads the low bits, as hash finalizers do
        return value ^ (value >> np.uint64(33))


def _least_in_reach(keys: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of every ``reach`` neighbouring keys."""
    blocks = np.concatenate([keys, np.full(-len(keys) % reach, np.iinfo(np.uint64).max, np.uint64)])
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - reach + 1
    return np.minimum(behind[:n], ahead[reach - 1 : reach - 1 + n])


def spans_of(buffer: bytes, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor position and anchor hash of each span.

    ``ends`` are the ends of the segments in ``buffer``, which no window crosses.
    """
    if len(buffer) < window:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    size = anchor_size(window)
    hashes = RollingHash(buffer).at(slice(0, len(buffer) - size + 1), size)
    keys = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_least_in_reach(keys, window - size + 1) & np.uint64(2**32 - 1)).astype(np.int64)
    inside = np.ones(len(anchors), bool)
    for end in ends:
        inside[max(end - window + 1, 0) : end] = False
    windows = np.flatnonzero(inside)
    anchors = anchors[windows]
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return windows[first], np.diff(first, append=len(windows)), anchors[first], hashes[anchors[first]]


def _segments(texts: pa.Array, window: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(row, offset, bytes) of all texts, in lists of about BYTES_AT_ONCE."""
    held, size = [], 0
    for row, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        for offset in range(0, max(len(data) - window + 1, 0), BYTES_AT_ONCE):
            held.append((row, offset, data[offset : offset + BYTES_AT_ONCE + window - 1]))
            size += len(held[-1][2])
            if size >= BYTES_AT_ONCE:
                yield held
                held, size = [], 0
    if held:
        yield held


def _spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segments in _segments(batch["text"], window):
            rows, offsets, parts = zip(*segments)
            buffer, ends = b"".join(parts), np.cumsum([len(p) for p in parts])
            first, windows, anchor, hashes = spans_of(buffer, ends, window)
            segment = np.searchsorted(ends, first, "right")
            begins = np.concatenate([[0], ends[:-1]])
            span_hash = [
                xxhash.xxh3_64_intdigest(buffer[a : a + n + window - 1], seed)
                for a, n, seed in zip(first.tolist(), windows.tolist(), (anchor - first).tolist())
            ]
            row = pa.array(np.array(rows)[segment])
            yield pa.record_batch(
                [
                    *(batch[c].take(row) for c in DOC),
                    pa.array(hashes.view(np.int64)),
                    pa.array(np.array(span_hash, np.uint64).view(np.int64)),
                    pa.array(np.array(offsets)[segment] + first - begins[segment]),
                    pa.array(windows.astype(np.int32)),
                ],
                names=[*DOC, "anchor", "span", "start", "windows"],
            )


def _cut_spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted spans, one row each."""
    names, held = ("anchor", "start", "spread", "bytes"), []

    def handed_over(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, *columns = zip(*held)
        held.clear()
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
        docs = [batch[c].take(pa.array(row)) for c in DOC]
        return pa.record_batch(docs + [pa.array(c, k) for c, k in zip(columns, kinds)], names=[*DOC, *names])

    for batch in batches:
        size = 0
        for row, (text, places) in enumerate(zip(batch["text"], batch["wanted"])):
            data = text.as_py().encode()
            for place in places:
                start, windows = place["start"].as_py(), place["windows"].as_py()
                span = data[start : start + windows + window - 1]
                held.append((row, place["anchor"].as_py(), start, place["spread"].as_py(), span))
                size += len(span)
                if size >= SPAN_BYTES_AT_ONCE:
                    yield handed_over(batch)
                    size = 0
        if held:
            yield handed_over(batch)


def _windows(spans: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position in its span and hash of every window."""
    sizes = np.array([len(s.as_buffer()) for s in spans])
    counts = sizes - window + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    position = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    buffer = b"".join(s.as_py() for s in spans)
    return row, position, RollingHash(buffer).at((np.cumsum(sizes) - sizes)[row] + position, window)


def _window_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), SPANS_PER_TASK):
            part = batch.slice(i, SPANS_PER_TASK)
            row, position, hashes = _windows(part["bytes"], window)
            starts = part["start"].to_numpy()[row] + position
            yield pa.record_batch(
                [*(part[c].take(pa.array(row)) for c in DOC), pa.array(starts), pa.array(hashes.view(np.int64))],
                names=[*DOC, "first", "hash"],
            )


def _repeated_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges of repeated windows; rows come sorted by anchor."""

    def ranges(table: pa.Table) -> pa.RecordBatch:
        row, position, hashes = _windows(table["bytes"].combine_chunks(), window)
        _, index, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        again = counts[index] > 1
        row, start = row[again], table["start"].to_numpy()[row[again]] + position[again]
        new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
        last = start[np.append(new[1:], len(start)) - 1] if len(new) else start
        docs = table.select(DOC).take(pa.array(row[new])).combine_chunks()
        columns = [c.combine_chunks() for c in docs.columns]
        return pa.record_batch([*columns, pa.array(start[new]), pa.array(last + window)], names=[*DOC, "first", "last"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        anchors = held["anchor"].to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        for i in _cuts(anchors[:whole]):
            yield ranges(held.slice(*i))
        held = held.slice(whole)
    if held is not None and len(held):
        yield ranges(held)


def _cuts(anchors: np.ndarray) -> Iterator[tuple[int, int]]:
    """(offset, length) of parts of about SPANS_PER_TASK rows that split no anchor."""
    begin = 0
    while begin < len(anchors):
        end = min(begin + SPANS_PER_TASK, len(anchors))
        end = int(np.searchsorted(anchors, anchors[end - 1], "right"))
        yield begin, end - begin
        begin = end


def _same_doc(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & left["text_hash"].eqNullSafe(right["text_hash"])


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_hash, first, last): byte ranges covered by repeated windows.

    ``docs`` has doc_id, text_hash and text. Ranges may overlap, and together they
    cover exactly the bytes of windows that start anywhere else too.
    """
    doc = f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long"
    spans = staged(
        docs.mapInArrow(partial(_spans, window=window), f"{doc}, anchor long, span long, start long, windows int"), "anchored-spans"
    )
    place = F.struct(*DOC, "start")
    distinct = spans.groupBy("anchor", "span").agg(F.count("*").alias("copies"), F.min(place).alias("holder"))
    anchors = (
        distinct.groupBy("anchor")
        .agg(F.count("*").alias("rivals"), F.sum("copies").alias("places"))
        .where("places > 1")
        .drop("places")
    )
    found = staged(
        spans.join(distinct.join(anchors, "anchor"), ["anchor", "span"]).select(
            *DOC,
            "anchor",
            "start",
            "windows",
            (F.col("copies") > 1).alias("repeated"),
            (F.col("rivals") > SPANS_PER_TASK).alias("spread"),
            # Every span that is not settled, and one copy of those it may match.
            ((F.col("rivals") > 1) & ((F.col("copies") == 1) | F.col("holder").eqNullSafe(place))).alias("compare"),
        ),
        "repeated-anchors",
    )
    wanted = (
        found.where("compare")
        .groupBy(*DOC)
        .agg(F.collect_list(F.struct("anchor", "start", "windows", "spread")).alias("wanted"))
    )
    cut = staged(
        docs.join(wanted, _same_doc(docs, wanted))
        .select(*(docs[c] for c in DOC), "text", "wanted")
        .mapInArrow(partial(_cut_spans, window=window), f"{doc}, anchor long, start long, spread boolean, bytes binary"),
        "compared-spans",
    )
    ranges = f"{doc}, first long, last long"
    together = cut.where("NOT spread").repartition("anchor").sortWithinPartitions("anchor")
    windows = cut.where("spread").mapInArrow(partial(_window_rows, window=window), f"{doc}, first long, hash long")
    again = windows.groupBy("hash").agg(F.count("*").alias("places")).where("places > 1")
    return (
        found.where("repeated")
        .select(*DOC, F.col("start").alias("first"), (F.col("start") + F.col("windows") + window - 1).alias("last"))
        .unionByName(together.mapInArrow(partial(_repeated_windows, window=window), ranges))
        .unionByName(windows.join(again, "hash").select(*DOC, "first", (F.col("first") + window).alias("last")))
    )


def _without_ranges(text: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = []
    for t, places in zip(text, ranges):
        data, kept, done, removed, spans = (t.as_py() or "").encode(), [], 0, 0, 0
        end = -1  # of the removed run so far
        for first, last in sorted((p["first"], p["last"]) for p in places.as_py() or ()):
            if first > end:
                spans += 1
                kept.append(data[done:first])
            removed += max(last - max(first, end), 0)
            done = end = max(end, last)
        kept.append(data[done:])
        left = b"".join(kept)
        rows.append((left, left.decode(errors="ignore"), len(data), removed, spans))
    kinds = (pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64())
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)] or [pa.array([], kind) for kind in kinds]
    return pa.StructArray.from_arrays(columns, ["kept", "text", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that starts anywhere else too.

    Every copy goes, the first one included, whether in the same document or
    another. Passages are judged on the input, so removals do not depend on each
    other. Returns (row, kept, text, n_bytes, n_removed, n_spans): ``row`` is the input
    row with all its columns, ``kept`` the remaining bytes, ``text`` these without
    characters of which only a part is left, and n_spans the number of gaps. A NULL text has no bytes, and texts
    shorter than a window stay. Repeated rows are copies of each other.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_hash"))
    ranges = (
        repeated_ranges(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), window)
        .groupBy(*DOC)
        .agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    )
    same = F.col("row.doc_id").eqNullSafe(ranges["doc_id"]) & (F.col("row_hash") == ranges["text_hash"])
    without = F.arrow_udf(_without_ranges, "kept binary, text string, n_bytes long, n_removed long, n_spans long")
    # So that a caller's filter on the result doesn't run the function a second time.
    without = without.asNondeterministic()
    return (
        rows.join(ranges, same, "left")
        .select("row", without("row.text", "ranges").alias("result"))
        .select("row", "result.*")
    )


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Removed bytes of each text in the documents table, and what stays of it."""
    return drop_repeated_passages(read_corpus(spark, tables, "documents")).select(
        "row.doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
    )
