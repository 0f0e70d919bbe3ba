"""Removing lines that an earlier document already holds.

The lines seen so far live in sorted runs, as in a log-structured merge tree:
each batch of documents anti-joins its line keys with the runs and adds the new
ones as another run. When a level is full, its runs are merged into one
run of the next level. Runs are tables bucketed and sorted by key, so the
joins read them in order without moving them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.staging import read_corpus, staged
from hrlake.session import job_folder

# Shorter lines are never removed.
LEAST_CHARS = 10


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """Digest under which lines count as equal; None for a short line."""
    key = line.strip().lower()
    if len(key) < 4 * least_chars and len(key.decode()) < least_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _line_keys(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    """The distinct line keys of each document."""
    for batch in batches:
        keys = [
            list({line_key(x, least_chars) for x in (t.as_py() or "").encode().split(b"\n")} - {None})
            for t in batch["text"]
        ]
        yield pa.record_batch([batch["doc_id"], pa.array(keys, pa.list_(pa.binary()))], names=["doc_id", "keys"])


class LineRuns:
    """Keys of the lines seen so far, each with the document that owns it."""

    def __init__(self, spark: SparkSession, folder: str, runs_per_level: int = 3):
        self.spark, self.folder, self.runs_per_level = spark, folder, runs_per_level
        self.levels: defaultdict[int, list[str]] = defaultdict(list)

    def _write(self, level: int, rows: DataFrame) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (
            rows.repartition(buckets, "key")
            .write.bucketBy(buckets, "key")
            .sortBy("key")
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        self.levels[level].append(name)

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for runs in self.levels.values() for name in runs]

    def add(self, owners: DataFrame) -> None:
        """Add (key, owner) rows whose keys no run holds yet."""
        self._write(0, reduce(lambda rows, run: rows.join(run, "key", "left_anti"), self.tables(), owners))
        level = 0
        while len(self.levels[level]) >= self.runs_per_level:
            full = self.levels.pop(level)
            self._write(level + 1, reduce(DataFrame.unionByName, map(self.spark.table, full)))
            for name in full:
                self._forget(name)
            level += 1

    def _forget(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE {name}")  # external: its files stay

    def close(self) -> None:
        """Take the runs' names out of the catalog."""
        for runs in self.levels.values():
            for name in runs:
                self._forget(name)
        self.levels.clear()


def _without_lines(text: pa.Array, repeated: pa.Array, least_chars: pa.Array) -> pa.Array:
    rows = []
    for t, drop, least in zip(text, repeated, least_chars):
        lines = (t.as_py() or "").encode().split(b"\n")
        drop = set(drop.as_py() or ())
        kept = [x for x in lines if line_key(x, least.as_py()) not in drop] if drop else lines
        rows.append({"text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
    kind = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])
    return pa.array(rows, kind)


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, batches: int = 4) -> DataFrame:
    """Drop every line that a document with a smaller doc_id also holds.

    Lines are equal when they match after ASCII white space is stripped at both ends
    and A-Z is lower-cased; keys under ``least_chars`` characters always stay, and
    so do repeats within the owning document. Returns (row, text, n_lines, n_dropped):
    ``row`` is the input row with all its columns, n_lines counts the lines
    before dropping. A NULL text is one empty line. Rows that share a doc_id count
    as one document. Those without doc_id form one that comes last. Documents
    enter in ``batches`` ranges of doc_id; their number does not change the result.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)["doc_id"]
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares)).first()[0] if shares else None
    place = F.lit(0) if not cuts else sum((F.col("doc_id") > c).cast("int") for c in sorted(set(cuts)))
    # Stored by batch, so that each batch reads only its own keys.
    lines = staged(
        docs.select("doc_id", "text")
        .mapInArrow(partial(_line_keys, least_chars=least_chars), f"doc_id {kind}, keys array<binary>")
        .select("doc_id", F.explode("keys").alias("key"), F.coalesce(place, F.lit(batches)).alias("batch")),
        "line-keys",
        ("batch",),
    )
    runs = LineRuns(spark, job_folder(spark, "line-runs", fresh=True))
    for batch in range(batches + 1):
        runs.add(lines.where(F.col("batch") == batch).groupBy("key").agg(F.min("doc_id").alias("owner")))

    owners = reduce(DataFrame.unionByName, runs.tables())
    owned = (lines["key"] == owners["key"]) & lines["doc_id"].eqNullSafe(owners["owner"])
    repeated = staged(
        lines.join(owners, owned, "left_anti")
        .groupBy(F.col("doc_id").alias("in_doc"))
        .agg(F.collect_set("key").alias("repeated")),
        "repeated-lines",
    )
    runs.close()
    rows = docs.select(F.struct("*").alias("row"))
    without_lines = F.arrow_udf(_without_lines, "text string, n_lines long, n_dropped long")
    kept = without_lines("row.text", "repeated", F.lit(least_chars))
    return (
        rows.join(repeated, F.col("row.doc_id").eqNullSafe(F.col("in_doc")), "left")
        .select("row", kept.alias("kept"))
        .select("row", "kept.*")
    )


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and a digest of what stays of each text in the documents table."""
    return drop_repeated_lines(read_corpus(spark, tables, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
