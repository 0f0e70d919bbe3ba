"""Byte-level BPE encoding and decoding as joins over token positions.

Each task keeps a small DuckDB database with the vocabulary and its merge
table. A recursive query joins the neighbouring tokens of each word with the
merge table and contracts the word's leftmost pair of lowest rank, until no pair
of any word merges. Words repeat, so a process encodes each distinct one once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.staging import read_corpus, text_slices

# How texts are split into words before merging; published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters whose words are looked up together, and words a process remembers.
CHARS_AT_ONCE = 4_000_000
REMEMBERED = 300_000
# A recursive query keeps the rows of all its rounds, so long words take several queries.
ROUNDS_AT_ONCE = 64

MERGE_WORDS = f"""
WITH RECURSIVE state AS (
    SELECT word, pos, token, 0 AS round FROM tokens
    UNION ALL (
        WITH pairs AS (
            SELECT *, lead(token) OVER following AS follower, lead(pos) OVER following AS next
            FROM state WHERE round < {ROUNDS_AT_ONCE}
            WINDOW following AS (PARTITION BY word ORDER BY pos)
        ), ranked AS (
            SELECT word, pos, next, merged, merged::BIGINT * 4294967296 + pos AS priority
            FROM pairs JOIN merges ON first = token AND second = follower
        ), chosen AS (
            SELECT word AS of, arg_min(pos, priority) AS kept, arg_min(next, priority) AS taken, min(merged) AS merged
            FROM ranked GROUP BY word
        )
        SELECT word, pos, CASE WHEN pos = kept THEN merged ELSE token END, round + 1
        FROM state JOIN chosen ON word = of
        WHERE pos <> taken
    )
)
SELECT word, pos, token, round FROM state
QUALIFY round = max(round) OVER (PARTITION BY word)
ORDER BY word, pos
"""

DECODE_WORDS = """
SELECT string_agg(hex(piece), '' ORDER BY pos) AS decoded
FROM ids JOIN vocabulary USING (token) GROUP BY word ORDER BY word
"""


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """Contents of a rank file; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class BytePairs:
    """Encodes and decodes words with one vocabulary."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        merges = [
            (ranks[t[:i]], ranks[t[i:]], r)
            for t, r in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._table("merges", first=first, second=second, merged=merged)
        self._table(
            "vocabulary", token=pa.array(ranks.values(), pa.int32()), piece=pa.array(ranks.keys(), pa.binary())
        )

    def _table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, pos, token) of all words, in order."""
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        pos = (np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        token = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int32)
        is_whole = whole[word] >= 0  # a word in the vocabulary is one token
        done = [(np.flatnonzero(whole >= 0).astype(np.int32), np.zeros((whole >= 0).sum(), np.int32), whole[whole >= 0])]
        word, pos, token = word[~is_whole], pos[~is_whole], token[~is_whole]
        while len(word):
            self._table("tokens", word=word, pos=pos, token=token)
            rows = self.db.execute(MERGE_WORDS).fetchnumpy()
            word, pos, token = (np.asarray(rows[c]) for c in ("word", "pos", "token"))
            stopped = np.asarray(rows["round"]) == ROUNDS_AT_ONCE
            done.append((word[~stopped], pos[~stopped], token[~stopped]))
            word, pos, token = word[stopped], pos[stopped], token[stopped]
        word, pos, token = map(np.concatenate, zip(*done))
        order = np.lexsort((pos, word))
        return word[order], pos[order], token[order]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words, and the bytes those ids decode to."""
        if not words:
            return
        word, pos, token = self._merged([w.encode() for w in words])
        self._table("ids", word=word, pos=pos, token=token)
        decoded = self.db.execute(DECODE_WORDS).fetchall()
        ids, ends = token.astype("<u4").tobytes(), np.searchsorted(word, np.arange(len(words) + 1)) * 4
        for w, a, b, (text,) in zip(words, ends, ends[1:], decoded):
            self.known[w] = ids[a:b], bytes.fromhex(text)

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids (little-endian unsigned 32-bit) of each text and their decoded bytes."""
        split = [self.split.findall(t) for t in texts]
        distinct = set(chain.from_iterable(split))
        new = list(distinct - self.known.keys())
        self.learn(new)
        for words in split:
            parts = [self.known[w] for w in words]
            yield b"".join([ids for ids, _ in parts]), b"".join([text for _, text in parts])
        if len(self.known) > REMEMBERED:  # the frequent words came first and stay
            for word in new:
                del self.known[word]


@lru_cache(maxsize=1)
def byte_pairs(rank_file: bytes) -> BytePairs:
    """The process's vocabulary, which keeps its words from task to task."""
    return BytePairs(rank_file)


def _encoded(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary = byte_pairs(rank_file)
    for batch in batches:
        done = 0
        for texts in text_slices([t.as_py() or "" for t in batch["text"]], CHARS_AT_ONCE):
            ids, decoded = zip(*vocabulary.encode(texts))
            yield pa.record_batch(
                [batch["doc_id"].slice(done, len(texts)), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                names=["doc_id", "ids", "decoded"],
            )
            done += len(texts)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs``, repeats included.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``decoded`` the UTF-8
    bytes they stand for. Special tokens are treated as ordinary text, and a
    NULL text as an empty one without ids. Other columns are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encoded, rank_file=rank_file), f"doc_id {kind}, ids binary, decoded binary"
    )


def document_byte_pairs(
    spark: SparkSession, tables: str, ranks: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Token count and digests of ids and decoded bytes for the documents table."""
    return encode_documents(read_corpus(spark, tables, "documents"), read_ranks(ranks)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
