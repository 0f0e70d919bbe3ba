"""Token counts of documents, remembered by content.

The cache is a Parquet table (tokenizer, digest, n_tokens) keyed by SHA-256
digests of the tokenizer file and of the text. A count joins it, encodes each
text it lacks once, however often that text occurs, and appends the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.spaced_encoder import ID_BYTES, read_tokenizer, spaced_encoder
from hrlake.llm.staging import read_corpus
from hrlake.session import job_folder

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def _counted(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    encoder = spaced_encoder(tokenizer_json)
    for batch in batches:
        counts = pa.array([len(ids) // ID_BYTES for ids in encoder.encode(t.as_py() for t in batch["text"])], pa.int64())
        yield pa.record_batch([batch["digest"], counts], names=["digest", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_json: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``, repeats included.

    ``cache`` is the folder of the cache table, made when missing. A NULL text
    counts as empty and has 0 tokens. Special tokens named inside a text are
    recognized as the tokenizer does by default, and none is added. Other columns of
    ``docs`` are ignored. Runs that count the same text at the same time may
    store it twice, which does no harm.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").partitionBy("tokenizer").parquet(cache)
    known = lambda: (  # read anew after the append
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache)
        .where(F.col("tokenizer") == version)
        .groupBy("digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    # Copies meet map-side first, so a text held by many rows moves once per task.
    missing = texts.dropDuplicates(["digest"]).join(known(), "digest", "left_anti")
    (
        missing.mapInArrow(partial(_counted, tokenizer_json=tokenizer_json), "digest binary, n_tokens long")
        .withColumn("tokenizer", F.lit(version))
        .write.mode("append")
        .partitionBy("tokenizer")
        .parquet(cache)
    )
    rows = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return rows.join(known(), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession,
    tables: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 512,
    cache: str | None = None,
) -> DataFrame:
    """Token counts of the documents table, marking texts over ``limit`` tokens.

    Without a ``cache`` folder to carry over from earlier runs, a new one is used.
    """
    counts = count_tokens(
        read_corpus(spark, tables, "documents"),
        read_tokenizer(tokenizer),
        cache or job_folder(spark, "token-counts", fresh=True),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
