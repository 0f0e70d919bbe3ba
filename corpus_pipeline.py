"""From raw documents to packed training sequences.

Every stage takes the documents its predecessor kept and returns documents with the
same columns, except for the last one, which returns packed pieces. NULL and empty texts,
NULL ids, repeated rows and further columns are allowed, and an empty table gives an empty
one. What each stage does with them is said at its operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.line_dedup import drop_repeated_lines
from hrlake.llm.packing import pack_documents
from hrlake.llm.quality import keep_good_documents
from hrlake.llm.repeated_passages import drop_repeated_passages
from hrlake.llm.simhash import drop_near_duplicates
from hrlake.llm.spaced_encoder import read_tokenizer
from hrlake.llm.staging import read_corpus, staged

# Some forty words, so that a repeated paragraph counts and a common phrase doesn't.
PASSAGE_BYTES = 200


def _with_text(result: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The rows that ``result`` carries, with a new text and its length."""
    result = result.withColumn("new_text", text)
    new = {"text": F.col("new_text"), "n_chars": F.char_length("new_text").cast("long")}
    return result.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents judged poor or toxic."""
    return keep_good_documents(docs, read_corpus(spark, tables, "labels"))


def first_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep lines that several documents share in the first of them only."""
    return _with_text(drop_repeated_lines(docs), F.col("text"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove passages of PASSAGE_BYTES that occur more than once, and texts made up of them."""
    something_left = (F.col("n_removed") == 0) | (F.trim("text") != "")
    return _with_text(drop_repeated_passages(docs, PASSAGE_BYTES).where(something_left), F.col("text"), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", first_lines),
    ("near-duplicate documents", distinct_documents),
    ("repeated passages", unrepeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each returns."""
    docs = read_corpus(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), f"pipeline-{name.replace(' ', '-')}")
    return docs
