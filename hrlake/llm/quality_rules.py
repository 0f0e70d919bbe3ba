"""Quality rules whose limits follow the texts of each language and source.

Measures such as symbols per word mean different things in different languages and
sources, so no fixed limit suits them all. Each measure's distribution is kept as a
quantile sketch: counts of documents by logarithmic bucket. Sketches add up, so those of
single tasks merge into one per language and source, those into one per language, and
those into one for all. Limits are set from the quartiles, and every
document is joined with those of its own language and source.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrlake.llm.byte_runs import byte_class, byte_runs, joined_bytes, numbered, parts
from hrlake.llm.staging import read_corpus, staged

WORD = ~byte_class(b" \t\n\v\f\r")
LINE = ~byte_class(b"\n")
SYMBOL = byte_class(b"#*$%&|<>")
CHARACTER = ~byte_class(range(0x80, 0xC0))  # every first byte of a code point
WINDOW_WORDS = 8  # a power of two
# Bytes of text measured at once, unless a single text is longer.
BYTES_AT_ONCE = 4_000_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Rule(NamedTuple):
    """Limits for one measure, a column over the counts of a document.

    A document passes from q1 - reach * spread to q3 + reach * spread, where spread is
    q3 - q1 but at least ``least_spread``: where nearly all documents have the same value,
    small differences should not count.
    """

    name: str
    measure: Column | str
    least_spread: float


RULES = (
    Rule("word_length", "word_chars / n_words", 0.5),
    Rule("symbols", "n_symbols / n_words", 0.02),
    Rule("repeated_lines", "n_dup_lines / n_words", 0.02),
    Rule("repeated_words", "n_repeat_words / n_words", 0.1),
)
REACH = 3.0
# Buckets grow by 2 % each, so a quantile is off by at most that much.
GROWTH = 1.02
# Fewer documents than this say too little about their own quartiles.
ENOUGH_DOCUMENTS = 100


def _per_text(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    total = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_words(words: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the words in windows that occur there at least twice.

    Windows are numbered by doubling: a window of two words by its words' numbers, one of
    four by the numbers of its halves, and so on, so equal numbers mean equal words.
    """
    width = 1
    while width < WINDOW_WORDS and len(words) > width:
        words = pd.factorize(words[:-width] * (words.max() + 1) + words[width:])[0]
        width *= 2
    starts = np.flatnonzero(text[: len(words)] == text[WINDOW_WORDS - 1 :]) if width == WINDOW_WORDS else []
    if not len(starts):
        return np.zeros(n_texts, np.int64)
    window = pd.factorize(words[starts] * n_texts + text[starts])[0]
    again = starts[np.bincount(window)[window] > 1]
    edges = np.bincount(again, minlength=len(text) + 1) - np.bincount(again + WINDOW_WORDS, minlength=len(text) + 1)
    return np.bincount(text[np.cumsum(edges)[:-1] > 0], minlength=n_texts)


def measured(texts: pa.Array) -> list[np.ndarray]:
    """The COUNTS of each text."""
    data, offsets = joined_bytes(texts)
    n = len(texts)
    words, lines = byte_runs(data, offsets, WORD), byte_runs(data, offsets, LINE)
    with_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_text = lines.text[with_word]
    same_line = numbered(lines.values)[with_word] * n + line_text
    n_lines = np.bincount(line_text, minlength=n)
    return [
        np.bincount(words.text, minlength=n),
        _per_text(WORD[data] & CHARACTER[data], offsets),
        _per_text(SYMBOL[data], offsets),
        n_lines - np.bincount(pd.unique(same_line) % n, minlength=n),
        _repeated_words(numbered(words.values), words.text, n),
    ]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].fill_null("")
        for part in parts(texts, BYTES_AT_ONCE):
            counts = [pa.array(c, pa.int64()) for c in measured(texts[part])]
            ids = [batch[c][part] for c in ("doc_id", "lang", "source")]
            yield pa.record_batch(ids + counts, names=["doc_id", "lang", "source", *COUNTS])


def text_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) and the COUNTS of every row of ``docs``."""
    kinds = dict(docs.dtypes)
    schema = ", ".join(
        [f"{c} {kinds[c]}" for c in ("doc_id", "lang", "source")] + [f"{c} long" for c in COUNTS]
    )
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(_measured, schema)


def _bucket(value: Column) -> Column:
    """Bucket of a measure; everything up to 0.001 shares one."""
    return F.ceil(F.log(F.greatest(value, F.lit(0.001))) / log(GROWTH)).cast("int")


def _bucket_value(bucket: Column) -> Column:
    value = F.pow(F.lit(GROWTH), bucket)
    return F.when(value > 0.00102, value).otherwise(0.0)


def quantile_sketches(measures: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(lang, source, rule, bucket, n): documents with words by bucket of each measure."""
    buckets = F.array(
        *(F.struct(F.lit(r.name).alias("rule"), _bucket(F.expr(r.measure)).alias("bucket")) for r in rules)
    )
    return (
        measures.where("n_words > 0")
        .select("lang", "source", F.inline(buckets))
        .groupBy("lang", "source", "rule", "bucket")
        .agg(F.count("*").alias("n"))
    )


def _at_every_level(groups: DataFrame) -> DataFrame:
    """Each row once for its language and source, its language, and all documents."""
    key = lambda level, lang, source: F.struct(F.lit(level).alias("level"), lang.alias("of_lang"), source.alias("of_source"))
    lang, source, anything = F.col("lang"), F.col("source"), F.lit(None).cast("string")
    levels = F.array(key(0, lang, source), key(1, lang, anything), key(2, anything, anything))
    return groups.select("*", F.inline(levels))


def adaptive_limits(sketches: DataFrame, rules: tuple[Rule, ...] = RULES, reach: float = REACH) -> DataFrame:
    """(lang, source, limits): lowest and highest passing value by rule name.

    A language and source with fewer than ENOUGH_DOCUMENTS documents takes the limits of
    its language, and a language with fewer those of all documents.
    """
    key = ["level", "of_lang", "of_source"]
    merged = _at_every_level(sketches).groupBy(*key, "rule", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*key, "rule")
    share = merged.withColumn("upto", F.sum("n").over(group.orderBy("bucket"))).withColumn("all", F.sum("n").over(group))
    first_bucket = lambda part: F.min(F.when(F.col("upto") >= F.col("all") * part, F.col("bucket")))
    quartiles = share.groupBy(*key, "rule").agg(
        F.max("all").alias("all"),
        _bucket_value(first_bucket(0.25)).alias("q1"),
        _bucket_value(first_bucket(0.75)).alias("q3"),
    )
    spread = F.create_map(*(F.lit(x) for r in rules for x in (r.name, r.least_spread)))
    room = reach * F.greatest(F.col("q3") - F.col("q1"), spread[F.col("rule")])
    limits = F.struct((F.col("q1") - room).alias("least"), (F.col("q3") + room).alias("most"))
    found = (
        quartiles.groupBy(*key)
        .agg(
            F.max("all").alias("all"),
            F.map_from_entries(F.collect_list(F.struct("rule", limits))).alias("limits"),
        )
        .where((F.col("all") >= ENOUGH_DOCUMENTS) | (F.col("level") == 2))
    )
    groups = _at_every_level(sketches.select("lang", "source").distinct())
    same = reduce(Column.__and__, (groups[k].eqNullSafe(found[k]) for k in key))
    return (
        groups.join(found, same)
        .groupBy("lang", "source")
        .agg(F.min_by("limits", groups["level"]).alias("limits"))
    )


def judge_by_rules(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    reach: float = REACH,
    least_words: int = 20,
    most_repeated_percent: int = 30,
) -> DataFrame:
    """Verdict on every row of ``docs``: doc_id, the COUNTS, base_failed, failed_rules, kept.

    Words are runs without ASCII white space. n_dup_lines counts the lines with a word that
    equal an earlier line, and n_repeat_words the words in windows of eight that the text
    holds twice. Texts of fewer than ``least_words`` words, or with over
    ``most_repeated_percent`` of them in such windows, fail at once. The others are kept if
    every measure lies within the limits of their language and source; failed_rules
    names those that don't. NULL, empty and blank texts have no words. NULL is a
    language and a source like any other. Repeated rows count and are judged each.
    Other columns of ``docs`` are ignored.
    """
    measures = staged(text_measures(docs), "text-measures")
    limits = staged(adaptive_limits(quantile_sketches(measures, rules), rules, reach), "quality-limits")
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))

    def outside(rule: Rule) -> Column:
        value, limit = F.expr(rule.measure), F.col("limits")[rule.name]
        return F.when((value < limit["least"]) | (value > limit["most"]), F.lit(rule.name))

    base_failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    )
    return (
        measures.join(limits, same, "left")
        .select(
            "doc_id", *COUNTS, base_failed.alias("base_failed"),
            F.array_compact(F.array(*(F.when(F.col("n_words") > 0, outside(r)) for r in rules))).alias("failed_rules"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every row of the documents table."""
    return judge_by_rules(read_corpus(spark, tables, "documents"))
