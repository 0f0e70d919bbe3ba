"""Document quality and toxicity, judged with the record of the site.

A logistic model turns a text's style and wording into evidence. Sites add
what their documents have in common: each source, and each language section within
it, gets a posterior rate that leans on the level above the more the fewer
documents it has. How strongly it leans is estimated from how much the sites
differ, so sites that are all alike change nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.staging import read_corpus, staged

# The model is fitted on at most this many labelled documents.
TRAINING_ROWS = 8000
TARGETS = ("quality", "toxic")
LEVELS = ("source", "lang")
SYMBOLS = re.compile(r"[^\w\s.,;:'’\"()?¿¡-]")
LETTERS = re.compile(r"[^\W\d_]+")
# Word beginnings count as terms too, since related words share them.
STEM_LETTERS = (4, 5, 6, 7)
# A term marks toxic text if documents with it are this many times likelier
# to be toxic, and enough toxic documents hold it: a number and a share of them.
LEAST_ODDS, LEAST_DOCUMENTS, LEAST_SHARE = 4.0, 4, 0.012
MOST_TERMS = 20_000


def _terms(word: str) -> set[str]:
    word = word.lower()
    return {word + "$", *(word[:n] for n in STEM_LETTERS if len(word) >= n)}


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per term, all and toxic ones, summed within the task."""
    every, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            terms = set().union(*map(_terms, set(LETTERS.findall(text.as_py() or ""))))
            every.update(terms)
            if label.as_py():
                toxic.update(terms)
    kept = list(every)  # other tasks may have seen toxic documents with any of them
    yield pa.record_batch(
        [pa.array(kept, pa.string()), *(pa.array([c[t] for t in kept], pa.int64()) for c in (toxic, every))],
        names=["term", "toxic", "documents"],
    )


def toxic_terms(labelled: DataFrame) -> dict[str, float]:
    """Log odds of the terms that set toxic documents apart, at most MOST_TERMS."""
    rows = labelled.agg(F.count("*"), F.sum("toxic")).first()
    every, toxic = rows[0] or 0, rows[1] or 0
    counts = (
        labelled.select("text", "toxic")
        .coalesce(4)  # a bounded sample; few tasks see most of each term's documents
        .mapInArrow(_term_counts, "term string, toxic long, documents long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    )
    clean = F.greatest(F.col("documents") - F.col("toxic"), F.lit(0))
    odds = (F.col("toxic") + 0.5) / (toxic + 1) * (every - toxic + 1) / (clean + 0.5)
    found = (
        counts.where((F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * toxic)) & (odds >= LEAST_ODDS))
        .orderBy(F.desc("toxic"), "term")
        .limit(MOST_TERMS)
        .select("term", F.log(odds))
    )
    return {r[0]: r[1] for r in found.collect()}


class _WordWeights(dict):
    """Weight of each word: that of its strongest term."""

    def __init__(self, terms: dict[str, float]):
        self.terms = terms

    def __missing__(self, word: str) -> float:
        if len(self) >= 150_000:
            self.clear()
        self[word] = weight = max((self.terms.get(t, 0.0) for t in _terms(word)), default=0.0)
        return weight


@lru_cache(maxsize=1)
def _word_weights(terms: tuple) -> _WordWeights:
    return _WordWeights(dict(terms))


def features(text: str, weights: dict[str, float]) -> list[float]:
    """Style and wording of a whole text."""
    words = text.split()
    n = len(words) or 1
    hits = [w for w in map(weights.__getitem__, LETTERS.findall(text)) if w]
    strong = sum(w > 3.5 for w in hits)
    symbols = len(SYMBOLS.findall(text)) / (len(text) or 1)
    return [
        math.log(n),
        sum(map(str.isupper, words)) / n,
        min(symbols, 0.1) * 10,
        min(symbols, 0.01) * 100,
        len(set(words)) / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        len(text) / n / 10 if len(text) < 30 * n else 3.0,
        math.log1p(strong),
        min(strong, 3),
        math.log1p(len(hits)),
        min(len(hits), 4),
        min(len(hits) * 100 / n, 5),
    ]


def _features(batches: Iterator[pa.RecordBatch], terms: tuple) -> Iterator[pa.RecordBatch]:
    weights = _word_weights(terms)
    for batch in batches:
        rows = [features(t.as_py() or "", weights) for t in batch["text"]]
        keep = [i for i, name in enumerate(batch.schema.names) if name != "text"]
        yield pa.record_batch(
            [*(batch.column(i) for i in keep), pa.array(rows, pa.list_(pa.float64()))],
            names=[*(batch.schema.names[i] for i in keep), "features"],
        )
    weights.clear()  # the process may do other work next


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Intercept and weights of a logistic regression, by Newton's method."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    w, penalty = np.zeros(z.shape[1]), ridge * np.eye(z.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z.T * (p * (1 - p))) @ z + penalty, z.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return [float(w[0] - (w[1:] * mean / scale).sum()), *map(float, w[1:] / scale)]


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def site_log_odds(scored: DataFrame, target: str) -> DataFrame:
    """Shift in log odds of every (source, lang) against the whole corpus.

    A group's posterior rate is (sum of its documents' probabilities + m * rate
    above) / (documents + m). The strength m follows from the groups' spread:
    variance within documents over the variance between groups.
    """
    sections = scored.groupBy(*LEVELS).agg(F.count("*").alias("n"), F.sum(target).alias("total"))
    sources = sections.groupBy("source").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    whole = sources.agg(F.sum("n"), F.sum("total")).first()
    rate = whole[1] / whole[0] if whole[0] else 0.5
    within = max(rate * (1 - rate), 1e-9)

    def strength(groups: DataFrame, above: Column) -> float:
        """By the method of moments; infinitely strong if chance explains the spread."""
        spread = F.sum(F.col("n") * (F.col("total") / F.col("n") - above) ** 2)
        got = groups.agg(spread, F.count("*"), F.sum("n")).first()
        between = ((got[0] or 0) - (got[1] or 0) * within) / (got[2] or 1)
        return min(within / between, 1e9) if between > 0 else 1e9

    m = strength(sources, F.lit(rate))
    above = sources.select(
        F.col("source").alias("of"), ((F.col("total") + m * rate) / (F.col("n") + m)).alias("above")
    )
    joined = sections.join(above, F.col("source").eqNullSafe(F.col("of")))
    m = strength(joined, F.col("above"))
    posterior = (F.col("total") + m * F.col("above")) / (F.col("n") + m)
    return joined.select(*LEVELS, (_log_odds(posterior) - _log_odds(F.lit(rate))).alias(f"{target}_shift"))


def score_documents(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, text_hash, quality, toxic, keep) for every row of ``docs``.

    ``quality`` and ``toxic`` are probabilities; ``keep`` holds where quality is at
    least a half and toxicity below it. ``labels`` has doc_id, quality and toxic as
    0 or 1. Labels that are NULL are left out, and without labels of both kinds
    a target's evidence is the neutral prior of its only kind. A NULL text counts as
    empty. A missing source or language is a site of its own. Other columns are
    ignored.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
    sample = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    labelled = staged(docs.select("doc_id", "text").join(sample.select("doc_id", *TARGETS), "doc_id"), "labelled")
    terms = tuple(sorted(toxic_terms(labelled).items()))
    kinds = dict(docs.dtypes)
    training = labelled.mapInArrow(
        partial(_features, terms=terms),
        f"doc_id {kinds['doc_id']}, {', '.join(f'{t} {dict(labels.dtypes)[t]}' for t in TARGETS)}, features array<double>",
    ).select("features", *TARGETS).toPandas()

    scored = docs.select("doc_id", *LEVELS, F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        partial(_features, terms=terms),
        f"doc_id {kinds['doc_id']}, source {kinds['source']}, lang {kinds['lang']}, text_hash long, features array<double>",
    )
    for target in TARGETS:
        if training[target].nunique() == 2:
            first, *weights = fit_logistic(np.stack(training["features"]), training[target].to_numpy(float))
        else:  # nothing to tell apart
            first, weights = (4.0 if target == "quality" else -4.0), []
        terms_of_sum = (F.element_at("features", i + 1) * w for i, w in enumerate(weights))
        scored = scored.withColumn(target, _probability(sum(terms_of_sum, F.lit(first))))
    scored = staged(scored.drop("features"), "document-evidence")

    result = scored
    for target in TARGETS:
        shift = site_log_odds(scored, target).withColumnsRenamed({"source": "s", "lang": "l"})
        here = result["source"].eqNullSafe(shift["s"]) & result["lang"].eqNullSafe(shift["l"])
        result = (
            result.join(shift, here)
            .withColumn(target, _probability(_log_odds(F.col(target)) + F.col(f"{target}_shift")))
            .drop("s", "l", f"{target}_shift")
        )
    keep = (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)
    return result.select("doc_id", "text_hash", *TARGETS, keep.alias("keep"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents worth keeping, with all their columns and repeated rows."""
    rejected = score_documents(docs, labels).where("NOT keep").select(
        F.col("doc_id").alias("rejected_id"), F.col("text_hash").alias("rejected_hash")
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("rejected_id")) & (F.col("hash") == F.col("rejected_hash"))
    return rows.join(rejected, same, "left_anti").select("row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality and toxicity of the documents table."""
    docs, labels = (read_corpus(spark, tables, name) for name in ("documents", "labels"))
    return score_documents(docs, labels).drop("text_hash")
