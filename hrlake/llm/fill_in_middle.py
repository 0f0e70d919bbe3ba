"""Fill-in-the-middle training texts: cut a text in three and move its middle to the end.

A text is cut between units, each a word with the white space before it. Its units form an
indexable skip list: every link of an express lane carries how many units and how
many code points it passes. A cut is found by its unit rank, going down the lanes
and adding up both widths, so the place of the cut in the text comes out exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.staging import read_corpus, text_slices

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Links of a lane that one link of the lane above passes.
SPAN = 16
# Characters that a task hands over at a time.
CHARS_AT_ONCE = 4_000_000


class UnitLanes:
    """Skip list over the units of one text, given each unit's code points."""

    def __init__(self, widths: list[int]):
        chars = np.array(widths, dtype=np.int64)
        self.lanes = [(np.ones_like(chars), chars)]
        while len(self.lanes[-1][0]) > SPAN:
            starts = np.arange(0, len(self.lanes[-1][0]), SPAN)
            self.lanes.append(tuple(np.add.reduceat(lane, starts) for lane in self.lanes[-1]))

    def chars_before(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        units = chars = link = 0
        for unit_widths, char_widths in reversed(self.lanes):
            link *= SPAN
            while link < len(unit_widths) and units + unit_widths[link] <= rank:
                units += int(unit_widths[link])
                chars += int(char_widths[link])
                link += 1
        return chars


def rearranged(
    text: str, doc_id: int | None, seed: int, percent: int, suffix_first_percent: int
) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, code points of prefix and of middle, output) of one text."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(units), "plain", None, None, text
    lanes = UnitLanes([len(u) for u in units])
    start, end = (lanes.chars_before(r) for r in sorted((one % (len(units) + 1), two % (len(units) + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return len(units), form, len(prefix), len(middle), output


def _rearranged(
    batches: Iterator[pa.RecordBatch], seed: int, percent: int, suffix_first_percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in text_slices([t or "" for t in batch["text"].to_pylist()], CHARS_AT_ONCE):
            ids = batch["doc_id"].slice(done, len(texts))
            done += len(texts)
            rows = [
                rearranged(t, i, seed, percent, suffix_first_percent) for t, i in zip(texts, ids.to_pylist())
            ]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.record_batch(
                [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64())]
                + [pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80
) -> DataFrame:
    """One training text per row of ``docs``: (doc_id, n, form, prefix_chars, middle_chars, output).

    ``percent`` of the texts are cut at two places, both drawn from ``seed`` and doc_id, so
    a repeated run or a lost task gives the same output. Of these,
    ``suffix_first_percent`` have form "spm" (suffix, prefix, middle), the others "psm".
    The rest stay as they are, with form "plain" and no cuts; so do empty texts, NULL
    texts (read as empty) and texts that hold one of the three marks. n is the number of
    units. Rows without doc_id share one draw, repeated rows give repeated output, and
    other columns of ``docs`` are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        partial(_rearranged, seed=seed, percent=percent, suffix_first_percent=suffix_first_percent),
        f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def restored(form: Column, output: Column) -> Column:
    """The original text, from a training text and its form.

    No mark occurs in the three parts, so each one ends at the next mark.
    """

    def between(mark: str, following: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(mark), F.lit(2)), F.lit(following), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def documents_with_moved_middles(spark: SparkSession, tables: str) -> DataFrame:
    """Fill-in-the-middle forms of the documents table, with digests in place of the texts."""
    rows = fill_in_middle(read_corpus(spark, tables, "documents"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
