"""Words, lines and terms of many texts at once, found in their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Runs(NamedTuple):
    """Maximal runs of wanted bytes, in text order."""

    values: pa.Array  # binary
    text: np.ndarray  # position of the text that each run lies in
    start: np.ndarray  # byte positions in the texts joined together
    end: np.ndarray


def byte_class(wanted: bytes | range) -> np.ndarray:
    """Table that says of each byte whether it is wanted."""
    table = np.zeros(256, dtype=bool)
    table[list(wanted)] = True
    return table


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes joined together, and where each text starts, with the end of all."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def byte_runs(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> Runs:
    """Runs of bytes of a class; no run goes beyond its text."""
    kept = wanted[data]
    first = kept.copy()
    first[1:] &= ~kept[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    first[starts] = kept[starts]
    start = np.flatnonzero(first)
    ends = np.append(np.cumsum(kept, dtype=np.int32)[start] - 1, np.count_nonzero(kept)).astype(np.int32)
    values = pa.Array.from_buffers(
        pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data[kept])]
    )
    return Runs(values, np.searchsorted(offsets, start, "right") - 1, start, start + np.diff(ends))


def numbered(values: pa.Array) -> np.ndarray:
    """Equal values get equal numbers, from 0 without gaps."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def parts(texts: pa.Array, size: int) -> Iterator[slice]:
    """Slices that hold all texts, of about ``size`` bytes each unless one text is longer."""
    part = joined_bytes(texts)[1][:-1] // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)
