"""Token ids of whole texts, encoding each distinct word once per process.

Byte-level and word-level BPE tokenizers always start anew at a space or line feed
that a non-space follows, and again where an ASCII character ends the letters
behind it. So a text's ids are those of its pieces between such places,
one after another, and repeated pieces need no second encoding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hrlake.llm.staging import text_slices

ID_BYTES = 4

# Kinds of UTF-8 bytes. What they leave out makes some pieces longer and does no harm.
BYTES = np.arange(256)
GAP = np.isin(BYTES, [10, 32])
# Special tokens begin with <, and white space before them is the end of a text.
VISIBLE = (BYTES > 32) & (BYTES < 127) & (BYTES != ord("<")) | (BYTES >= 0xC3) & ~np.isin(BYTES, [0xE1, 0xE2, 0xE3])
ASCII_LETTER = (BYTES | 32 >= ord("a")) & (BYTES | 32 <= ord("z"))
# Latin and Cyrillic letters. Of the characters among them, two are signs and one gets a sign in lower case.
LETTER = ASCII_LETTER | (BYTES >= 0x80) & (BYTES < 0xC0) | (BYTES >= 0xC3) & (BYTES < 0xCA) | np.isin(BYTES, [0xD0, 0xD1])
SIGNS = [int.from_bytes(c.encode()) for c in "×÷İ"]
WORD = r"^ \p{L}+$"
# Characters whose pieces are looked up together, and pieces a process remembers.
CHARS_AT_ONCE = 1_000_000
REMEMBERED = 200_000
PIECES_AT_ONCE = 1000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _binary(data: np.ndarray | bytes, ends: np.ndarray) -> pa.LargeBinaryArray:
    """The stretches of ``data`` up to each of ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _pieces(texts: list[str], fold: bool) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """All texts in pieces, with a zero byte before, between and after them, and the places of these bytes.

    With ``fold``, words are in lower case, as far as ASCII goes, and follow a space.
    """
    data = np.frombuffer(bytearray("\0".join(["", *texts, ""]).encode()), np.uint8)
    sizes = pc.binary_length(pa.array(texts, pa.large_string())).to_numpy()
    zeros = np.concatenate([[0], np.cumsum(sizes + 1)])
    begins = np.zeros(len(data) + 1, bool)
    begins[:-2] = GAP[data[:-1]] & VISIBLE[data[1:]]
    letter = LETTER[data]
    first, last = (np.flatnonzero(letter[1:] != letter[:-1]) + 1).reshape(-1, 2).T
    ending = data[last - 2].astype(int) * 256 + data[last - 1]
    words = GAP[data[first - 1]] & (data[last] < 128) & ~np.isin(ending, SIGNS)
    first, last = first[words], last[words]
    begins[last] = begins[zeros] = begins[zeros + 1] = True
    if fold:
        case = np.zeros(len(data), np.uint8)
        case[first], case[last] = 32, 256 - 32
        data |= np.cumsum(case, dtype=np.uint8) * ASCII_LETTER[data]
        data[first - 1] = 32
    begins = np.flatnonzero(begins)
    return _binary(data, begins[1:]), np.searchsorted(begins, zeros)


class SpacedEncoder:
    """Encodes texts with one tokenizer; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        # Spark runs a task per core already; more threads only contend for memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        normalizer = self.tokenizer.normalizer
        self.folds = normalizer is not None and normalizer.normalize_str("\nA") == " a"
        self.known = self.known_ids = pa.array([], pa.large_binary())
        # Tokens that end a word in vocabularies with a mark for it, or else begin one after a space.
        self.suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.bounds_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.bounds_word[
            [i for t, i in vocabulary.items() if (t.endswith(self.suffix) if self.suffix else t.startswith("Ġ"))]
        ] = True

    def _encode(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        texts = pieces.cast(pa.large_string()).to_pylist()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.cumsum([len(ids) for ids in found]) * ID_BYTES
        return _binary(np.fromiter(chain.from_iterable(found), "<u4"), ends)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Ids of words made of letters alone, each after a space.

        They go through the tokenizer as one text, which is cut where its tokens say
        that a word ends. If it has more or fewer such places than words, they go singly.
        """
        text = b"".join(words.to_pylist()).decode()
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        bounds = np.flatnonzero(self.bounds_word[ids])
        if len(bounds) != len(words):
            return self._encode(words)
        return _binary(ids, (bounds + 1 if self.suffix else np.append(bounds[1:], len(ids))) * ID_BYTES)

    def _ids(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Ids of distinct pieces, which are remembered while there is room."""
        place = pc.index_in(pieces, self.known)
        new = place.is_null()
        alone = pc.match_substring_regex(pieces.cast(pa.large_string()), WORD)
        known, ids, order = [self.known], [self.known_ids], place.fill_null(0).to_numpy().copy()
        count = len(self.known)
        for chosen, encode in ((pc.and_(new, alone), self._encode_words), (pc.and_not(new, alone), self._encode)):
            some = pieces.filter(chosen)
            order[chosen.to_numpy(False)] = np.arange(count, count + len(some))
            count += len(some)
            known.append(some)
            ids += [encode(some[i : i + PIECES_AT_ONCE]) for i in range(0, len(some), PIECES_AT_ONCE)]
        ids = pa.concat_arrays(ids)
        if count <= REMEMBERED:  # the frequent ones came first and stay
            self.known, self.known_ids = pa.concat_arrays(known), ids
        return ids.take(pa.array(order))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text, none for None. Takes texts as it needs them, so they need not all be in memory."""
        for part in text_slices((t or "" for t in texts), CHARS_AT_ONCE):
            pieces, zeros = _pieces(part, self.folds)
            coded = pieces.dictionary_encode()
            _, offsets, ids = self._ids(coded.dictionary).take(coded.indices).buffers()
            offsets = np.frombuffer(offsets, np.int64)
            for a, b in zip(offsets[zeros[:-1] + 1].tolist(), offsets[zeros[1:]].tolist()):
                yield ids[a:b].to_pybytes()


@lru_cache(maxsize=2)
def spaced_encoder(tokenizer_json: str) -> SpacedEncoder:
    """The process's encoder, which keeps its words from task to task."""
    return SpacedEncoder(tokenizer_json)
