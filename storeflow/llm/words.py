"""Vectorised word and shingle hashing over Arrow text columns.

A word is a run of bytes other than blank and 0x09-0x0D, with A-Z lower-cased.
Everything works on the UTF-8 bytes of a whole batch at once, so a text costs
a few array operations and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
BLOCK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one so that every output bit depends on every input bit."""
    h = (h ^ (h >> _SHIFT)) * _ODD2
    h = (h ^ (h >> _SHIFT)) * _ODD2
    return h ^ (h >> _SHIFT)


@dataclass
class Words:
    """The words of a block of texts: their 64-bit hashes, and where each text's words begin."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray  # text i of the block has words bounds[i]:bounds[i + 1]

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset at which each text begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def _word_spans(raw: np.ndarray, at: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the bounds of each text's words; no word crosses a text's edge."""
    if len(raw) == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(at), np.int64)
    solid = ~blank[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, at)


def _hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time; a span of n bytes takes n / 8 steps."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eights = np.ndarray(shape=(len(raw) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = end - start
    h = length.astype(np.uint64) * _ODD
    live, done = np.arange(len(start)), 0
    while len(live):
        left = np.minimum(length[live] - done, 8).astype(np.uint64)
        part = eights[start[live] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
        x = (h[live] ^ part) * _ODD
        h[live] = x ^ (x >> _SHIFT)
        done += 8
        live = live[length[live] > done]
    return mix(h)


def word_blocks(texts: pa.Array) -> Iterator[Words]:
    """Hash every word of every text, a few megabytes of text at a time."""
    raw, at = text_bytes(texts)
    row = 0
    while row < len(at) - 1:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        block = _LOWER[raw[at[row] : at[stop]]]
        start, end, bounds = _word_spans(block, at[row : stop + 1] - at[row])
        yield Words(row, _hash_spans(block, start, end), bounds)
        row = stop


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text in order, the sorted distinct 64-bit hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    for block in word_blocks(texts):
        h, n = block.hashes, len(block.hashes)
        runs = np.zeros(max(0, n - size + 1), np.uint64)
        for k in range(size):
            runs = runs * _ODD + h[k : k + len(runs)]
        runs = mix(runs)
        for lo, hi in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
            if hi - lo >= size:
                yield np.unique(runs[lo : hi - size + 1])
            elif hi > lo:
                place = np.arange(hi - lo, dtype=np.uint64) * _ODD2
                yield mix(mix(h[lo:hi] ^ place).sum(keepdims=True) ^ np.uint64(hi - lo))
            else:
                yield np.zeros(0, np.uint64)


def word_counts(texts: pa.Array) -> pa.Array:
    """Number of words in each text; null counts as empty."""
    raw, at = text_bytes(texts)
    counts = np.zeros(len(at) - 1, np.int64)
    row = 0
    while row < len(counts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        bounds = _word_spans(raw[at[row] : at[stop]], at[row : stop + 1] - at[row])[2]
        counts[row:stop] = np.diff(bounds)
        row = stop
    return pa.array(counts)


@dataclass
class CodedWords:
    """The words of a block of texts as numbers of its distinct words."""

    first_row: int
    codes: np.ndarray
    distinct: pa.LargeBinaryArray
    bounds: np.ndarray  # text i of the block has words bounds[i]:bounds[i + 1]


def coded_words(texts: pa.Array, blank: np.ndarray = _BLANK, fold_case: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[CodedWords]:
    """Number every word of every text, ``block_bytes`` of text or one longer text at a time.

    ``blank`` tells which of the 256 bytes part words; ``fold_case`` lower-cases A-Z first.
    """
    raw, at = text_bytes(texts)
    row = 0
    while row < len(at) - 1:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, "right")) - 1)
        block = raw[at[row] : at[stop]]
        if fold_case:
            block = _LOWER[block]
        start, end, bounds = _word_spans(block, at[row : stop + 1] - at[row], blank)
        offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
        letters = block[~blank[block]]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        yield CodedWords(row, coded.indices.to_numpy(), coded.dictionary, bounds)
        row = stop
