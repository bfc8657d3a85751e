"""Periodic runs: stretches of a text in which the same words come round four times or more.

A text's words are numbered and all its suffixes sorted by prefix doubling,
which also tells, for every power of two m, which stretches of m words are
equal. A run with a period from m / 2 up to m holds an aligned block of m words,
and the block comes again exactly one period further on or one period earlier.
So every aligned block that is not unique in its text asks for its nearest
occurrences on both sides: a range of the suffix array holds all occurrences,
and a wavelet tree over it finds the next position after and before the block.
The distance is the step of the progression in which the block recurs, hence
the candidate period; the stretch is then extended as far as the period holds.

All texts of a megabyte are worked on together, in a few array operations for
each power of two. A text costs n log n, however often its words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.llm.words import coded_words

TIMES = 4  # a run is at least so many periods long
LEAST_WORDS = 6
_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def sort_suffixes(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, text by text, and for each power of two m the class of the m words at every position.

    ``levels[k][i] == levels[k][j]`` exactly if the ``2**k`` words at i and j are equal, lie in the same
    text and don't pass its end. A class is named by the place of its first suffix.
    """
    n = len(codes)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = bounds[1:][text]
    keys = text * (int(codes.max(initial=0)) + 1) + codes
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    sizes = np.diff(first, append=n)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, sizes)
    levels, unsettled, step = [rank], order[np.repeat(sizes > 1, sizes)], 1
    while len(unsettled):
        following = unsettled + step
        second = np.where(following < ends[unsettled], rank[np.minimum(following, n - 1)], -1)
        keys = rank[unsettled] * (n + 1) + second + 1
        by_key = np.argsort(keys, kind="stable")
        unsettled, keys = unsettled[by_key], keys[by_key]
        old = rank[unsettled]
        old_first = np.flatnonzero(np.diff(old, prepend=-1))
        places = old + np.arange(len(old)) - np.repeat(old_first, np.diff(old_first, append=len(old)))
        order[places] = unsettled
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(first, append=len(keys))
        rank = rank.copy()
        rank[unsettled] = np.repeat(places[first], sizes)
        levels.append(rank)
        unsettled, step = unsettled[np.repeat(sizes > 1, sizes)], 2 * step
    return order, levels


class WaveletTree:
    """Counts and orders the values in any stretch of an array, one bit of the values at a time."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.bits.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each ``lo:hi`` are less than ``limit``, which must be a value of the array."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros, n_zeros in self.bits:
            ones = (limit >> bit) & 1 == 1
            lo0, hi0 = zeros[lo], zeros[hi]
            found += np.where(ones, hi0 - lo0, 0)
            lo, hi = np.where(ones, n_zeros + lo - lo0, lo0), np.where(ones, n_zeros + hi - hi0, hi0)
        return found

    def nth(self, lo: np.ndarray, hi: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value of rank ``n``, from 0, in each ``lo:hi``."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros, n_zeros in self.bits:
            lo0, hi0 = zeros[lo], zeros[hi]
            ones = n >= hi0 - lo0
            n = np.where(ones, n - (hi0 - lo0), n)
            found += np.where(ones, 1 << bit, 0)
            lo, hi = np.where(ones, n_zeros + lo - lo0, lo0), np.where(ones, n_zeros + hi - hi0, hi0)
        return found


def _candidates(order: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places ``at`` where a block of ``width`` words comes again ``period`` words later."""
    n = len(order)
    none = np.zeros(0, np.int64)
    if len(levels) < 3:  # no two words come twice
        return none, none, none
    # only suffixes whose first two words repeat can answer: the tree holds these alone
    kept = np.bincount(levels[1], minlength=n)[levels[1][order]] > 1
    before = np.concatenate([[0], np.cumsum(kept)])
    tree = WaveletTree(order[kept])
    found = []
    for k in range(1, len(levels)):
        width, rank = 1 << k, levels[k]
        sizes = np.bincount(rank, minlength=n)
        block = np.arange(0, n, width)
        block = block[sizes[rank[block]] > 1]
        if not len(block):
            continue
        lo = before[rank[block]]
        hi = lo + sizes[rank[block]]
        own = tree.count_below(lo, hi, block)
        for side in (1, -1):
            there = (own + side >= 0) & (own + side < hi - lo)
            here = block[there]
            other = tree.nth(lo[there], hi[there], own[there] + side)
            period = np.abs(other - here)
            fits = (period < width) & (2 * period >= width)
            found.append((np.minimum(here, other)[fits], period[fits], np.full(int(fits.sum()), width)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (none, none, none)


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of a block of texts as rows (first word, length, period), by first word, then period."""
    n = len(codes)
    if n == 0:
        return np.zeros((0, 3), np.int64)
    order, levels = sort_suffixes(codes, bounds)
    at, period, width = _candidates(order, levels)
    start, stop = at.copy(), at + width
    # no stretch of the top level's size has an equal, so each size prolongs a match once at most
    for k in reversed(range(len(levels))):
        rank, size = levels[k], 1 << k
        fits = stop + period + size <= n
        right = np.minimum(stop, n - 1), np.minimum(stop + period, n - 1)
        stop = np.where(fits & (rank[right[0]] == rank[right[1]]), stop + size, stop)
        fits = start >= size
        left = np.maximum(start - size, 0)
        start = np.where(fits & (rank[left] == rank[np.minimum(left + period, n - 1)]), start - size, start)
    runs = np.stack([start, stop + period - start, period], axis=1)
    long = runs[:, 1] >= np.maximum(LEAST_WORDS, TIMES * period)
    return np.unique(runs[long][:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _collapsed(distinct: pa.Array, codes: np.ndarray, bounds: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts' words without those that a run repeats, joined by one blank."""
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32)
    words = distinct.cast(pa.string()).take(pa.array(codes[kept]))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), words), " ")


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in coded_words(batch.column(1)):
            runs = find_runs(block.codes, block.bounds)
            text = np.searchsorted(block.bounds, runs[:, 0], "right") - 1
            offsets = np.searchsorted(text, np.arange(len(block.bounds))).astype(np.int32)
            fields = [pa.array(runs[:, 0] - block.bounds[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, _RUN.names))
            ids = batch.column(0).slice(block.first_row, len(block.bounds) - 1)
            left = _collapsed(block.distinct, block.codes, block.bounds, runs)
            yield pa.RecordBatch.from_arrays([ids, lists, left], ["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``runs`` and ``collapsed``.

    Words are runs of bytes other than blank and 0x09-0x0D and compare exactly. A run is a stretch whose words
    repeat with a smallest ``period``, at least four times and over six words or more, and that no neighbouring
    word prolongs; ``runs`` lists all of them as ``start`` (word number from 0), ``length`` and ``period``, by
    start, then period. ``collapsed`` is the text without the words that a run repeats: its first period stays.

    A null text, one without words and one without runs have an empty list; the first two collapse to an empty
    text. Rows are independent: repeated and null ids are returned as they are, other columns are ignored, and
    an empty table gives an empty result. A text is worked on whole, in one task.
    """
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType()),
    ])
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_run_batches, schema)
    return found.withColumnRenamed("id", id_col)
