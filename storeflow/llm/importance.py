"""Choose documents that resemble a target collection: importance resampling over hashed word runs.

Every run of one to three words is a feature, and its CRC-32 gives its bucket.
A checksum can be carried on: the state after "a b" is the state after "a",
moved on by the bytes of " b", combined with the checksum of " b". So only words
are read byte by byte, and of these only the rare ones: the states of the most
frequent words, and of all pairs among the foremost of them, are worked out once
and sent to every task. Both ways give the same states, so the bucket totals are
exact whatever is frequent.

The corpus is read three times: to find the frequent words, to count the buckets
and to weigh each document. No text is shuffled.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.llm.scratch import Scratch
from storeflow.llm.words import CodedWords, coded_words
from storeflow.operators.positions import number_in_order

FREQUENT_WORDS = 1 << 16
PAIRED_WORDS = 1 << 10  # so many of them have their pairs' states ready
BLOCK_BYTES = 4 << 20  # text that is worked on at once
LONGEST_RUN = 3  # words in a feature

# words are made of digits, letters and all bytes beyond ASCII
_BLANK = np.ones(256, dtype=bool)
_BLANK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_STRIDE = 64  # bytes that a state is moved on at once


def _moves() -> np.ndarray:
    """``moves[n, k, b]``: what byte k of a CRC-32 state, being b, becomes after n more zero bytes."""
    by_byte = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    moves = np.zeros((_STRIDE + 1, 4, 256), np.uint32)
    for k in range(4):
        moves[0, k] = np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
    for n in range(_STRIDE):
        moves[n + 1] = by_byte[moves[n] & np.uint32(255)] ^ (moves[n] >> np.uint32(8))
    return moves


_MOVES = _moves().reshape(-1)


def carry_on(states: np.ndarray, lengths: np.ndarray, following: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined byte strings, from the checksums of both and the length of the second."""
    out = states.copy()
    live, left = slice(None), lengths
    while len(left):
        row = np.minimum(left, _STRIDE) * 1024
        s = out[live]
        moved = _MOVES[row + (s & 255)]
        for k in (1, 2, 3):
            moved ^= _MOVES[row + 256 * k + ((s >> np.uint32(8 * k)) & 255)]
        out[live] = moved
        more = left > _STRIDE
        live = np.arange(len(out))[live][more]
        left = left[more] - _STRIDE
    return out ^ following


@dataclass
class WordStates:
    """Checksums of words alone and after a blank, and the length of the latter."""

    alone: np.ndarray
    after_blank: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> WordStates:
        alone = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        after_blank = np.fromiter((zlib.crc32(w, _BLANK_STATE) for w in words), np.uint32, len(words))
        return cls(alone, after_blank, np.fromiter((len(w) + 1 for w in words), np.int64, len(words)))


_BLANK_STATE = zlib.crc32(b" ")


class Vocabulary:
    """The frequent words with their states, and the states of all pairs among the foremost."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = pa.array(words, pa.large_binary())
        self.states = WordStates.of(words)
        self.paired = min(PAIRED_WORDS, len(words))
        first, second = np.divmod(np.arange(self.paired**2), max(1, self.paired))
        self.pairs = carry_on(self.states.alone[first], self.states.lengths[second], self.states.after_blank[second])

    def look_up(self, distinct: pa.Array) -> tuple[np.ndarray, WordStates]:
        """Each word's place in the vocabulary (-1: none) and its states; rare words are read byte by byte."""
        place = pc.fill_null(pc.index_in(distinct, self.words), -1).to_numpy(zero_copy_only=False)
        rare = place < 0
        own = WordStates.of(distinct.filter(pa.array(rare)).to_pylist())
        merged = []
        for known, new in ((self.states.alone, own.alone), (self.states.after_blank, own.after_blank), (self.states.lengths, own.lengths)):
            column = np.zeros(len(place), known.dtype)
            column[~rare] = known[place[~rare]]
            column[rare] = new
            merged.append(column)
        return place, WordStates(*merged)


def feature_states(block: CodedWords, vocabulary: Vocabulary) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: the places where one starts, and its checksum."""
    place, known = vocabulary.look_up(block.distinct)
    codes, n = block.codes, len(block.codes)
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))
    states = known.alone[codes]
    found = [(np.arange(n), states)]
    for more in range(1, LONGEST_RUN):
        starts = np.flatnonzero(np.arange(n) + more < ends)
        last = codes[starts + more]
        before = found[-1][1][np.searchsorted(found[-1][0], starts)] if more > 1 else states[starts]
        if more == 1:
            first, second = place[codes[starts]], place[last]
            ready = (first >= 0) & (first < vocabulary.paired) & (second >= 0) & (second < vocabulary.paired)
            joined = np.empty(len(starts), np.uint32)
            joined[ready] = vocabulary.pairs[first[ready] * vocabulary.paired + second[ready]]
            rest = ~ready
            joined[rest] = carry_on(before[rest], known.lengths[last[rest]], known.after_blank[last[rest]])
        else:
            joined = carry_on(before, known.lengths[last], known.after_blank[last])
        found.append((starts, joined))
    return found


def _words(texts: pa.Array) -> Iterator[CodedWords]:
    return coded_words(texts, _BLANK, fold_case=True, block_bytes=BLOCK_BYTES)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _words(batch.column(0)):
            times = np.bincount(block.codes, minlength=len(block.distinct))
            yield pa.RecordBatch.from_arrays([block.distinct.cast(pa.binary()), pa.array(times)], ["word", "n"])


def frequent_words(docs: DataFrame, text_col: str, most: int = FREQUENT_WORDS) -> list[bytes]:
    """The words that occur most often in all texts, most frequent first; equally frequent ones by their bytes.

    Counts fall into levels, each a few hundredths above the last. The levels that hold ``most`` words together are
    returned whole, so no more than that many rows reach Spark's driver.
    """
    scratch = Scratch(docs.sparkSession, "word_counts")
    counts = scratch.save(docs.select(text_col).mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    level = F.floor(32 * F.log2("n"))
    held, lowest = 0, None
    for at, words in sorted(counts.groupBy(level).count().collect(), reverse=True):
        held += words
        if held > most:
            break
        lowest = at
    found = [] if lowest is None else [(-r.n, bytes(r.word)) for r in counts.where(level >= lowest).collect()]
    scratch.drop(counts)
    return [word for _, word in sorted(found)]


def _count_buckets(vocabulary: Broadcast, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in _words(batch.column(0)):
                for _, states in feature_states(block, vocabulary.value):
                    counts += np.bincount(states % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "n"])

    return run


def bucket_totals(docs: DataFrame, text_col: str, vocabulary: Broadcast, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = docs.select(text_col).mapInArrow(_count_buckets(vocabulary, buckets), "bucket int, n long")
    totals = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the corpus, one added to every count."""
    corpus_all, target_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = (((t + 1) * corpus_all) / ((s + 1) * target_all) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _luck(doc_id: object, seed: int) -> int:
    """A thousandfold Gumbel draw that depends on the id and the seed alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _weigh(vocabulary: Broadcast, gains: np.ndarray, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _words(batch.column(1)):
                rows = len(block.bounds) - 1
                features, weight = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
                for starts, states in feature_states(block, vocabulary.value):
                    cuts = np.searchsorted(starts, block.bounds)
                    features += np.diff(cuts)
                    weight += np.diff(np.concatenate([[0], np.cumsum(gains[states % len(gains)])])[cuts])
                ids = batch.column(0).slice(block.first_row, rows)
                luck = np.array([_luck(i, seed) for i in ids.to_pylist()], np.int64)
                columns = [ids, *map(pa.array, (np.diff(block.bounds), features, weight, weight + luck))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight", "score"])

    return run


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = 5,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more their word runs are those of ``target``.

    Returns one row per document: ``id_col``, ``n_features``, ``weight`` (the sum of its features' gains),
    ``score`` (the weight plus a random term that the id and ``seed`` fix) and ``rank``: 1, 2, 3... for the
    documents drawn, those of highest score, and null for all others. Ties go to the smaller id. Only documents
    of ``least_words`` words count and can be drawn.

    A null text, or one without words, has no features and weight 0. Rows are independent: repeated ids are
    scored alike and may both be drawn, a null id comes first among equal scores, and other columns are ignored.
    An empty corpus gives an empty result; an empty target makes rare features count for most.
    The bucket totals and the frequent words, both of fixed size, pass through Spark's driver.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(Vocabulary(frequent_words(docs, text_col)))
    corpus = bucket_totals(docs, text_col, vocabulary, buckets)
    gains = bucket_gains(corpus, bucket_totals(target, target_text_col, vocabulary, buckets))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)] + [
        T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight", "score")
    ])
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_weigh(vocabulary, gains, seed), schema)
    enough = F.col("n_words") >= least_words
    stored = Scratch(docs.sparkSession, "scores").save(scored)  # ordering reads its input twice
    placed = number_in_order(stored, None, [F.when(enough, 0).otherwise(1), F.desc("score"), "id"], "place")
    drawn = placed.where(enough).count() * percent // 100
    rank = F.when(enough & (F.col("place") <= drawn), F.col("place")).cast("long")
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
