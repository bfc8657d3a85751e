"""Pack documents into as few training sequences of a fixed size as possible.

Only the number of pieces of each length matters for packing, so the corpus is
reduced to a histogram with at most as many bars as a sequence has tokens. Over
it stands the configuration linear program: cover every length as often as it
occurs with as few patterns (sets of lengths that fit one sequence) as possible.
Multiplicative weights solve it: a length's price falls as it gets covered, and
dynamic programming for the knapsack finds the patterns of greatest price. The
solution is rounded down to whole sequences, and what is left is placed by best
fit: the longest piece first, where it leaves the least room.

The plan has a size that the corpus doesn't change. It is sent to every task, where
the n-th piece of a length reads its place from it. No text or token is shuffled.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from storeflow.llm.scratch import Scratch
from storeflow.llm.words import coded_words
from storeflow.operators.positions import number_in_order

BLOCK_BYTES = 2 << 20  # text that is worked on at once
JOINED_WORDS = 500  # words that the tokenizer gets as one text
JOINED_TEXTS = 16  # such texts that are encoded together
KEPT_WORDS = 1 << 20  # distinct words whose tokens a Python worker remembers
ROUNDS = 40  # price changes
PART = 96  # lengths that are combined with each other in a round
STEP = 0.3  # share of a length's pieces that a round covers at most
NEAR_BEST = 0.9  # patterns of so great a share of the highest price take part in a round
FULL = (0.0, 0.98, 0.999)  # how full a pattern must be to be used; what needs fewest sequences counts
_MARK = b"\x01"  # stands between words that are tokenized together

Pattern = tuple[tuple[int, int], ...]  # (length, copies), the longest first


class WordTokenizer:
    """Encodes texts by their distinct words: tokens never reach across a blank. ``end_id`` closes each text."""

    def __init__(self, model: str, end_id: int = 1) -> None:
        self.end_id = end_id
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        (self.mark,) = self._ids(_MARK.decode())
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the words in a row, and how many each has."""
        joined = [b" \x01 ".join(b"" if _MARK in w else w for w in words[at : at + JOINED_WORDS]) for at in range(0, len(words), JOINED_WORDS)]
        texts = [text.decode("utf-8", "replace") + " \x01" for text in joined]
        ids = np.concatenate([
            np.array(encoded.ids, np.uint32)
            for at in range(0, len(texts), JOINED_TEXTS)  # an encoded text takes a hundred bytes for each token
            for encoded in self.tokenizer.encode_batch_fast(texts[at : at + JOINED_TEXTS], add_special_tokens=False)
        ])
        marks = np.flatnonzero(ids == self.mark)
        sizes, tokens = np.diff(marks, prepend=-1) - 1, np.delete(ids, marks)
        odd = {i: self._ids(w.decode("utf-8", "replace")) for i, w in enumerate(words) if _MARK in w}
        if odd:
            pieces = np.split(tokens, np.cumsum(sizes)[:-1])
            for i, own in odd.items():
                pieces[i], sizes[i] = np.array(own, np.uint32), len(own)
            tokens = np.concatenate(pieces)
        return tokens, sizes

    def find_words(self, words: list[bytes]) -> np.ndarray:
        """The words' places in ``bounds``; words not met before are encoded."""
        if len(self.places) > KEPT_WORDS:
            self._forget()
        new = [w for w in words if w not in self.places]
        if new:
            tokens, sizes = self._encode_new(new)
            self.places.update(zip(new, range(len(self.bounds) - 1, len(self.bounds) - 1 + len(new)), strict=True))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.tokens = np.concatenate([self.tokens, tokens])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.tokens, self.bounds = np.array([self.end_id], np.uint32), np.array([0, 1])  # word 0 is the end of a text

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each block of texts: its first row, all tokens, and the bounds of each text's."""
        for block in coded_words(texts, block_bytes=BLOCK_BYTES):
            words = np.insert(self.find_words(block.distinct.to_pylist())[block.codes], block.bounds[1:], 0)
            known = pa.ListArray.from_arrays(pa.array(self.bounds.astype(np.int32)), pa.array(self.tokens))
            found = known.take(pa.array(words))
            yield block.first_row, found.flatten().to_numpy(), found.offsets.to_numpy()[block.bounds + np.arange(len(block.bounds))].astype(np.int64)


@lru_cache(maxsize=1)
def _tokenizer(model: str, end_id: int) -> WordTokenizer:
    """One for all tasks of a Python worker: it takes memory that isn't given back, and knows the usual words."""
    return WordTokenizer(model, end_id)


class Knapsack:
    """Most valuable sets of pieces for every room up to ``capacity``, no length taken more often than it occurs."""

    def __init__(self, lengths: np.ndarray, copies: np.ndarray, prices: np.ndarray, capacity: int) -> None:
        self.items: list[tuple[int, int]] = []
        gains = []
        for length, most, price in zip(lengths.tolist(), np.minimum(copies, capacity // lengths).tolist(), prices.tolist(), strict=True):
            take = 1
            while most > 0:
                take = min(take, most)
                self.items.append((length, take))
                gains.append(price * take)
                most -= take
                take *= 2
        self.best = np.zeros(capacity + 1)
        self.last = np.empty((len(gains), capacity + 1), np.int16)  # the last item taken, of those up to each
        last = np.full(capacity + 1, -1, np.int16)
        for i, ((length, take), gain) in enumerate(zip(self.items, gains, strict=True)):
            size = length * take
            with_it = self.best[: capacity + 1 - size] + gain
            better = with_it > self.best[size:] + 1e-12
            last[size:][better] = i
            self.last[i] = last
            self.best[size:][better] = with_it[better]

    def fill(self, room: int) -> dict[int, int]:
        """The lengths of the most valuable set for ``room``, and how often each is taken."""
        found: dict[int, int] = {}
        i = len(self.items) - 1
        while i >= 0 and (i := int(self.last[i, room])) >= 0:
            length, take = self.items[i]
            found[length] = found.get(length, 0) + take
            room -= length * take
            i -= 1
        return found


def _with(length: int, others: dict[int, int]) -> Pattern:
    others[length] = others.get(length, 0) + 1
    return tuple(sorted(others.items(), reverse=True))


def cover_lengths(counts: np.ndarray, capacity: int) -> dict[Pattern, float]:
    """How often to use each pattern so that all pieces are covered: the linear program's solution, nearly.

    ``counts[n]`` pieces have length n. In each round the lengths are dealt into parts at random and each part
    is priced by a knapsack of its own, so that the round's patterns differ.
    """
    lengths = np.flatnonzero(counts)
    amounts = counts[lengths].astype(float)
    covered, used, draw = np.zeros(len(lengths)), {}, np.random.default_rng(1)
    for _ in range(ROUNDS if len(lengths) else 0):
        prices = lengths / capacity * np.exp(covered.min() - covered)
        for part in np.array_split(draw.permutation(len(lengths)), -(-len(lengths) // PART)):
            part.sort()
            own, gained = lengths[part], np.zeros(len(part))
            sack = Knapsack(own, counts[own], prices[part], capacity)
            worth = prices[part] + sack.best[capacity - own]
            for i in np.lexsort((-own, covered[part])).tolist():
                if gained[i] >= STEP or worth[i] < NEAR_BEST * worth.max():
                    continue
                pattern = _with(int(own[i]), sack.fill(capacity - int(own[i])))
                held, copies = np.array(pattern).T
                at = np.searchsorted(own, held)
                times = ((STEP - gained[at]) * amounts[part[at]] / copies).min()
                if times > 0:
                    used[pattern] = used.get(pattern, 0.0) + times
                    gained[at] += times * copies / amounts[part[at]]
            covered[part] += gained
    return {pattern: times / covered.min() for pattern, times in used.items()}


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, Pattern]]:
    """Put each piece, the longest first, where it leaves the least room; sequences that are filled alike go together."""
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}  # room left: sequences of each set of lengths
    rooms: list[int] = []

    def add(room: int, times: int, held: tuple[int, ...]) -> None:
        if room not in by_room:
            by_room[room] = []
            bisect.insort(rooms, room)
        by_room[room].append((times, held))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left and (at := bisect.bisect_left(rooms, length)) < len(rooms):
            room = rooms[at]
            times, held = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            put = min(times, left)
            if times > put:
                add(room, times - put, held)
            add(room - length, put, (*held, length))
            left -= put
        each = capacity // length
        if left >= each:
            add(capacity - each * length, left // each, (length,) * each)
        if left % each:
            add(capacity - left % each * length, 1, (length,) * (left % each))
    return [(times, tuple(sorted(Counter(held).items(), reverse=True))) for groups in by_room.values() for times, held in groups]


def _round_down(solution: dict[Pattern, float], counts: np.ndarray, capacity: int, full: float) -> list[tuple[int, Pattern]]:
    """Whole sequences of the patterns that fill the share ``full`` of one, and best fit for the other pieces."""
    left, plan = counts.copy(), []
    for pattern, times in sorted(solution.items(), key=lambda x: (-x[1], x[0])):
        whole = int(min(times, *(left[n] // m for n, m in pattern)))
        if whole and sum(n * m for n, m in pattern) >= full * capacity:
            plan.append((whole, pattern))
            for n, m in pattern:
                left[n] -= whole * m
    return plan + best_fit(left, capacity)


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[int, Pattern]]:
    """Patterns and how many sequences follow each, such that every piece is used exactly once."""
    solution = cover_lengths(counts, capacity)
    plans = [_round_down(solution, counts, capacity, full) for full in FULL]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


@dataclass
class Places:
    """Where the n-th piece of each length goes: one entry for each length of each pattern, by length and first piece."""

    keys: np.ndarray  # length * 2**40 + number of the entry's first piece
    copies: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[int, Pattern]]) -> Places:
        entries, placed, sequence = [], {}, 0
        for times, pattern in plan:
            offset = 0
            for length, copies in pattern:
                first = placed.get(length, 0)
                entries.append(((length << 40) + first, copies, sequence, offset))
                placed[length] = first + times * copies
                offset += length * copies
            sequence += times
        return cls(*np.array(sorted(entries), np.int64).reshape(-1, 4).T)

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces that are the ``numbers``-th, from 0, of their length."""
        key = (lengths << 40) + numbers
        entry = np.searchsorted(self.keys, key, "right") - 1
        n = key - self.keys[entry]
        return self.sequences[entry] + n // self.copies[entry], self.offsets[entry] + n % self.copies[entry] * lengths


_PIECE = [T.StructField(name, T.LongType()) for name in ("piece", "start", "length", "checksum")]


def _cut(model: Broadcast, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model.value, end_id)
        for batch in batches:
            for row, tokens, bounds in tokenizer.encode(batch.column(1)):
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                text = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[text] - start, capacity)
                raw, at = tokens.astype("<u4"), bounds[text] + start
                sums = [zlib.crc32(raw[a : a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                ids = batch.column(0).slice(row, len(sizes)).take(pa.array(text))
                columns = [ids, pa.array(piece), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", *(f.name for f in _PIECE)])

    return run


def _place(places: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.find(np.asarray(batch["length"]), np.asarray(batch["number"]) - 1)
            columns = [*batch.columns[:-1], *map(pa.array, found)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def read_model(path: str) -> str:
    """A tokenizer's JSON file, as text."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_documents(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """The place of every document in training sequences of at most ``capacity`` tokens.

    ``model`` is the JSON text of a tokenizer whose tokens don't reach across blanks. A document is its tokens
    and ``end_id``. Only longer ones are cut, into full pieces and a last one. Returns one row per piece: ``id_col``,
    ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``, ``checksum`` (CRC-32 of its token
    ids as little-endian 32-bit integers), ``sequence_id`` and ``offset``. The pieces of a sequence leave no gap.

    A null or empty text is ``end_id`` alone. Rows are independent: repeated and null ids are packed like others,
    other columns are ignored, and an empty table gives an empty result. The number of pieces of each length, one
    row for each token of ``capacity`` at most, passes through Spark's driver.
    """
    context = docs.sparkSession.sparkContext
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *_PIECE])
    cut = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_cut(context.broadcast(model), capacity, end_id), schema)
    stored = Scratch(docs.sparkSession, "pieces").save(cut)  # ordering reads its input twice
    numbered = number_in_order(stored, "length", ["id", "piece", "checksum"], "number").select(*schema.names, "number")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in numbered.groupBy("length").count().collect():
        counts[length] = n
    places = context.broadcast(Places.of(plan_patterns(counts, capacity)))
    placed = T.StructType([*schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(_place(places), placed).withColumnRenamed("id", id_col)
