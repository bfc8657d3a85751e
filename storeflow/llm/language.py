"""Language identification with bit-sliced Bloom filters of letter n-grams.

One table holds the filters of all languages: a slot is a mask with a bit per
language, in 64-bit words, so three look-ups and two ANDs a word tell every
language whose filter contains an n-gram. A text's language is the one whose filter holds the
largest share of its n-grams, after taking off the share that the filter's own
false positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.llm.words import mix

SLOT_BITS = 18  # the table has 2**18 masks, 2 MB for every 64 languages, whatever the size of the corpus
MASK_BITS = 64
PROBES = 3
GRAM_SIZES = (2, 3, 4)
BLOCK_CHARS = 1 << 16  # of a long text, looked up at once
_SPACE = 32


def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Which code points are letters; built once per process."""
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    return _LETTERS[0]


def _points(text: str) -> np.ndarray:
    """Lower-cased code points with every run of other characters turned into one blank, blanks at both ends."""
    raw = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[raw]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    points = np.where(letter, raw, _SPACE)[keep]
    return np.concatenate([[_SPACE], points, [_SPACE]]).astype(np.uint64)


def _grams(points: np.ndarray) -> np.ndarray:
    """Hashes of all n-grams inside words, a blank marking a word's edge."""
    solid = points != _SPACE
    found = []
    for n in GRAM_SIZES:
        count = len(points) - n + 1
        if count <= 0:
            continue
        h, inner = np.full(count, n, np.uint64), np.ones(count, bool)
        for k in range(n):
            h = h * np.uint64(0x9E3779B97F4A7C15) + points[k : k + count]
            if 0 < k < n - 1:
                inner &= solid[k : k + count]
        if n == 2:
            inner = solid[:count] | solid[1:]
        found.append(mix(h[inner]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _text_grams(text: str | None) -> Iterator[np.ndarray]:
    """The n-grams of a whole text, a block of characters at a time; blocks end between words where they can."""
    at, text = 0, text or ""
    while at < len(text):
        stop = at + BLOCK_CHARS
        if stop < len(text):
            blank = text.rfind(" ", at, stop)
            stop = blank if blank > at else stop
        yield _grams(_points(text[at:stop]))
        at = stop


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams >> np.uint64(SLOT_BITS * k)) & np.uint64(2**SLOT_BITS - 1)).astype(np.int64) for k in range(PROBES)]


def _bit(language: int) -> np.uint64:
    return np.uint64(1 << language % MASK_BITS)


@dataclass
class LanguageFilters:
    """The shared slot table, the languages its bits stand for, and each filter's false-positive share.

    ``slots[w]`` holds the masks of languages ``64 * w`` and on.
    """

    languages: list[str]
    slots: np.ndarray
    false_share: np.ndarray

    def shares(self, text: str | None) -> np.ndarray | None:
        """Per language, the corrected share of the text's n-grams in its filter; None for a text without letters."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in _text_grams(text):
            first, *others = _slots(grams)
            for word, table in enumerate(self.slots):
                masks = table[first]
                for more in others:
                    masks = masks & table[more]
                for k in range(word * MASK_BITS, min((word + 1) * MASK_BITS, len(self.languages))):
                    hits[k] += np.count_nonzero(masks & _bit(k))
            total += len(grams)
        if not total:
            return None
        return np.clip((hits / total - self.false_share) / (1 - self.false_share), 0, 1)


def fit_filters(
    labelled: DataFrame, text_col: str, lang_col: str, sample_per_language: int = 2000, least_share: float = 0.01
) -> LanguageFilters:
    """Build the filters from labelled texts.

    Learns from about ``sample_per_language`` rows of each language, picked by a
    hash of the text, and keeps the n-grams that ``least_share`` of them hold. The
    table that reaches Spark's driver grows with the number of languages only.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    empty = LanguageFilters(languages, np.zeros((-(-len(languages) // MASK_BITS), 2**SLOT_BITS), np.uint64), np.zeros(len(languages)))
    if not languages:
        return empty
    place = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) / 1_000_000
    part = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(sample_per_language / counts[k]))])
    sample = rows.where(place < F.element_at(part, F.col(lang_col)))
    number = {k: i for i, k in enumerate(languages)}

    def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[int, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                by_language.setdefault(number[lang], []).extend(np.unique(g) for g in _text_grams(text.as_py()))
            for k, grams in by_language.items():
                if grams:
                    values, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), k, np.int32)), pa.array(values.view(np.int64)), pa.array(n)], ["k", "gram", "n"]
                    )

    least = F.greatest(F.lit(2.0), F.element_at(F.create_map(*[
        x for k in languages for x in (F.lit(number[k]), F.lit(least_share * min(counts[k], sample_per_language)))
    ]), F.col("k")))
    least = F.when(F.element_at(F.create_map(*[x for k in languages for x in (F.lit(number[k]), F.lit(counts[k]))]), F.col("k")) < 20, 1.0).otherwise(least)
    typical = sample.select(text_col, lang_col).mapInArrow(gram_counts, "k int, gram long, n long").groupBy("k", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    probes = F.explode(F.array(*[
        F.shiftrightunsigned("gram", SLOT_BITS * k).bitwiseAND(F.lit(2**SLOT_BITS - 1)) for k in range(PROBES)
    ]))
    word, bit = F.floor(F.col("k") / MASK_BITS).alias("word"), F.expr(f"shiftleft(1L, k % {MASK_BITS})").alias("bit")
    masks = typical.select(word, probes.alias("slot"), bit).groupBy("word", "slot").agg(F.bit_or("bit").alias("mask")).toArrow()
    empty.slots[masks["word"].to_numpy(), masks["slot"].to_numpy()] = masks["mask"].to_numpy().view(np.uint64)
    filled = np.array([np.count_nonzero(empty.slots[k // MASK_BITS] & _bit(k)) for k in range(len(languages))]) / 2**SLOT_BITS
    return LanguageFilters(languages, empty.slots, filled**PROBES)


def identify_language(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_support`` to every row; columns of those names are replaced.

    ``lang_pred`` is the learned language whose filter holds the largest share of
    the whole text's n-grams (ties: the first by name), or ``und`` for a null
    text or one without letters. ``lang_score`` (0 to 1) is that share over the sum
    of all languages' shares, ``lang_support`` the share itself. Both are 0 for ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            shares = shared.value.shares(text.as_py()) if shared.value.languages else None
            if shares is None:
                out.append({"pred": "und", "score": 0.0, "support": 0.0})
            else:
                best = int(np.argmax(shares))
                total = float(shares.sum())
                out.append({"pred": shared.value.languages[best], "score": float(shares[best]) / total if total else 0.0, "support": float(shares[best])})
        return pa.array(out, pa.struct([("pred", pa.string()), ("score", pa.float64()), ("support", pa.float64())]))

    kind = T.StructType([T.StructField("pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("support", T.DoubleType())])
    found: Column = F.arrow_udf(judge, kind)(F.col(text_col))
    kept = docs.drop("lang_pred", "lang_score", "lang_support", "lang_found")
    return kept.withColumn("lang_found", found).select(
        *[F.col(f"`{c}`") for c in kept.columns], F.col("lang_found.pred").alias("lang_pred"),
        F.col("lang_found.score").alias("lang_score"), F.col("lang_found.support").alias("lang_support"),
    )
