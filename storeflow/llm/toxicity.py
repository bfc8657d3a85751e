"""Toxicity by nearest labelled examples: exact TF-IDF cosine over a block-max inverted index.

A bounded sample of labelled texts becomes an index over all their terms. A term
weighs the more, the more its presence depends on the label: with equal weights,
the topic of a text would decide and not its tone. Each term's postings are cut
into blocks of examples with the largest weight per block; a text visits the
blocks of the best possible cosine first, and then only those that can still
improve its neighbours. The neighbours' distance-weighted vote is mapped to the
share of toxic examples seen at that vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.llm.words import text_bytes, word_blocks

BLOCK = 64  # examples whose weights share one maximum
NEIGHBOURS = 15
FIRST_BLOCKS = 6  # blocks visited before others are ruled out
LEAST_WEIGHT = 0.01  # added to every term's chi-square, so that no term is lost


def _letters_only(texts: pa.Array) -> pa.Array:
    """ASCII punctuation and digits become blanks, so that a word is found next to a comma too."""
    raw, at = text_bytes(texts)
    table = np.arange(256, dtype=np.uint8)
    for lo, hi in ((0, 65), (91, 97), (123, 128)):
        table[lo:hi] = 32
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(table[raw]))


def _term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct term hashes and their counts."""
    for block in word_blocks(_letters_only(texts)):
        for lo, hi in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
            yield np.unique(block.hashes[lo:hi].view(np.int64), return_counts=True)


def _spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``first`` to ``first + size - 1`` of every span, one span after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors: postings by term and block, with each block's largest weight."""

    terms: np.ndarray  # sorted term hashes
    idf: np.ndarray  # times the term's dependence on the label
    term_at: np.ndarray  # where each term's blocks begin, and the end
    blocks: np.ndarray
    block_max: np.ndarray
    block_at: np.ndarray  # where the postings of each term's block begin, and the end
    rows: np.ndarray  # examples of the postings
    values: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    importance: np.ndarray  # labelled rows that an example stands for
    votes: np.ndarray  # calibration: upper edges of vote ranges, and the toxic share in each
    shares: np.ndarray
    base: float  # toxic share of texts without any known term

    @property
    def weights(self) -> np.ndarray:
        """All weights as a matrix of terms and examples, for small indexes."""
        full = np.zeros((len(self.terms), len(self.ids)))
        full[np.repeat(np.repeat(np.arange(len(self.terms)), np.diff(self.term_at)), np.diff(self.block_at)), self.rows] = self.values
        return full

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and unit-length TF-IDF weights of a text's known terms."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        weight = (1 + np.log(counts[known])) * self.idf[at[known]]
        length = np.sqrt((weight**2).sum())
        return at[known], weight / length if length else weight

    def neighbours(self, at: np.ndarray, weight: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples of largest cosine above 0, best first, and their cosines. ``skip`` is left out."""
        size = self.term_at[at + 1] - self.term_at[at]
        held, pull = _spans(self.term_at[at], size), np.repeat(weight, size)
        block = self.blocks[held]
        bound = np.bincount(block, pull * self.block_max[held])
        first = np.zeros(len(bound), bool)
        first[np.argsort(-bound, kind="stable")[:FIRST_BLOCKS]] = True
        near, cosine = np.zeros(0, np.int64), np.zeros(0)
        for wanted in (first, ~first):
            if len(near) == NEIGHBOURS:
                wanted = wanted & (bound >= cosine[-1] - 1e-12)
            use = wanted[block]
            if not use.any():
                continue
            start = self.block_at[held[use]]
            size = self.block_at[held[use] + 1] - start
            posting = _spans(start, size)
            found = np.bincount(self.rows[posting], np.repeat(pull[use], size) * self.values[posting])
            if 0 <= skip < len(found):
                found[skip] = 0
            least = np.partition(found, -NEIGHBOURS)[-NEIGHBOURS] if len(found) > NEIGHBOURS else 0
            rows = np.flatnonzero((found > 0) & (found >= least))
            near, cosine = np.concatenate([near, rows]), np.concatenate([cosine, found[rows]])
            best = np.lexsort((near, -cosine))[:NEIGHBOURS]
            near, cosine = near[best], cosine[best]
        return near, cosine

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """Toxic share of the neighbours, each weighted by nearness and by the rows it stands for."""
        pull = self.importance[near] / (1.05 - np.minimum(cosine, 1))
        return float((pull * self.labels[near]).sum() / pull.sum())

    def score(self, vote: float | None) -> float:
        if vote is None:
            return self.base
        return float(self.shares[min(np.searchsorted(self.votes, vote), len(self.shares) - 1)])


def _rising_shares(votes: np.ndarray, labels: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic fit: toxic share by vote, pooling neighbours until shares rise."""
    pools: list[list[float]] = []
    for i in np.argsort(votes, kind="stable"):
        pools.append([float(votes[i]), float(labels[i] * mass[i]), float(mass[i])])
        while len(pools) > 1 and (pools[-2][0] == pools[-1][0] or pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]):
            edge, toxic, rows = pools.pop()
            pools[-1] = [edge, pools[-1][1] + toxic, pools[-1][2] + rows]
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


def fit_examples(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_label: int = 2000
) -> ExampleIndex:
    """Index about ``per_label`` examples of each label, picked by a hash of their id.

    Terms are all words of these texts, weighted by chi-square of their presence and
    the label. The sample bounds everything that reaches Spark's driver. Rows with a null text, id or label teach nothing.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)").dropDuplicates(["id"])
    counts = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    rate = {k: min(1.0, per_label / n) for k, n in counts.items()}
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(place < F.when(F.col("label") == 1, rate.get(1, 0.0)).otherwise(rate.get(0, 0.0)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # the sample is bounded, so sending it to every task is too
    sample = rows.join(F.broadcast(chosen), "id").select(F.col("id").cast("string"), "label", "text")

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_term_counts(batch.column(2)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([t for t, _ in found], pa.list_(pa.int64())), pa.array([c for _, c in found], pa.list_(pa.int64()))],
                ["id", "label", "terms", "counts"],
            )

    held = sample.mapInArrow(terms_of, "id string, label int, terms array<long>, counts array<long>")
    data = held.toArrow().sort_by("id")
    label, size = data["label"].to_numpy().astype(float), pc.list_value_length(data["terms"]).to_numpy().astype(np.int64)
    owner, counted = np.repeat(np.arange(len(label)), size), pc.list_flatten(data["counts"]).to_numpy()
    hashes, term, rows = np.unique(pc.list_flatten(data["terms"]).to_numpy(), return_inverse=True, return_counts=True)
    ones, rows_all = label.sum(), len(label)
    toxic = np.bincount(term, label[owner], len(hashes))
    spread = rows * (rows_all - rows) * ones * (rows_all - ones)
    chi2 = rows_all * (toxic * rows_all - rows * ones) ** 2 / np.where(spread > 0, spread, np.inf)
    idf = (np.log((1 + rows_all) / (1 + rows)) + 1) * (chi2 + LEAST_WEIGHT)

    value = (1 + np.log(counted)) * idf[term]
    value /= np.sqrt(np.bincount(owner, value**2, rows_all))[owner]
    # examples of the same heaviest term stand together, which keeps the other blocks' bounds low
    heaviest = np.full(rows_all, -1)
    by_value = np.argsort(value, kind="stable")
    heaviest[owner[by_value]] = term[by_value]
    order = np.argsort(heaviest, kind="stable")
    place = np.argsort(order)[owner]
    by_term = np.lexsort((place, term))
    term, place, value = term[by_term], place[by_term], value[by_term]
    begins = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(place // BLOCK, prepend=-1))
    block_max = np.maximum.reduceat(value, begins) if len(begins) else value
    kept = label[order]
    index = ExampleIndex(
        hashes, idf, np.searchsorted(term[begins], np.arange(len(hashes) + 1)), place[begins] // BLOCK, block_max, np.append(begins, len(term)), place, value,
        np.array(data["id"].to_pylist(), object)[order], kept, np.array([1 / rate[x] for x in kept.astype(int).tolist()]), np.zeros(0), np.zeros(0), 0.0,
    )
    by_row, ends = np.argsort(place, kind="stable"), np.cumsum(size[order])[:-1]
    vectors = list(zip(np.split(term[by_row], ends), np.split(value[by_row], ends), strict=True)) if rows_all else []
    votes: list[float | None] = []
    for i, (at, weight) in enumerate(vectors):
        near, cosine = index.neighbours(at, weight, skip=i)
        votes.append(index.vote(near, cosine) if len(near) else None)
    blank = np.array([v is None for v in votes], bool)
    if blank.any():
        index.base = float(np.average(index.labels[blank], weights=index.importance[blank]))
    if (~blank).any():
        seen = np.array([v for v in votes if v is not None])
        index.votes, index.shares = _rising_shares(seen, index.labels[~blank], index.importance[~blank])
    else:
        index.votes, index.shares = np.zeros(1), np.array([index.base])
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1: the likely share of toxic texts among such texts) and ``toxic_like`` to every row.

    ``toxic_like`` lists the ids of the nearest examples, as evidence. The whole text
    counts. A null or empty text, or one without any known term, has no neighbours and
    gets the toxic share of such examples. Columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def judge(texts: pa.Array) -> pa.Array:
        examples, out = shared.value, []
        for terms, counts in _term_counts(texts):
            near, cosine = examples.neighbours(*examples.vector(terms, counts))
            vote = examples.vote(near, cosine) if len(near) else None
            out.append({"score": examples.score(vote), "near": examples.ids[near].tolist()})
        return pa.array(out, pa.struct([("score", pa.float64()), ("near", pa.list_(pa.string()))]))

    kind = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("near", T.ArrayType(T.StringType()))])
    kept = docs.drop("toxicity", "toxic_like", "judged")
    judged = kept.withColumn("judged", F.arrow_udf(judge, kind)(F.col(text_col)))
    return judged.select(*[F.col(f"`{c}`") for c in kept.columns], F.col("judged.score").alias("toxicity"), F.col("judged.near").alias("toxic_like"))
