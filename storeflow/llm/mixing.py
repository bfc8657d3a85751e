"""Mix sources to target weights: how often each document enters the training mix.

Every document gets a random key, the hash of its id. Each source is sorted by
key in ranges, a prefix sum over the ranges finds the one range in which the
source's budget runs out, and only that range is sorted row by row. What
remains is one key per source, the cut; documents up to it are taken once more
than the others. No document row is shuffled, and a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from storeflow.llm.words import word_counts

RANGE_BITS = 12  # key ranges per source, as a power of two


@F.arrow_udf(LongType())
def _words(texts: pa.Array) -> pa.Array:
    return word_counts(texts)


def share_out(sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float) -> list[float]:
    """Split ``budget`` by weight; a source is filled at ``max_epochs`` times its size and the rest reshared."""
    caps = [max_epochs * s for s in sizes]
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), budget
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= caps[i]]
        for i in full:
            targets[i] = caps[i]
            left -= caps[i]
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def _random_key(id_col: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)


def _cuts(sized: DataFrame, shares: DataFrame) -> DataFrame:
    """Per source, the largest key that the last, partial epoch takes (-1: none)."""
    span = F.shiftright("mix_key", 63 - RANGE_BITS)
    ranges = sized.groupBy("mix_source", span.alias("span")).agg(F.sum("mix_size").alias("words"))
    running = Window.partitionBy("mix_source").orderBy("span")
    last = (
        ranges.withColumn("before", F.sum("words").over(running) - F.col("words"))
        .join(shares.select(F.col("mix_source").alias("s"), "rest"), F.col("mix_source").eqNullSafe(F.col("s")))
        .where("before < rest and rest <= before + words")
        .select("s", F.col("span").alias("last_span"), "before", "rest")
    )
    here = F.col("mix_source").eqNullSafe(F.col("s")) & (span == F.col("last_span"))
    rows = sized.join(last, here).groupBy("s", "last_span", "before", "rest", "mix_key").agg(F.sum("mix_size").alias("words"))
    upto = F.col("before") + F.sum("words").over(Window.partitionBy("s").orderBy("mix_key"))
    nearest = upto - F.col("words") / 2 <= F.col("rest")
    none = F.shiftleft(F.first("last_span"), 63 - RANGE_BITS) - 1
    return (
        rows.withColumn("taken", nearest)
        .groupBy("s")
        .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("mix_key"))), none).alias("cut"))
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Every document with its place in the mix.

    Adds ``mix_size`` (words in the text), ``mix_source_size`` (words in its
    source), ``mix_target`` (words the mix wants of the source) and
    ``mix_copies`` (times the document is taken); columns of those names are
    replaced and all others kept. Sources in code-point order, null last, take
    ``weights`` in turn and share ``share`` times all words; none gets more than
    ``max_epochs`` times its words, and what it can't take goes to the others.

    Whole documents are taken, so a source misses its target by half a document
    at most. A null or blank text has size 0. Rows that repeat an id have the same
    key and are taken together. An empty table gives an empty result. One row per
    source, as many as there are weights to assign, passes through Spark's driver.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_copies", "mix_key", "mix_source")
    sized = docs.select(_words(text_col).alias("mix_size"), _random_key(id_col, seed).alias("mix_key"), F.col(source_col).alias("mix_source"))
    totals = [(r[0], r[1]) for r in sized.groupBy("mix_source").agg(F.sum("mix_size")).collect()]
    totals.sort(key=lambda x: (x[0] is None, x[0] or ""))
    words = [n for _, n in totals]
    own = [weights[i % len(weights)] for i in range(len(totals))]
    targets = share_out(words, own, share * sum(words), max_epochs)
    rows = []
    for (source, size), target in zip(totals, targets, strict=True):
        epochs = int(target // size) if size else 0
        rows.append((source, size, float(target), epochs, float(target - epochs * size)))
    kind = docs.schema[source_col].dataType.simpleString()
    shares = spark.createDataFrame(rows, f"mix_source {kind}, mix_source_size long, mix_target double, epochs int, rest double")
    cuts = dict(_cuts(sized, shares).collect())
    planned = spark.createDataFrame([(*row[:4], cuts.get(row[0], -1)) for row in rows], f"planned_source {kind}, mix_source_size long, mix_target double, epochs int, cut long")
    last = (_random_key(id_col, seed) <= F.col("cut")).cast("int")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    # one row per source, as built above, is small enough for every task
    return docs.join(F.broadcast(planned), F.col(source_col).eqNullSafe(F.col("planned_source"))).select(
        *kept, _words(text_col).alias("mix_size"), "mix_source_size", "mix_target", (F.col("epochs") + last).alias("mix_copies")
    )


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: each document as many times as ``mix_sources`` takes it, with the input's columns."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix_copies"))).alias("mix_copy")
    return mix_sources(docs, **options).select("*", copies).select(*[F.col(f"`{c}`") for c in docs.columns])
