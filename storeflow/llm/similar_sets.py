"""Group documents whose word-shingle sets are nearly equal: an exact Jaccard similarity join.

Two sets with Jaccard similarity ``t`` or more share a token among their first
``n - ceil(t * n) + 1`` tokens under *every* order of all tokens. Candidates
must pass three such orders:

1. rare tokens first, so that a passage many documents share names no candidates;
2. ascending token hash;
3. descending token hash.

The first order needs token counts, which the cluster takes over a fixed share
of the token space (the *pool*): pool tokens come first, rare ones leading, and
the other tokens follow by hash. Any fixed order keeps the join exact. With a
set of its own size or larger, a set shares more than ``t * n`` tokens, so one
of them is in a shorter prefix: a token that all its holders have in the later
places of their prefixes names no candidates either.
Documents that share a first-order prefix token meet in a group named after
the token's smallest holder; large groups are split into blocks that meet in
pairs. Inside a block a search compares only documents not yet connected, under
orders 2 and 3 first and then on the whole sets, and returns one link per
connected document instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.llm.components import components
from storeflow.llm.joins import sent_if_small, unused_name
from storeflow.llm.scratch import Scratch
from storeflow.llm.words import mix, shingle_sets

POOL_FACTOR = 1.6  # pool size over the usual prefix length
BLOCK_SHINGLES = 400_000  # shingles of a group that one task compares with as many others
FILTER_BITS = 27  # size of the bitmap of shared tokens, as a power of two


def _least_overlap(n: int, percent: int) -> int:
    """Fewest shingles a set of n must share with any set at ``percent`` similarity or more."""
    return -(-percent * n // 100)


def _least_overlap_with_larger(n: int, percent: int) -> int:
    """Fewest shingles a set of n must share with any set of n or more at ``percent`` similarity or more."""
    return -(-2 * percent * n // (100 + percent))


def _in_pool(tokens: np.ndarray, bound: int) -> np.ndarray:
    return (tokens & np.uint64(0xFFFFFFFF)) < np.uint64(bound)


def _set_key(tokens: np.ndarray) -> int:
    return int((mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) ^ np.uint64(len(tokens))).view(np.int64))


def _describe(size: int, percent: int, bound: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: set size, set key, and the tokens that may stand in its first-order prefix.

    ``spare`` is the number of the prefix's places less those tokens in the pool; the last ``later`` places matter to smaller sets only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, key, spare, later, lists = [], [], [], [], []
            for tokens in shingle_sets(batch.column(1), size):
                n = len(tokens)
                prefix = n - _least_overlap(n, percent) + 1 if n else 0
                pooled = _in_pool(tokens, bound)
                chosen = tokens[pooled]
                missing = prefix - len(chosen)
                if missing > 0:
                    chosen = np.concatenate([chosen, tokens[~pooled][:missing]])
                count.append(n)
                key.append(_set_key(tokens))
                spare.append(missing)
                later.append(_least_overlap_with_larger(n, percent) - _least_overlap(n, percent))
                lists.append(chosen)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]).astype(np.int32)
            flat = np.concatenate([*lists, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(key, pa.int64()), pa.array(spare, pa.int32()),
                 pa.array(later, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["id", "n_shingles", "set_key", "spare", "later", "tokens"],
            )

    return run


def _full_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per (set key, text): the whole shingle set, if the text does have that set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lists = [], []
            for key, tokens in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size), strict=True):
                if _set_key(tokens) == key:
                    kept.append(key)
                    lists.append(tokens.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64()), pa.array(lists, pa.binary())], ["node", "shingles"])

    return run


def _shared_with(tokens: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many of ``tokens`` (sorted) each of the other arrays holds."""
    flat = np.concatenate(others)
    at = np.minimum(np.searchsorted(tokens, flat), len(tokens) - 1)
    hit = np.concatenate([[0], np.cumsum(tokens[at] == flat)])
    ends = np.cumsum([len(x) for x in others])
    return np.diff(np.concatenate([[0], hit[ends]]))


def connected(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each sorted token set, the first set it is connected to by links of ``percent`` similarity or more."""
    size = np.array([len(s) for s in sets])
    prefix = [n - _least_overlap(n, percent) + 1 for n in size.tolist()]
    low = [s[:p] for s, p in zip(sets, prefix, strict=True)]
    high = [s[len(s) - p :] for s, p in zip(sets, prefix, strict=True)]
    root = [-1] * len(sets)
    left = np.arange(len(sets))
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        left = left[left != seed]
        while queue and len(left):
            one = queue.pop()
            near = left[(100 * size[left] >= percent * size[one]) & (100 * size[one] >= percent * size[left])]
            for order in (low, high):
                if len(near):
                    near = near[_shared_with(order[one], [order[i] for i in near]) > 0]
            if not len(near):
                continue
            both = _shared_with(sets[one], [sets[i] for i in near])
            found = near[100 * both >= percent * (size[one] + size[near] - both)]
            for i in found.tolist():
                root[i] = seed
                queue.append(i)
            left = np.setdiff1d(left, found, assume_unique=True)
    return root


def _link_block(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        first = np.unique(nodes, return_index=True)[1]
        raw = table.column("shingles").to_pylist()
        sets = [np.frombuffer(raw[i], np.uint64) for i in first]
        root = np.array(connected(sets, percent))
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"node": nodes[first][moved], "other": nodes[first][root[moved]]})

    return run


def _bitmap(tokens: DataFrame) -> np.ndarray:
    """A bit for each value of ``FILTER_BITS`` middle bits of a token, set if some row of ``tokens`` has that value."""
    slot = F.shiftrightunsigned("token", 32).bitwiseAND(F.lit(2**FILTER_BITS - 1))
    slots = tokens.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    words = slots.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bitmap = np.zeros(2 ** (FILTER_BITS - 6), np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _likely_shared(bitmap: Broadcast[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each of a document's tokens whose bit is set.

    Tokens that no other document holds come first in a prefix. A document whose prefix they fill meets no other and gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens").flatten().to_numpy().view(np.uint64)
            slot = (tokens >> np.uint64(32)) & np.uint64(2**FILTER_BITS - 1)
            found = (bitmap.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
            document = np.repeat(np.arange(batch.num_rows), batch.column("tokens").value_lengths().to_numpy())
            places = batch.column("spare").to_numpy() + np.bincount(document[found], minlength=batch.num_rows)
            found &= places[document] > 0
            holder = pa.array(document[found])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(holder) for c in ("node", "spare", "later")), pa.array(tokens[found].view(np.int64))],
                ["node", "spare", "later", "token"],
            )

    return run


def _candidate_groups(sets: DataFrame, bound: int, scratch: Scratch) -> DataFrame:
    """``(center, node)``: documents sharing a first-order prefix token, grouped by its smallest holder.

    Most tokens have one holder. A bitmap of the others, of fixed size, keeps nearly all of those out of the join.
    """
    held = scratch.save(sets.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1"))
    bitmap = sets.sparkSession.sparkContext.broadcast(_bitmap(held))
    rows = sets.select("node", "spare", "later", "tokens").mapInArrow(_likely_shared(bitmap), "node long, spare int, later int, token long")
    pooled = F.expr(f"(token & 4294967295L) < {bound}L")
    shared = rows.join(held, "token").withColumn("pooled", pooled)
    by_rarity = Window.partitionBy("node").orderBy(F.desc("pooled"), "holders", "token")
    # of the prefix's places, those not taken by tokens no other document holds
    places = F.col("spare") + F.count_if("pooled").over(Window.partitionBy("node"))
    early = ~F.col("pooled") | (F.col("place") <= F.col("places") - F.col("later"))
    prefix = scratch.save(
        shared.withColumns({"place": F.row_number().over(by_rarity), "places": places})
        .where("not pooled or place <= places")
        .select("token", "node", early.alias("early"))
    )
    centers = prefix.groupBy("token").agg(F.min("node").alias("center"), F.count("*").alias("holders"), F.max("early").alias("early"))
    centers = centers.where("holders > 1 and early").select("token", "center")
    return prefix.join(centers, "token").select("center", "node").distinct()


def _blocks(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal each group into blocks of bounded size, and send every pair of its blocks to one task."""
    sized = groups.join(sizes, "node")
    total = sized.groupBy("center").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"), F.count("*").alias("members"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.expr("if(parts = 1, array(0L), sequence(0L, parts - 1))"))
    return (
        sized.join(total.where("members > 1"), "center")
        .select("center", "node", "parts", own.alias("own"), other.alias("other"))
        .where("parts = 1 or own != other")
        .select("center", "node", F.least("own", "other").alias("left_block"), F.greatest("own", "other").alias("right_block"))
    )


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. A
    document's set holds its distinct runs of ``shingle_words`` words; a shorter
    document has its whole word sequence as its one shingle. Documents link when
    ``100 * intersection >= percent * union``; ``component_id`` is the smallest
    id reachable by links, the document's own included.

    A null or blank text has no shingles and links with nothing. Rows with equal
    text always link. Rows that repeat an id are documents of their own and each
    gets a row; a null id is returned as it is and never names a component that
    holds another id. Other columns are ignored. An empty table gives an empty
    result. Shingles and sets are told apart by 64-bit hashes.

    Intermediate tables go to the folder named by ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "similar_documents")
    bound = min(2**32, int(POOL_FACTOR * (100 - percent) / 100 * 2**32))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType
    described = scratch.save(source.mapInArrow(_describe(shingle_words, percent, bound), T.StructType([
        T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType()),
        T.StructField("spare", T.IntegerType()), T.StructField("later", T.IntegerType()), T.StructField("tokens", T.ArrayType(T.LongType())),
    ])).withColumn("place", F.monotonically_increasing_id()))
    filled = described.where("n_shingles > 0")
    holders = scratch.save(filled.groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.min("place").alias("first_place")
    ))
    keys = holders.select(F.col("set_key").alias("node"), F.col("first_id").alias("id"))
    # each set once: the rows to leave out are few or narrow, so the tokens stay where they are
    again = filled.select("set_key", "place").join(holders.select("set_key", "first_place"), "set_key").where("place > first_place")
    again = scratch.save(again.select(F.col("place").alias("again")))
    once = filled.join(sent_if_small(again), F.col("place") == F.col("again"), "left_anti").select(F.col("set_key").alias("node"), "spare", "later", "tokens")
    groups = scratch.save(_candidate_groups(once, bound, scratch))

    sizes = holders.select(F.col("set_key").alias("node"), "n_shingles")
    blocks = scratch.save(_blocks(groups, sizes))
    wanted = scratch.save(blocks.select("node").distinct().join(keys, "node").withColumnRenamed("id", "wanted_id"))
    texts = source.join(sent_if_small(wanted), source.id.eqNullSafe(wanted.wanted_id)).select("node", "text")
    sets = texts.mapInArrow(_full_sets(shingle_words), "node long, shingles binary")
    links = (
        sets.join(sent_if_small(blocks), "node")
        .groupBy("center", "left_block", "right_block")
        .applyInArrow(_link_block(percent), "node long, other long")
    )
    roots = components(links, scratch)

    labelled = described.select("id", "n_shingles", "set_key").join(roots, F.col("set_key") == F.col("node"), "left")
    labelled = labelled.select("id", "n_shingles", F.coalesce("root", "set_key").alias("root"))
    smallest = (
        holders.join(roots, F.col("set_key") == F.col("node"), "left")
        .groupBy(F.coalesce("root", "set_key").alias("root"))
        .agg(F.min("first_id").alias("smallest_id"))
    )
    blank = F.col("n_shingles") == 0
    return labelled.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(blank, F.col("id")).otherwise(F.col("smallest_id")).alias("component_id")
    )


def drop_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without their near copies: of each group of linked documents, the one with the smallest id stays.

    A row is known by its id and text together, so different texts of one id, or without an id, stand for themselves.
    Rows that repeat both stay or go together.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    groups = similar_documents(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", shingle_words, percent)
    name = unused_name(docs, "near_copy")
    others = groups.where(~F.col("key").eqNullSafe(F.col("component_id"))).select(F.col("key").alias(name))
    others = Scratch(docs.sparkSession, "similar_documents").save(others)
    return docs.join(sent_if_small(others), key == F.col(name), "left_anti")
