"""Byte-level BPE encoding and decoding of documents.

Spark splits the documents into words by the tokenizer's pattern and hands them
to Arrow batches. There each distinct word is merged once: in all words at the
same time, the adjacent pair of lowest rank becomes one token, until no pair has
a rank. Documents then look their words up by position. Nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern of the rank files, with white space spelled out because Java's \s knows ASCII only.
_SPACES = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACES}\p{{L}}\p{{N}}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_NO_MERGE = 1 << 32  # from here on, a pair's value is no token
_FREE = 1 << 60  # a cell that no token owns


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank from a local ``.tiktoken`` file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(ranked)
    for token, rank in ranked:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


@dataclass
class MergeTable:
    """Which token two tokens merge to.

    Each left token's row of right tokens is laid into free cells of one shared space: the
    upper half of ``cells[offsets[a] + b]`` is a if tokens a and b merge, and the lower half
    is then the token they merge to. ``settled[t]`` tells that token t merges only to tokens
    of higher rank, so that making one t can't come before making the next.
    """

    offsets: np.ndarray
    cells: np.ndarray
    settled: np.ndarray


def merge_table(tokens: list[bytes]) -> MergeTable:
    """Lay out all pairs of tokens that are a token together."""
    rank = {t: i for i, t in enumerate(tokens)}
    rows: dict[int, list[tuple[int, int]]] = {}
    settled = np.ones(len(tokens), bool)
    for token, merged in rank.items():
        for cut in range(1, len(token)):
            left, right = rank.get(token[:cut]), rank.get(token[cut:])
            if left is not None and right is not None:
                rows.setdefault(left, []).append((right, merged))
                settled[[part for part in (left, right) if part > merged]] = False
    pairs = sum(map(len, rows.values()))
    span = max(4 * pairs, 1024)
    owner, offsets, draw = np.full(span + len(tokens), -1, np.int32), np.zeros(len(tokens), np.int32), np.random.default_rng(1)
    merges = np.zeros(len(owner), np.int32)
    for left, row in sorted(rows.items(), key=lambda x: -len(x[1])):
        right, merged = np.array(row).T
        while True:
            offset = int(draw.integers(span))
            if (owner[offset + right] < 0).all():
                break
        offsets[left] = offset
        owner[offset + right] = left
        merges[offset + right] = merged
    return MergeTable(offsets, np.where(owner < 0, _FREE, owner.astype(np.int64) << 32 | merges), settled)


def _as_tokens(distinct: pa.Array, first_tokens: np.ndarray, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words' bytes, and how many each word has; one that is a token is that alone, since merging leads to every token."""
    _, ends, data = distinct.buffers()
    ends = np.frombuffer(ends, np.int64)[: len(distinct) + 1]
    raw = np.frombuffer(data, np.uint8)[: ends[-1]] if data else np.zeros(0, np.uint8)
    whole = pc.fill_null(pc.index_in(distinct, tokens), -1).to_numpy(zero_copy_only=False)
    ready, size = whole >= 0, np.diff(ends)
    kept = np.repeat(~ready, size)
    kept[ends[:-1][ready]] = True
    values = first_tokens[raw]
    values[ends[:-1][ready]] = whole[ready]
    return values[kept], np.where(ready, 1, size)


def merge_words(ids: np.ndarray, sizes: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge the tokens ``ids`` of many words, of which each has ``sizes``, lowest rank and leftmost first.

    All words take a turn together. In a turn a word merges every place of its lowest pair, or only the
    leftmost if the new token could merge on at a lower rank.
    """
    ids, kept, starts = ids.copy(), np.ones(len(ids), bool), np.cumsum(sizes) - sizes
    place, size = np.flatnonzero(np.repeat(sizes > 1, sizes)), sizes[sizes > 1]
    while len(size):
        first, now = np.cumsum(size) - size, ids[place]
        pairs = np.full(len(now), _NO_MERGE)
        pairs[:-1] = table.cells[table.offsets[now[:-1]] + now[1:]] ^ (now[:-1].astype(np.int64) << 32)
        pairs[first[1:] - 1] = _NO_MERGE  # the next word begins there
        lowest = np.minimum.reduceat(pairs, first)
        going = lowest < _NO_MERGE
        at = np.flatnonzero(pairs == np.repeat(np.where(going, lowest, -1), size))
        # of places that overlap, every other one from the left
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
        leftmost = np.diff(np.searchsorted(first, at, "right"), prepend=0) > 0
        at = at[((at - run) % 2 == 0) & (table.settled[pairs[at]] | leftmost)]
        ids[place[at]] = pairs[at]
        kept[place[at + 1]] = False
        stay = np.repeat(going, size)
        stay[at + 1] = False
        place, size = place[stay], np.add.reduceat(stay, first, dtype=np.int64)[going]
    return ids[kept], np.add.reduceat(kept, starts, dtype=np.int64) if len(starts) else sizes


def _bounds(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def _encode_batches(table: MergeTable, first_tokens: np.ndarray, tokens: pa.Array, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn (document, words) into (document, tokens)."""

    def encode(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        words = texts.flatten().dictionary_encode()
        merged, sizes = merge_words(*_as_tokens(words.dictionary.cast(pa.large_binary()), first_tokens, tokens), table)
        found = pa.ListArray.from_arrays(_bounds(sizes), pa.array(merged)).take(words.indices)
        ends = found.offsets.take(_bounds(np.asarray(texts.value_lengths())))
        return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, found.values)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield encode(batch.column(0), batch.column(1))
            # the next batch is read while this frame waits: hold nothing of the last one
            batch = None
            pa.default_memory_pool().release_unused()

    return run


def encode_documents(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``token_ids``, an array of ranks.

    The whole text is encoded, each match of the split pattern by itself and
    without special tokens. A null or empty text gives an empty array. Rows are
    independent: repeated and null ids are returned as they are, other columns are
    ignored, and an empty table gives an empty result. A long word takes a turn for
    each token it is merged from, so random letters without a break cost up to the
    square of their length. A task holds ``spark.sql.execution.arrow.maxBytesPerBatch``
    of split texts at once: see ``small_batches``.
    """
    rank = {t: i for i, t in enumerate(tokens)}
    first = np.array([rank[bytes([b])] for b in range(256)], np.int32)
    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))
    encode = _encode_batches(merge_table(tokens), first, pa.array(tokens, pa.large_binary()), [id_col, "token_ids"])
    return docs.select(F.col(id_col), words.alias("words")).mapInArrow(encode, T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
    ]))


def decode_documents(encoded: DataFrame, tokens: list[bytes], ids_col: str = "token_ids") -> DataFrame:
    """Replace ``ids_col`` by ``decoded``, the concatenated bytes of its tokens; null ids give null, unknown tokens nothing."""
    pieces = pa.array(tokens, pa.binary())

    @F.arrow_udf(T.BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        each = ids.flatten()
        each = pc.if_else(pc.and_(pc.greater_equal(each, 0), pc.less(each, len(pieces))), each, None)
        found = pieces.take(each)
        _, ends, data = found.buffers()
        at = _bounds(np.asarray(pc.fill_null(ids.value_lengths(), 0)))
        joined = pa.array(np.frombuffer(ends, np.int32)[np.asarray(at)])
        texts = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, joined.buffers()[1], data])
        return pc.if_else(ids.is_valid(), texts, None)

    return encoded.withColumn("decoded", decode(ids_col)).drop(ids_col)
