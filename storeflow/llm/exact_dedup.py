"""Exact de-duplication through counting quotient filters.

Each task builds a filter of its documents' 64-bit fingerprints: the high bits
(the quotient) name a run, and the run lists the sorted low bits (remainders)
with their counts. Runs of one quotient merge without loss, whichever task made
them. Only documents whose fingerprint was counted more than once go on to the
comparison of whole texts by their SHA-256, so no text leaves its task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTIENT_BITS = 12
_REMAINDER_BITS = np.uint64(64 - QUOTIENT_BITS)
_REMAINDER = (np.uint64(1) << _REMAINDER_BITS) - np.uint64(1)


def _normal_bytes(text: str | None) -> bytes:
    """The text in UTF-8 with A-Z lower-cased; null is empty."""
    return (text or "").encode().lower()


def _fingerprint(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little")


def _build_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run: quotient, sorted remainders, counts."""
    prints = [
        _fingerprint(hashlib.sha256(_normal_bytes(t.as_py())).digest()) for batch in batches for t in batch.column(0)
    ]
    values, counts = np.unique(np.array(prints, np.uint64), return_counts=True)
    quotients = values >> _REMAINDER_BITS
    runs, at = np.unique(quotients, return_index=True)
    offsets = pa.array(np.append(at, len(values)).astype(np.int32))
    yield pa.RecordBatch.from_arrays(
        [pa.array(runs.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array((values & _REMAINDER).view(np.int64))),
         pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))],
        ["quotient", "remainders", "counts"],
    )


def _merge_runs(table: pa.Table) -> pa.Table:
    """Merge all runs of one quotient and return the fingerprints counted more than once."""
    remainders = table.column("remainders").combine_chunks().flatten().to_numpy()
    counts = table.column("counts").combine_chunks().flatten().to_numpy()
    merged, at = np.unique(remainders, return_inverse=True)
    total = np.bincount(at, weights=counts)
    quotient = np.uint64(table.column("quotient")[0].as_py())
    repeated = merged[total > 1].view(np.uint64) | (quotient << _REMAINDER_BITS)
    return pa.table({"fingerprint": repeated.view(np.int64)})


def _with_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(_normal_bytes(t.as_py())).digest() for t in batch.column(1)]
        prints = np.array([_fingerprint(d) for d in digests], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(prints, pa.int64()), pa.array([d.hex() for d in digests], pa.string())],
            ["id", "fingerprint", "text_sha256"],
        )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are, after lower-casing A-Z; null is the
    empty text. Of equal texts the row with the largest id stays. Where several
    rows repeat that id and text, one of them stays. A null id is smaller than
    any other. Other columns are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_field = T.StructField("id", source.schema["id"].dataType)
    runs = source.select("text").mapInArrow(_build_filter, "quotient int, remainders array<long>, counts array<long>")
    repeated = runs.groupBy("quotient").applyInArrow(_merge_runs, "fingerprint long")

    digest = T.StructType([id_field, T.StructField("fingerprint", T.LongType()), T.StructField("text_sha256", T.StringType())])
    digests = source.mapInArrow(_with_digest, digest)
    groups = (
        digests.join(repeated, "fingerprint")
        .groupBy(F.col("text_sha256").alias("group_sha256"))
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    same_row = Window.partitionBy("id", "text_sha256").orderBy("fingerprint")
    rows = digests.withColumn("repeat", F.row_number().over(same_row))
    stays = F.col("group_size").isNull() | (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1))
    return rows.join(groups, F.col("text_sha256") == F.col("group_sha256"), "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        stays.alias("kept"),
        "text_sha256",
    )


@F.arrow_udf(T.StringType())
def _text_sha256(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(_normal_bytes(t.as_py())).hexdigest() for t in texts], pa.string())


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, one for each different text, with all their columns.

    Rows meet their verdict, and rows that repeat both id and text each other, by one key, so texts are shuffled once.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.struct(F.col(id_col).alias("id"), "text_sha256").alias("kept_key"))
    marked = docs.withColumn("kept_row", F.struct(F.col(id_col).alias("id"), _text_sha256(text_col).alias("text_sha256")))
    found = marked.join(kept, F.col("kept_row") == F.col("kept_key"), "left_semi")
    return found.dropDuplicates(["kept_row"]).select(*[F.col(f"`{c}`") for c in docs.columns])
