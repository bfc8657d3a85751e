"""Approximate nearest neighbours by adaptive dimension scan.

Vectors are dealt to the lists of their nearest centres and a query scans the
lists nearest to it. Inside a list all vectors are rotated at random, so that
the first dimensions of a difference are a fair sample of the rest. The scan
adds up distances a block of columns at a time; a candidate is given up as soon
as its partial distance makes it implausible, by a hypothesis test, that the
whole one is among the best.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

COLUMN_BLOCK = 16
DOUBT = 2.1  # widths of the partial distance's error that a candidate is granted
ROWS_AT_ONCE = 1024
BLOCK_VECTORS = 8192  # vectors of one list that one task scans


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _rotation(dims: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]


def _centres(sample: np.ndarray, count: int, seed: int) -> np.ndarray:
    """A few rounds of k-means over a sample."""
    draw = np.random.default_rng(seed)
    centres = sample[draw.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(8):
        nearest = _squares(sample, centres).argmin(1)
        for k in np.unique(nearest):
            centres[k] = sample[nearest == k].mean(0)
    return np.unique(centres, axis=0)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


def scan(query: np.ndarray, own: int, rotated: np.ndarray, spun: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The k nearest of ``vectors`` to ``query``, without the row ``own``: exact distances, ties to the smaller id.

    ``rotated`` and ``spun`` are the vectors and the query after rotation.
    """
    dims, best, limit = len(query), [], np.inf
    for lo in range(0, len(ids), ROWS_AT_ONCE):
        alive = lo + np.flatnonzero(ids[lo : lo + ROWS_AT_ONCE] != own)
        partial = np.zeros(len(alive))
        for d in range(0, dims, COLUMN_BLOCK):
            partial += ((rotated[alive, d : d + COLUMN_BLOCK] - spun[d : d + COLUMN_BLOCK]) ** 2).sum(1)
            seen = min(d + COLUMN_BLOCK, dims)
            slack = (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < dims else 1 + 1e-9
            plausible = partial * (dims / seen) <= limit * slack + 1e-12
            alive, partial = alive[plausible], partial[plausible]
        exact = np.sqrt(((vectors[alive] - query) ** 2).sum(1))
        best = sorted([*best, *zip(exact.tolist(), ids[alive].tolist(), strict=True)])[:k]
        if len(best) == k:
            limit = best[-1][0] ** 2
    return best


def _scan_list(k: int, seed: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(queries) and len(stored):
            vectors, ids = _matrix(stored.column("vector")), stored.column("id").to_numpy()
            asked = _matrix(queries.column("vector"))
            turn = _rotation(vectors.shape[1], seed)
            rotated, spun = vectors @ turn, asked @ turn
            for i, own in enumerate(queries.column("id").to_pylist()):
                out += [(own, near, d) for d, near in scan(asked[i], own, rotated, spun[i], vectors, ids, k)]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "near_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return run


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    lists: int = 64,
    probes: int = 44,
    sample_rows: int = 20_000,
    seed: int = 5,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score``: each query's k nearest vectors other than itself.

    ``score`` is the Euclidean distance of the original vectors in double
    precision; ties go to the smaller id. Every vector is indexed; only the
    lists' centres are fitted, on about ``sample_rows`` vectors. A query scans its
    ``probes`` nearest lists, and further ones until they hold enough vectors for k results.

    A vector takes no part if it or its id is null, if it is zero, holds a null or
    a non-finite value, or has another length than most. Rows that repeat an id
    stand for themselves, and a query skips all rows of its own id. An empty table
    gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    shape = "query_id long, rank int, near_id long, score double"

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where("id is not null and vector is not null").where(fine)

    stored = usable(vectors)
    lengths = stored.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return spark.createDataFrame([], shape).withColumnRenamed("near_id", id_col)
    dims, total = lengths
    stored = stored.where(F.size("vector") == dims)
    place = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    sample = stored.where(place < sample_rows / total).orderBy("id", "vector").toArrow()
    if len(sample) == 0:
        sample = stored.orderBy("id", "vector").limit(1).toArrow()
    # small tables get fewer lists, so that lists hold enough to choose from
    centres = _centres(_matrix(sample.column("vector")), int(min(lists, max(1, total // 100))), seed)

    def nearest_lists(count: int) -> Callable[[pa.Array], pa.Array]:
        def run(column: pa.Array) -> pa.Array:
            squares = _squares(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1), centres)
            return pa.array(np.argsort(squares, 1, kind="stable")[:, :count].astype(np.int32).tolist(), pa.list_(pa.int32()))

        return run

    def ranked_lists(count: int) -> Column:
        return F.arrow_udf(nearest_lists(count), ArrayType(IntegerType()))(F.col("vector"))

    listed = stored.withColumn("list", F.get(ranked_lists(1), F.lit(0)))
    held = {r[0]: r[1] for r in listed.groupBy("list").count().collect()}
    parts = F.create_map(*[F.lit(x) for n, c in held.items() for x in (n, -(-c // BLOCK_VECTORS))])
    sizes = F.create_map(*[F.lit(x) for n, c in held.items() for x in (n, c)])
    dealt = listed.withColumn("part", F.pmod(F.xxhash64("id"), F.element_at(parts, F.col("list"))).cast("int"))

    order = ranked_lists(len(centres))
    asked = usable(queries).where(F.size("vector") == dims).withColumn("order", order)
    # lists in order of nearness, with the vectors held by those before each
    steps = F.transform("order", lambda n, i: F.struct(n.alias("list"), i.alias("i"), F.aggregate(
        F.slice("order", 1, i), F.lit(0), lambda a, b: a + F.coalesce(F.element_at(sizes, b), F.lit(0)).cast("int")).alias("before")))
    probed = asked.select("id", "vector", F.explode(steps).alias("step")).where((F.col("step.i") < probes) | (F.col("step.before") <= 4 * k))
    probed = probed.select("id", "vector", F.col("step.list").alias("list")).where(F.element_at(sizes, F.col("list")).isNotNull())
    probed = probed.withColumn("part", F.explode(F.sequence(F.lit(0), F.element_at(parts, F.col("list")) - 1)))
    found = probed.groupBy("list", "part").cogroup(dealt.groupBy("list", "part")).applyInArrow(
        _scan_list(k, seed), "query_id long, near_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy("score", "near_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("near_id").alias(id_col), "score")
    )
