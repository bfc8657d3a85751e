"""Positions within groups without sending a whole group to one task.

``row_number()`` over a window partitioned by the group key puts every row
of a group into one task; a group holding a large share of all rows would
then run alone. Here the rows are range-partitioned on (group, order keys),
so a large group spreads over many tasks, and written once to the reliable
checkpoint with their place in it. From that copy each task's rows are
counted per group; the counts give every (group, task) its starting offset,
and a row's position is its offset plus its index in the task. Counts and
result must read the same copy: two range sorts of the same rows may cut
them at different places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_in_order(
    df: DataFrame, group: str | None, order: Sequence[str | Column], name: str = "position"
) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each ``group`` value (or over all rows) in ``order``.

    The order must be total (end it with a unique column); then the result
    is the same however the input is partitioned.
    """
    keys = ([F.col(group)] if group else []) + [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_task", F.shiftright("_mid", _INDEX_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    ).checkpoint(eager=True)
    group_cols = [group] if group else []
    counts = ordered.groupBy(*group_cols, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ordered.join(offsets.select(*group_cols, "_task", "_offset", "_first"), [*group_cols, "_task"])
    return joined.withColumn(name, F.col("_offset") + F.col("_idx") - F.col("_first") + 1).drop(
        "_mid", "_task", "_idx", "_offset", "_first"
    )
