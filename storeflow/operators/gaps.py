"""Runs of rows whose times lie close together, such as sessions and trips.

Rows of one key are first gathered by stretches of time as long as the largest
gap: such rows always belong to one run. Only these parts, a few for each key
and day, are put in order, however many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slot(ts: str, seconds: int) -> Column:
    """The number of the stretch of ``seconds`` that a time falls in."""
    return F.floor(F.unix_seconds(ts) / seconds)


def with_run_start(parts: DataFrame, key: str, first: str, last: str, seconds: int) -> DataFrame:
    """Adds ``run_start`` to rows that span the times ``first`` to ``last``.

    Rows of one ``key`` belong to one run as long as each begins at most
    ``seconds`` after the latest end before it; spans may overlap.
    """
    in_order = Window.partitionBy(key).orderBy(first)
    end_before = F.max(last).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = end_before.isNull() | (F.unix_micros(first) - F.unix_micros(end_before) > seconds * 1_000_000)
    # starts only grow, so the largest so far is that of the current run
    return parts.withColumn("run_start", F.when(opens, F.col(first))).withColumn("run_start", F.max("run_start").over(in_order))
