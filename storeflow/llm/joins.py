"""Choosing how a table meets a much larger one, and by what names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def sent_if_small(stored: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows to be sent to every task, if a count shows that it is small enough.

    A larger one is left to a shuffled join.
    """
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
