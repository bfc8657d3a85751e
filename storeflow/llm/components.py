"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.scratch import Scratch


def _toward_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Re-hang each node's neighbours on the smallest node among the node and its neighbours.

    With ``keep_larger`` the neighbours above the node move; otherwise those below it and the node itself.
    Alternating the two steps ends with one star per component, centred on its smallest node.
    """
    if keep_larger:
        around = edges.union(edges.select("parent", "node")).toDF("hub", "other")
    else:
        around = edges.toDF("hub", "other")
    smallest = around.groupBy("hub").agg(F.least(F.min("other"), F.col("hub")).alias("root"))
    moved = around.join(smallest, "hub")
    if keep_larger:
        out = moved.where("other > hub").select(F.col("other").alias("node"), F.col("root").alias("parent"))
    else:
        out = moved.select(F.col("other").alias("node"), F.col("root").alias("parent")).union(
            smallest.select(F.col("hub").alias("node"), F.col("root").alias("parent"))
        )
    return out.where("node > parent").distinct()


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` that is not its component's smallest node.

    ``edges`` has two columns of one orderable type. Only counts reach Spark's driver; each round is
    written to shared storage, and hub nodes are pre-aggregated before every shuffle.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where("node > parent")
    current, before = scratch.save(links.distinct()), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.withColumnRenamed("parent", "root")
        step = scratch.save(_toward_smallest(_toward_smallest(current, True), False))
        scratch.drop(current)
        current, before = step, state
