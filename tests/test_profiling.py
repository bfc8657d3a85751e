"""Profiling and synthesis checked against brute force and their statistical promises."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from storeflow.operators import events
from storeflow.operators.positions import number_in_order
from storeflow.sources.tables import read_table


def orders_pdf(spark, root):
    return read_table(spark, root, "device_orders").toPandas()


def test_generated_events_are_uniform_and_repeatable(spark):
    users = spark.createDataFrame([(f"user_{i}",) for i in range(1, 4)] + [("user_1",), (None,)], "value string")
    products = spark.createDataFrame([("book",), ("lamp",), ("mug",)], "value string")
    n = 30000
    drawn = events.generate_events(spark, n, 5, users, products).cache()
    assert drawn.count() == n and drawn.select("event_no").distinct().count() == n
    for col, k in (("user", 3), ("product", 3)):
        p = 1 / k
        for r in drawn.groupBy(col).count().collect():
            assert abs(r["count"] / n - p) <= 5 * (p * (1 - p) / n) ** 0.5
    again = events.generate_events(spark, n, 5, users.repartition(4), products)
    assert again.exceptAll(drawn).count() == 0


def test_positions_match_row_number_with_a_hot_group(spark):
    rows = [("hot", i % 97, i) for i in range(5000)] + [(f"g{i % 7}", i % 5, i) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, k int, u int").repartition(6)
    got = number_in_order(df, "g", ["k", "u"], "pos").select("g", "u", "pos")
    from pyspark.sql import Window

    expected = df.select("g", "u", F.row_number().over(Window.partitionBy("g").orderBy("k", "u")).alias("pos"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
