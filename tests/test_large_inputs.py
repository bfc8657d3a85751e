"""Results that only go wrong once rows spread over many tasks, or once an input is damaged."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storeflow.functions.columns import text_to_int_truncated, text_to_money
from storeflow.operators import records
from storeflow.operators.positions import number_in_order


def test_positions_of_many_rows_with_a_hot_group_and_a_payload(spark):
    rows = spark.range(600_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("g"),
        F.xxhash64("id").alias("key"), "id", F.repeat(F.lit("x"), 40).alias("payload"),
    )
    expected = rows.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("key", "id"))).select("id", "want")
    got = number_in_order(rows, "g", ["key", "id"]).select(F.col("id").alias("got_id"), "position", "payload")
    both = expected.join(got, F.col("id") == F.col("got_id"))
    assert both.agg(F.count("*"), F.count_if(F.col("want") == F.col("position"))).first()[:] == (600_000, 600_000)


def test_every_record_of_a_large_file_has_one_position(spark):
    body = "\n".join(["60000", *(f"Ann Lee{i % 977} {i % 28 + 1} {i % 12 + 1} {1950 + i % 50}" for i in range(60_000)), "date"])
    files = spark.createDataFrame([(k, body) for k in range(2)], "file_id long, body string")
    lines, rejected = records.sort_by_mode(files)
    found = lines.groupBy("file_id").agg(F.count("*"), F.countDistinct("position"), F.max("position")).collect()
    assert [r[1:] for r in found] == [(60_000, 60_000, 60_000)] * 2
    assert rejected.count() == 0


def test_empty_record_file_is_rejected_alone(spark):
    files = spark.createDataFrame([(1, ""), (2, "1\nAnn Lee 1 2 1990\nname\n")], "file_id long, body string")
    lines, rejected = records.sort_by_mode(files)
    assert [r.line for r in lines.collect()] == ["Ann Lee 1.2.1990"]
    assert [(r.file_id, r.sort_mode) for r in rejected.collect()] == [(1, None)]


@pytest.mark.parametrize(
    ("text", "whole", "money"),
    [("12.99999999999", 12, "13.00"), ("-12.99999999999", -12, "-13.00"), ("0.00499999999999", 0, "0.00"), ("1e3", 1000, "1000.00"),
     (".99999999999", 0, "1.00"), ("-.5", 0, "-0.50"), ("1.99999999999999e1", 19, "20.00"), (".", None, "None"), ("5.", 5, "5.00"), (" 7.005 ", 7, "7.01"), ("n/a", None, "None")],
)
def test_numbers_are_parsed_exactly(spark, text, whole, money):
    row = spark.createDataFrame([(text,)], "t string").select(text_to_int_truncated("t"), text_to_money("t")).first()
    assert (row[0], str(row[1])) == (whole, money)
