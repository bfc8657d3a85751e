"""Loading text orders, comparing a sample with its original, and following vehicles, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.operators.loading import typed_rows
from storeflow.operators.quality import column_scores, value_counts
from storeflow.operators.trips import reads_by_camera, vehicle_trips
from storeflow.sources.tables import PLATE_READS

READS = {
    "whole": {"34": 34, " 34.0 ": 34, "-7": -7, "+7.00": 7, "34.5": "bad", "1e3": "bad", "": "bad", "n/a": "bad", "2147483648": "bad", "٣": "bad", "1\n": "bad", None: None},
    "money": {"1.005": Decimal("1.01"), " 447.18": Decimal("447.18"), "-0.00499999999999": Decimal("0.00"), "1e3": "bad", ".5": "bad", "1" * 17: "bad", "NaN": "bad", None: None},
    "day": {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": "bad", "03.09.2024": "bad", " 2024-09-03": "bad", "2024-9-3": "bad", "2024-09-03T00:00": "bad", None: None},
    "note": {"Null": "Null", " x ": " x ", "": "", None: None},
}


def test_every_row_is_typed_or_set_apart(spark):
    schema = T.StructType([T.StructField("whole", T.IntegerType()), T.StructField("money", T.DecimalType(18, 2)),
                           T.StructField("day", T.DateType()), T.StructField("note", T.StringType())])
    rows = [tuple(value if c == name else None for c in READS) for name, cases in READS.items() for value in cases]
    rows += rows[:3]
    typed, apart = typed_rows(spark.createDataFrame(rows, "whole string, money string, day string, note string"), schema)
    assert typed.schema == schema
    wanted = [tuple(READS[c][v] for c, v in zip(READS, row, strict=True)) for row in rows]
    assert sorted(map(tuple, typed.collect()), key=repr) == sorted((w for w in wanted if "bad" not in w), key=repr)
    assert sorted(map(tuple, apart.collect()), key=repr) == sorted((r for r, w in zip(rows, wanted, strict=True) if "bad" in w), key=repr)


def test_scores_of_equal_different_and_missing_distributions(spark):
    kinds = {"same": "numerical", "apart": "numerical", "day": "datetime", "kind": "categorical", "none": "numerical"}
    real = spark.createDataFrame([(i, i, dt.date(2024, 1, 1 + i), "a" if i else None, None) for i in range(4)], "same int, apart int, day date, kind string, none int")
    sample = spark.createDataFrame([(f" {i}.0", str(i + 9), f"2024-01-0{1 + i // 2}", "a" if i > 1 else "b", "7") for i in range(4)] * 2, "same string, apart string, day string, kind string, none string")
    stored = value_counts(real, sample, kinds).checkpoint()
    got = {r.column_name: (r.real_values, r.synthetic_values, r.score) for r in column_scores(stored, kinds).collect()}
    assert got == {"same": (4, 8, 1.0), "apart": (4, 8, 0.0), "day": (4, 8, 0.5), "kind": (4, 8, 0.5), "none": (0, 8, None)}


def test_vehicle_is_followed_whatever_its_alphabet(spark):
    t = dt.datetime(2024, 9, 1, 11)
    hours = [(0, "а123вс77"), (12, "A123BC77x"), (12, "A١٢٣BC77"), (24.01, "a123bc77"), (1, "A123BC777"), (2, "A12"), (3, None)]
    rows = [(i, i % 3, t + dt.timedelta(hours=h), text) for i, (h, text) in enumerate(hours)]
    reads = spark.createDataFrame([*rows, *rows[:2]], PLATE_READS)
    got = sorted((r.vehicle, (r.trip_start - t) / dt.timedelta(hours=1), r.reads, r.cameras) for r in vehicle_trips(reads).collect())
    assert got == [("A123BC77", 0.0, 3, [0, 1, 2]), ("A123BC77", pytest.approx(24.01), 1, [0]), ("A123BC777", 1.0, 1, [1])]
    days = {(r.camera_id, r.day.day): (r.reads, r.valid_share, r.distinct_plates) for r in reads_by_camera(reads).collect()}
    assert days == {(0, 1): (2, 0.5, 1), (1, 1): (2, 1.0, 2), (2, 1): (2, 0.5, 1), (0, 2): (1, 1.0, 1)}
    assert reads_by_camera(reads).agg(F.sum("reads")).first()[0] == len(rows)
    assert vehicle_trips(reads.limit(0)).count() == 0
