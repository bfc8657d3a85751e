"""Camera reads by camera and by vehicle."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.operators.gaps import time_slot, with_run_start
from storeflow.operators.plates import CYRILLIC_PLATE_LETTERS, LATIN_PLATE_LETTERS, PLATE_PREFIX, is_valid_plate, plate_upper

TRIP_GAP = 12 * 3600  # seconds between two reads of one trip, at most
DAY = 24 * 3600


@cache
def decimal_digits() -> tuple[str, str]:
    """All Unicode decimal digits but 0-9, and the digit 0-9 that each stands for."""
    digits = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.digit(c)) for c in digits)


def vehicle(plate_text: Column) -> Column:
    """The plate a text begins with, in Latin letters and digits 0-9, whatever its case and alphabet; empty if there is none."""
    digits, plain = decimal_digits()
    plate = F.regexp_extract(plate_upper(plate_text), PLATE_PREFIX, 0)
    return F.translate(plate, CYRILLIC_PLATE_LETTERS + digits, LATIN_PLATE_LETTERS + plain)


def reads_by_camera(reads: DataFrame) -> DataFrame:
    """Per camera and UTC day: ``reads``, ``valid_share`` and ``distinct_plates``, the different upper-cased valid texts.

    Texts are counted before cameras, so a plate or camera with very many reads is reduced inside each task.
    """
    upper = plate_upper(F.col("plate_text"))
    day = F.date_from_unix_date(time_slot("read_at", DAY).cast("int"))
    once = reads.dropDuplicates(["read_id"]).select("camera_id", day.alias("day"), F.when(is_valid_plate(upper), upper).alias("plate"))
    per_plate = once.groupBy("camera_id", "day", "plate").agg(F.count(F.lit(1)).alias("n"))
    valid = F.coalesce(F.sum(F.when(F.col("plate").isNotNull(), F.col("n"))), F.lit(0))
    return per_plate.groupBy("camera_id", "day").agg(
        F.sum("n").alias("reads"), (valid / F.sum("n")).alias("valid_share"), F.count("plate").alias("distinct_plates")
    )


def vehicle_trips(reads: DataFrame, gap: int = TRIP_GAP) -> DataFrame:
    """One row per trip: ``vehicle``, ``trip_start``, ``trip_end``, ``reads`` and ``cameras`` in the order of the reads.

    A trip is a longest run of a vehicle's reads that lie at most ``gap`` seconds
    apart. Reads without a plate or a time belong to no trip; a read uploaded
    twice counts once.
    """
    once = reads.where("read_at is not null").dropDuplicates(["read_id"]).withColumn("vehicle", vehicle(F.col("plate_text"))).where("vehicle != ''")
    seen = F.array_sort(F.collect_list(F.struct("read_at", "read_id", "camera_id")))
    parts = once.groupBy("vehicle", time_slot("read_at", gap).alias("slot")).agg(
        F.min("read_at").alias("first"), F.max("read_at").alias("last"), seen["camera_id"].alias("cameras")
    )
    in_order = F.array_sort(F.collect_list(F.struct("slot", "cameras")))
    trips = with_run_start(parts, "vehicle", "first", "last", gap).groupBy("vehicle", F.col("run_start").alias("trip_start"))
    return trips.agg(
        F.max("last").alias("trip_end"), F.sum(F.size("cameras")).alias("reads"), F.flatten(in_order["cameras"]).alias("cameras")
    )
