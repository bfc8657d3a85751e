"""Licence-plate checks on camera reads.

A plate, after Unicode upper-casing, is one plate letter, three digits, two
plate letters and a region of one to three digits. Plate letters are twelve
Cyrillic letters or their Latin lookalikes, freely mixed. Digits are any
Unicode decimal digit (``\\p{Nd}``), as Python's ``\\d`` takes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The twelve plate letters: Cyrillic, then their Latin lookalikes.
CYRILLIC_PLATE_LETTERS = "АВЕКМНОРСТУХ"
LATIN_PLATE_LETTERS = "ABEKMHOPCTYX"

_LETTER = f"[{CYRILLIC_PLATE_LETTERS}{LATIN_PLATE_LETTERS}]"
_DIGIT = "\\p{Nd}"
PLATE_PREFIX = f"^{_LETTER}{_DIGIT}{{3}}{_LETTER}{{2}}{_DIGIT}{{1,3}}"


def plate_upper(text: Column) -> Column:
    return F.upper(text)


def is_valid_plate(upper: Column, strict: bool = False) -> Column:
    """True when the upper-cased text starts with a plate (``strict``: is exactly one).

    ``\\z`` anchors at the very end, so a trailing line break fails the strict
    test. Null is not valid.
    """
    pattern = PLATE_PREFIX + ("\\z" if strict else "")
    return F.coalesce(upper.rlike(pattern), F.lit(False))


def plate_parts(upper: Column, valid: Column) -> tuple[Column, Column]:
    """Number (first six code points) and region (the rest) of a valid plate; null otherwise."""
    number = F.when(valid, F.substring(upper, 1, 6))
    region = F.when(valid, F.substr(upper, F.lit(7)))
    return number, region


def validate_plates(reads: DataFrame) -> DataFrame:
    """Per distinct plate text (null included): reads, upper-cased text, prefix and strict validity."""
    per_text = reads.groupBy("plate_text").agg(F.count(F.lit(1)).alias("reads"))
    upper = plate_upper(F.col("plate_text"))
    return per_text.select(
        "plate_text",
        "reads",
        upper.alias("plate_upper"),
        is_valid_plate(upper).alias("valid"),
        is_valid_plate(upper, strict=True).alias("strict_valid"),
    )


def extract_plate_parts(reads: DataFrame) -> DataFrame:
    """Per distinct plate text: number and region when it is a valid plate."""
    texts = reads.select("plate_text").distinct()
    upper = plate_upper(F.col("plate_text"))
    number, region = plate_parts(upper, is_valid_plate(upper))
    return texts.select("plate_text", number.alias("plate_number"), region.alias("region"))


def check_reads(reads: DataFrame) -> DataFrame:
    """Every camera read once, with its upper-cased text, validity, number and region.

    A read uploaded twice is an identical row; the de-duplication keeps the
    first by ``read_id`` only, with a map-side step in every task.
    """
    once = reads.dropDuplicates(["read_id"])
    upper = plate_upper(F.col("plate_text"))
    valid = is_valid_plate(upper)
    number, region = plate_parts(upper, valid)
    return once.select(
        "read_id",
        "camera_id",
        "read_at",
        upper.alias("plate_upper"),
        valid.alias("valid"),
        number.alias("plate_number"),
        region.alias("region"),
    )
