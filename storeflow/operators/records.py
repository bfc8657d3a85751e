"""Person-record files: framing, parsing, formatting and sorting.

A record file holds a count line, one ``first last day month year`` record
per line, and a last line naming the sort mode (``date`` or ``name``). Each
body is one row, so framing is a split and an array slice inside that row;
sorting is a distributed sort whose positions come from per-partition
offsets, so no single task has to hold a large file's records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.operators.positions import number_in_order
from storeflow.operators.text import split_lines

DATE_ORDER = ("year", "month", "day", "last_name", "first_name")
NAME_ORDER = ("last_name", "first_name", "year", "month", "day")
SORT_MODES = {"date": DATE_ORDER, "name": NAME_ORDER}


def framed_lines(files: DataFrame) -> DataFrame:
    """Record lines between the count line and the mode line, with the file's sort mode.

    The count line is dropped unchecked; the mode is kept exactly as written.
    ``line_no`` counts from 1 for the line after the count line. A file with
    fewer than three lines yields no rows.
    """
    lines = files.select("file_id", split_lines(F.col("body")).alias("_lines"))
    n = F.size("_lines")
    framed = lines.where(n >= 3).select(
        "file_id",
        F.element_at("_lines", -1).alias("sort_mode"),
        F.slice("_lines", 2, n - 2).alias("_records"),
    )
    return framed.select(
        "file_id", "sort_mode", F.posexplode("_records").alias("_pos", "line")
    ).select("file_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "sort_mode")


def _leading_digits(field: Column) -> Column:
    digits = F.regexp_extract(F.coalesce(field, F.lit("")), "^[0-9]+", 0)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def parse_fields(line: Column) -> list[Column]:
    """Names and date parts of a record line.

    Fields are maximal runs of characters other than blank and tab; a
    missing name is the empty text; a date part is the value of its field's
    leading ASCII digits, 0 when there are none or the field is missing.
    """
    fields = F.regexp_extract_all(line, F.lit("[^ \\t]+"), 0)
    return [
        F.coalesce(F.get(fields, 0), F.lit("")).alias("first_name"),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("last_name"),
        _leading_digits(F.get(fields, 2)).alias("day"),
        _leading_digits(F.get(fields, 3)).alias("month"),
        _leading_digits(F.get(fields, 4)).alias("year"),
    ]


def parse_records(files: DataFrame) -> DataFrame:
    """One parsed record per record line."""
    framed = framed_lines(files)
    return framed.select("file_id", "line_no", *parse_fields(F.col("line")), "sort_mode")


def format_record() -> Column:
    """``first last d.m.y`` without zero padding."""
    return F.format_string("%s %s %d.%d.%d", "first_name", "last_name", "day", "month", "year")


def format_records(files: DataFrame) -> DataFrame:
    """Each record line rendered as ``first last d.m.y``."""
    return parse_records(files).select("file_id", "line_no", format_record().alias("text"))


def sort_records(records: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Records of each file in ``order``, numbered from 1 within the file.

    Names compare by code point; date parts as numbers; the source line
    number is the last tie-break so the order is total and repeatable.
    """
    keyed = records.select("file_id", "line_no", *order, format_record().alias("line"))
    numbered = number_in_order(keyed, "file_id", [*order, "line_no"], "position")
    return numbered.select("file_id", F.col("position").cast("int").alias("position"), "line")


def sort_records_by_date(files: DataFrame) -> DataFrame:
    """Every file's records by year, month, day, last name, first name."""
    return sort_records(parse_records(files), DATE_ORDER)


def sort_records_by_name(files: DataFrame) -> DataFrame:
    """Every file's records by last name, first name, year, month, day."""
    return sort_records(parse_records(files), NAME_ORDER)


def _padded(c: str) -> Column:
    """A non-negative date part as ten-digit text, so that text order is numeric order."""
    return F.lpad(F.col(c).cast("string"), 10, "0")


def mode_sort_key(mode: Column) -> Column:
    """One array key that orders a record by its file's mode: date parts first, or names first."""
    by_date = F.array(_padded("year"), _padded("month"), _padded("day"), F.col("last_name"), F.col("first_name"))
    by_name = F.array(F.col("last_name"), F.col("first_name"), _padded("year"), _padded("month"), _padded("day"))
    return F.when(mode == "date", by_date).otherwise(by_name)


def sort_by_mode(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sorts each file by the mode its last line names; returns (sorted lines, rejected files).

    The mode compares exactly (``Name`` or ``date `` are unknown). Files of
    both known modes are sorted in one distributed pass on a mode-dependent
    key. A file with an unknown mode yields no records and one row in the
    rejected output with its mode; it does not stop the others. An empty file
    is rejected with a null mode.
    """
    records = parse_records(files).where(F.col("sort_mode").isin(*SORT_MODES))
    keyed = records.select(
        "file_id", "line_no", mode_sort_key(F.col("sort_mode")).alias("_key"), format_record().alias("line")
    )
    numbered = number_in_order(keyed, "file_id", ["_key", "line_no"], "position")
    sorted_lines = numbered.select("file_id", F.col("position").cast("int").alias("position"), "line")
    lines = files.select("file_id", split_lines(F.col("body")).alias("_lines"))
    modes = lines.select("file_id", F.try_element_at("_lines", F.lit(-1)).alias("sort_mode"))
    rejected = modes.where(~F.coalesce(F.col("sort_mode").isin(*SORT_MODES), F.lit(False))).select(
        "file_id", "sort_mode", F.lit("unknown_sort_mode").alias("reason")
    )
    return sorted_lines, rejected
