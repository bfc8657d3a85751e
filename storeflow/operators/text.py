"""Text statistics and line splitting of uploaded text files.

Counts follow the C locale: ASCII letters only, words as maximal runs of
characters other than the six ASCII whitespace characters, lines as line
feeds (an unterminated last line is not counted). All three counts come
from one reading of each body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.columns import ASCII_LETTERS_PATTERN, WORD_PATTERN, count_char


def letters(body: Column) -> Column:
    return (F.length(body) - F.length(F.regexp_replace(body, ASCII_LETTERS_PATTERN, ""))).cast("long")


def words(body: Column) -> Column:
    """One mark a word, counted without the white space between: no array of all words."""
    marked = F.regexp_replace(body, WORD_PATTERN, "x")
    return F.length(F.translate(marked, " \t\n\v\f\r", "")).cast("long")


def line_feeds(body: Column) -> Column:
    return count_char(body, "\n")


def text_line_count(files: DataFrame) -> DataFrame:
    """Line feeds per file, empty files included."""
    return files.select("file_id", line_feeds(F.col("body")).alias("lines"))


def text_word_count(files: DataFrame) -> DataFrame:
    """Words per file, empty files included."""
    return files.select("file_id", words(F.col("body")).alias("words"))


def text_letter_count(files: DataFrame) -> DataFrame:
    """ASCII letters per file, empty files included."""
    return files.select("file_id", letters(F.col("body")).alias("letters"))


def text_stats(files: DataFrame) -> DataFrame:
    """Letters, words and lines per file and the four-line report text."""
    counted = files.select(
        "file_id",
        letters(F.col("body")).alias("letters"),
        words(F.col("body")).alias("words"),
        line_feeds(F.col("body")).alias("lines"),
    )
    report = F.format_string(
        "Input file contains:\n%d letters\n%d words\n%d lines\n", "letters", "words", "lines"
    )
    return counted.withColumn("report", report)


def split_lines(body: Column) -> Column:
    """Lines of a text, cut only at line feeds.

    A final line feed ends the last line and starts no empty one; an empty
    text has no lines. Carriage returns, vertical tabs and form feeds stay
    inside lines.
    """
    parts = F.split(body, "\n", -1)
    return F.when(body.endswith("\n") | (body == ""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def explode_lines(df: DataFrame, body: str, keep: list[str]) -> DataFrame:
    """One row per line of ``body`` with ``line_no`` counting from 1 within the row."""
    return df.select(*keep, F.posexplode(split_lines(F.col(body))).alias("_pos", "line")).select(
        *keep, (F.col("_pos") + 1).cast("long").alias("line_no"), "line"
    )
