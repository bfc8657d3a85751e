"""Column expressions shared by the operators.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation and are pushed through projections by the optimizer.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wide enough for any money or age text seen in practice; text that does not
# fit becomes null instead of failing the job.
_PARSE_DECIMAL = "decimal(38,10)"

# A decimal number, with or without an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def text_to_decimal(c: Column | str) -> Column:
    """The decimal number a text spells, surrounding blanks ignored; null when it is not one."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col).try_cast(_PARSE_DECIMAL)


def text_to_money(c: Column | str) -> Column:
    """Text price rounded half up to cents, as ``decimal(18,2)``; null when not a number.

    Digits after the third decimal can't change the result, so they are cut
    off as text: parsing them would round once before the cents are rounded.
    """
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    cut = F.regexp_replace(col, r"^([+-]?[0-9]*\.[0-9]{3})[0-9]+\z", "$1")
    return F.round(text_to_decimal(cut), 2).try_cast("decimal(18,2)")


def text_to_int_truncated(c: Column | str) -> Column:
    """Integer part of the number a text spells, truncated toward zero.

    The fraction is cut off as text, so no number of decimals rounds the value
    up (with an exponent: up to the 15 digits of a double); a value outside the
    32-bit range is null.
    """
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    whole = F.regexp_replace(col, r"^([+-]?)(?=\.?[0-9])([0-9]*)\.[0-9]*\z", "$10$2")
    return F.when(col.rlike("[eE]"), F.when(text_to_decimal(col).isNotNull(), col.try_cast("double").try_cast("int"))).otherwise(
        text_to_decimal(whole).try_cast("int")
    )


def text_to_whole(c: Column | str, dtype: T.DataType) -> Column:
    """The whole number a text spells, surrounding blanks ignored; null when it isn't one or doesn't fit ``dtype``.

    A fraction of zeros is allowed, an exponent isn't.
    """
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(col.rlike(r"^[+-]?[0-9]+(\.0+)?\z"), F.split_part(col, F.lit("."), F.lit(1)).try_cast(dtype))


def text_to_cents(c: Column | str) -> Column:
    """Like ``text_to_money``, for digits with an optional sign and fraction only."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(col).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), text_to_money(col))


def text_to_date(c: Column | str) -> Column:
    """The date of a text that is exactly ``yyyy-MM-dd``; null when there is no such day."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), col.try_cast("date"))


def split_keep_empty(c: Column | str, separator: str = ",") -> Column:
    """Split at every literal ``separator``, keeping empty entries; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, re.escape(separator), -1)


def split_on_chars(c: Column | str, delimiters: str) -> Column:
    """Split at any one of the characters in ``delimiters``, keeping empty tokens."""
    col = F.col(c) if isinstance(c, str) else c
    cls = "".join(re.escape(ch) for ch in delimiters)
    return F.split(col, f"[{cls}]", -1)


def split_literal(c: Column | str, separator: str) -> Column:
    """Split at a literal separator in which pattern characters mean nothing special."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, "\\Q" + separator.replace("\\E", "\\E\\\\E\\Q") + "\\E", -1)


def month_label(c: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM")


def quarter_label(c: Column | str) -> Column:
    """Calendar quarter of a date as ``yyyyQn`` (n = 1 for January to March)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.year(col).cast("string"), F.lit("Q"), F.quarter(col).cast("string"))


def strict_iso_date(c: Column | str) -> Column:
    """The date a text spells as exactly ``yyyy-MM-dd`` and a real calendar day, else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(col, "yyyy-MM-dd"))


# ASCII whitespace as the C locale knows it: space, tab, line feed, vertical
# tab, form feed and carriage return.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
WORD_PATTERN = "[^ \\t\\n\\x0B\\f\\r]+"
ASCII_LETTERS_PATTERN = "[A-Za-z]+"


def count_char(c: Column | str, ch: str) -> Column:
    """Occurrences of one character, as a long, without a regular expression."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))).cast("long")
