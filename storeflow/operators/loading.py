"""Typed rows from a table of text, with unreadable rows set apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.functions.columns import text_to_cents, text_to_date, text_to_whole


def _typed(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DecimalType):
        return text_to_cents(c).try_cast(dtype)
    if isinstance(dtype, T.DateType):
        return text_to_date(c)
    return text_to_whole(c, dtype) if isinstance(dtype, T.IntegralType) else F.col(c)


def typed_rows(raw: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Splits rows of text into (rows typed by ``schema``, unreadable rows as they were).

    A row is unreadable when any value that is not null can't be read as its
    column's type. Every row lands in exactly one of the two.
    """
    readable = reduce(Column.__and__, [F.col(f.name).isNull() | _typed(f.name, f.dataType).isNotNull() for f in schema.fields])
    return raw.where(readable).select(*[_typed(f.name, f.dataType).alias(f.name) for f in schema.fields]), raw.where(~readable)
