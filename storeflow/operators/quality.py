"""How closely a synthetic table follows the real one, column by column.

Equal values of a column are counted once for both tables, in one aggregation
with a map-side step. The distance between two distributions then needs the
distinct values only, and they stay distributed too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.functions.columns import text_to_date, text_to_decimal
from storeflow.operators.profiling import running_sum, value_text

_EXACT = "decimal(38,0)"
VALUE_COUNTS_SCHEMA = "column_name string, number decimal(38,10), text string, real bigint, synthetic bigint"


def _number(c: str, sdtype: str, dtype: T.DataType) -> Column:
    """A numerical or datetime value on one scale for both tables; null for a category and for unreadable text."""
    if sdtype == "numerical":
        number = text_to_decimal(F.col(c)) if isinstance(dtype, T.StringType) else F.col(c)
    elif sdtype == "datetime":
        number = F.unix_date(text_to_date(F.col(c)) if isinstance(dtype, T.StringType) else F.col(c))
    else:
        number = F.lit(None)
    return number.cast("decimal(38,10)")


def _values(df: DataFrame, sdtypes: Mapping[str, str], real: int) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.lit(s == "categorical").alias("category"), _number(c, s, types[c]).alias("number"),
            (value_text(c, types[c]) if s == "categorical" else F.lit(None).cast("string")).alias("text"),
        )
        for c, s in sdtypes.items()
    ])).alias("v")
    return df.select(cells).where("v.category or v.number is not null").select(
        "v.column_name", "v.number", "v.text", F.lit(real).alias("real"), F.lit(1 - real).alias("synthetic")
    )


def value_counts(real: DataFrame, synthetic: DataFrame, sdtypes: Mapping[str, str]) -> DataFrame:
    """How often each value of each column occurs in both tables; ``sdtypes`` says how a column's values compare."""
    both = _values(real, sdtypes, 1).unionByName(_values(synthetic, sdtypes, 0))
    return both.groupBy("column_name", "number", "text").agg(F.sum("real").alias("real"), F.sum("synthetic").alias("synthetic"))


def column_scores(counts: DataFrame, sdtypes: Mapping[str, str]) -> DataFrame:
    """``column_name``, ``sdtype``, ``real_values``, ``synthetic_values`` and ``score`` from a stored table of value counts.

    ``score`` is 1 for equal distributions and 0 for distributions that share
    nothing. For numbers and dates it is 1 less the greatest difference between
    the shares of values up to any point, for categories 1 less half the sum of
    the differences between shares. It is null if either table has no value.
    """
    columns = counts.sparkSession.createDataFrame(list(sdtypes.items()), "column_name string, sdtype string")
    totals = counts.groupBy("column_name").agg(F.sum("real").alias("real_values"), F.sum("synthetic").alias("synthetic_values"))
    # one row for each column of the table
    totals = F.broadcast(columns.join(totals, "column_name", "left").fillna(0))
    # whole numbers, so that no rounding adds up: shares times both totals
    difference = F.col("real").cast(_EXACT) * F.col("synthetic_values") - F.col("synthetic").cast(_EXACT) * F.col("real_values")
    differences = counts.join(totals, "column_name").select("column_name", "sdtype", "number", difference.cast(_EXACT).alias("difference"))
    ordered = running_sum(differences.where("sdtype != 'categorical'"), "number", "difference", "before", group="column_name")
    largest = ordered.groupBy("column_name").agg(F.max(F.abs("before")).cast("double").alias("distance"))
    halves = differences.where("sdtype = 'categorical'").groupBy("column_name").agg((F.sum(F.abs("difference")).cast("double") / 2).alias("distance"))
    possible = F.col("real_values").cast("double") * F.col("synthetic_values")
    return totals.join(largest.unionByName(halves), "column_name", "left").select(
        "column_name", "sdtype", "real_values", "synthetic_values", F.when(possible > 0, 1 - F.col("distance") / possible).alias("score")
    )
