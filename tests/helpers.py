"""Row normalisation for comparing Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import decimal
import math


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v != v.to_integral_value() else str(int(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((str(k), str(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat().replace("+00:00", "")
    return v


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


# an in-memory database: a local session is a single process, so its tasks can reach it
DATABASE = "jdbc:derby:memory:storeflow_tests;create=true"
DATABASE_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
