"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def _norm(value, digits: int):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if abs(value) < 1e12 else float(f"{value:.12g}")
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    return value


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, digits: int = 6) -> None:
    left = normalized([tuple(r) for r in spark_rows], digits)
    right = normalized([tuple(r) for r in duck_rows], digits)
    only_left, only_right = left - right, right - left
    assert not only_left and not only_right, (
        f"spark only: {list(only_left.items())[:5]}\nduckdb only: {list(only_right.items())[:5]}"
        f"\n(spark {sum(left.values())} rows, duckdb {sum(right.values())} rows)")
