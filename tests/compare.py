"""Result comparison between a Spark DataFrame and DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, label: str = "") -> None:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{label}: {len(a)} Spark rows vs {len(b)} SQL rows\n"
            f"  only in Spark: {only_a}\n  only in SQL: {only_b}"
        )
