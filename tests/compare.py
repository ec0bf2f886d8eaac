"""Order-free comparison of result rows from Spark, DuckDB and plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v, float_digits: int = 9):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", str(decimal.Decimal(round(v, float_digits)).normalize()) if v == v else "nan")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("list", tuple(norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("str", str(v))


def canon(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, expected, label: str = ""):
    g, e = canon(got), canon(expected)
    if g != e:
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:5]
        only_e = [r for r in e if r not in gs][:5]
        raise AssertionError(f"{label}: {len(g)} rows vs {len(e)} expected\n"
                             f"only in result: {only_g}\nonly expected: {only_e}")
