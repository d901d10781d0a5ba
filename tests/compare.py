"""Result comparison between a Spark DataFrame and a DuckDB query, as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0)
        return ("float", v)
    return (type(v).__name__, v)


def _sort_key(row):
    def one(n):
        if n is None:
            return ("", "")
        if n[0] == "float":
            return ("num", f"{n[1]:.6g}")
        return (n[0], str(n[1]))

    return tuple(one(n) for n in row)


def normalise(rows):
    out = [tuple(None if v is None else _norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "float" or b[0] == "float":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df: DataFrame, duck_rows, columns=None):
    """Fail unless ``df`` and ``duck_rows`` hold the same rows (any order, floats approximately)."""
    cols = columns or df.columns
    got = normalise([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])
    want = normalise(duck_rows)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_equal(x, y) for x, y in zip(g, w)):
            raise AssertionError(f"row {i} differs:\n spark     {g}\n reference {w}")
