"""Order-insensitive comparison of query results with tolerance on doubles."""

from __future__ import annotations

import math
from datetime import date, datetime


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 4)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    if v is None:
        return ("null",)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, rel=1e-7, abs_=1e-6):
    """Rows equal as multisets; doubles within tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row width {len(ra)} vs {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, rel, abs_), f"row {i} column {j}: {x!r} != {y!r}\n{ra}\n{re_}"
