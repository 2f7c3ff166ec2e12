"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import math


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def normalise(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual, expected, digits=9, tol=1e-7):
    """Rows must match as multisets; doubles compare with a relative tolerance."""
    a, e = normalise(actual, digits), normalise(expected, digits)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=1e-9), (ra, re_)
            elif isinstance(x, float) and isinstance(y, int) or isinstance(x, int) and isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=tol, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
