"""Order-insensitive comparison of query results, with a tolerance for doubles."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 3)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def rows_equal(got: list[tuple], want: list[tuple], ordered: bool = False,
               rel: float = 1e-9, abs_tol: float = 1e-6) -> tuple[bool, str]:
    """Whether two row lists match as multisets (or in order), doubles within tolerance."""
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    g = [tuple(_norm(v) for v in r) for r in got]
    w = [tuple(_norm(v) for v in r) for r in want]
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        if len(a) != len(b):
            return False, f"row {i}: width {len(a)} != {len(b)}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"row {i}: {a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i}: {a} != {b}"
            elif x != y:
                return False, f"row {i}: {a} != {b}"
    return True, ""
