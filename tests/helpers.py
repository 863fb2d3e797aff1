"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime
import math


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def sort_key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def _sorted(rows, digits: int):
    """Rows with floats kept exact, ordered by their values rounded to ``digits``."""
    exact = [tuple(norm(x, 15) for x in r) for r in rows]
    return [r for _, r in sorted(((sort_key(tuple(norm(x, digits) for x in r)), e)
                                  for r, e in zip(rows, exact)), key=lambda p: p[0])]


def spark_rows(df, digits: int = 4):
    return _sorted(df.collect(), digits)


def duck_rows(con, sql: str, digits: int = 4):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], _sorted(cur.fetchall(), digits)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list, expected: list) -> None:
    """Rows equal up to a relative float tolerance (both lists sorted by rounded values)."""
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert _close(g, e), (g, e)
