"""Multiset comparison of query results with a float tolerance."""

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, float_cols=()):
    """``actual`` and ``expected`` are lists of tuples in the same column order.

    Rows are matched after sorting on their non-float columns; float columns
    are compared with a tolerance.
    """
    assert len(actual) == len(expected), (len(actual), len(expected))
    fidx = set(float_cols)

    def sort_key(row):
        return _key([v for i, v in enumerate(row) if i not in fidx]) + \
            _key([round(v, 4) if isinstance(v, float) else v
                  for i, v in enumerate(row) if i in fidx])

    a = sorted(([_norm(v) for v in r] for r in actual), key=sort_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=sort_key)
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y), (i, ra, re_)
