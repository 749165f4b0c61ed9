"""Guarded ratios and period-over-period changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# VND per USD used to express cost per click in dollars.
VND_PER_USD = 23500


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cost_per_click(cost: str | Column, clicks: str | Column,
                   rate: float = VND_PER_USD) -> Column:
    """cost / clicks / rate; 0 when clicks is exactly 0, NULL when clicks is NULL.

    A NULL condition takes the else branch, so a NULL click sum gives NULL.
    """
    cost, clicks = _c(cost), _c(clicks)
    return F.when(clicks == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.try_divide(cost, clicks), F.lit(rate)))


def pct_change(cur: str | Column, prev: str | Column) -> Column:
    """Change of cur against prev in percent with the monitors' zero guard.

    (cur/prev - 1) * 100 when prev is non-NULL and non-zero; otherwise 0 when
    cur is 0 and 100 in every other case (including a NULL cur).
    """
    cur, prev = _c(cur), _c(prev)
    return (F.when(prev != 0, (cur / prev - 1) * 100)
            .otherwise(F.when(cur == 0, F.lit(0.0)).otherwise(F.lit(100.0))))


def ratio_pct(num: str | Column, den: str | Column) -> Column:
    """num / den * 100, NULL when den is 0 or NULL or num is NULL."""
    num, den = _c(num), _c(den)
    return F.when(den != 0, num / den * 100)


def share_pct(part: str | Column, total: str | Column) -> Column:
    """part / total * 100, NULL when total is 0 or NULL."""
    return ratio_pct(part, total)
