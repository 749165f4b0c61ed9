"""Dense (zero-filled) tables and previous-present-date values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def present_dates(df: DataFrame, date_col: str = "date") -> Column:
    """Sorted array of the distinct dates of ``df`` as a scalar subquery.

    Its length is bounded by the calendar span of the data (one entry per
    day), not by the number of rows, so every task can hold it.
    """
    return df.select(F.array_sort(F.collect_set(date_col))).scalar()


def distinct_values(df: DataFrame, col: str) -> Column:
    """Sorted array of the distinct values of a low-cardinality label column
    (e.g. ad channel types) as a scalar subquery."""
    return df.select(F.array_sort(F.collect_set(col))).scalar()


def spine(keys: DataFrame, dates: Column, date_col: str = "date") -> DataFrame:
    """Every row of ``keys`` repeated once per date in ``dates``.

    Generated per key partition by ``explode``; the key table stays
    distributed and nothing is shuffled.
    """
    return keys.select(F.explode(dates).alias(date_col), *keys.columns)


def with_previous(df: DataFrame, partition: list[str], order: str,
                  cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value at the previous row of the same partition in
    ``order``; the row's own value on the first row or when the previous value
    is NULL.

    On a dense table each partition holds one row per present date, so a
    window partition is bounded by the number of dates.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumns({f"{prefix}{c}": F.coalesce(F.lag(c).over(w), F.col(c))
                           for c in cols})
