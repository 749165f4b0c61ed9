"""Date conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400
_LAST_DAY = 2_932_896


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: str | Column) -> Column:
    """Calendar date (UTC) of a timestamp."""
    days = F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def epoch_text_date(text: str | Column) -> Column:
    """Epoch seconds held as text -> UTC 'yyyy-MM-dd'; NULL unless all
    digits of a date up to the year 9999."""
    t = _c(text)
    secs = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
    days = F.floor(secs / _SECONDS_PER_DAY)
    # Later dates than the year 9999 are no dates.
    return F.date_from_unix_date(F.when(days <= _LAST_DAY, days).cast("int")).cast("string")
