"""Category and channel labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Label for a missing category or channel: Vietnamese "other", NFC encoded.
OTHER = "KHÁC"
# Category label of the per-date (or per-date and channel) total rows.
TOTAL = "TOTAL"


def label(col: str | Column) -> Column:
    """A category/channel label: NULL becomes OTHER, any other text is kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(OTHER))


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    # Spark has no Unicode normalisation function; this runs on distinct
    # labels only, never on fact rows.
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def normalized_label(col: str | Column) -> Column:
    """Spelling-insensitive form of a label: NFC, Unicode white space trimmed,
    inner runs of white space as one space, lower-cased.

    Apply it to a DataFrame of distinct labels: the NFC step is an Arrow-batched
    Python function.
    """
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(_nfc(c), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)
