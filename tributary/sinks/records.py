"""Encoding rows as delimited text records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse stream-load format: 0x01 between columns, 0x02 after each row, \N for null.
LOAD_COLUMN_SEP = "\x01"
LOAD_ROW_SEP = "\x02"
LOAD_NULL = "\\N"


def delimited_record(cols: Sequence[str | Column], sep: str, null_text: str) -> Column:
    """The columns as text joined by ``sep``, null written as ``null_text``."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit(null_text)))
    return F.concat_ws(sep, *parts)


def load_record(cols: Sequence[str | Column]) -> Column:
    """One row in the warehouse stream-load format, row separator included."""
    return F.concat(delimited_record(cols, LOAD_COLUMN_SEP, LOAD_NULL), F.lit(LOAD_ROW_SEP))
