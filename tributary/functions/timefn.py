"""Event time and window arithmetic on epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(epoch: Column | str, unit: str = "ms") -> Column:
    """Event-time TIMESTAMP from an epoch field in milliseconds (``ms``) or seconds (``s``)."""
    c = _col(epoch)
    return F.timestamp_millis(c) if unit == "ms" else F.timestamp_seconds(c)


def utc_text(epoch_ms: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Render epoch milliseconds as UTC wall-clock text, whatever the session time zone."""
    ntz = F.timestamp_add("MILLISECOND", _col(epoch_ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(ntz, pattern)


def window_starts(ts_ms: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every epoch-aligned window [start, start + size) holding ``ts_ms``.

    Starts are multiples of ``slide_ms`` (negative allowed); a row lies in
    ceil(size / slide) windows, fewer when size is not a multiple of slide.
    """
    ts = _col(ts_ms)
    last = ts - F.pmod(ts, F.lit(slide_ms))
    n = -(-size_ms // slide_ms)
    starts = F.array(*[last - F.lit(k * slide_ms) for k in range(n)])
    if size_ms % slide_ms:
        starts = F.filter(starts, lambda s: s + F.lit(size_ms) > ts)
    return starts
