"""Parsing of delimited records: sensor lines and ';' lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: an optional sign then ASCII digits, nothing else (no spaces,
# no decimal point). \A and \z anchor the whole field, so a trailing "\r" fails.
SIGNED_DECIMAL = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sensor_line(line: Column | str) -> Column:
    """Parse ``id,ts,vc`` into a struct (valid, id, ts_s, vc).

    The line is valid when it has at least three comma-separated fields, the
    second a 64-bit and the third a 32-bit signed decimal integer. Fields after
    the third are ignored; the first is the id exactly as given. A null line is
    invalid. Invalid lines give null id, ts_s and vc.
    """
    text = _col(line)
    parts = F.split(text, ",", -1)
    ts_txt = F.get(parts, 1)
    vc_txt = F.get(parts, 2)
    ts_val = F.when(ts_txt.rlike(SIGNED_DECIMAL), ts_txt.try_cast("bigint"))
    vc_val = F.when(vc_txt.rlike(SIGNED_DECIMAL), vc_txt.try_cast("int"))
    valid = F.coalesce(
        text.isNotNull() & (F.size(parts) >= 3) & ts_val.isNotNull() & vc_val.isNotNull(),
        F.lit(False),
    )
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.get(parts, 0)).alias("id"),
        F.when(valid, ts_val).alias("ts_s"),
        F.when(valid, vc_val).alias("vc"),
    )


def list_items(items: Column | str, sep: str = ";") -> Column:
    """Items of a delimited list, as Java's ``String.split`` gives them.

    Empty items at the end are dropped, empty items elsewhere kept; the empty
    string is one empty item; a string of only separators has no items; null
    gives null.
    """
    s = _col(items)
    esc = "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep
    trimmed = F.regexp_replace(s, rf"(?:{esc})+\z", "")
    only_seps = (F.length(s) > 0) & (F.length(trimmed) == 0)
    return F.when(only_seps, F.array().cast("array<string>")).otherwise(F.split(trimmed, esc, -1))
