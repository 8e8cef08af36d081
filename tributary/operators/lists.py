"""Size and repeated items of ';'-delimited lists.

A list is one row, so all work stays inside that row: array functions, no
shuffle. Repeats are found by sorting (item, position) pairs once per list,
O(n log n), then comparing neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.records import list_items

_SORTED = "_items_by_value"


def _with_sorted_items(df: DataFrame, id_col: str, items_col: str, sep: str) -> DataFrame:
    """Add the list's (item, pos) pairs sorted by item then position (null for a null list)."""
    items = list_items(items_col, sep)
    pairs = F.arrays_zip(
        items.alias("item"), F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1))).alias("pos")
    )
    pairs = F.filter(pairs, lambda s: s["item"].isNotNull())
    return df.select(
        id_col,
        F.when(F.col(items_col).isNotNull(), F.size(items)).cast("int").alias("size"),
        F.array_sort(pairs).alias(_SORTED),
    )


def _repeats(sorted_col: str = _SORTED):
    """struct(pos, item) of every item equal to the one before it in value order, back in list order."""
    s = F.col(sorted_col)
    rep = F.filter(s, lambda x, i: (i > 0) & (x["item"] == F.get(s, i - 1)["item"]))
    return F.array_sort(F.transform(rep, lambda x: F.struct(x["pos"].alias("pos"), x["item"].alias("item"))))


def list_size(df: DataFrame, id_col: str = "list_id", items_col: str = "items", sep: str = ";") -> DataFrame:
    """``size``: the item count, trailing empty items not counted; a null list gives null."""
    return df.select(
        id_col, F.when(F.col(items_col).isNotNull(), F.size(list_items(items_col, sep))).cast("int").alias("size")
    )


def list_check(df: DataFrame, id_col: str = "list_id", items_col: str = "items", sep: str = ";") -> DataFrame:
    """Per list: ``size`` and ``duplicates`` (every item repeating an earlier one, in list order)."""
    return _with_sorted_items(df, id_col, items_col, sep).select(
        id_col,
        "size",
        F.when(F.col("size").isNotNull(), F.transform(_repeats(), lambda x: x["item"])).alias("duplicates"),
    )


def list_duplicates(df: DataFrame, id_col: str = "list_id", items_col: str = "items", sep: str = ";") -> DataFrame:
    """One row per item occurrence repeating an earlier item of its list: id, pos (1-based), item."""
    return (
        _with_sorted_items(df, id_col, items_col, sep)
        .select(id_col, F.explode(_repeats()).alias("_r"))
        .select(id_col, F.col("_r.pos").cast("int").alias("pos"), F.col("_r.item").alias("item"))
    )
