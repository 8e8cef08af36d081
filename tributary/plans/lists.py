"""Jobs over ``id_lists``: one ';'-delimited list of item ids per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.lists import list_check, list_duplicates as _list_duplicates, list_size as _list_size
from tributary.sources.tables import read_table


def _lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "id_lists")


def id_list_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per list: its size and the items that repeat an earlier item, in list order."""
    return list_check(_lists(spark, base_dir))


def list_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per list: the number of items, trailing empty items not counted."""
    return _list_size(_lists(spark, base_dir))


def list_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item occurrence repeating an earlier item of its list, with its position."""
    return _list_duplicates(_lists(spark, base_dir))


# --- the same results in plain SQL over the raw tables --------------------------------------

_ITEMS_SQL = """
  items AS (
    SELECT list_id, items AS raw,
           CASE WHEN items IS NULL THEN NULL
                WHEN length(items) > 0 AND regexp_full_match(items, ';+') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(items, ';+$', ''), ';') END AS parts
    FROM id_lists),
  exploded AS (SELECT list_id, UNNEST(parts) AS item, generate_subscripts(parts, 1) AS pos FROM items),
  repeats AS (SELECT list_id, pos, item FROM (
                SELECT *, row_number() OVER (PARTITION BY list_id, item ORDER BY pos) AS k FROM exploded) WHERE k > 1)
"""

LIST_SIZE_SQL = "WITH " + _ITEMS_SQL + "SELECT list_id, CAST(len(parts) AS INTEGER) AS size FROM items"

LIST_DUPLICATES_SQL = "WITH " + _ITEMS_SQL + "SELECT list_id, CAST(pos AS INTEGER) AS pos, item FROM repeats"

ID_LIST_CHECK_SQL = (
    "WITH " + _ITEMS_SQL
    + """SELECT i.list_id, CAST(len(i.parts) AS INTEGER) AS size,
       CASE WHEN i.parts IS NULL THEN NULL
            ELSE coalesce((SELECT list(r.item ORDER BY r.pos) FROM repeats r WHERE r.list_id = i.list_id), []) END
         AS duplicates
    FROM items i"""
)
