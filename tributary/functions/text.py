"""The word rule and text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore, taken after
# Unicode lower-casing; every other character (accented letters, CJK,
# apostrophes, hyphens, white space) separates words. So "Café" gives "caf"
# and "it's" gives "it" and "s".
WORD_PATTERN = "[a-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of the words of ``text`` in order; null text gives null (no words)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def render_pair(word: Column | str, count: Column | str, label: str | None = None) -> Column:
    """Render ``(word,count)``, prefixed by ``label> `` when a label is given."""
    line = F.concat(F.lit("("), _col(word), F.lit(","), _col(count).cast("string"), F.lit(")"))
    if label is not None:
        line = F.concat(F.lit(f"{label}> "), line)
    return line
