"""Word operators: tokenizing, counts, rankings, running totals and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import words
from tributary.operators.ordered import keyed_scan
from tributary.operators.windows import global_top_n


def tokenize(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, ``pos`` (1-based within the line) and ``word``."""
    return df.select(*keep, F.posexplode(words(text)).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("pos"), "word"
    )


def word_tokens(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence with the ``keep`` columns (no positions)."""
    return df.select(*keep, F.explode(words(text)).alias("word"))


def word_count(df: DataFrame, text: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every word (per ``by`` columns): partial counts per task, then one shuffle."""
    return word_tokens(df, text, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(df: DataFrame, n: int = 10, text: str = "value") -> DataFrame:
    """The ``n`` most frequent words: count descending, then word ascending."""
    return global_top_n(word_count(df, text), "count", "word", n).select("rank", "word", "count")


def distinct_words(df: DataFrame, text: str = "value") -> DataFrame:
    """One row: ``n_words`` occurrences and ``n_distinct`` words."""
    return word_count(df, text).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
    )


def approx_distinct_words(df: DataFrame, text: str = "value", lg_k: int = 14) -> DataFrame:
    """HLL-sketch estimate of the number of distinct words.

    Each task builds a sketch of at most 2^lg_k registers (exact hash coupons
    while small), sketches merge in one final step; relative standard error
    about 1.04 / sqrt(2^lg_k), 0.8% for lg_k = 14.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k))
    return word_tokens(df, text).agg(F.coalesce(est, F.lit(0)).cast("double").alias("n_distinct_est"))


def running_word_count(
    df: DataFrame,
    text: str = "value",
    line_id: str = "line_id",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Every word occurrence with the running count of its word, in (line_id, pos) order."""
    toks = tokenize(df, text, (line_id,))
    return keyed_scan(toks, ["word"], [line_id, "pos"], [line_id, "pos"], position="count", rows_per_bucket=rows_per_bucket).select(
        line_id, "pos", "word", "count"
    )


def running_line_count(
    df: DataFrame,
    value: str = "value",
    order: str = "line_id",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Key each non-null whole line by itself and count it so far, in ``order``.

    The fold is a sum of 1 per line, so it is a running count; no splitting,
    trimming or case folding of the line.
    """
    lines = df.filter(F.col(value).isNotNull())
    return keyed_scan(lines, [value], [order], order, position="count", rows_per_bucket=rows_per_bucket).select(
        order, F.col(value).alias("line"), "count"
    )
