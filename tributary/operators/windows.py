"""Event-time windows over epoch milliseconds, per-window ranking and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.timefn import utc_text, window_starts


#: Input rows for each task that counts windows of many keys.
ROWS_PER_TASK = 250_000


def windowed_counts(
    df: DataFrame,
    key: str,
    ts: str = "ts_ms",
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
    *,
    weight: str | None = None,
    watermark: str | None = None,
    count_col: str = "count",
    where: Column | None = None,
    many_keys: bool = False,
) -> DataFrame:
    """Rows per (window, key) over epoch-aligned windows [start, start + size) sliding by ``slide_ms``.

    Each row counts in every window holding it (slide = size gives tumbling
    windows). ``weight`` names a multiplicity column. With ``watermark``, a row
    counts in a window only if the window's last millisecond lies after the
    watermark the row met (a null watermark never drops). ``where`` restricts
    which rows count. Rows with a null time are left out; a null key is a key.

    With ``many_keys``, nearly every row is expected to have a window and key of its own, as with users. Counting
    before the shuffle would then hold a whole task's input in memory and save nothing, so the rows are first dealt by
    window and key over tasks of about ``ROWS_PER_TASK`` rows, and counted once.
    """
    src = df.filter(F.col(ts).isNotNull())
    if where is not None:
        src = src.filter(where)
    cols = [F.explode(window_starts(ts, size_ms, slide_ms)).alias("window_start_ms"), F.col(key)]
    if weight:
        cols.append(F.col(weight))
    if watermark:
        cols.append(F.col(watermark))
    x = src.select(*cols)
    if watermark:
        x = x.filter(F.col(watermark).isNull() | (F.col("window_start_ms") + F.lit(size_ms - 1) > F.col(watermark)))
    if many_keys:
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
        x = x.repartition(tasks, "window_start_ms", key)
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return (
        x.groupBy("window_start_ms", key)
        .agg(n.cast("long").alias(count_col))
        .select(
            "window_start_ms",
            (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
            key,
            count_col,
        )
    )


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    item: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``n`` best items per group: ``score`` descending, then ``item`` ascending, null last.

    ``rank_col`` numbers them 1..n; a group with fewer items keeps what it has.
    Spark plans this as a per-group limit before and after the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(score), F.asc_nulls_last(item))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def global_top_n(df: DataFrame, score: str, item: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` best rows overall (score descending, item ascending), numbered 1..n.

    A take-ordered (per-partition top n, then a merge of at most n rows per
    partition); only the final n rows get their rank.
    """
    best = df.orderBy(F.desc(score), F.asc_nulls_last(item)).limit(n)
    w = Window.orderBy(F.desc(score), F.asc_nulls_last(item))
    return best.withColumn(rank_col, F.row_number().over(w))


RULE = "=" * 40


def top_n_report(
    ranked: DataFrame,
    window_end: str = "window_end_ms",
    rank: str = "rank",
    item: str = "url",
    score: str = "count",
    item_label: str = "url",
    score_label: str = "views",
) -> DataFrame:
    """One text block per window from its ranked rows (at most n per window).

    Lines, each ending in a newline: a rule of forty '='; ``window end: `` and
    the end as UTC ``yyyy-MM-dd HH:mm:ss.SSS``; ``No.<rank> <item_label>:
    <item> <score_label>: <score>`` per rank (null item as ``null``); the rule.
    """
    line = F.concat(
        F.lit("No."),
        F.col(rank).cast("string"),
        F.lit(f" {item_label}: "),
        F.coalesce(F.col(item), F.lit("null")),
        F.lit(f" {score_label}: "),
        F.col(score).cast("string"),
        F.lit("\n"),
    )
    per_window = ranked.groupBy(window_end).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), line.alias("l")))).alias("_lines")
    )
    report = F.concat(
        F.lit(RULE + "\n"),
        F.lit("window end: "),
        utc_text(window_end),
        F.lit("\n"),
        F.array_join(F.transform("_lines", lambda s: s["l"]), ""),
        F.lit(RULE + "\n"),
    )
    return per_window.select(window_end, report.alias("report"))
