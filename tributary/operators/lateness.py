"""Arrival-order watermarks and lateness.

Rows arrive in ``seq`` order; rows with equal ``seq`` are copies delivered
together. The watermark a row meets is the largest event time among rows with
a smaller ``seq``, minus a disorder tolerance, minus 1 ms (an in-order stream
uses tolerance 0). A row is late when its event time is at or below it.

Copies are collapsed before the scan (a partial aggregate), so a large group
of redelivered copies costs one row in the ordered scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordered import Buckets, Running, keyed_scan, order_buckets


def collapse_copies(df: DataFrame, weight: str = "copies") -> DataFrame:
    """One row per distinct row, with ``weight`` = how many times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(weight))


def watermark_by_seq(
    unique: DataFrame,
    seq: str = "seq",
    ts: str = "ts_ms",
    tolerance_ms: int = 0,
    out: str = "watermark_ms",
    rows_per_bucket: int | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add ``out`` to a table holding one row per ``seq``; null where no earlier row has a time.

    ``buckets`` are ranges of ``seq`` (computed on ``unique`` when not given).
    """
    scanned = keyed_scan(
        unique,
        [],
        [seq],
        seq,
        running={"_wm_prev": Running(F.col(ts), "max", inclusive=False)},
        rows_per_bucket=rows_per_bucket,
        buckets=buckets,
    )
    return scanned.withColumn(out, F.col("_wm_prev") - F.lit(tolerance_ms + 1)).drop("_wm_prev")


def arrival_watermark(
    df: DataFrame,
    seq: str = "seq",
    ts: str = "ts_ms",
    tolerance_ms: int = 0,
    out: str = "watermark_ms",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Every row with a time, with the watermark it met on arrival in ``out``.

    Rows with a null time are left out; copies are all kept.
    """
    timed = df.filter(F.col(ts).isNotNull())
    per_seq = timed.groupBy(seq).agg(F.max(ts).alias(ts))
    ranges = order_buckets(timed, seq, rows_per_bucket)
    wm = watermark_by_seq(per_seq, seq, ts, tolerance_ms, out, rows_per_bucket, ranges).select(seq, out)
    return timed.join(wm, seq, "inner")


def is_late(ts: Column | str, watermark: Column | str) -> Column:
    """True when the event time is at or below the watermark; false when there is none."""
    t = F.col(ts) if isinstance(ts, str) else ts
    w = F.col(watermark) if isinstance(watermark, str) else watermark
    return F.coalesce(t <= w, F.lit(False))


def late_share_per_window(
    df: DataFrame,
    seq: str = "seq",
    ts: str = "ts_ms",
    window_ms: int = 60_000,
    tolerance_ms: int = 0,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Rows and late rows per tumbling window of event time (copies count)."""
    timed = df.filter(F.col(ts).isNotNull()).select(seq, ts)
    per_seq = collapse_copies(timed)
    ranges = order_buckets(timed, seq, rows_per_bucket)
    wm = watermark_by_seq(per_seq, seq, ts, tolerance_ms, "_wm", rows_per_bucket, ranges)
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(window_ms))
    return (
        wm.groupBy(start.alias("window_start_ms"))
        .agg(
            F.sum("copies").cast("long").alias("rows"),
            F.sum(F.when(is_late(ts, "_wm"), F.col("copies")).otherwise(0)).cast("long").alias("late_rows"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


# Copies numbered by one task at most; larger groups are cut into chunks spread over tasks.
COPIES_PER_TASK = 1_000_000


def expand_copies(
    df: DataFrame, first: str, last: str, out: str, keep: list[str], biggest: int | None = None, chunk: int | None = None
) -> DataFrame:
    """One row per number in [first, last] of each row, in ``out``, with the ``keep`` columns.

    ``biggest`` is the largest last - first + 1, if known (measure it on the
    collapsed input, not on ``df``). A row standing for more than ``chunk`` copies is
    first cut into chunks of ``chunk`` numbers, and the chunks are spread over
    tasks before they are expanded, so no task writes a whole large group.
    """
    chunk = chunk or COPIES_PER_TASK
    if biggest is not None and biggest <= chunk:
        return df.select(*keep, F.explode(F.sequence(F.col(first), F.col(last))).alias(out))
    starts = F.sequence(F.col(first), F.col(last), F.lit(chunk).cast("long"))
    pieces = df.select(*keep, F.col(last).alias("_last"), F.explode(starts).alias("_from"))
    spread = pieces.repartition(*keep, "_from")
    upto = F.least(F.col("_from") + F.lit(chunk - 1), F.col("_last"))
    return spread.select(*keep, F.explode(F.sequence(F.col("_from"), upto)).alias(out))
