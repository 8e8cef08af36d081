"""Timers and alerts: follow-ups after events, rising-level alerts, side channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordered import Running, keyed_scan, null_safe_key, scan_layout

INT_MIN = -(2**31)


def event_timers(df: DataFrame, keys: Sequence[str], ts: str = "ts_ms", delay_ms: int = 10_000, out: str = "fire_ts_ms") -> DataFrame:
    """One firing per distinct (key, ts + delay): equal deadlines of a key fire once.

    Deadlines already passed when registered, and those pending when input
    ends, fire too. A distinct aggregate: copies collapse before the shuffle.
    """
    return (
        df.filter(F.col(ts).isNotNull())
        .select(*keys, (F.col(ts) + F.lit(delay_ms)).alias(out))
        .distinct()
    )


def rising_alerts(
    readings: DataFrame,
    key: str = "id",
    value: str = "vc",
    clock: str = "ts_s",
    seq: str = "seq",
    delay: int = 10,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Per key, in ``seq`` order, alert when a run of rising values is not ended in time.

    A reading rises if its value exceeds the previous reading's (the first
    reading rises unless it is the smallest 32-bit integer). A run is a maximal
    sequence of rising readings; the next reading of the key ends it. The run's
    deadline is its first reading's ``clock`` + ``delay``; it alerts once, at the
    deadline, unless the ending reading's clock is at or before the deadline
    (a cancel at the deadline wins). Runs never ended alert.

    Copies (rows sharing a ``seq``) are collapsed first: c copies act as one
    reading followed by c - 1 equal, non-rising readings at the same time, so a
    large block of copies is one row in the ordered scans.

    Returns key, ``start_seq`` (the run's first reading) and ``alert_ts``.
    """
    rows = readings.select(key, value, clock, seq)
    layout = scan_layout(rows, [key], seq, rows_per_bucket)
    per_seq = rows.groupBy(key, value, clock, seq).agg(F.count(F.lit(1)).alias("_copies"))
    prev = keyed_scan(per_seq, [key], [seq], seq, lag=F.col(value), steps=1, layout=layout)
    rise = F.col(value) > F.coalesce(F.col("lag_1"), F.lit(INT_MIN))
    # non-rising readings a collapsed row stands for: its first copy unless it
    # rises, and every further copy
    flat = F.when(rise, 0).otherwise(1) + F.col("_copies") - 1
    flagged = prev.withColumn("_rise", rise).withColumn("_flat", flat.cast("long")).drop("lag_1")
    # run number: non-rising readings seen so far, up to the row's first copy;
    # a run's rises share it and its ending reading has the next number
    counted = keyed_scan(flagged, [key], [seq], seq, running={"_seen": Running(F.col("_flat"))}, layout=layout)
    grouped = counted.withColumn("_grp", F.col("_seen") - F.col("_copies") + 1).withColumn(
        "_k", null_safe_key(flagged, [key])
    )
    runs = (
        grouped.filter("_rise")
        .groupBy("_k", "_grp")
        .agg(F.first(key).alias(key), F.min(F.struct(F.col(seq).alias("seq"), F.col(clock).alias("clock"))).alias("_start"))
    )
    # a run ends at the next row's first copy when it does not rise, or at
    # the second copy of its own last reading
    ends_next = grouped.filter(~F.col("_rise")).select("_k", (F.col("_grp") - 1).alias("_grp"), F.col(clock).alias("_end"))
    ends_copy = grouped.filter(F.col("_rise") & (F.col("_copies") > 1)).select("_k", "_grp", F.col(clock).alias("_end"))
    ends = ends_next.unionByName(ends_copy)
    deadline = F.col("_start.clock") + F.lit(delay)
    return (
        runs.join(ends, ["_k", "_grp"], "left")
        .filter(F.col("_end").isNull() | (F.col("_end") > deadline))
        .select(key, F.col("_start.seq").alias("start_seq"), deadline.alias("alert_ts"))
    )


def with_channels(main: DataFrame, side: DataFrame, main_name: str = "main", side_name: str = "alert") -> DataFrame:
    """One frame holding two differently typed outputs, told apart by ``channel``.

    Columns missing on one side are null there.
    """
    return main.withColumn("channel", F.lit(main_name)).unionByName(
        side.withColumn("channel", F.lit(side_name)), allowMissingColumns=True
    )


def alert_message(key: Column | str, text: str = ": level has risen for 10 s without falling") -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(k, F.lit(text))
