"""The streaming sensor job: parse raw lines, pass readings on, quarantine bad lines, alert on rising levels.

Two queries read the same line stream. One keeps no state, so that every valid
reading is passed on however late it is: it writes each line once, readings to
channel ``main`` and rejected lines to channel ``quarantine``. The other assigns
event time with a bounded-disorder watermark and runs a per-sensor state
machine that writes alerts. Each micro-batch writes a folder named by its id,
so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tributary.functions.records import parse_sensor_line
from tributary.streaming.jobs import batch_folder, wait, write_batches
from tributary.streaming.state import rising_runs

ALERTS = "id string, alert_ts_s long, message string"
STATE = "last int, is_open boolean, start_seq long, start_ts long, fired boolean"


def line_rows(lines: DataFrame) -> DataFrame:
    """Every line of a stream of (seq, line), on channel ``main`` as a reading or on ``quarantine`` as it came."""
    parsed = lines.select("seq", "line", parse_sensor_line("line").alias("p"))
    valid = F.coalesce(F.col("p.valid"), F.lit(False))
    return parsed.select(
        F.when(valid, "main").otherwise("quarantine").alias("channel"),
        "seq",
        *(F.when(valid, F.col(f"p.{c}")).alias(c) for c in ("id", "ts_s", "vc")),
        F.when(~valid, F.col("line")).alias("line"),
    )


def alert_rows(lines: DataFrame, delay_s: int = 10, disorder: str = "2 seconds",
               message: str = ": level has risen for 10 s without falling", by_clock: bool = False) -> DataFrame:
    """Rising-level alerts from a stream of (seq, line), timed by the readings or, with ``by_clock``, by their arrival."""
    readings = line_rows(lines).filter("channel = 'main'").select("seq", "id", "ts_s", "vc")
    if not by_clock:
        readings = readings.withColumn("event_time", F.timestamp_seconds("ts_s")).withWatermark("event_time", disorder)
    return readings.groupBy("id").applyInPandasWithState(
        rising_runs(delay_s, message, by_clock),
        outputStructType=ALERTS,
        stateStructType=STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.ProcessingTimeTimeout if by_clock else GroupStateTimeout.EventTimeTimeout,
    )


def pass_on(lines: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each line once below ``out/lines``: readings to channel ``main``, rejected lines to ``quarantine``."""

    def write_lines(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("channel").parquet(batch_folder(f"{out}/lines", batch_id))

    return write_batches(line_rows(lines), f"{out}/checkpoint/lines", write_lines, trigger)


def start(lines: DataFrame, out: str, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both queries: readings and rejected lines under ``out/lines``, by channel, and alerts under ``out/alerts``."""

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(f"{out}/alerts", batch_id))

    alerts = write_batches(alert_rows(lines), f"{out}/checkpoint/alerts", write_alerts, trigger)
    return pass_on(lines, out, trigger), alerts


def run(spark: SparkSession, lines: DataFrame, out: str, trigger: dict | None = None) -> DataFrame:
    """Run both queries to the end of the available input; returns the alerts written. If one fails, both end."""
    queries = start(lines, out, trigger)
    while all(q.exception() is None for q in queries) and any(q.isActive for q in queries):
        for q in queries:
            q.awaitTermination(1)
    if any(q.exception() for q in queries):
        for q in queries:
            q.stop()
    for q in queries:
        wait(q)
    return spark.read.parquet(f"{out}/alerts").select("id", "alert_ts_s")
