"""Jobs over ``sensor_lines``: raw ``id,ts,vc`` lines from water-level sensors.

A line is a valid reading when it has at least three comma-separated fields,
the second a 64-bit and the third a 32-bit signed decimal integer (an optional
sign and ASCII digits, nothing else); fields after the third are ignored and
the first is the sensor id exactly as given. Anything else, null included, is
rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.records import parse_sensor_line
from tributary.operators.alerts import alert_message, rising_alerts, with_channels
from tributary.operators.lateness import collapse_copies, expand_copies, is_late, watermark_by_seq
from tributary.operators.ordered import keyed_scan, order_buckets
from tributary.session import run_dir
from tributary.sinks.files import write_by_channel, write_delimited
from tributary.sources.files import read_lines
from tributary.sources.tables import read_table, stream_table
from tributary.streaming.jobs import finish_timers, land, wait
from tributary.streaming.sensors import alert_rows, line_rows, pass_on

ALERT_DELAY_S = 10  # a rise not ended within this many seconds alerts
DISORDER_MS = 2_000  # tolerated disorder of sensor event time


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_lines")


def split_readings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine): typed valid readings, and every rejected row with its seq and line."""
    parsed = lines.select("seq", "line", parse_sensor_line("line").alias("p"))
    readings = parsed.filter("p.valid").select("seq", "p.id", "p.ts_s", "p.vc")
    quarantine = parsed.filter(~F.col("p.valid")).select("seq", "line")
    return readings, quarantine


def readings_of(lines: DataFrame) -> DataFrame:
    return split_readings(lines)[0]


def parse_strict(lines: DataFrame) -> DataFrame:
    """Typed readings; the job fails with an error on the first malformed or null line."""
    parsed = lines.select("seq", "line", parse_sensor_line("line").alias("p"))
    bad = F.raise_error(
        F.concat(F.lit("malformed sensor line at seq "), F.col("seq").cast("string"), F.lit(": "),
                 F.coalesce(F.col("line"), F.lit("null")))
    )
    # a filter, so the check runs whatever columns the consumer reads
    checked = parsed.filter(F.when(F.col("p.valid"), F.lit(True)).otherwise(bad.cast("boolean")))
    return checked.select("seq", F.col("p.id").alias("id"), F.col("p.ts_s").alias("ts_s"), F.col("p.vc").alias("vc"))


def ingest(lines: DataFrame, readings_path: str, quarantine_path: str) -> None:
    """Write valid readings and the quarantined rows to two Parquet tables."""
    readings, quarantine = split_readings(lines)
    readings.write.mode("errorifexists").parquet(readings_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)


def sensor_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse sensor lines into a typed readings table, quarantining rejected lines; returns the readings."""
    out = run_dir(spark, "sensor_ingest")
    ingest(_lines(spark, base_dir), f"{out}/readings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings")


def parse_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of the checked export, failing the job on any malformed line."""
    return parse_strict(read_table(spark, base_dir, "sensor_export"))


def sensor_minute_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and minute with readings: their number, lowest, highest and last level, and the change of the last.

    The change is against the sensor's latest earlier minute with readings, so gaps carry the level over. Redelivered
    lines count once.
    """
    return minute_levels(readings_of(_lines(spark, base_dir).dropDuplicates(["seq"])))


def minute_levels(readings: DataFrame) -> DataFrame:
    """:func:`sensor_minute_levels` for any table of readings (seq, id, ts_s, vc)."""
    # Rounded down, also before 1970; whole numbers only, as times may take all 64 bits.
    minute = F.expr("ts_s div 60 - IF(ts_s % 60 < 0, 1, 0)").alias("minute")
    levels = readings.groupBy("id", minute).agg(
        F.count(F.lit(1)).alias("readings"), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"),
        F.max_by("vc", F.struct("ts_s", "seq")).alias("last_vc"),
    )
    last = F.col("last_vc").cast("long")
    with_before = keyed_scan(levels, ["id"], ["minute"], ["minute"], lag=last)
    return with_before.select(
        "id", "minute", "readings", "min_vc", "max_vc", "last_vc", (last - F.col("lag_1")).alias("change")
    )


def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the valid readings as ``id ts_s vc`` lines to exactly one file; returns its lines."""
    path = run_dir(spark, "csv_sink")
    write_delimited(readings_of(_lines(spark, base_dir)), path, ["id", "ts_s", "vc"], " ", single_file=True)
    return read_lines(spark, path).select(F.col("value").alias("line"))


def rising_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, an alert when a rising run is not ended by a flat or falling reading within 10 s."""
    a = rising_alerts(readings_of(_lines(spark, base_dir)), "id", "vc", "ts_s", "seq", ALERT_DELAY_S)
    return a.select("id", "start_seq", F.col("alert_ts").alias("alert_ts_s"))


def channels(lines: DataFrame) -> DataFrame:
    """Readings on channel ``main`` and alerts, typed differently, on channel ``alert``."""
    readings = readings_of(lines)
    alerts = rising_alerts(readings, "id", "vc", "ts_s", "seq", ALERT_DELAY_S).select(
        "id", F.col("alert_ts").alias("ts_s"), alert_message("id").alias("message")
    )
    main = readings.withColumn("message", F.lit(None).cast("string"))
    return with_channels(main, alerts).select("channel", "seq", "id", "ts_s", "vc", "message")


def side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and alerts as two channels, each written to its own output folder; returns both."""
    out = run_dir(spark, "side_output")
    write_by_channel(channels(_lines(spark, base_dir)), out)
    return spark.read.parquet(out).select("channel", "seq", "id", "ts_s", "vc", "message")


def water_level_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sensor job on a finite stream of lines: sensor id and time of every rising-level alert.

    The stream is read once: readings go to channel ``main`` and rejected lines
    to ``quarantine``. The alerts come from the readings as written, in their
    order of delivery, and go to an output of their own.
    """
    return run_sensor_job(stream_table(spark, base_dir, "sensor_lines"), run_dir(spark, "water_level_alerts"))


def run_sensor_job(lines: DataFrame, out: str) -> DataFrame:
    """Write readings and rejected lines below ``out/lines`` and alerts to ``out/alerts``, a new folder; returns the alerts."""
    spark = lines.sparkSession
    wait(pass_on(lines, out))
    readings = spark.read.schema(line_rows(lines).schema).parquet(f"{out}/lines").filter("channel = 'main'")
    alerts = rising_alerts(readings, "id", "vc", "ts_s", "seq", ALERT_DELAY_S)
    alerts.select("id", F.col("alert_ts").alias("alert_ts_s"), alert_message("id").alias("message")).write.parquet(f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts").select("id", "alert_ts_s")


def rising_alert_wallclock(spark: SparkSession, base_dir: str, delay_s: int = ALERT_DELAY_S) -> DataFrame:
    """Sensors whose level had risen for 10 s of wall-clock time without falling, and when.

    The readings are streamed; a reading's time is the machine clock at its
    arrival. Runs still open when the input ends alert once their time is up.
    """
    out = run_dir(spark, "rising_alert_wallclock")
    alerts = alert_rows(stream_table(spark, base_dir, "sensor_lines"), delay_s, by_clock=True)
    # deadlines count from the start of a second and are passed, not only reached
    finish_timers(land(alerts, f"{out}/table", f"{out}/checkpoint", {"processingTime": "1 second"}), delay_s * 1000 + 1)
    return spark.read.parquet(f"{out}/table").select("id", "alert_ts_s")


def _bounded_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = readings_of(_lines(spark, base_dir)).withColumn("ts_ms", F.col("ts_s") * 1000)
    per_seq = collapse_copies(readings)
    ranges = order_buckets(_lines(spark, base_dir), "seq")
    return watermark_by_seq(per_seq, "seq", "ts_ms", DISORDER_MS, "watermark_ms", buckets=ranges)


def watermark_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings still late with 2 s of disorder tolerated (copies kept)."""
    wm = _bounded_watermark(spark, base_dir).filter(is_late("ts_ms", "watermark_ms"))
    numbered = wm.withColumn("_one", F.lit(1).cast("long"))
    return expand_copies(numbered, "_one", "copies", "_copy", ["seq", "id", "ts_s", "watermark_ms"]).drop("_copy")


def sensor_late_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings and readings too late for a 2 s disorder tolerance."""
    wm = _bounded_watermark(spark, base_dir)
    return wm.groupBy("id").agg(
        F.sum("copies").cast("long").alias("readings"),
        F.sum(F.when(is_late("ts_ms", "watermark_ms"), F.col("copies")).otherwise(0)).cast("long").alias("late_readings"),
    )


# --- the same results in plain SQL over the raw tables --------------------------------------

_READINGS_SQL = """
  split AS (SELECT seq, line, string_split(line, ',') AS parts FROM sensor_lines),
  readings AS (
    SELECT seq, parts[1] AS id,
           CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS ts_s,
           CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS vc
    FROM split WHERE line IS NOT NULL AND len(parts) >= 3 AND ts_s IS NOT NULL AND vc IS NOT NULL)
"""

SENSOR_INGEST_SQL = "WITH " + _READINGS_SQL + "SELECT seq, id, ts_s, vc FROM readings"

SENSOR_MINUTE_LEVELS_SQL = "WITH " + _READINGS_SQL + """,
  once AS (SELECT DISTINCT ON (seq) * FROM readings),
  minutes AS (SELECT id, (ts_s - ((ts_s % 60) + 60) % 60) // 60 AS minute, count(*) AS readings, min(vc) AS min_vc, max(vc) AS max_vc,
                     last(vc ORDER BY ts_s, seq) AS last_vc FROM once GROUP BY id, 2)
SELECT *, last_vc::BIGINT - lag(last_vc) OVER (PARTITION BY id ORDER BY minute) AS change FROM minutes
"""

CSV_SINK_SQL = "WITH " + _READINGS_SQL + "SELECT id || ' ' || ts_s || ' ' || vc AS line FROM readings"

_ALERTS_SQL = """,
  prev AS (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS pv FROM readings),
  flagged AS (SELECT *, vc > coalesce(pv, -2147483648) AS rise FROM prev),
  grouped AS (SELECT *, sum(CASE WHEN rise THEN 0 ELSE 1 END)
                        OVER (PARTITION BY id ORDER BY seq, rise DESC ROWS UNBOUNDED PRECEDING) AS grp FROM flagged),
  runs AS (SELECT id, grp, min(seq) AS start_seq, arg_min(ts_s, seq) AS start_ts FROM grouped WHERE rise
           GROUP BY id, grp),
  ends AS (SELECT id, grp - 1 AS grp, ts_s AS end_ts FROM grouped WHERE NOT rise),
  alerts AS (SELECT r.id, r.start_seq, r.start_ts + 10 AS alert_ts_s FROM runs r
             LEFT JOIN ends e ON r.id = e.id AND r.grp = e.grp
             WHERE e.end_ts IS NULL OR e.end_ts > r.start_ts + 10)
"""

RISING_ALERT_SQL = "WITH " + _READINGS_SQL + _ALERTS_SQL + "SELECT id, start_seq, alert_ts_s FROM alerts"

WATER_LEVEL_ALERTS_SQL = "WITH " + _READINGS_SQL + _ALERTS_SQL + "SELECT id, alert_ts_s FROM alerts"

SIDE_OUTPUT_SQL = (
    "WITH " + _READINGS_SQL + _ALERTS_SQL
    + """SELECT 'main' AS channel, seq, id, ts_s, vc, NULL::VARCHAR AS message FROM readings
UNION ALL
SELECT 'alert', NULL::BIGINT, id, alert_ts_s, NULL::INTEGER, id || ': level has risen for 10 s without falling'
FROM alerts"""
)

_BOUNDED_SQL = """,
  per_seq AS (SELECT seq, max(ts_s * 1000) AS m FROM readings GROUP BY seq),
  wm AS (SELECT seq, max(m) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001
                AS watermark_ms FROM per_seq)
"""

WATERMARK_BOUNDED_SQL = (
    "WITH " + _READINGS_SQL + _BOUNDED_SQL
    + "SELECT r.seq, r.id, r.ts_s, w.watermark_ms FROM readings r JOIN wm w USING (seq)"
    " WHERE r.ts_s * 1000 <= w.watermark_ms"
)

SENSOR_LATE_SHARE_SQL = (
    "WITH " + _READINGS_SQL + _BOUNDED_SQL
    + """SELECT r.id, count(*) AS readings, count(*) FILTER (WHERE r.ts_s * 1000 <= w.watermark_ms) AS late_readings
    FROM readings r JOIN wm w USING (seq) GROUP BY r.id"""
)
