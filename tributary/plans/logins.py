"""Jobs over ``login_events``: one login attempt, delivered in ``seq`` order.

A failure is ``event_type`` exactly ``fail`` (case-sensitive, no trimming);
the dirty forms (``FAIL``, ``fail ``, empty, null) are not failures. Patterns
are matched per ``user_id`` (null is a user of its own) in (ts_ms, seq) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.components import connected
from tributary.operators.lateness import arrival_watermark, is_late
from tributary.operators.ordered import Layout, keyed_scan, scan_layout
from tributary.operators.sequences import (
    collect_last_step,
    consecutive_matches,
    extend_last_step,
    match_warning,
    numbered_events,
)
from tributary.operators.windows import top_n_per_group, windowed_counts
from tributary.session import run_dir
from tributary.sinks.records import delimited_record, load_record
from tributary.sources.tables import read_table
from tributary.streaming.jobs import land, replay_to_end
from tributary.streaming.patterns import attacks, match_in_order

FAIL = "fail"  # the event type of a failed login
SUCCESS = "success"  # the event type of a successful login
RUN = 3  # consecutive failures in a run
MIN_REPEATS = 2  # the run's last step occurs this many times or more
WITHIN_MS = 60_000  # longest span of a match for login_fail_within
INCIDENT_DISORDER_MS = 120_000  # how far behind the latest login one may arrive to count for an incident
FIELDS = ["seq", "user_id", "ip", "event_type", "ts_ms"]


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_events")


def is_fail(event_type: str = "event_type") -> Column:
    """True when the event type is exactly ``fail``; false for anything else, null included."""
    return F.coalesce(F.col(event_type) == F.lit(FAIL), F.lit(False))


def _is(event_type: str, value: str) -> Column:
    return F.coalesce(F.col(event_type) == F.lit(value), F.lit(False))


def on_time_logins(df: DataFrame) -> DataFrame:
    """The login rows an in-order stream keeps: time not below any earlier-delivered row's time."""
    t = arrival_watermark(df)
    return t.filter(~is_late("ts_ms", "watermark_ms")).drop("watermark_ms")


def fail_runs(df: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Every run of three consecutive failures of a user (overlapping runs included).

    ``layout`` splits the ordered scan (see :func:`scan_layout`); pass one
    computed on the raw table when ``df`` is derived from it.
    """
    return consecutive_matches(df, ["user_id"], [is_fail()] * RUN, count_where=is_fail(), layout=layout)


def repeated_fail_runs(
    df: DataFrame, within_ms: int | None = None, layout: Layout | None = None, with_times: bool = False
) -> DataFrame:
    """Runs of three failures whose last step repeats 2+ times, other events allowed between repeats.

    For a run whose third failure is the user's failure number t, there is one
    match for every later failure j >= t + 1; ``repeats = j - t + 1``.
    """
    if layout is None:
        layout = scan_layout(df, ["user_id"], ["ts_ms", "seq"])
    runs = fail_runs(df, layout)
    fails = numbered_events(df, ["user_id"], is_fail(), layout=layout)
    return extend_last_step(runs, fails, ["user_id"], MIN_REPEATS, within_ms, with_times=with_times)


def event_predicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every login row flagged ``is_fail``; no row removed."""
    return _logins(spark, base_dir).select("seq", is_fail().alias("is_fail"))


def sequence_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every three consecutive events of a user that are all failures."""
    m = fail_runs(_logins(spark, base_dir))
    return m.select(
        "user_id", "first_seq", F.col("step1_ts").alias("first_ts_ms"),
        F.col("step2_ts").alias("second_ts_ms"), F.col("step3_ts").alias("third_ts_ms"),
    )


def sequence_match_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three consecutive failures per user among the rows an in-order stream keeps."""
    raw = _logins(spark, base_dir)
    m = fail_runs(on_time_logins(raw), scan_layout(raw, ["user_id"], ["ts_ms", "seq"]))
    return m.select(
        "user_id", "first_seq", F.col("step1_ts").alias("first_ts_ms"),
        F.col("step2_ts").alias("second_ts_ms"), F.col("step3_ts").alias("third_ts_ms"),
    )


def login_lockouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, the first three failures in a row within 60 s, and the addresses they came from.

    Redelivered attempts count once; attempts without an account are left out.
    """
    tries = _logins(spark, base_dir).filter("ts_ms IS NOT NULL AND user_id IS NOT NULL").dropDuplicates(["seq"])
    tries = tries.withColumn("failed", F.coalesce(is_fail(), F.lit(False)))
    s = keyed_scan(
        tries, ["user_id"], ["ts_ms", "seq"], ["ts_ms", "seq"], lag=F.struct("ts_ms", "failed", "ip"), steps=RUN - 1
    )
    before = [F.col(f"lag_{i}") for i in range(1, RUN)]
    locks = F.col("failed") & (F.col("ts_ms") - before[-1]["ts_ms"] <= WITHIN_MS)
    for b in before:
        locks = locks & b["failed"]
    ips = F.array_sort(F.array_distinct(F.array_compact(F.array("ip", *(b["ip"] for b in before)))))
    first = F.min(F.struct(F.col("ts_ms"), F.col("seq"), before[-1]["ts_ms"].alias("first"), ips.alias("ips")))
    return s.filter(locks).groupBy("user_id").agg(first.alias("lock")).select(
        "user_id", F.col("lock.first").alias("first_ts_ms"), F.col("lock.ts_ms").alias("locked_ts_ms"), "lock.ips"
    )


def stream_incidents(logins: DataFrame) -> DataFrame:
    """Each attack on an account in a stream of logins, once no accepted login can change it any more.

    An attack is a burst of failures, each at most 60 s after the one before, with three of them in a row. Logins up to
    2 minutes behind the latest one are accepted.
    """
    found = match_in_order(
        logins, "user_id", ["event_type", "ip"], attacks(RUN, FAIL, SUCCESS, WITHIN_MS),
        "user_id string, first_ts_ms long, last_ts_ms long, fails long, ips array<string>, success_ts_ms long",
        tolerance_ms=INCIDENT_DISORDER_MS, once=True,
    )
    # Attempts without an account move event time on like any other.
    return found.where("user_id IS NOT NULL")


def login_attack_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attack of the login table, reported once by the streaming job, with its addresses and a success after it.

    Logins that arrive more than 2 minutes behind an earlier one are set aside first, row by row; the stream itself
    drops them only from batch to batch.
    """
    out = run_dir(spark, "login_attack_incidents")
    rows = f"{out}/logins"
    timed = arrival_watermark(_logins(spark, base_dir), tolerance_ms=INCIDENT_DISORDER_MS)
    timed.filter(~is_late("ts_ms", "watermark_ms")).drop("watermark_ms").write.parquet(rows)
    written = spark.read.parquet(rows)
    # Later than any login by more than a burst and the tolerated disorder.
    end = F.coalesce(F.max("ts_ms"), F.lit(0)) + INCIDENT_DISORDER_MS + 2 * WITHIN_MS
    none = [F.lit(None).cast(written.schema[c].dataType).alias(c) for c in FIELDS if c != "ts_ms"]
    closing = spark.createDataFrame(written.agg(end.alias("ts_ms")).collect()).select("ts_ms", *none).select(*written.columns)
    replay_to_end(
        lambda: spark.readStream.schema(written.schema).parquet(rows), rows,
        lambda logins: land(stream_incidents(logins), f"{out}/incidents", f"{out}/checkpoint"), closing,
    )
    return spark.read.parquet(f"{out}/incidents")


def login_attack_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attacking addresses and attacked accounts, grouped by shared targets and sources.

    An address and an account are linked by three failures or more between them. A campaign is named after its smallest
    address. Redelivered attempts count once.
    """
    fails = _logins(spark, base_dir).where(is_fail() & F.col("user_id").isNotNull() & F.col("ip").isNotNull())
    pairs = fails.dropDuplicates(["seq"]).groupBy("ip", "user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= RUN)
    # Addresses come before accounts, so the smallest node of a group is an address.
    node = lambda kind, name: F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"))
    groups = connected(pairs.select(node(0, "ip").alias("a"), node(1, "user_id").alias("b")))
    return groups.select(
        F.when(F.col("node.kind") == 0, "ip").otherwise("account").alias("kind"), "node.name", F.col("component.name").alias("campaign")
    )


def match_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """A warning per three-failure run naming the user and the time of each step."""
    m = fail_runs(_logins(spark, base_dir))
    return m.select("user_id", match_warning("user_id", ["step1_ts", "step2_ts", "step3_ts"]).alias("warning"))


def _repeat_columns(p: DataFrame) -> DataFrame:
    return p.select(
        "user_id", F.col("step1_ts").alias("first_ts_ms"), F.col("step2_ts").alias("second_ts_ms"),
        F.col("step3_ts").alias("third_ts_ms"), "repeats", "last_ts_ms",
    )


def sequence_repeat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-failure runs with a repeated last step: each match's size and last time."""
    return _repeat_columns(repeated_fail_runs(_logins(spark, base_dir)))


def login_fail_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """As sequence_repeat, keeping matches that span at most 60 s."""
    return _repeat_columns(repeated_fail_runs(_logins(spark, base_dir), WITHIN_MS))


def sequence_repeat_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """As sequence_repeat, with every time of the repeated last step."""
    p = collect_last_step(repeated_fail_runs(_logins(spark, base_dir), with_times=True))
    return p.select(
        "user_id", F.col("step1_ts").alias("first_ts_ms"), F.col("step2_ts").alias("second_ts_ms"), "last_step"
    )


def login_fail_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The failed-login job as written: late rows dropped, repeated three-failure pattern, one warning per match."""
    raw = _logins(spark, base_dir)
    p = repeated_fail_runs(on_time_logins(raw), layout=scan_layout(raw, ["user_id"], ["ts_ms", "seq"]))
    return p.select(
        "user_id", F.col("step1_ts").alias("first_ts_ms"), F.col("step2_ts").alias("second_ts_ms"),
        F.col("step3_ts").alias("third_ts_ms"),
        match_warning("user_id", ["step1_ts", "step2_ts", "step3_ts"]).alias("warning"),
    )


def fail_fail_success_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two consecutive failures directly followed by a success: a guessed password."""
    m = consecutive_matches(
        _logins(spark, base_dir), ["user_id"], [is_fail(), is_fail(), _is("event_type", SUCCESS)]
    )
    return m.select(
        "user_id", F.col("step1_ts").alias("first_ts_ms"), F.col("step2_ts").alias("second_ts_ms"),
        F.col("step3_ts").alias("success_ts_ms"),
    )


def ip_fail_sliding_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed logins per client address in 10 s windows sliding by 5 s."""
    return windowed_counts(
        _logins(spark, base_dir), "ip", "ts_ms", 10_000, 5_000, count_col="fails", where=is_fail(), many_keys=True
    )


def ip_fail_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two addresses with the most failed logins in every sliding window."""
    c = ip_fail_sliding_count(spark, base_dir)
    return top_n_per_group(c, ["window_start_ms"], "fails", "ip", 2).select(
        "window_start_ms", "window_end_ms", "rank", "ip", "fails"
    )


def kafka_publish_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every login row as a topic record: key = user_id, value = its fields joined by ','."""
    df = _logins(spark, base_dir)
    return df.select(F.col("user_id").alias("key"), delimited_record(FIELDS, ",", "").alias("value"))


def warehouse_load_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every login row in the warehouse stream-load format (0x01 between fields, 0x02 after)."""
    return _logins(spark, base_dir).select(load_record(FIELDS).alias("record"))


# --- the same results in plain SQL over the raw tables --------------------------------------

_EVENTS_SQL = """
  ev AS (SELECT *, coalesce(event_type = 'fail', false) AS f, coalesce(event_type = 'success', false) AS s
         FROM {source} WHERE ts_ms IS NOT NULL),
  ordered AS (
    SELECT user_id, seq, ts_ms, f, s,
           lead(f, 1) OVER w AS f1, lead(f, 2) OVER w AS f2, lead(s, 2) OVER w AS s2,
           lead(ts_ms, 1) OVER w AS t1, lead(ts_ms, 2) OVER w AS t2,
           sum(f::INT) OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS fno
    FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
  runs AS (SELECT user_id, seq, ts_ms AS a, t1 AS b, t2 AS c, fno + 2 AS t FROM ordered WHERE f AND f1 AND f2),
  numbered AS (SELECT user_id, ts_ms, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS no
               FROM ev WHERE f),
  pairs AS (SELECT r.user_id, r.a, r.b, r.c, r.t, n.no, n.ts_ms AS last_ts
            FROM runs r JOIN numbered n ON r.user_id IS NOT DISTINCT FROM n.user_id AND n.no >= r.t + 1)
"""

_ON_TIME_SQL = """
  per_seq AS (SELECT seq, max(ts_ms) AS m FROM login_events WHERE ts_ms IS NOT NULL GROUP BY seq),
  prev AS (SELECT seq, max(m) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM per_seq),
  kept AS (SELECT l.* FROM login_events l JOIN prev USING (seq) WHERE l.ts_ms IS NOT NULL AND (p IS NULL OR l.ts_ms >= p)),
"""

EVENT_PREDICATE_SQL = "SELECT seq, coalesce(event_type = 'fail', false) AS is_fail FROM login_events"

SEQUENCE_MATCH_SQL = (
    "WITH " + _EVENTS_SQL.format(source="login_events")
    + "SELECT user_id, seq AS first_seq, a AS first_ts_ms, b AS second_ts_ms, c AS third_ts_ms FROM runs"
)

LOGIN_LOCKOUTS_SQL = """
WITH tries AS (SELECT DISTINCT ON (seq) *, coalesce(event_type = 'fail', false) AS failed
               FROM login_events WHERE ts_ms IS NOT NULL AND user_id IS NOT NULL),
  runs AS (SELECT *, count(*) OVER w AS n, bool_and(failed) OVER w AS all_failed, min(ts_ms) OVER w AS first_ts_ms,
                  list(ip) OVER w AS ips
           FROM tries WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq ROWS 2 PRECEDING)),
  locks AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS k
            FROM runs WHERE n = 3 AND all_failed AND ts_ms - first_ts_ms <= 60000)
SELECT user_id, first_ts_ms, ts_ms AS locked_ts_ms, list_sort(list_distinct(ips)) AS ips FROM locks WHERE k = 1
"""

SEQUENCE_MATCH_STREAM_SQL = (
    "WITH " + _ON_TIME_SQL + _EVENTS_SQL.format(source="kept")
    + "SELECT user_id, seq AS first_seq, a AS first_ts_ms, b AS second_ts_ms, c AS third_ts_ms FROM runs"
)

MATCH_ALERT_SQL = (
    "WITH " + _EVENTS_SQL.format(source="login_events")
    + "SELECT user_id, coalesce(user_id, 'null') || ' failed to log in 3 times in a row at ' || a || ', ' || b"
    " || ', ' || c AS warning FROM runs"
)

SEQUENCE_REPEAT_SQL = (
    "WITH " + _EVENTS_SQL.format(source="login_events")
    + "SELECT user_id, a AS first_ts_ms, b AS second_ts_ms, c AS third_ts_ms, (no - t + 1)::INTEGER AS repeats,"
    " last_ts AS last_ts_ms FROM pairs"
)

LOGIN_FAIL_WITHIN_SQL = SEQUENCE_REPEAT_SQL + " WHERE last_ts - a <= 60000"

SEQUENCE_REPEAT_FULL_SQL = (
    "WITH " + _EVENTS_SQL.format(source="login_events")
    + """SELECT p.user_id, p.a AS first_ts_ms, p.b AS second_ts_ms, list(k.ts_ms ORDER BY k.no) AS last_step
    FROM pairs p JOIN numbered k ON k.user_id IS NOT DISTINCT FROM p.user_id AND k.no BETWEEN p.t AND p.no
    GROUP BY p.user_id, p.a, p.b, p.t, p.no"""
)

LOGIN_FAIL_WARNINGS_SQL = (
    "WITH " + _ON_TIME_SQL + _EVENTS_SQL.format(source="kept")
    + "SELECT user_id, a AS first_ts_ms, b AS second_ts_ms, c AS third_ts_ms, coalesce(user_id, 'null')"
    " || ' failed to log in 3 times in a row at ' || a || ', ' || b || ', ' || c AS warning FROM pairs"
)

FAIL_FAIL_SUCCESS_MATCH_SQL = (
    "WITH " + _EVENTS_SQL.format(source="login_events")
    + "SELECT user_id, ts_ms AS first_ts_ms, t1 AS second_ts_ms, t2 AS success_ts_ms FROM ordered WHERE f AND f1 AND s2"
)

_IP_FAILS_SQL = """
  expanded AS (
    SELECT ip, UNNEST([ts_ms - ((ts_ms % 5000) + 5000) % 5000,
                       ts_ms - ((ts_ms % 5000) + 5000) % 5000 - 5000]) AS window_start_ms
    FROM login_events WHERE ts_ms IS NOT NULL AND event_type = 'fail'),
  counted AS (SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, ip, count(*) AS fails
              FROM expanded GROUP BY window_start_ms, ip)
"""

IP_FAIL_SLIDING_COUNT_SQL = "WITH " + _IP_FAILS_SQL + "SELECT * FROM counted"

IP_FAIL_TOP_N_SQL = (
    "WITH " + _IP_FAILS_SQL
    + """SELECT window_start_ms, window_end_ms, CAST(rank AS INTEGER) AS rank, ip, fails FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY fails DESC, ip ASC NULLS LAST) AS rank
  FROM counted) WHERE rank <= 2"""
)

KAFKA_PUBLISH_RECORDS_SQL = """
SELECT user_id AS key, concat_ws(',', coalesce(seq::VARCHAR, ''), coalesce(user_id, ''), coalesce(ip, ''),
       coalesce(event_type, ''), coalesce(ts_ms::VARCHAR, '')) AS value FROM login_events
"""

WAREHOUSE_LOAD_RECORDS_SQL = """
SELECT concat_ws(chr(1), coalesce(seq::VARCHAR, '\\N'), coalesce(user_id, '\\N'), coalesce(ip, '\\N'),
       coalesce(event_type, '\\N'), coalesce(ts_ms::VARCHAR, '\\N')) || chr(2) AS record FROM login_events
"""
