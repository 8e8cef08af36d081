"""Jobs over ``page_views``: one click on a web page, delivered in ``seq`` order.

Each job takes a Spark session and the folder holding the tables and returns
its result as a DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the raw tables (for DuckDB), used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.timefn import event_time
from tributary.operators.alerts import event_timers
from tributary.operators.lateness import (
    arrival_watermark,
    collapse_copies,
    expand_copies,
    is_late,
    late_share_per_window,
    watermark_by_seq,
)
from tributary.operators.ordered import Running, keyed_scan, order_buckets, scan_layout
from tributary.operators.sketches import approx_item_counts
from tributary.operators.windows import top_n_per_group, top_n_report, windowed_counts
from tributary.session import run_dir
from tributary.sources.tables import read_table, stream_table
from tributary.streaming.jobs import finish_timers, land, stream_clock_timers
from tributary.streaming.patterns import match_in_order, unanswered_timers

WINDOW_MS = 10_000  # sliding window length
SLIDE_MS = 5_000  # sliding window step
TIMER_DELAY_MS = 10_000  # follow-up delay of click timers
CART, CHECKOUT = "/cart", "/checkout"  # pages on the way to an order
REMINDER_MS = 1_800_000  # time after a cart view at which a visitor is reminded
TOP_N = 2  # most viewed URLs kept per window


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_views")


def _on_time_counts(spark: SparkSession, base_dir: str, key: str = "url") -> DataFrame:
    """Sliding counts per key of the clicks that were not late for their window."""
    clicks = _clicks(spark, base_dir).filter(F.col("ts_ms").isNotNull()).select("seq", key, "ts_ms")
    per_seq = collapse_copies(clicks)
    wm = watermark_by_seq(per_seq, "seq", "ts_ms", 0, "watermark_ms", buckets=order_buckets(clicks, "seq"))
    return windowed_counts(wm, key, "ts_ms", WINDOW_MS, SLIDE_MS, weight="copies", watermark="watermark_ms")


def sliding_top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two most viewed URLs of every 10 s window sliding by 5 s, late clicks dropped.

    A click is late for a window when the window's last millisecond is at or
    below the in-order watermark it met (largest earlier time, minus 1 ms).
    """
    counts = _on_time_counts(spark, base_dir)
    return top_n_per_group(counts, ["window_start_ms"], "count", "url", TOP_N).select(
        "window_start_ms", "window_end_ms", "rank", "url", "count"
    )


def top_urls_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """A text block per sliding window with its end time and its two most viewed URLs."""
    return top_n_report(sliding_top_urls(spark, base_dir))


def stream_sliding_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sliding counts per URL of the clicks that arrived before their window closed."""
    return _on_time_counts(spark, base_dir).select("window_start_ms", "window_end_ms", "url", "count")


def sliding_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per URL in 10 s windows sliding by 5 s, over every row with a time."""
    return windowed_counts(_clicks(spark, base_dir), "url", "ts_ms", WINDOW_MS, SLIDE_MS)


def window_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two most viewed URLs of every sliding window, no click dropped."""
    return top_n_per_group(sliding_count(spark, base_dir), ["window_start_ms"], "count", "url", TOP_N).select(
        "window_start_ms", "window_end_ms", "rank", "url", "count"
    )


def sliding_user_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in 10 s windows sliding by 5 s (bursts and crawlers stand out)."""
    return windowed_counts(_clicks(spark, base_dir), "user", "ts_ms", WINDOW_MS, SLIDE_MS, many_keys=True)


def tumbling_url_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per URL per minute of event time."""
    return windowed_counts(_clicks(spark, base_dir), "url", "ts_ms", 60_000, 60_000).select(
        "window_start_ms", "url", "count"
    )


def hourly_top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most viewed URLs of every UTC hour."""
    counts = windowed_counts(_clicks(spark, base_dir), "url", "ts_ms", 3_600_000, 3_600_000)
    return top_n_per_group(counts, ["window_start_ms"], "count", "url", 10).select(
        "window_start_ms", "rank", "url", "count"
    )


def event_time_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with its event time as a TIMESTAMP (millisecond precision)."""
    return _clicks(spark, base_dir).select("seq", event_time("ts_ms").alias("event_time"))


def watermark_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with a time, the in-order watermark it met on arrival, and whether it was late."""
    t = arrival_watermark(_clicks(spark, base_dir).select("seq", "ts_ms"))
    return t.select("seq", "ts_ms", "watermark_ms", is_late("ts_ms", "watermark_ms").alias("late"))


def watermark_monotonic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clicks that arrived at or behind the in-order watermark."""
    t = arrival_watermark(_clicks(spark, base_dir).select("seq", "ts_ms"))
    return t.filter(is_late("ts_ms", "watermark_ms")).select("seq", "ts_ms", "watermark_ms")


def late_click_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of event time: clicks, late clicks and their share."""
    return late_share_per_window(_clicks(spark, base_dir), "seq", "ts_ms", 60_000, 0)


def click_event_timers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trace each click with its watermark, and fire one follow-up per distinct click time + 10 s."""
    clicks = _clicks(spark, base_dir).select("seq", "ts_ms")
    traced = arrival_watermark(clicks).select(
        F.lit("event").alias("kind"), "seq", "ts_ms", "watermark_ms"
    )
    fired = event_timers(clicks, [], "ts_ms", TIMER_DELAY_MS, "ts_ms").select(
        F.lit("timer").alias("kind"), F.lit(None).cast("long").alias("seq"), "ts_ms",
        F.lit(None).cast("long").alias("watermark_ms"),
    )
    return traced.unionByName(fired)


def event_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    """One follow-up per user and distinct click time + 10 s."""
    return event_timers(_clicks(spark, base_dir), ["user"], "ts_ms", TIMER_DELAY_MS, "fire_ts_ms")


def _clock_timers(spark: SparkSession, base_dir: str, delay_ms: int) -> DataFrame:
    """Stream the clicks past wall-clock timers until every timer has fired; the events and timers written."""
    out = run_dir(spark, "clock_timers")
    timers = stream_clock_timers(stream_table(spark, base_dir, "page_views"), "seq", delay_ms)
    finish_timers(land(timers, f"{out}/table", f"{out}/checkpoint", {"processingTime": "1 second"}), delay_ms)
    return spark.read.parquet(f"{out}/table")


def processing_timer(spark: SparkSession, base_dir: str, delay_ms: int = TIMER_DELAY_MS) -> DataFrame:
    """Every click's arrival time by the machine clock, and the time its follow-up fired, at least 10 s later."""
    fired = _clock_timers(spark, base_dir, delay_ms).filter("kind = 'timer'")
    return fired.select("seq", "arrival_ms", F.col("clock_ms").alias("fire_ms"))


def click_processing_timers(spark: SparkSession, base_dir: str, delay_ms: int = TIMER_DELAY_MS) -> DataFrame:
    """Trace each click's arrival by the wall clock (kind ``event``) and its follow-up 10 s later (kind ``timer``)."""
    return _clock_timers(spark, base_dir, delay_ms).select("kind", "seq", "clock_ms")


def running_url_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the running number of views of its URL, in arrival order.

    Copies (rows sharing a seq) are collapsed first and counted as a weight,
    so a large block of copies is one row in the ordered scan; each collapsed
    row then expands into its consecutive counts.
    """
    clicks = _clicks(spark, base_dir).select("seq", "url")
    per_seq = collapse_copies(clicks)
    layout = scan_layout(per_seq, ["url"], "seq", weight=F.col("copies"))
    scanned = keyed_scan(per_seq, ["url"], ["seq"], "seq", running={"_last": Running(F.col("copies"))}, layout=layout)
    bounds = scanned.withColumn("_first", F.col("_last") - F.col("copies") + 1)
    return expand_copies(bounds, "_first", "_last", "count", ["seq", "url"], layout.max_weight or 0)


SESSION_GAP_MS = 30 * 60 * 1000  # inactivity that ends a user's session


def click_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user (null its own user), sessions of clicks split by more than 30 minutes without a click.

    Clicks are ordered by (ts_ms, seq); copies count as clicks. One row per
    session: user, session_start_ms, session_end_ms (its last click), clicks.
    """
    timed = _clicks(spark, base_dir).filter(F.col("ts_ms").isNotNull()).select("seq", "user", "ts_ms")
    layout = scan_layout(timed, ["user"], ["ts_ms", "seq"])
    prev = keyed_scan(timed, ["user"], ["ts_ms", "seq"], ["ts_ms", "seq"], lag=F.col("ts_ms"), layout=layout)
    starts = prev.withColumn(
        "_new", F.when(F.col("lag_1").isNull() | (F.col("ts_ms") - F.col("lag_1") > SESSION_GAP_MS), 1).otherwise(0)
    ).drop("lag_1")
    numbered = keyed_scan(
        starts, ["user"], ["ts_ms", "seq"], ["ts_ms", "seq"], running={"_session": Running(F.col("_new").cast("long"))},
        layout=layout,
    )
    return numbered.groupBy("user", "_session").agg(
        F.min("ts_ms").alias("session_start_ms"),
        F.max("ts_ms").alias("session_end_ms"),
        F.count(F.lit(1)).alias("clicks"),
    ).select("user", "session_start_ms", "session_end_ms", "clicks")


def cart_reminders(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reminder for every cart view not followed by another cart or checkout view within 30 minutes.

    A view exactly at the reminder's time still cancels it. Redelivered views count once, late ones too.
    """
    known = _clicks(spark, base_dir).where("ts_ms IS NOT NULL AND user IS NOT NULL").where(F.col("url").isin(CART, CHECKOUT))
    views = known.dropDuplicates(["seq"])
    following = keyed_scan(views, ["user"], ["ts_ms", "seq"], ["ts_ms", "seq"], lead=F.col("ts_ms"))
    unanswered = F.col("lead_1").isNull() | (F.col("lead_1") > F.col("ts_ms") + REMINDER_MS)
    return following.where((F.col("url") == CART) & unanswered).select(
        "user", F.col("ts_ms").alias("cart_ts_ms"), (F.col("ts_ms") + REMINDER_MS).alias("remind_ts_ms")
    )


def stream_cart_reminders(clicks: DataFrame, tolerance_ms: int = 120_000) -> DataFrame:
    """The reminders of a stream of clicks, each as soon as no accepted view can cancel it any more."""
    return match_in_order(
        clicks, "user", ["url"], unanswered_timers(CART, [CART, CHECKOUT], REMINDER_MS),
        "user string, cart_ts_ms long, remind_ts_ms long", tolerance_ms, once=True,
    ).where("user IS NOT NULL")


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each URL leads directly to each other one within a visit, and its share of all moves from there.

    A visit ends with more than 30 minutes without a click. Redelivered clicks
    count once; clicks without a user are left out.
    """
    timed = _clicks(spark, base_dir).filter("ts_ms IS NOT NULL AND user IS NOT NULL").dropDuplicates(["seq"])
    after = keyed_scan(timed, ["user"], ["ts_ms", "seq"], ["ts_ms", "seq"], lead=F.struct("ts_ms", "url"))
    moves = after.filter(F.col("lead_1.ts_ms") - F.col("ts_ms") <= SESSION_GAP_MS).groupBy(
        F.col("url").alias("from_url"), F.col("lead_1.url").alias("to_url")
    ).agg(F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_url")))


def url_view_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per URL over all rows (the result a resumable count converges to)."""
    return _clicks(spark, base_dir).groupBy("url").agg(F.count(F.lit(1)).alias("count"))


def approx_distinct_users_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate of distinct users per URL per minute from an HLL sketch per group.

    The sketch (lgK = 14, at most ~16 KB per group, mergeable across tasks)
    keeps exact hash coupons while a group is small and switches to 2^14
    registers (0.8% standard error) when it grows, so small groups are not
    thrown off by register collisions. Users get a prefix, as a sketch skips
    the empty string.
    """
    clicks = _clicks(spark, base_dir).filter(F.col("ts_ms").isNotNull())
    start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(60_000))
    return clicks.groupBy(start.alias("window_start_ms"), "url").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user"), 14)), F.lit(0)).cast("double").alias("users_est")
    )


def approx_url_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count-min estimate of every URL's views: never under, rarely over by 0.1% of all views."""
    return approx_item_counts(_clicks(spark, base_dir), "url", eps=0.0005, delta=0.001, out="views_est")


# --- the same results in plain SQL over the raw tables --------------------------------------

_ARRIVAL_WATERMARK_SQL = """
  timed AS (SELECT * FROM page_views WHERE ts_ms IS NOT NULL),
  per_seq AS (SELECT seq, max(ts_ms) AS m FROM timed GROUP BY seq),
  wm AS (SELECT seq, max(m) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark_ms
         FROM per_seq)
"""

_SLIDING_ON_TIME_SQL = f"""
WITH {_ARRIVAL_WATERMARK_SQL},
  expanded AS (
    SELECT t.url, UNNEST([t.ts_ms - ((t.ts_ms % 5000) + 5000) % 5000,
                          t.ts_ms - ((t.ts_ms % 5000) + 5000) % 5000 - 5000]) AS window_start_ms, w.watermark_ms
    FROM timed t JOIN wm w USING (seq)),
  counted AS (
    SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, url, count(*) AS count
    FROM expanded WHERE watermark_ms IS NULL OR window_start_ms + 9999 > watermark_ms
    GROUP BY window_start_ms, url)
"""

SLIDING_TOP_URLS_SQL = (
    _SLIDING_ON_TIME_SQL
    + """
SELECT window_start_ms, window_end_ms, CAST(rank AS INTEGER) AS rank, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY count DESC, url ASC NULLS LAST) AS rank
  FROM counted) WHERE rank <= 2
"""
)

STREAM_SLIDING_COUNT_SQL = _SLIDING_ON_TIME_SQL + "SELECT window_start_ms, window_end_ms, url, count FROM counted"

_SLIDING_ALL_SQL = """
WITH expanded AS (
    SELECT url, UNNEST([ts_ms - ((ts_ms % 5000) + 5000) % 5000,
                        ts_ms - ((ts_ms % 5000) + 5000) % 5000 - 5000]) AS window_start_ms
    FROM page_views WHERE ts_ms IS NOT NULL),
  counted AS (
    SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, url, count(*) AS count
    FROM expanded GROUP BY window_start_ms, url)
"""

SLIDING_COUNT_SQL = _SLIDING_ALL_SQL + "SELECT * FROM counted"

WINDOW_TOP_N_SQL = (
    _SLIDING_ALL_SQL
    + """
SELECT window_start_ms, window_end_ms, CAST(rank AS INTEGER) AS rank, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY count DESC, url ASC NULLS LAST) AS rank
  FROM counted) WHERE rank <= 2
"""
)

SLIDING_USER_VIEWS_SQL = """
WITH expanded AS (
    SELECT "user", UNNEST([ts_ms - ((ts_ms % 5000) + 5000) % 5000,
                           ts_ms - ((ts_ms % 5000) + 5000) % 5000 - 5000]) AS window_start_ms
    FROM page_views WHERE ts_ms IS NOT NULL)
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, "user", count(*) AS count
FROM expanded GROUP BY window_start_ms, "user"
"""

TUMBLING_URL_VIEWS_SQL = """
SELECT ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS window_start_ms, url, count(*) AS count
FROM page_views WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""

HOURLY_TOP_URLS_SQL = """
SELECT window_start_ms, CAST(rank AS INTEGER) AS rank, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY count DESC, url ASC NULLS LAST) AS rank
  FROM (SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS window_start_ms, url, count(*) AS count
        FROM page_views WHERE ts_ms IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10
"""

EVENT_TIME_COLUMN_SQL = "SELECT seq, make_timestamp(ts_ms * 1000) AS event_time FROM page_views"

WATERMARK_TRACE_SQL = f"""
WITH {_ARRIVAL_WATERMARK_SQL}
SELECT t.seq, t.ts_ms, w.watermark_ms, coalesce(t.ts_ms <= w.watermark_ms, false) AS late
FROM timed t JOIN wm w USING (seq)
"""

WATERMARK_MONOTONIC_SQL = f"""
WITH {_ARRIVAL_WATERMARK_SQL}
SELECT t.seq, t.ts_ms, w.watermark_ms FROM timed t JOIN wm w USING (seq) WHERE t.ts_ms <= w.watermark_ms
"""

LATE_CLICK_SHARE_SQL = f"""
WITH {_ARRIVAL_WATERMARK_SQL}
SELECT t.ts_ms - ((t.ts_ms % 60000) + 60000) % 60000 AS window_start_ms, count(*) AS rows,
       count(*) FILTER (WHERE t.ts_ms <= w.watermark_ms) AS late_rows,
       (count(*) FILTER (WHERE t.ts_ms <= w.watermark_ms))::DOUBLE / count(*) AS late_share
FROM timed t JOIN wm w USING (seq) GROUP BY 1
"""

CLICK_EVENT_TIMERS_SQL = f"""
WITH {_ARRIVAL_WATERMARK_SQL}
SELECT 'event' AS kind, t.seq, t.ts_ms, w.watermark_ms FROM timed t JOIN wm w USING (seq)
UNION ALL
SELECT DISTINCT 'timer' AS kind, NULL::BIGINT AS seq, ts_ms + 10000 AS ts_ms, NULL::BIGINT AS watermark_ms FROM timed
"""

EVENT_TIMER_SQL = 'SELECT DISTINCT "user", ts_ms + 10000 AS fire_ts_ms FROM page_views WHERE ts_ms IS NOT NULL'

RUNNING_URL_VIEWS_SQL = """
SELECT seq, url, row_number() OVER (PARTITION BY url ORDER BY seq) AS count FROM page_views
"""

URL_VIEW_TOTALS_SQL = "SELECT url, count(*) AS count FROM page_views GROUP BY url"

CART_REMINDERS_SQL = """
WITH views AS (SELECT DISTINCT ON (seq) * FROM page_views
               WHERE ts_ms IS NOT NULL AND "user" IS NOT NULL AND url IN ('/cart', '/checkout')),
  following AS (SELECT *, lead(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS next_ms FROM views)
SELECT "user", ts_ms AS cart_ts_ms, ts_ms + 1800000 AS remind_ts_ms FROM following
WHERE url = '/cart' AND (next_ms IS NULL OR next_ms > ts_ms + 1800000)
"""

PAGE_TRANSITIONS_SQL = """
WITH views AS (SELECT DISTINCT ON (seq) * FROM page_views WHERE ts_ms IS NOT NULL AND "user" IS NOT NULL),
  after AS (SELECT url AS from_url, ts_ms, lead(url) OVER w AS to_url, lead(ts_ms) OVER w AS next_ms
            FROM views WINDOW w AS (PARTITION BY "user" ORDER BY ts_ms, seq))
SELECT from_url, to_url, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM after WHERE next_ms - ts_ms <= 1800000 GROUP BY from_url, to_url
"""

CLICK_SESSIONS_SQL = """
WITH timed AS (SELECT seq, "user", ts_ms FROM page_views WHERE ts_ms IS NOT NULL),
  prev AS (SELECT *, lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS p FROM timed),
  numbered AS (SELECT *, sum(CASE WHEN p IS NULL OR ts_ms - p > 1800000 THEN 1 ELSE 0 END)
                         OVER (PARTITION BY "user" ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS s FROM prev)
SELECT "user", min(ts_ms) AS session_start_ms, max(ts_ms) AS session_end_ms, count(*) AS clicks
FROM numbered GROUP BY "user", s
"""
