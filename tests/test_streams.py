"""Streaming jobs: resume after a stop, replayed batches add nothing, streams equal tables."""

import glob
import json
import os

from pyspark.sql import functions as F

from tests.helpers import rows_of, write_table
from tributary.plans import clicks
from tributary.sources.files import stream_lines
from tributary.sources.tables import SCHEMAS
from tributary.streaming.jobs import (
    load_batches,
    merge_new_rows,
    read_current,
    read_loaded,
    stream_top_n,
    stream_window_counts,
    upsert_changes,
    wait,
)
from tributary.streaming.text import upsert_word_counts, watch_line_counts, watch_word_counts, word_totals

# made-up file contents; '' is an empty line, 'a ' has a trailing space
FILES = [["a", "A", "a b", "a"], ["", "a ", "a"], ["x y x", "", "a"], ["a b", "z"], ["a", ""]]


def _write_files(folder, files, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, lines in enumerate(files, start):
        with open(os.path.join(folder, f"part-{i:04d}.txt"), "w") as f:
            f.write("".join(line + "\n" for line in lines))


def _expected_line_counts(files):
    seen, out = {}, []
    for lines in files:
        for line in lines:
            seen[line] = seen.get(line, 0) + 1
            out.append((line, seen[line]))
    return sorted(out, key=repr)


def _forget_last_commit(checkpoint):
    """Make the next run replay the last batch, as after a crash before its commit."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_line_count_resumes_after_stop(spark, scratch):
    folder, out = f"{scratch}/in", f"{scratch}/out"
    _write_files(folder, FILES[:3])
    watch_line_counts(spark, folder, out, max_files=1)
    _write_files(folder, FILES[3:], start=3)
    got = rows_of(watch_line_counts(spark, folder, out, max_files=1), "line", "count")
    assert got == _expected_line_counts(FILES)


def test_frequent_line_is_numbered_on_after_a_restart(spark, scratch):
    from tributary.streaming.jobs import disk_state, land, running_line_counts

    folder, out = f"{scratch}/in", f"{scratch}/out"
    for part, n in enumerate((30_000, 12_345)):
        _write_files(folder, [["hot"] * n + ["cold"]], start=part)
        counts = running_line_counts(stream_lines(spark, folder).select("value"))
        with disk_state(spark):
            query = land(counts, f"{out}/table", f"{out}/checkpoint", {"availableNow": True})
        wait(query)
    got = spark.read.parquet(f"{out}/table").groupBy("line").agg(F.min("count"), F.max("count"), F.countDistinct("count"), F.count("*"))
    assert rows_of(got) == [("cold", 1, 2, 2, 2), ("hot", 1, 42_345, 42_345, 42_345)]


def test_keys_share_entries_of_the_state(spark, scratch):
    from tributary.streaming.jobs import land, running_counts

    folder, seen = f"{scratch}/in", []
    for part in range(2):
        _write_files(folder, [[f"line {i}" for i in range(300)] + ["", "line 7"]], start=part)
        lines = stream_lines(spark, folder).select(F.when(F.col("value") != "", F.col("value")).alias("value"))
        query = land(running_counts(lines, "value", groups=8), f"{scratch}/table", f"{scratch}/checkpoint")
        wait(query)
        seen += [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert seen and max(seen) <= 8
    want = [(f"line {i}", n) for i in range(300) for n in range(1, 5 if i == 7 else 3)] + [(None, 1), (None, 2)]
    got = spark.read.parquet(f"{scratch}/table").select("key", "count").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_a_task_sends_few_rows_for_a_frequent_key():
    import pyarrow as pa

    from tributary.streaming.state import count_keys

    batches = [pa.record_batch({"key": ["hot"] * 1000 + [None, str(i % 3)]}) for i in range(50)]
    rows = [r for b in count_keys(iter(batches)) for r in b.to_pylist()]
    assert {r["key"]: r["n"] for r in rows} == {"hot": 50_000, None: 50, "0": 17, "1": 17, "2": 16} and len(rows) == 5


def test_clock_timers_fire_once_after_their_delay(spark, scratch):
    rows = [(i, f"u{i % 3}", "/", i) for i in range(40)] + [(2**60 + 1, None, None, None), (None, "u", "/", 5), (3, "u0", "/", 3)]
    tables = write_table(spark, scratch, "page_views", rows)
    got = clicks.processing_timer(spark, tables, delay_ms=1500).collect()
    assert sorted((r["seq"] for r in got), key=repr) == sorted((r[0] for r in rows), key=repr)
    assert all(1500 <= r["fire_ms"] - r["arrival_ms"] < 60_000 for r in got)


def test_clock_alerts_for_levels_that_keep_rising(spark, scratch):
    from tributary.plans import sensors

    # made-up readings: only a's and d's last runs are open when the input ends
    lines = ["a,1,5", "a,2,6", "b,1,5", "b,2,5", "bad", "c,1,-2147483648", "d,1,9", "d,2,1", "d,3,2"]
    tables = write_table(spark, scratch, "sensor_lines", list(enumerate(lines)))
    assert rows_of(sensors.rising_alert_wallclock(spark, tables, delay_s=1), "id") == [("a",), ("d",)]


def test_sensor_job_writes_readings_alerts_and_rejected_lines(spark, scratch):
    from tributary.plans import sensors

    # made-up readings
    lines = ["a,100,5", "a,105,6", "a,120,1", "b,100,5", "b,104,4", "oops", None, "b,90,7,extra"]
    spark.createDataFrame(list(enumerate(lines)), SCHEMAS["sensor_lines"]).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(SCHEMAS["sensor_lines"]).parquet(f"{scratch}/in")
    assert rows_of(sensors.run_sensor_job(stream, f"{scratch}/out")) == [("a", 110), ("b", 100)]
    written = spark.read.parquet(f"{scratch}/out/lines")
    assert rows_of(written.filter("channel = 'quarantine'"), "seq", "line") == [(5, "oops"), (6, None)]
    assert rows_of(written.filter("channel = 'main'"), "seq", "id", "ts_s", "vc") == [
        (0, "a", 100, 5), (1, "a", 105, 6), (2, "a", 120, 1), (3, "b", 100, 5), (4, "b", 104, 4), (7, "b", 90, 7)]
    messages = {r["message"] for r in spark.read.parquet(f"{scratch}/out/alerts").collect()}
    assert messages == {f"{i}: level has risen for 10 s without falling" for i in "ab"}


def test_word_counts_replay_adds_nothing(spark, scratch):
    folder, out = f"{scratch}/in", f"{scratch}/out"
    _write_files(folder, FILES)
    first = rows_of(watch_word_counts(spark, folder, out, max_files=2), "word", "count")
    _forget_last_commit(f"{out}/checkpoint")
    again = rows_of(watch_word_counts(spark, folder, out, max_files=2), "word", "count")
    assert first == again
    assert ("a", 9) in again and ("a", 10) not in again
    lines = {r["value"] for r in spark.read.text(f"{out}/lines").collect()}
    assert "(a,9)" in lines and len(lines) == len(again)


def test_upserted_counts_equal_batch_counts(spark, scratch):
    folder, out = f"{scratch}/in", f"{scratch}/out"
    _write_files(folder, FILES)
    upsert_word_counts(spark, folder, out, max_files=2)
    _forget_last_commit(f"{out}/checkpoint")
    got = dict(rows_of(upsert_word_counts(spark, folder, out, max_files=2), "word", "count"))
    assert got == {"a": 9, "b": 2, "x": 2, "y": 1, "z": 1}


def test_load_batches_replay_adds_no_rows(spark, scratch):
    folder, out = f"{scratch}/in", f"{scratch}/out"
    _write_files(folder, [["a", "s"], ["a", "s"], ["b c", "\\N", "x\x01y"]])
    lines = stream_lines(spark, folder, max_files_per_trigger=1).select("value")
    wait(load_batches(lines, ["value"], f"{out}/loads", f"{out}/checkpoint", {"availableNow": True}))
    _forget_last_commit(f"{out}/checkpoint")
    lines = stream_lines(spark, folder, max_files_per_trigger=1).select("value")
    wait(load_batches(lines, ["value"], f"{out}/loads", f"{out}/checkpoint", {"availableNow": True}))
    assert rows_of(read_loaded(spark, f"{out}/loads", ["value"])) == [("a",), ("a",), ("b c",), ("s",), ("s",)]
    # values that would read back as null or as two columns are set aside
    aside = spark.read.option("lineSep", "\x02").text(f"{out}/loads").filter("part = 'rejected'")
    assert {json.loads(r["value"])["value"] for r in aside.collect()} == {"\\N", "x\x01y"}


def test_merge_lands_each_coordinate_once(spark, scratch):
    src = f"{scratch}/src"
    rows = [(b"k", b"v0", "t", 0, 0, None, 0), (b"k", b"v1", "t", 0, 1, None, 0)]
    spark.createDataFrame(rows, SCHEMAS["topic_records"]).write.parquet(f"{src}/a")
    # a redelivered copy and a new record in a later file
    spark.createDataFrame(rows[1:] + [(None, None, "t", 1, 0, None, 0)], SCHEMAS["topic_records"]).write.parquet(f"{src}/b")
    stream = spark.readStream.schema(SCHEMAS["topic_records"]).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    out = f"{scratch}/out"
    keys = ["topic", "partition", "offset"]
    wait(merge_new_rows(stream, keys, f"{out}/table", f"{out}/checkpoint", {"availableNow": True}))
    _forget_last_commit(f"{out}/checkpoint")
    stream = spark.readStream.schema(SCHEMAS["topic_records"]).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    wait(merge_new_rows(stream, keys, f"{out}/table", f"{out}/checkpoint", {"availableNow": True}))
    got = rows_of(spark.read.parquet(f"{out}/table"), "partition", "offset")
    assert got == [(0, 0), (0, 1), (1, 0)]


def test_running_totals_upsert(spark, scratch):
    folder, out = f"{scratch}/in", f"{scratch}/out"
    _write_files(folder, FILES)
    counts = word_totals(stream_lines(spark, folder, max_files_per_trigger=1).select("value"))
    wait(upsert_changes(counts, ["word"], f"{out}/table", f"{out}/checkpoint", {"availableNow": True}, snapshot_every=2))
    assert len(glob.glob(f"{out}/table/snapshots/batch_id=*")) == 2
    want = rows_of(word_totals(spark.read.text(folder)), "word", "count")
    assert rows_of(read_current(spark, f"{out}/table", ["word"]), "word", "count") == want
    assert dict(rows_of(read_current(spark, f"{out}/table", ["word"]), "word", "count"))["a"] == 9


CLICKS = [
    # (seq, url, ts_ms): /fav arrives behind the watermark for window [0, 10000)
    # but in time for [5000, 15000). Spark drops late rows by the watermark of
    # the previous micro-batch, so the late row comes two batches after the
    # row that moved the watermark; then the stream equals the per-row rule.
    (0, "/home", 1000), (1, "/cart", 9000), (2, "/home", 11000), (3, "/home", 11500), (4, "/fav", 9500),
    (5, "/home", 12000), (6, "/cart", 14000), (7, "/cart", 16000), (8, None, 21000),
]


def test_stream_windows_equal_table(spark, scratch):
    src = f"{scratch}/clicks"
    schema = SCHEMAS["page_views"]
    # one click per file, read one file per micro-batch; a far-future click
    # at the end moves the watermark past every real window
    sentinel = (len(CLICKS), "/sentinel", 10**12)
    for seq, url, ts in CLICKS + [sentinel]:
        spark.createDataFrame([(seq, "u", url, ts)], schema).coalesce(1).write.parquet(f"{src}/f{seq:04d}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    out = f"{scratch}/out"
    counts = stream_window_counts(stream)
    wait(stream_top_n(counts, f"{out}/top", f"{out}/checkpoint", 2, trigger={"availableNow": True}))
    got = rows_of(
        spark.read.parquet(f"{out}/top").filter(~F.col("url").eqNullSafe("/sentinel")),
        "window_start_ms", "rank", "url", "count",
    )
    tables = write_table(spark, f"{scratch}/t", "page_views", [(s, "u", u, t) for s, u, t in CLICKS])
    want = rows_of(clicks.sliding_top_urls(spark, tables), "window_start_ms", "rank", "url", "count")
    assert got == want


def test_sensor_stream_equals_table(spark, scratch):
    from tests.test_fixtures import SENSOR_LINES
    from tributary.plans import sensors
    from tributary.streaming import sensors as sensor_stream

    src = f"{scratch}/lines"
    schema = SCHEMAS["sensor_lines"]
    # sensors interleaved in time order, one small file per step; a far-future
    # reading of another sensor at the end moves event time past every deadline
    # times moved away from the epoch: Spark treats event time 0 as behind its initial watermark
    base = 1_800_000_000

    def shift(line):
        parts = line.split(",") if line else []
        if len(parts) == 3 and parts[1].isdigit():
            parts[1] = str(int(parts[1]) + base)
            return ",".join(parts)
        return line

    rows = [(i, shift(line)) for i, line in enumerate(SENSOR_LINES)]
    timed = sorted((r for r in rows if r[1] and r[1].count(",") == 2 and r[1].split(",")[1].isdigit()),
                   key=lambda r: (int(r[1].split(",")[1]), r[0]))
    others = [r for r in rows if r not in timed]
    ordered = [(seq, line) for seq, (_, line) in enumerate(timed + others)]
    ordered.append((len(ordered), f"end,{base + 100000},1"))
    for seq, line in ordered:
        spark.createDataFrame([(seq, line)], schema).coalesce(1).write.parquet(f"{src}/f{seq:04d}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    got = rows_of(sensor_stream.run(spark, stream, f"{scratch}/out").filter("id != 'end'"), "id", "alert_ts_s")
    table = write_table(spark, f"{scratch}/t", "sensor_lines", ordered[:-1])
    want = rows_of(sensors.water_level_alerts(spark, table), "id", "alert_ts_s")
    assert got == want
    written = spark.read.parquet(f"{scratch}/out/lines")
    assert written.filter("channel = 'quarantine'").count() == len(SENSOR_LINES) - 15
    # every valid reading is passed on, however late
    readings = rows_of(written.filter("channel = 'main' and id != 'end'"), "seq", "id", "ts_s", "vc")
    valid, _ = sensors.split_readings(spark.createDataFrame(ordered[:-1], schema))
    assert readings == rows_of(valid, "seq", "id", "ts_s", "vc") and len(readings) == 15


def test_late_readings_are_passed_on(spark, scratch):
    from tributary.streaming import sensors as sensor_stream

    base = 1_800_000_000
    lines = [f"a,{base + 100},1", f"b,{base + 200},1", f"a,{base},2", f"a,{base + 1},3", f"c,{base - 50},4"]
    schema = SCHEMAS["sensor_lines"]
    for seq, line in enumerate(lines):
        spark.createDataFrame([(seq, line)], schema).coalesce(1).write.parquet(f"{scratch}/lines/f{seq:04d}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/lines/*")
    sensor_stream.run(spark, stream, f"{scratch}/out")
    assert rows_of(spark.read.parquet(f"{scratch}/out/lines"), "seq") == [(i,) for i in range(5)]


def test_fail_runs_ignore_chunks_and_late_rows(spark, scratch):
    from tributary.streaming.jobs import land, stream_fail_runs

    base = 1_800_000_000_000
    # made up for the test: one batch out of time order, then late failures of a user not seen before
    first = [(i, "u1", "192.0.2.1", "fail", base + t) for i, t in enumerate([5000, 6000, 1000, 2000])]
    late = [(10 + i, "u2", "192.0.2.2", "fail", base + t) for i, t in enumerate([1000, 2000, 3000])]
    middle = [(9, "u3", "192.0.2.3", "success", base + 9000)]
    for i, rows in enumerate([first, middle, late]):
        spark.createDataFrame(rows, SCHEMAS["login_events"]).coalesce(1).write.parquet(f"{scratch}/logins/f{i:04d}")
    name, results = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(name)
    for size in ("2", "10000"):
        spark.conf.set(name, size)
        stream = spark.readStream.schema(SCHEMAS["login_events"]).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/logins/*")
        wait(land(stream_fail_runs(stream), f"{scratch}/t{size}", f"{scratch}/c{size}", {"availableNow": True}))
        results.append(rows_of(spark.read.parquet(f"{scratch}/t{size}"), "user_id", "first_seq"))
    spark.conf.set(name, before)
    assert results == [[("u1", 2), ("u1", 3)]] * 2


def test_stream_event_timers_equal_table(spark, scratch):
    from tributary.streaming.jobs import land, stream_event_timers

    src = f"{scratch}/clicks"
    schema = SCHEMAS["page_views"]
    base = 1_800_000_000_000  # away from the epoch: event time 0 is behind Spark's first watermark
    # Spark drops rows behind the watermark before keyed state sees them, so
    # the only late row here repeats a deadline pia already registered
    rows = [(0, "pia", 1000), (1, "pia", 11000), (2, "olaf", 11001), (3, "pia", 1000), (4, None, 12000),
            (5, "olaf", 11001), (6, "pia", 30000)]
    rows = [(s, u, t + base) for s, u, t in rows]
    for seq, user, ts in rows + [(len(rows), "end", base + 10**9)]:
        spark.createDataFrame([(seq, user, "/", ts)], schema).coalesce(1).write.parquet(f"{src}/f{seq:04d}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    out = f"{scratch}/out"
    wait(land(stream_event_timers(stream), f"{out}/table", f"{out}/checkpoint", {"availableNow": True}))
    got = rows_of(spark.read.parquet(f"{out}/table").filter(~F.col("user").eqNullSafe("end")), "user", "fire_ts_ms")
    table = write_table(spark, f"{scratch}/t", "page_views", [(s, u, "/", t) for s, u, t in rows])
    want = rows_of(clicks.event_timer(spark, table), "user", "fire_ts_ms")
    assert got == want


def test_stream_fail_runs_equal_table(spark, scratch):
    from tributary.plans import logins
    from tributary.streaming.jobs import land, stream_fail_runs

    base = 1_800_000_000_000  # away from the epoch: event time 0 is behind Spark's first watermark
    # made up for the test: (user, type, ts) in arrival order; the failure at
    # 2500 arrives two batches after a later time, so both rules drop it
    events = [("u1", "fail", 1000), ("u2", "fail", 1500), ("u1", "fail", 2000), ("u1", "fail", 3000),
              ("u2", "fail", 3500), ("u2", "success", 3600), ("u1", "fail", 4000), ("u1", "fail", 2500),
              (None, "fail", 5000), (None, "fail", 5001), (None, "fail", 5002), ("u2", "fail", 6000),
              ("u2", "FAIL", 7000), ("u2", "fail", 8000)]
    rows = [(i, u, "192.0.2.1", t, ts + base) for i, (u, t, ts) in enumerate(events)]
    src = f"{scratch}/logins"
    for row in rows:
        spark.createDataFrame([row], SCHEMAS["login_events"]).coalesce(1).write.parquet(f"{src}/f{row[0]:04d}")
    stream = spark.readStream.schema(SCHEMAS["login_events"]).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    out = f"{scratch}/out"
    wait(land(stream_fail_runs(stream), f"{out}/table", f"{out}/checkpoint", {"availableNow": True}))
    got = rows_of(spark.read.parquet(f"{out}/table"), "user_id", "first_seq", "step1_ts", "step2_ts", "step3_ts")
    table = write_table(spark, f"{scratch}/t", "login_events", rows)
    want = rows_of(logins.sequence_match_stream(spark, table), "user_id", "first_seq", "first_ts_ms", "second_ts_ms", "third_ts_ms")
    assert got == want and len(want) == 3
