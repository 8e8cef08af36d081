"""Golden cases: small inputs with known results, including odd rows (nulls, copies, dirty values)."""

import pytest
from tests.helpers import rows_of, write_table
from tributary.functions.records import parse_sensor_line
from tributary.operators.lists import list_check, list_duplicates
from tributary.operators.words import running_line_count, tokenize, word_count
from tributary.plans import clicks, logins, sensors
from tributary.sinks.records import load_record


def test_word_rule(spark):
    df = spark.createDataFrame(
        [(1, "To be, or not to be"), (2, "Café o_k 上海 x1"), (3, "it's"), (4, ""), (5, "--"), (6, None), (7, "\t \t")],
        "line_id long, value string",
    )
    toks = rows_of(tokenize(df), "line_id", "pos", "word")
    assert [t for t in toks if t[0] == 2] == [(2, 1, "caf"), (2, 2, "o_k"), (2, 3, "x1")]
    assert [t for t in toks if t[0] == 3] == [(3, 1, "it"), (3, 2, "s")]
    assert not [t for t in toks if t[0] >= 4]
    counts = dict(rows_of(word_count(df.filter("line_id = 1")), "word", "count"))
    assert counts == {"to": 2, "be": 2, "or": 1, "not": 1}
    doubled = dict(rows_of(word_count(df.unionByName(df)), "word", "count"))
    assert doubled["to"] == 4 and doubled["caf"] == 2


def test_running_line_count_whole_lines(spark):
    df = spark.createDataFrame([(1, "a"), (2, "A"), (3, "a b"), (4, "a"), (5, None), (6, ""), (7, "a ")], "line_id long, value string")
    got = rows_of(running_line_count(df), "line_id", "line", "count")
    assert got == sorted([(1, "a", 1), (2, "A", 1), (3, "a b", 1), (4, "a", 2), (6, "", 1), (7, "a ", 1)], key=repr)


LOGINS = [
    # made up for the test: (user, type, ts) in time order; seq follows
    ("noor", "fail", 2300), ("noor", "fail", 3400), ("noor", "fail", 4600), ("noor", "fail", 5900),
    ("ivo", "success", 6100), ("ivo", "fail", 7200), ("ivo", "fail", 8500), ("ivo", "fail", 9800),
    ("u3", "fail", 1), ("u3", "fail", 2), ("u3", "fail", 3), ("u3", "success", 4), ("u3", "fail", 5), ("u3", "fail", 6),
    ("u4", "fail", 1), ("u4", "fail", 2), ("u4", "success", 3), ("u4", "fail", 4), ("u4", "fail", 5),
    # dirty types are not failures; a null time is left out
    ("u5", "FAIL", 1), ("u5", "fail ", 2), ("u5", "fail", 3), ("u5", None, 4), ("u5", "fail", None),
]


@pytest.fixture()
def login_dir(spark, scratch):
    rows = [(i, u, "192.0.2.1", t, ts) for i, (u, t, ts) in enumerate(LOGINS)]
    return write_table(spark, scratch, "login_events", rows)


def test_three_failures(spark, login_dir):
    got = rows_of(logins.sequence_match(spark, login_dir), "user_id", "first_ts_ms", "second_ts_ms", "third_ts_ms")
    assert got == sorted(
        [("noor", 2300, 3400, 4600), ("noor", 3400, 4600, 5900), ("ivo", 7200, 8500, 9800), ("u3", 1, 2, 3)], key=repr
    )


def test_repeated_last_step(spark, login_dir):
    got = rows_of(logins.sequence_repeat(spark, login_dir))
    assert got == sorted(
        [
            ("noor", 2300, 3400, 4600, 2, 5900),
            ("u3", 1, 2, 3, 2, 5),
            ("u3", 1, 2, 3, 3, 6),
        ],
        key=repr,
    )
    full = rows_of(logins.sequence_repeat_full(spark, login_dir))
    assert ("u3", 1, 2, [3, 5, 6]) in full and ("noor", 2300, 3400, [4600, 5900]) in full
    within = rows_of(logins.login_fail_within(spark, login_dir))
    assert set(within) == set(got)


def test_warning_text(spark, login_dir):
    got = rows_of(logins.match_alert(spark, login_dir), "warning")
    assert ("noor failed to log in 3 times in a row at 2300, 3400, 4600",) in got


def test_guessed_password(spark, scratch):
    rows = [(0, "v", None, "fail", 10), (1, "v", None, "fail", 20), (2, "v", None, "success", 30),
            (3, None, None, "fail", 40), (4, None, None, "fail", 50), (5, None, None, "success", 60)]
    d = write_table(spark, scratch, "login_events", rows)
    got = rows_of(logins.fail_fail_success_match(spark, d))
    assert got == sorted([("v", 10, 20, 30), (None, 40, 50, 60)], key=repr)


@pytest.fixture()
def click_dir(spark, scratch):
    rows = [(0, "u", "./home", 1000), (1, "u", "./home", 2000), (2, "u", "./cart", 3000),
            (3, "u", "./fav", 6000), (4, "u", "./cart", 12000), (5, "u", "./cart", None)]
    return write_table(spark, scratch, "page_views", rows)


def test_sliding_counts_and_top_n(spark, click_dir):
    top = rows_of(clicks.window_top_n(spark, click_dir), "window_start_ms", "rank", "url", "count")
    assert top == sorted(
        [
            (-5000, 1, "./home", 2), (-5000, 2, "./cart", 1),
            (0, 1, "./home", 2), (0, 2, "./cart", 1),
            (5000, 1, "./cart", 1), (5000, 2, "./fav", 1),
            (10000, 1, "./cart", 1),
        ],
        key=repr,
    )
    total = sum(r["count"] for r in clicks.sliding_count(spark, click_dir).collect())
    assert total == 2 * 5


def test_report_block(spark, click_dir):
    rep = {r["window_end_ms"]: r["report"] for r in clicks.top_urls_report(spark, click_dir).collect()}
    assert rep[20000] == "=" * 40 + "\nwindow end: 1970-01-01 00:00:20.000\nNo.1 url: ./cart views: 1\n" + "=" * 40 + "\n"


def test_timer_boundary(spark, scratch):
    rows = [(0, "pia", "./home", 1000), (1, "pia", "./home", 11000), (2, "olaf", "./cart", 11001), (3, "pia", "./home", 1000)]
    d = write_table(spark, scratch, "page_views", rows)
    got = rows_of(clicks.click_event_timers(spark, d), "kind", "seq", "ts_ms", "watermark_ms")
    assert ("event", 0, 1000, None) in got and ("event", 1, 11000, 999) in got
    assert ("event", 2, 11001, 10999) in got and ("event", 3, 1000, 11000) in got
    timers = sorted(r[2] for r in got if r[0] == "timer")
    assert timers == [11000, 21000, 21001]
    late = rows_of(clicks.watermark_monotonic(spark, d))
    assert late == [(3, 1000, 11000)]


SENSOR_LINES = [
    "s1,0,1", "s1,4,2", "s1,12,3", "s1,25,4",
    "s2,0,7",
    "s3,0,5", "s3,3,5",
    "s4,0,5", "s4,3,4", "s4,6,8",
    "s5,0,5", "s5,10,1",
    "s6,0,1", "s6,11,0", "s6,12,3",
    # rejected lines, made up for the test
    "s1,1", "s1,x,2", "s1,1, 2", "s1,1,2.0", "s1,1,2147483648", "s1,1,2\r", None, "",
]


@pytest.fixture()
def sensor_dir(spark, scratch):
    return write_table(spark, scratch, "sensor_lines", [(i, l) for i, l in enumerate(SENSOR_LINES)])


def test_rising_alerts(spark, sensor_dir):
    got = rows_of(sensors.rising_alert(spark, sensor_dir), "id", "alert_ts_s")
    assert got == sorted([("s1", 10), ("s2", 10), ("s4", 16), ("s6", 10), ("s6", 22)], key=repr)
    side = sensors.side_output(spark, sensor_dir)
    assert side.filter("channel = 'main'").count() == 15
    assert side.filter("channel = 'alert'").count() == 5
    ingest = sensors.sensor_ingest(spark, sensor_dir)
    assert ingest.count() == 15


def test_parse_rules(spark):
    df = spark.createDataFrame([("s1,1,2,extra",), ("s1,+1,-2",), ("s1,1",), ("s1,x,2",), ("s1,1, 2",), ("s1,1,2.0",),
                                ("s1,1,2147483648",), (None,), (" s1,1,2",)], "line string")
    got = [tuple(r["p"]) for r in df.select(parse_sensor_line("line").alias("p")).collect()]
    assert got[0] == (True, "s1", 1, 2) and got[1] == (True, "s1", 1, -2) and got[8] == (True, " s1", 1, 2)
    assert [g[0] for g in got[2:8]] == [False] * 6


def test_strict_parse_fails(spark, sensor_dir, scratch):
    lines = spark.read.parquet(f"{sensor_dir}/sensor_lines.parquet")
    with pytest.raises(Exception, match="malformed sensor line"):
        sensors.parse_strict(lines).collect()
    with pytest.raises(Exception, match="malformed sensor line"):
        sensors.parse_strict(lines).count()
    clean = write_table(spark, f"{scratch}/clean", "sensor_export", [(0, "s1,1,2,extra"), (1, "s2,+3,-4")])
    assert rows_of(sensors.parse_records(spark, clean)) == [(0, "s1", 1, 2), (1, "s2", 3, -4)]


def test_lists(spark):
    first = ";".join(str(i) for i in list(range(10, 95)) + list(range(300, 420))) + ";"
    df = spark.createDataFrame(
        [(1, first), (2, "1;2;1;1;2;"), (3, "1;;2;;"), (4, ";;"), (5, ""), (6, None), (7, " 1;1;01;1")],
        "list_id long, items string",
    )
    got = {r["list_id"]: (r["size"], r["duplicates"]) for r in list_check(df).collect()}
    assert got == {1: (205, []), 2: (5, ["1", "1", "2"]), 3: (3, []), 4: (0, []), 5: (1, []), 6: (None, None),
                   7: (4, ["1"])}
    dups = rows_of(list_duplicates(df), "list_id", "pos", "item")
    assert [d for d in dups if d[0] == 2] == [(2, 3, "1"), (2, 4, "1"), (2, 5, "2")]


def test_load_record_bytes(spark):
    df = spark.createDataFrame([("a", 1), ("b c", 2), (None, 3)], "name string, n int")
    got = "".join(r[0] for r in df.select(load_record(["name", "n"])).collect())
    assert got == "a\x011\x02b c\x012\x02\\N\x013\x02"


def test_csv_sink_writes_one_file(spark, sensor_dir):
    from pyspark.sql import functions as F

    lines = sensors.csv_sink(spark, sensor_dir)
    assert lines.select(F.input_file_name()).distinct().count() == 1
    got = sorted(r["line"] for r in lines.collect())
    assert "s1 0 1" in got and " s1 1 2" not in got and len(got) == 15


def test_running_views_with_a_large_copy_group(spark, scratch, monkeypatch):
    import tributary.operators.lateness as lateness

    # one seq delivered 25 times, cut into chunks of 4 numbers
    monkeypatch.setattr(lateness, "COPIES_PER_TASK", 4)
    rows = [(0, "u", "/a", 1)] * 25 + [(1, "u", "/b", 2), (2, "u", "/a", 3), (3, "u", None, 4), (4, "u", None, 5)]
    d = write_table(spark, scratch, "page_views", rows)
    got = rows_of(clicks.running_url_views(spark, d))
    want = [(0, "/a", i) for i in range(1, 26)] + [(1, "/b", 1), (2, "/a", 26), (3, None, 1), (4, None, 2)]
    assert got == sorted(want, key=repr)


def test_list_ending_in_a_line_break_keeps_its_empty_items(spark):
    from tributary.functions.records import list_items

    row = spark.createDataFrame([("1;2;\n", "1;2;;", ";")], "a string, b string, c string").select(*(list_items(c).alias(c) for c in "abc")).first()
    assert (row.a, row.b, row.c) == (["1", "2", "\n"], ["1", "2"], [])


def test_distinct_users_count_the_empty_name(spark, scratch):
    rows = [(0, "", "/a", 1000), (1, "x", "/a", 1001), (2, None, "/a", 1002), (3, "", "/a", 1003)]
    folder = write_table(spark, scratch, "page_views", rows)
    assert [round(r.users_est) for r in clicks.approx_distinct_users_per_window(spark, folder).collect()] == [2]
