"""The bucketed ordered scan equals a plain per-key scan, whatever the bucket size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators.ordered import Running, keyed_scan, null_safe_key, order_buckets, scan_layout

KEYS = st.sampled_from([None, "a", "b", "hot"])


def _rows(draw_keys, values):
    # unique order values, so the expected scan is fully determined
    return [(k, i * 3 - 7, v) for i, (k, v) in enumerate(zip(draw_keys, values))]


def _brute(rows):
    out = {}
    by_key = {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(k, []).append((o, v))
    for k, evs in by_key.items():
        total, best = 0, None
        for i, (o, v) in enumerate(evs):
            prev_best = best
            total += v
            best = v if best is None else max(best, v)
            out[o] = {
                "total": total,
                "before_max": prev_best,
                "pos": i + 1,
                "lead_1": evs[i + 1][1] if i + 1 < len(evs) else None,
                "lead_2": evs[i + 2][1] if i + 2 < len(evs) else None,
                "lag_1": evs[i - 1][1] if i >= 1 else None,
                "lag_2": evs[i - 2][1] if i >= 2 else None,
            }
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.data())
def test_scan_matches_brute_force(spark, data):
    n = data.draw(st.integers(1, 40))
    keys = data.draw(st.lists(KEYS, min_size=n, max_size=n))
    values = data.draw(st.lists(st.integers(-5, 5), min_size=n, max_size=n))
    rows = _rows(keys, values)
    df = spark.createDataFrame(rows, "k string, o long, v long")
    per_bucket = data.draw(st.sampled_from([1, 3, 1000]))
    layout = scan_layout(df, ["k"], "o", per_bucket)
    one = keyed_scan(
        df, ["k"], ["o"], "o", layout=layout, position="pos", lead=F.col("v"), lag=F.col("v"),
        running={"total": Running(F.col("v")), "before_max": Running(F.col("v"), "max", inclusive=False)},
    )
    two = keyed_scan(df, ["k"], ["o"], "o", layout=layout, lead=F.col("v"), lag=F.col("v"), steps=2)
    want = _brute(rows)
    for r in one.collect():
        w = want[r["o"]]
        assert (r["total"], r["before_max"], r["pos"], r["lead_1"], r["lag_1"]) == (
            w["total"], w["before_max"], w["pos"], w["lead_1"], w["lag_1"]
        )
    for r in two.collect():
        w = want[r["o"]]
        assert (r["lead_1"], r["lead_2"], r["lag_1"], r["lag_2"]) == (w["lead_1"], w["lead_2"], w["lag_1"], w["lag_2"])


def test_hot_key_spreads_over_buckets(spark):
    # one key holding most rows is cut into many (key, bucket) partitions
    rows = [("hot", i, 1) for i in range(200)] + [("cold", 1000 + i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    layout = scan_layout(df, ["k"], "o", rows_per_bucket=20)
    assert len(layout.borders) >= 9 and len({b[0] for b in layout.borders}) == 1
    out = keyed_scan(df, ["k"], ["o"], "o", layout=layout, position="pos")
    got = {(r["k"], r["o"]): r["pos"] for r in out.collect()}
    assert got[("hot", 199)] == 200 and got[("cold", 1004)] == 5


def test_ranges_hold_equal_rows_however_times_are_spread(spark):
    # one user: a stray click at time 0, a slow day, a burst within 3 ms, and many clicks at one instant
    times = [0] + [10**12 + i * 60_000 for i in range(300)] + [2 * 10**12 + i // 200 for i in range(600)] + [3 * 10**12] * 300
    rows = [("hot", t, i) for i, t in enumerate(times)] + [(f"u{i}", i, 5000 + i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, ts long, seq long")
    layout = scan_layout(df, ["k"], ["ts", "seq"], rows_per_bucket=100)
    key = null_safe_key(df, ["k"])
    split = df.filter(layout.is_split(key))
    assert {r["k"] for r in split.select("k").distinct().collect()} == {"hot"}
    sizes = [r["count"] for r in split.groupBy(layout.bucket(key).alias("bucket")).count().collect()]
    assert len(sizes) >= 12 and max(sizes) <= 200
    out = keyed_scan(df, ["k"], ["ts", "seq"], ["ts", "seq"], layout=layout, position="pos", lag=F.col("seq"))
    got = {r["seq"]: (r["pos"], r["lag_1"]) for r in out.filter("k = 'hot'").collect()}
    assert got == {i: (i + 1, i - 1 if i else None) for i in range(len(times))}


def test_keyless_scan_uses_global_ranges(spark):
    rows = [(None, i, i % 7) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    b = order_buckets(df, "o", rows_per_bucket=5, min_buckets=1)
    out = keyed_scan(df, [], ["o"], "o", buckets=b, running={"m": Running(F.col("v"), "max", inclusive=False)})
    got = {r["o"]: r["m"] for r in out.collect()}
    assert got[0] is None and got[1] == 0 and all(got[i] == 6 for i in range(7, 50))


def test_far_away_values_leave_ranges_even(spark, monkeypatch):
    import tributary.operators.ordered as ordered

    far = [(None, o, 1) for o in (-(2**62), 2**62, 2**62 + 1)]
    df = spark.createDataFrame([(None, i, i % 5) for i in range(3000)] + far, "k string, o long, v long")
    for plain in (128, 4):
        monkeypatch.setattr(ordered, "PLAIN_BORDERS", plain)
        b = order_buckets(df, "o", rows_per_bucket=100, min_buckets=8)
        sizes = [(r["b"], r["count"]) for r in df.groupBy(b.expr("o").alias("b")).count().collect()]
        assert len(sizes) >= 30 and max(n for _, n in sizes) <= 150
        out = keyed_scan(df, [], ["o"], "o", buckets=b, running={"n": Running(F.col("v"), "sum")})
        got = {r["o"]: r["n"] for r in out.collect()}
        assert got[2999] == 3000 * 2 + 1 and got[2**62 + 1] == 3000 * 2 + 3
    assert order_buckets(df.limit(0), "o").borders == ()
