"""Estimates stay within their stated error on the sample tables; decoding repairs bad UTF-8."""

from pyspark.sql import functions as F

from tributary.operators.sketches import approx_item_counts
from tributary.operators.words import word_tokens
from tributary.plans import clicks, text
from tributary.sources.kafka import decode_records
from tributary.sources.tables import SCHEMAS, read_table


def test_distinct_words_within_5_percent(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    est = text.approx_distinct_words(spark, sf).first()["n_distinct_est"]
    exact = word_tokens(read_table(spark, sf, "text_lines")).select("word").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_users_per_window_within_5_percent(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    est = clicks.approx_distinct_users_per_window(spark, sf)
    pv = read_table(spark, sf, "page_views").filter("ts_ms is not null")
    exact = pv.groupBy((F.col("ts_ms") - F.pmod("ts_ms", F.lit(60000))).alias("window_start_ms"), "url").agg(
        F.countDistinct("user").alias("exact")
    )
    j = est.join(exact, [est.window_start_ms == exact.window_start_ms, est.url.eqNullSafe(exact.url)])
    bad = j.filter(F.abs(F.col("users_est") - F.col("exact")) > 0.05 * F.col("exact")).count()
    assert j.count() == est.count() and bad == 0


def test_count_min_never_under_and_rarely_over(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    pv = read_table(spark, sf, "page_views")
    est = clicks.approx_url_view_counts(spark, sf)
    exact = pv.filter("url is not null").groupBy("url").agg(F.count(F.lit(1)).alias("exact"))
    n = pv.filter("url is not null").count()
    j = est.join(exact, "url")
    assert j.count() == exact.count() == est.count()
    assert j.filter("views_est < exact").count() == 0
    over = j.filter(F.col("views_est") - F.col("exact") > 0.001 * n).count()
    assert over <= 0.01 * j.count()


def test_count_min_with_a_hot_item(spark):
    rows = [("hot",)] * 500 + [(f"u{i}",) for i in range(300)] + [(None,)] * 7
    df = spark.createDataFrame(rows, "item string")
    got = {r["item"]: r["estimate"] for r in approx_item_counts(df, "item", eps=0.01, delta=0.01).collect()}
    assert got["hot"] >= 500 and len(got) == 301 and all(got[f"u{i}"] >= 1 for i in range(300))


def test_decoding_replaces_ill_formed_utf8(spark):
    # made-up record bytes: valid, ill-formed, truncated, non-ASCII, null
    raw = [b"plain", b"ab\xff\xfecd", b"\xe2\x82", "Grüße 上海".encode(), None]
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(raw)]
    df = spark.createDataFrame(rows, SCHEMAS["topic_records"])
    got = {r["offset"]: r["value"] for r in decode_records(df).collect()}
    want = {i: (None if v is None else v.decode("utf-8", "replace")) for i, v in enumerate(raw)}
    assert got == want
