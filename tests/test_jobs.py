"""Command-line jobs run end to end on small made-up files."""

import os

from tests.helpers import rows_of
from tributary import jobs
from tributary.operators.windows import top_n_per_group, top_n_report, windowed_counts
from tributary.sources.tables import SCHEMAS


def test_word_count_job_writes_one_file(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    # made-up text files
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("To be, or not to be\nit's Café\n\n")
    with open(os.path.join(src, "b.txt"), "w") as f:
        f.write("be be\n")
    out = os.path.join(scratch, "out")
    jobs.main(["word-count", "--input", src, "--output", out])
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as f:
        got = dict(line.split(" ") for line in f.read().splitlines())
    assert got == {"to": "2", "be": "4", "or": "1", "not": "1", "it": "1", "s": "1", "caf": "1"}


def test_top_pages_job_writes_one_report_per_window(spark, scratch):
    # Made-up clicks in order of time; the last ones only move event time on.
    clicks = [(i, "u", ["/a", "/b", "/a", "/c"][i % 4], 1_000_000 + 700 * i) for i in range(120)]
    later = [(900 + i, "u", "/end", 5_000_000 + 60_000 * i) for i in range(2)]
    for chunk in (clicks[:50], clicks[50:], later[:1], later[1:]):
        spark.createDataFrame(chunk, SCHEMAS["page_views"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.main(["top-pages", "--watch", f"{scratch}/in", "--output", f"{scratch}/out"])
    # Run again without new clicks: no window is reported twice.
    jobs.main(["top-pages", "--watch", f"{scratch}/in", "--output", f"{scratch}/out"])
    counts = windowed_counts(spark.createDataFrame(clicks, SCHEMAS["page_views"]), "url", "ts_ms", 10_000, 5_000)
    top = top_n_per_group(counts, ["window_start_ms"], "count", "url", 2)
    columns = ["window_end_ms", "rank", "url", "count"]
    assert rows_of(spark.read.parquet(f"{scratch}/out/top").where("url != '/end'"), *columns) == rows_of(top, *columns)
    written = spark.read.text(f"{scratch}/out/reports", wholetext=True).collect()
    blocks = "\n".join(r.value for r in written)
    for r in top_n_report(top).collect():
        assert blocks.count(r.report) == 1
