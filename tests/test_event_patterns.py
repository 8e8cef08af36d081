"""Patterns on streams that arrive out of order equal the same rules over sorted tables, across restarts."""

import random

from pyspark.sql import functions as F

from tests.helpers import rows_of, write_table
from tributary.plans import clicks, logins
from tributary.sources.tables import SCHEMAS
from tributary.streaming.jobs import land, wait
from tributary.streaming.patterns import consecutive, match_in_order, repeated_last_step

T0 = 1_800_000_000_000
SECOND = 1000


def made_up_logins(seed=4, n=700, disorder_s=100):
    """Made-up attempts of a few accounts: bursts, odd types, copies; delivered up to ``disorder_s`` out of order."""
    draw = random.Random(seed)
    rows, at = [], 0
    for _ in range(n):
        at += draw.choice([0, 1, 2, 5, 10, 10, 61]) * SECOND
        kind = draw.choice(["fail"] * 12 + ["success", "logout", "FAIL", None])
        rows.append((draw.choice(["ann", "bob", "Bob", "", None]), draw.choice(["10.0.0.1", "10.0.0.2", "9.9.9.9", None]), kind, T0 + at))
    late = [(r[3] + draw.choice([0, 0, 0, disorder_s * SECOND]), i) for i, r in enumerate(rows)]
    rows = [(seq, *rows[i]) for seq, (_, i) in enumerate(sorted(late))]
    return rows + draw.sample(rows, 20)


def incidents(rows):
    """Row-by-row model of the incidents of a table in delivery order."""
    kept, top, seen = [], None, set()
    for row in sorted((r for r in rows if r[4] is not None), key=lambda r: r[0]):
        if row[0] not in seen and (top is None or row[4] >= top - 120_000):
            kept.append(row)
        seen.add(row[0])
        top = row[4] if top is None else max(top, row[4])
    out = []
    for user in {r[1] for r in kept} - {None}:
        events = sorted((r for r in kept if r[1] == user), key=lambda r: (r[4], r[0]))
        fails = [i for i, r in enumerate(events) if r[3] == "fail"]
        bursts = []
        for i in fails:
            if bursts and events[i][4] - events[bursts[-1][-1]][4] <= 60_000:
                bursts[-1].append(i)
            else:
                bursts.append([i])
        for b in bursts:
            if any(i + 1 in b and i + 2 in b for i in b):
                last = events[b[-1]][4]
                after = [r[4] for r in events[b[-1] + 1 :] if r[3] == "success" and r[4] - last <= 60_000]
                ips = sorted({events[i][2] for i in b} - {None})
                out.append((user, events[b[0]][4], last, len(b), ips, after[0] if after else None))
    return sorted(out, key=repr)


def test_incidents_equal_the_model(spark, scratch, data_dir):
    folder = write_table(spark, scratch, "login_events", made_up_logins())
    want = incidents(made_up_logins())
    assert len(want) > 10 and any(w[5] for w in want)
    assert rows_of(logins.login_attack_incidents(spark, folder)) == want
    for name in ("sf0.01", "odd"):
        table = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{name}/login_events.parquet").select(*SCHEMAS["login_events"].names).collect()]
        assert rows_of(logins.login_attack_incidents(spark, f"{data_dir}/{name}")) == incidents(table)


def stream_in_parts(spark, scratch, rows, job, parts=4):
    """Deliver ``rows`` in order in several files, restarting the job for each, then two rows far in the future."""
    schema = SCHEMAS["login_events"]
    step = -(-len(rows) // parts)
    late = [(10**6 + i, None, None, None, T0 + 10**10 + i) for i in range(2)]
    for chunk in [*(rows[i : i + step] for i in range(0, len(rows), step)), late[:1], late[1:]]:
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        wait(land(job(stream), f"{scratch}/out", f"{scratch}/checkpoint"))
    return spark.read.parquet(f"{scratch}/out")


def test_incidents_are_reported_once_across_restarts(spark, scratch):
    rows = sorted(made_up_logins(7, 300), key=lambda r: r[0])
    assert rows_of(stream_in_parts(spark, scratch, rows, logins.stream_incidents)) == incidents(rows)


def test_runs_of_a_disordered_stream_equal_the_table(spark, scratch):
    rows = sorted(set(made_up_logins(5, 300)), key=lambda r: r[0])
    output = "user_id string, first_seq long, first_ts_ms long, second_ts_ms long, third_ts_ms long"
    job = lambda s: match_in_order(s, "user_id", ["event_type"], consecutive(3, "fail"), output, tolerance_ms=120_000)
    found = stream_in_parts(spark, scratch, rows, job)
    folder = write_table(spark, f"{scratch}/table", "login_events", rows)
    assert rows_of(found) == rows_of(logins.sequence_match(spark, folder))


def test_repeated_steps_of_a_disordered_stream_equal_the_table(spark, scratch):
    rows = sorted(set(made_up_logins(6, 300)), key=lambda r: r[0])
    output = "user_id string, first_ts_ms long, second_ts_ms long, third_ts_ms long, repeats int, last_ts_ms long"
    rule = repeated_last_step(3, "fail", 2, 60_000)
    found = stream_in_parts(spark, scratch, rows, lambda s: match_in_order(s, "user_id", ["event_type"], rule, output, tolerance_ms=120_000))
    folder = write_table(spark, f"{scratch}/table", "login_events", rows)
    want = rows_of(logins.login_fail_within(spark, folder))
    assert want and rows_of(found) == want


def test_no_logins(spark, scratch):
    folder = write_table(spark, scratch, "login_events", [])
    assert logins.login_attack_incidents(spark, folder).count() == 0
    unknown = write_table(spark, f"{scratch}/unknown", "login_events", [(1, None, None, "fail", None)])
    assert logins.login_attack_incidents(spark, unknown).where(F.lit(True)).count() == 0


def test_cancelled_timers_equal_the_table(spark, scratch):
    draw = random.Random(9)
    minute = 60_000
    # Made-up visits; some views come exactly 30 minutes after a cart view.
    views = [(draw.choice(["ann", "bob", None]), draw.choice(["/cart", "/cart", "/checkout", "/Cart", "/"]), T0 + 10 * minute * i) for i in range(300)]
    rows = [(i, *v) for i, v in enumerate(views)]
    folder = write_table(spark, scratch, "page_views", [*rows, rows[3]])
    want = rows_of(clicks.cart_reminders(spark, folder))
    for chunk in (rows[:150], [*rows[150:], rows[3]], [(999, None, None, T0 + 10**10)], [(1000, None, None, T0 + 10**10 + 1)]):
        spark.createDataFrame(chunk, SCHEMAS["page_views"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SCHEMAS["page_views"]).parquet(f"{scratch}/in")
        wait(land(clicks.stream_cart_reminders(stream), f"{scratch}/out", f"{scratch}/checkpoint"))
    assert len(want) > 10 and rows_of(spark.read.parquet(f"{scratch}/out")) == want
