"""Rising-level alerts equal a row-by-row model, with copies and with keys split over ranges."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import tributary.operators.ordered as ordered
from tributary.operators.alerts import INT_MIN, rising_alerts


def _model(rows, delay=10):
    out = []
    by_id = {}
    for seq, sid, ts, vc in sorted(rows, key=lambda r: r[0]):
        by_id.setdefault(sid, []).append((seq, ts, vc))
    for sid, readings in by_id.items():
        last, start = None, None
        for seq, ts, vc in readings:
            rise = vc > (INT_MIN if last is None else last)
            if rise and start is None:
                start = (seq, ts)
            elif not rise and start is not None:
                if ts > start[1] + delay:
                    out.append((sid, start[0], start[1] + delay))
                start = None
            last = vc
        if start is not None:
            out.append((sid, start[0], start[1] + delay))
    return sorted(out)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.data())
def test_alerts_match_model(spark, monkeypatch, data):
    n = data.draw(st.integers(1, 30))
    rows, ts = [], 0
    for seq in range(n):
        ts += data.draw(st.integers(0, 8))
        sid = data.draw(st.sampled_from(["a", "b"]))
        vc = data.draw(st.integers(-2, 3))
        copies = data.draw(st.sampled_from([1, 1, 1, 2, 5]))
        rows += [(seq, sid, ts, vc)] * copies
    monkeypatch.setattr(ordered, "DEFAULT_ROWS_PER_BUCKET", data.draw(st.sampled_from([2, 1000])))
    df = spark.createDataFrame(rows, "seq long, id string, ts_s long, vc int")
    got = sorted(tuple(r) for r in rising_alerts(df).collect())
    assert got == _model(rows)
