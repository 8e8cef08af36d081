"""Each job with reference SQL returns the same rows as DuckDB running that SQL on the raw tables.

Run on sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

import math

import duckdb
import pytest

from tributary.plans import clicks, lists, logins, sensors, text

TABLES = ["page_views", "login_events", "sensor_lines", "text_lines", "topic_records", "id_lists"]
MODULES = [clicks, logins, sensors, text, lists]


def _cases():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower())
                yield pytest.param(fn, getattr(mod, name), id=f"{mod.__name__.rsplit('.', 1)[1]}.{fn.__name__}")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("fn, sql", list(_cases()))
def test_matches_sql(spark, tables, fn, sql):
    folder, con = tables
    got = fn(spark, folder)
    want = con.execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert _rows(got.collect()) == _rows(want.fetchall())


SPLIT_CASES = ["running_url_views", "click_sessions", "sequence_repeat", "sequence_repeat_full",
               "login_fail_warnings", "rising_alert", "running_word_count", "running_reduce", "watermark_trace"]


@pytest.mark.parametrize("fn, sql", [c for c in _cases() if c.id.split(".")[1] in SPLIT_CASES])
def test_matches_sql_with_hot_keys_split(spark, tables, fn, sql, monkeypatch):
    # a tiny split threshold makes the crawler user, the busiest URLs and
    # words, and every sensor "hot", so their scans run over carried ranges
    import tributary.operators.ordered as ordered

    monkeypatch.setattr(ordered, "DEFAULT_ROWS_PER_BUCKET", 97)
    folder, con = tables
    got = fn(spark, folder)
    want = con.execute(sql)
    assert _rows(got.collect()) == _rows(want.fetchall())
