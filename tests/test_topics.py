"""Topic jobs keep every landed record (or each coordinate once), go on where they stopped, and add up word counts."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tests.helpers import rows_of, write_table
from tributary.operators.words import word_count
from tributary.plans import streams, text, topics
from tributary.sources.kafka import topic_values
from tributary.sources.tables import read_table, stream_table
from tributary.streaming.text import watch_mixed_word_counts, watch_union

COORDINATES = ("topic", "partition", "offset")


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _records(spark, folder, topic=None):
    rows = read_table(spark, folder, "topic_records").collect()
    return [r for r in rows if topic is None or r.topic == topic]


def _raw_values(spark, folder):
    return [_text(r.value) for r in _records(spark, folder, "raw-lines")]


def test_landing_keeps_every_record_and_reruns_add_nothing(spark, odd, scratch):
    want = Counter((r.topic, r.partition, r.offset, _text(r.key), _text(r.value)) for r in _records(spark, odd))
    for _ in range(2):
        assert Counter(map(tuple, streams.topic_landing(spark, odd, out=scratch).collect())) == want


def test_exactly_once_keeps_each_coordinate_and_reruns_add_nothing(spark, odd, scratch):
    want = {(r.topic, r.partition, r.offset): _text(r.value) for r in _records(spark, odd)}
    for _ in range(2):
        got = streams.topic_exactly_once_landing(spark, odd, out=scratch).collect()
        assert len(got) == len(want) and {tuple(r[c] for c in COORDINATES): r.value for r in got} == want


def test_values_relay_and_load_keep_every_value(spark, odd):
    want = Counter(_raw_values(spark, odd))
    assert Counter(r.value for r in topics.kafka_values(spark, odd).collect()) == want
    assert Counter(r.value for r in topics.kafka_topic_relay(spark, odd).collect()) == want
    assert Counter(r.value for r in streams.kafka_to_warehouse(spark, odd).collect()) == want


def test_jobs_over_empty_tables_return_no_rows(spark, scratch):
    from tributary.plans import sensors

    for name in ("topic_records", "login_events", "sensor_lines"):
        write_table(spark, scratch, name, [])
    for job in (streams.kafka_to_warehouse, streams.warehouse_load, sensors.water_level_alerts):
        assert job(spark, scratch).collect() == []


def test_running_value_counts_run_one_to_n(spark, odd):
    totals = Counter(v for v in _raw_values(spark, odd) if v is not None)
    got = Counter(map(tuple, streams.kafka_resumable_line_count(spark, odd).select("line", "count").collect()))
    assert got == Counter((v, i + 1) for v, n in totals.items() for i in range(n))


def test_merged_sources(spark, odd, scratch):
    # made-up file contents
    folder = Path(scratch) / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("To be\n\nor not to be\n")
    values = _raw_values(spark, odd)
    union = watch_union(spark, str(folder), stream_table(spark, odd, "topic_records"), "raw-lines", f"{scratch}/union")
    assert Counter(map(tuple, union.select("source", "value").collect())) == Counter(
        [("file", "To be"), ("file", ""), ("file", "or not to be")] + [("topic", v) for v in values]
    )
    counts = watch_mixed_word_counts(spark, str(folder), stream_table(spark, odd, "topic_records"), "raw-lines", f"{scratch}/words")
    want = Counter(dict(word_count(topic_values(read_table(spark, odd, "topic_records"), "raw-lines")).collect()))
    assert dict(rows_of(counts, "word", "count")) == want + Counter({"to": 2, "be": 2, "or": 1, "not": 1})


def test_union_keeps_every_row(spark, odd):
    lines = [("file", r.value) for r in read_table(spark, odd, "text_lines").collect()]
    got = Counter((r.source, r.value) for r in text.union_all(spark, odd).collect())
    assert got == Counter(lines + [("topic", v) for v in _raw_values(spark, odd)])


def test_compaction_keeps_the_last_value_of_a_key(spark, scratch):
    at = datetime(2026, 11, 2, 8)
    records = [(b"k", b"old", 0, 1), (b"k", b"new", 0, 5), (b"k", b"new", 0, 5), (b"k", b"other", 1, 2), (b"K", b"", 0, 3),
               (b"gone", b"x", 0, 6), (b"gone", None, 0, 7), (None, b"no key", 0, 8), (b"\xff", b"\xfe!", 0, 9), (b"", b"e", 0, 4)]
    folder = write_table(spark, scratch, "topic_records", [(k, v, "t", p, o, at, 0) for k, v, p, o in records])
    got = {(r.partition, r.offset): (r.key, r.value) for r in topics.topic_compaction(spark, folder).collect()}
    assert got == {(0, 5): ("k", "new"), (1, 2): ("k", "other"), (0, 3): ("K", ""), (0, 9): ("\ufffd", "\ufffd!"), (0, 4): ("", "e")}
