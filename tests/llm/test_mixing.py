"""Mixes of small corpora: targets against a step-by-step resharing, copies against the targets."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tributary.llm.mixing import balance, repeat_documents

SCHEMA = "doc_id long, text string, source string, copies string, key int, row int"


def corpus(sizes, seed=3):
    """Made-up documents: a large source, small ones, one without words, null texts and sources, repeated rows."""
    draw = random.Random(seed)
    rows = []
    for source, count in sizes.items():
        for _ in range(count):
            words = ["wörd", "two-part", "x."][: draw.randint(1, 3)] * draw.choice([1, 3, 10, 60])
            rows.append((len(rows), draw.choice([" ", "\n", " \t\x0b "]).join(words), source, "c", 1, None))
    return [*rows, *rows[:5], (None, None, "a", None, None, 2), (7, "", "blank", None, None, 2), (8, None, None, None, None, 2)]


def shared(totals, cap=3):
    """Targets by repeating: share by weight, cut at the limit, share what is left among the others."""
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, left, free = dict.fromkeys(order, 0.0), float(sum(totals.values())), set(order)
    while left > 1e-9 and free:
        total = sum(weights[s] for s in free)
        step = {s: left * weights[s] / total for s in free}
        left = 0.0
        for s, more in step.items():
            targets[s] += more
            if targets[s] >= cap * totals[s]:
                left += targets[s] - cap * totals[s]
                targets[s] = float(cap * totals[s])
                free.discard(s)
    return targets


@pytest.fixture(scope="module")
def mix(spark):
    rows = corpus({"a": 400, "b": 30, "c": 60, "é": 3, "Z": 90, None: 40})
    return rows, balance(spark.createDataFrame(rows, SCHEMA)).collect()


def test_sizes_and_targets(mix):
    rows, out = mix
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((r.row.doc_id, r.row.source, r["size"]) for r in out) == Counter((d, s, size(t)) for d, t, s, *_ in rows)
    totals = defaultdict(int)
    for _, text, source, *_ in rows:
        totals[source] += size(text)
    targets = shared(totals)
    for r in out:
        assert r.source_size == totals[r.row.source]
        assert r.target == pytest.approx(targets[r.row.source])
    assert any(targets[s] == 3 * totals[s] > 0 for s in totals)


def test_copies_meet_the_targets(mix):
    _, out = mix
    taken, targets = defaultdict(int), {}
    for r in out:
        assert 0 <= r.copies <= 3
        taken[r.row.source] += r.copies * r["size"]
        targets[r.row.source] = r.target
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(3, 0.005 * target)


def test_documents_of_a_source_keep_exponential_rates(mix):
    _, out = mix
    rates = defaultdict(list)
    for r in out:
        if r.row.source == "a" and r["size"]:
            rates[r["size"]].append(r.copies)
    # Source a gives words away, and short documents stay more often than long ones.
    means = [sum(c) / len(c) for _, c in sorted(rates.items()) if len(c) >= 20]
    assert len(means) > 3 and means[0] > means[-1]
    assert all(a >= b - 0.1 for a, b in zip(means, means[1:], strict=False))


def test_hot_sources_are_split_and_reruns_agree(spark, mix, monkeypatch):
    import tributary.operators.ordered as ordered

    monkeypatch.setattr(ordered, "DEFAULT_ROWS_PER_BUCKET", 50)
    rows, out = mix
    again = balance(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7)).collect()
    assert Counter(again) == Counter(out)


def test_weights_and_repeated_documents(spark):
    docs = spark.createDataFrame([(i, "one two three four", s) for i, s in enumerate("aaaabbbb")], "doc_id long, text string, source string")
    found = balance(docs, F.when(F.col("source") == "a", 3).otherwise(1))
    counts = Counter(r.source for r in repeat_documents(found).collect())
    assert counts == {"a": 6, "b": 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    assert balance(docs.limit(0)).count() == 0
    assert [(r["size"], r.target, r.copies) for r in balance(docs).collect()] == [(0, 0.0, 1)]
